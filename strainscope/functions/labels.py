"""Column expressions that derive a detection's family, country and industry."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    substring_index,
    when,
)

from strainscope.config import (
    MISSING_INDUSTRY_PLACEHOLDER,
    UNKNOWN_COUNTRY,
    UNKNOWN_INDUSTRY,
)


def extract_family(signature_col: str = "signature") -> Column:
    """Extract the two-level family name from a signature, e.g. ``BKDR_A`` from ``BKDR_A_V2.Y``.

    Strips the variant suffix starting at the first dot, then trailing underscores, then everything
    from the second underscore on.
    """
    stem = expr(f"trim(TRAILING '_' FROM substring_index({signature_col}, '.', 1))")
    return substring_index(stem, "_", 2)


def country_or_null(country_col: str = "country") -> Column:
    """Return the country, or null if it is unknown so that counts ignore it."""
    return when(~col(country_col).isin("", UNKNOWN_COUNTRY), col(country_col))


def normalize_country(country_col: str = "country") -> Column:
    """Replace null or empty countries with ``UNKNOWN_COUNTRY``."""
    return coalesce(country_or_null(country_col), lit(UNKNOWN_COUNTRY))


def normalize_industry(industry_col: str = "industry") -> Column:
    """Replace null or placeholder industries with ``UNKNOWN_INDUSTRY``, which counts as an industry."""
    industry = col(industry_col)
    return when(industry != MISSING_INDUSTRY_PLACEHOLDER, industry).otherwise(
        UNKNOWN_INDUSTRY
    )


def industry_count() -> Column:
    """Count distinct industries, including unknown, as ``n_industries``."""
    return count_distinct(normalize_industry()).alias("n_industries")


def country_count() -> Column:
    """Count distinct countries, excluding unknown, as ``n_countries``."""
    return count_distinct(country_or_null()).alias("n_countries")


def is_targeted() -> Column:
    """Return whether ``n_industries`` or ``n_countries`` (known countries only) is exactly 1."""
    return (col("n_industries") == 1) | (col("n_countries") == 1)
