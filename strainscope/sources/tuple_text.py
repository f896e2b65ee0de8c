"""Parse and format the tuple text used to exchange indexes, matrices and vectors between runs.

Parsers keep every line and add typed columns plus a ``reason`` that is null for valid lines.
Formatters return a single column, ``line``.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    isnull,
    left,
    length,
    lit,
    split,
    substring,
    substring_index,
    when,
)

# IDs in external input are limited to 18 digits, which always fit a 64-bit integer. Text
# exported from a table may contain any ID that the table can store.
_ID = "[0-9]{1,18}"
ANY_STORED_ID = "-?[0-9]{1,19}"
_NUMBER = r"-?[0-9]++(?:\.[0-9]++)?+(?:[Ee][+-]?[0-9]++)?+"

# Patterns for the text inside a line's outer parentheses. A name extends to the last comma.
_INDEX_BODY = f".*,{_ID}"
_RATING_BODY = f"{_ID},{_ID},{_ID}"
_VECTOR = rf"{_NUMBER}(?:\t{_NUMBER})*+"

# Prefix of the nested details tuple in a detection line.
DETECTION_TAG = "MD_info"


def _extract_tuple_body(lines: DataFrame, body_pattern: str) -> DataFrame:
    """Add ``_body`` (the text inside the parentheses, or null for a malformed line) and ``reason``."""
    body = substring("line", 2, length("line") - 2)
    validated_body = when(col("line").rlike(rf"(?s)\A\({body_pattern}\)\z"), body)
    # Exploding a one-element array stops downstream filters from inlining and re-evaluating the regex.
    extracted = lines.select("*", explode(array(validated_body)).alias("_body"))
    return extracted.withColumn("reason", when(isnull("_body"), "malformed"))


def parse_index_lines(lines: DataFrame) -> DataFrame:
    """Parse ``(name,id)`` lines. The name may be empty or contain commas and parentheses."""
    id_text = substring_index("_body", ",", -1)
    name = left("_body", length("_body") - length(id_text) - 1)
    columns = {"name": name, "id": id_text.cast("bigint")}
    return _extract_tuple_body(lines, _INDEX_BODY).withColumns(columns).drop("_body")


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ``(host_id,family_id,n_detections)`` lines."""
    fields = split("_body", ",")
    names = ("host_id", "family_id", "n_detections")
    columns = {
        name: fields[position].cast("bigint") for position, name in enumerate(names)
    }
    return _extract_tuple_body(lines, _RATING_BODY).withColumns(columns).drop("_body")


def parse_factor_lines(lines: DataFrame, id_pattern: str = _ID) -> DataFrame:
    """Parse ``(id,number<TAB>number...)`` lines. All numbers must be finite."""
    columns = {
        "id": substring_index("_body", ",", 1).cast("bigint"),
        "features": split(substring_index("_body", ",", -1), "\t").cast(
            "array<double>"
        ),
    }
    has_overflow = (array_max("features") == math.inf) | (
        array_min("features") == -math.inf
    )
    parsed = (
        _extract_tuple_body(lines, f"{id_pattern},{_VECTOR}")
        .withColumns(columns)
        .drop("_body")
    )
    return parsed.withColumn(
        "reason", when(has_overflow, "not_finite").otherwise(col("reason"))
    )


def format_tuple(*fields: Column | str) -> Column:
    """Format fields as ``(a,b,...)``, without quoting, escaping or spaces."""
    return concat(lit("("), concat_ws(",", *fields), lit(")"))


def format_index(index: DataFrame) -> DataFrame:
    """Format a two-column index as ``(name,id)`` lines."""
    return index.select(format_tuple(*index.columns).alias("line"))


def format_ratings(ratings: DataFrame) -> DataFrame:
    """Format ratings as ``(host_id,family_id,n_detections)`` lines."""
    return ratings.select(
        format_tuple("host_id", "family_id", "n_detections").alias("line")
    )


def format_pair_counts(pair_counts: DataFrame) -> DataFrame:
    """Format pair counts as ``(guid,(family,n_detections))`` lines."""
    return pair_counts.select(
        format_tuple("guid", format_tuple("family", "n_detections")).alias("line")
    )


def format_factors(factors: DataFrame, id_column: str) -> DataFrame:
    """Format factors as ``(id,number<TAB>number...)`` lines. Doubles round-trip exactly."""
    features_text = array_join(col("features").cast("array<string>"), "\t")
    return factors.select(format_tuple(id_column, features_text).alias("line"))


def format_detection_line() -> Column:
    """Format a detection as ``(guid,MD_info(ts,country,signature,industry))``. Nulls become empty fields."""
    names = ("guid", "ts", "country", "signature", "industry")
    guid, *details = (coalesce(col(name).cast("string"), lit("")) for name in names)
    return format_tuple(guid, concat(lit(DETECTION_TAG), format_tuple(*details)))
