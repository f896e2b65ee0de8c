"""Row-level transformations that prepare detections for aggregation. None requires a shuffle."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from strainscope.functions.labels import (
    normalize_country,
    extract_family,
    normalize_industry,
)


def union_logs(*logs: DataFrame) -> DataFrame:
    """Union logs by column name, keeping duplicates within and across logs."""
    return reduce(DataFrame.unionByName, logs)


def fill_unknown_country(detections: DataFrame) -> DataFrame:
    """Replace null and empty countries with the unknown label."""
    return detections.withColumn("country", normalize_country())


def fill_unknown_industry(detections: DataFrame) -> DataFrame:
    """Replace null and ``-`` industries with the unknown label."""
    return detections.withColumn("industry", normalize_industry())


def normalize_family(detections: DataFrame) -> DataFrame:
    """Add ``family``, the two-level name, keeping the raw signature for later cluster matching."""
    return detections.withColumn("family", extract_family())


def clean_detections(detections: DataFrame) -> DataFrame:
    """Add ``family`` and standardize unknown countries and industries, keeping all rows."""
    return normalize_family(fill_unknown_industry(fill_unknown_country(detections)))


def filter_identified_detections(detections: DataFrame) -> DataFrame:
    """Keep detections with non-null ``guid`` and ``signature``, and add ``family``."""
    return normalize_family(
        detections.filter(isnotnull("guid") & isnotnull("signature"))
    )


def filter_timestamped_detections(detections: DataFrame) -> DataFrame:
    """Keep identified detections with a non-null timestamp, without validating its value."""
    return filter_identified_detections(detections.filter(isnotnull("ts")))


def filter_by_pattern(
    df: DataFrame, column: str, patterns: Sequence[str], keep: bool = True
) -> DataFrame:
    """Keep rows where ``column`` matches any regex in ``patterns``, or drop them if ``keep`` is false.

    Patterns match anywhere in the value unless anchored. Nulls never match.
    """
    conditions = (col(column).rlike(pattern) for pattern in patterns)
    is_match = isnotnull(column) & reduce(operator.or_, conditions, lit(False))
    return df.filter(is_match if keep else ~is_match)
