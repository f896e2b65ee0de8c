"""Profile a log by shard, family and host.

Each profile pre-aggregates on a composite key, such as (family, guid). These keys combine map-side
and partition evenly, even when the log is heavily skewed toward one family or host.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from strainscope.config import UNKNOWN_COUNTRY, UNKNOWN_INDUSTRY
from strainscope.functions.labels import normalize_industry, country_or_null
from strainscope.sources.log_text import parse_log_lines


def profile_shards(lines: DataFrame) -> DataFrame:
    """Profile (shard, line) rows by shard: invalid lines, plus duplicates and unknowns among valid ones."""
    line_counts = lines.groupBy("shard", "line").agg(count("*").alias("copies"))
    is_valid = isnull("reason")
    metrics = {
        "n_lines": col("copies"),
        "n_invalid": when(~is_valid, col("copies")),
        "n_extra_fields": when(is_valid & col("has_extra_fields"), col("copies")),
        "n_repeats": when(is_valid, col("copies") - 1),
        "n_unknown_country": when(is_valid & country_or_null().isNull(), col("copies")),
        "n_unknown_industry": when(
            is_valid & (normalize_industry() == UNKNOWN_INDUSTRY), col("copies")
        ),
    }
    totals = [
        coalesce(F.sum(metric), lit(0)).alias(name) for name, metric in metrics.items()
    ]
    n_hosts = count_distinct(when(is_valid, col("guid"))).alias("n_hosts")
    return parse_log_lines(line_counts).groupBy("shard").agg(*totals, n_hosts)


def family_catalog(detections: DataFrame) -> DataFrame:
    """Profile identified detections by family: counts, most frequent signature and time range."""
    by_signature_or_host = detections.groupingSets(
        [("family", "signature"), ("family", "guid")], "family", "signature", "guid"
    ).agg(
        count("*").alias("n"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    is_signature = isnotnull("signature")
    frequency_key = when(is_signature, struct(-col("n"), "signature"))
    return by_signature_or_host.groupBy("family").agg(
        F.sum(when(is_signature, col("n"))).alias("n_detections"),
        count("signature").alias("n_signatures"),
        count("guid").alias("n_hosts"),
        F.min(frequency_key)["signature"].alias("top_signature"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def host_profiles(detections: DataFrame) -> DataFrame:
    """Profile identified detections by host: detection count, distinct counts and last known country."""
    normalized = detections.withColumns(
        {"industry": normalize_industry(), "country": country_or_null()}
    )
    dimensions = ("family", "industry", "country")
    by_dimension = normalized.groupingSets(
        [("guid", dim) for dim in dimensions], "guid", *dimensions
    ).agg(count("*").alias("n"), F.max("ts").alias("last_ts"))
    # Bitwise NOT reverses timestamp order without the overflow risk of negation.
    recency_key = struct(bitwise_not("last_ts"), "country")
    latest = F.min(when(isnotnull("country") & isnotnull("last_ts"), recency_key))
    return by_dimension.groupBy("guid").agg(
        F.sum(when(isnotnull("family"), col("n"))).alias("n_detections"),
        count("family").alias("n_families"),
        count("industry").alias("n_industries"),
        count("country").alias("n_countries"),
        coalesce(latest["country"], lit(UNKNOWN_COUNTRY)).alias("last_country"),
    )
