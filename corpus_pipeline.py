"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
but the last preserves the ``documents`` schema. See each operator for how it handles edge cases.
"""

from pyspark.sql import DataFrame, SparkSession

from strainscope.llm import mixing, near_duplicates, packing, quality, repeats
from strainscope.llm.rows import nest_columns, unnest_columns
from strainscope.llm.tables import STANDARD_RECIPE, labels_to_ratings, read_table
from strainscope.runtime import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the ``labels`` table and keep documents with P(clean) > 0.5."""
    model = quality.fit_quality_model(
        docs, labels_to_ratings(read_table(spark, sf_dir, "labels"))
    )
    return quality.filter_accepted(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (5-word shingle Jaccard similarity >= 0.8), keeping the first of each group."""
    return near_duplicates.drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 100 bytes or more from all but the first document containing them."""
    return repeats.drop_repeated_text(docs, min_bytes=100)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the sources using the standard recipe, returning one row per document per epoch that uses it."""
    nested_df = nest_columns(
        docs, **{name: docs[name] for name in ("doc_id", "text", "lang", "source")}
    )
    return unnest_columns(
        mixing.mix_sources(nested_df, STANDARD_RECIPE, columns=["row"])
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most 2048 token ids."""
    return packing.pack_documents(docs)


PIPELINE_STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df
