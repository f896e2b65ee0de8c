"""Corpus tables in a data directory, and the standard config for building training data from them.

- ``documents``: doc_id, text, lang, source, n_chars
- ``labels``: doc_id and the 0/1 labels quality and toxic, for a subset of the documents
- ``pages``: page_id, url, html
- ``embeddings``: vec_id, embedding
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from strainscope.llm.mixing import WILDCARD, MixConfig

# 50% web text, with English weighted 2x any other language and a token budget of 80% of the corpus.
STANDARD_RECIPE = MixConfig(
    domains={
        "encyclopedia": ("src10", "src11", "src12", "src13", "src14"),
        "books": ("src15", "src16", "src17"),
    },
    other_domain="web",
    weights={("web",): 5, ("encyclopedia",): 3, ("books",): 2, (WILDCARD, "en"): 2},
    corpus_share=0.8,
    max_epochs=2,
)

# Document grades, ordered from worst to best.
JUNK, TOXIC, CLEAN = GRADES = range(3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Convert the quality and toxic labels to (doc_id, grade). The grade is null if a required label is missing."""
    quality, toxic = col("quality"), col("toxic")
    toxicity_grade = when(toxic == 1, TOXIC).when(toxic == 0, CLEAN)
    return labels.select(
        "doc_id",
        when(quality == 0, JUNK).when(quality == 1, toxicity_grade).alias("grade"),
    )
