"""Predefined corpus queries. Each takes a SparkSession and a directory of ``<table>.parquet`` inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2, size

from strainscope.llm import (
    language_id,
    mixing,
    multi_index,
    near_duplicates,
    packing,
    quality,
    repeats,
    sharding,
    uniform_threshold,
    warc,
)
from strainscope.llm.rows import alias_columns, text_or_empty
from strainscope.llm.tables import STANDARD_RECIPE, labels_to_ratings, read_table
from strainscope.runtime import materialize, new_scratch_path

# Selects the query vectors for both nearest neighbour searches.
_QUERY_PREDICATE = "vec_id % 50 = 0"


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 100-byte substrings and summarise the removed and retained text per document."""
    deduplicated = repeats.remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), 100
    )
    summary_columns = alias_columns(
        n_spans=size("spans").cast("long"), kept_sha256=sha2("kept", 256)
    )
    return deduplicated.select("doc_id", "n_bytes", "n_removed", *summary_columns)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2048-token sequences and return the position of every document piece."""
    return packing.build_piece_manifest(
        packing.pack_documents(read_table(spark, data_dir, "documents"))
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), ranked AS (
    SELECT *, payload_bytes >= 1000 AND row_number() OVER copies > 1 AS is_revisit,
        first(page_id) OVER copies AS latest
    FROM payloads WINDOW copies AS (PARTITION BY payload_digest ORDER BY page_id DESC NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, latest, NULL) AS refers_to
FROM ranked
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to dictionary-compressed WARC files and return the records read back from them."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards balanced by bytes, with a consecutive ``slot`` in that shard."""
    sized_docs = sharding.add_size_and_hash(read_table(spark, data_dir, "documents"))
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    records = materialize(sized_docs.select("doc_id", "size", "text_hash", checksum))
    slot_map = sharding.rebalance(
        records, new_scratch_path(spark, "slot-map"), sharding.ShardingConfig(40)
    )
    shard_columns = alias_columns(
        law=lit("bytes"),
        shard=col("shard"),
        slot=col("position"),
        grown_shard=lit(None).cast("int"),
    )
    sharded = sharding.assign_shards(records, slot_map)
    return sharded.select(
        "doc_id", "size", "text_crc32", *shard_columns, "virtual_slot"
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in the standard mix, with its domain, epoch and tokens."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(
        docs, STANDARD_RECIPE, columns=("doc_id", "lang", "source")
    )


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade (junk to clean), probability of being clean and ``accepted`` flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality_model(
        docs, labels_to_ratings(read_table(spark, data_dir, "labels"))
    )
    return quality.score_quality(docs, model).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third are excluded from training as a test set, marked ``held_out``."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out, "text", "lang"
    )
    model = language_id.fit_language_model(docs.filter("NOT held_out"))
    predictions = language_id.identify_languages(docs.drop("lang"), model)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", size("spans").alias("n_spans")
    )


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER run, lead(word, 2) OVER run, lead(word, 3) OVER run) AS shingle
    FROM placed WINDOW run AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
        JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using four-word shingles and Jaccard similarity >= 0.85."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates.label_near_duplicates(docs, width=4, threshold=0.85).drop(
        "text"
    )


def approximate_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours by cosine for every fiftieth embedding, using a multi-index."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = multi_index.build_index(embeddings)
    return multi_index.nearest_neighbors(
        index, embeddings.filter(_QUERY_PREDICATE), k=5
    )


HIGHEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top five integer inner products for every fiftieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return uniform_threshold.top_inner_products(
        embeddings, embeddings.filter(_QUERY_PREDICATE)
    )
