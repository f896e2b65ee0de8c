"""Read and write web pages as dictionary-compressed WARC archives (``.warc.zst``).

Each record is a separate Zstandard frame, which allows random access by offset. Small records
compress poorly on their own, so a dictionary is trained on the archive's records to capture their
common headers and markup. Each file starts with that dictionary in a skippable frame.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    md5,
    row_number,
    sha1,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from strainscope import files
from strainscope.llm import warc_format
from strainscope.llm.arrays import SLICE_BYTES
from strainscope.llm.rows import bounded_sample, alias_columns, text_or_empty
from strainscope.llm.session import ship_code, workspace
from strainscope.runtime import materialize, compute_num_partitions

SUFFIX = ".warc.zst"

_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
    }
)
_MIN_FILE_BYTES = 4 << 20
# Dictionary training needs several examples, totalling about ten times the dictionary size.
_MIN_EXAMPLES = 8
_SAMPLE_TO_DICTIONARY_RATIO = 10


@dataclass(frozen=True)
class ArchiveConfig:
    """Settings for writing WARC archives.

    Each file holds about ``file_bytes`` of uncompressed pages. The dictionary is trained on at most
    ``sample_records`` records, with each payload truncated to ``sample_bytes``.
    """

    min_revisit_bytes: int = 1000
    file_bytes: int = 64 << 20
    level: int = 6
    dictionary_bytes: int = 110 << 10
    sample_records: int = 1024
    sample_bytes: int = 16 << 10


def _add_payload_columns(pages: DataFrame) -> DataFrame:
    """Return pages with their payload, its size and digest, and a key shared only by identical rows."""
    payload = text_or_empty("html").cast("binary")
    with_payload = pages.select(
        col("page_id").cast("long"),
        "url",
        *alias_columns(
            payload=payload, payload_bytes=length(payload), digest=sha1(payload)
        ),
    )
    return with_payload.withColumn(
        "key", md5(to_json(struct("page_id", "url", "digest")))
    )


def _find_originals(index: DataFrame, min_bytes: int) -> DataFrame:
    """Return (key, original) for pages with a duplicated payload of at least ``min_bytes``."""
    large_pages = index.where(col("payload_bytes") >= min_bytes)
    original = F.max(struct("page_id", "key", "url")).alias("original")
    duplicates = materialize(
        large_pages.groupBy("digest")
        .agg(original, count("*").alias("n"))
        .where("n > 1")
    )
    return large_pages.join(duplicates, "digest").select("key", "original").distinct()


def _train_dictionary(
    pages: DataFrame, n_pages: int, date: str, config: ArchiveConfig
) -> bytes:
    sample = bounded_sample(
        pages, xxhash64("page_id", "url"), n_pages, config.sample_records
    )
    truncated = _add_payload_columns(sample).withColumn(
        "payload", substring("payload", 1, config.sample_bytes)
    )
    examples = [
        warc_format.render_record(page.asDict(), date) for page in truncated.collect()
    ]
    if not examples:
        return b""
    examples *= -(-_MIN_EXAMPLES // len(examples))
    size = min(
        config.dictionary_bytes, sum(map(len, examples)) // _SAMPLE_TO_DICTIONARY_RATIO
    )
    return zstandard.train_dictionary(
        size, examples, k=200, d=8, level=config.level
    ).as_bytes()


def _write_files(
    records: DataFrame, path: str, dictionary: bytes, date: str, level: int
) -> None:
    """Write each partition as one file.

    Spark's text writer supports every file system and commits only one attempt per task. It writes
    bytes unchanged but appends a separator to each value, so ``lineSep`` is an empty skippable frame.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), None, True
        )
        header = warc_format.build_skippable_frame(
            zstandard.compress(dictionary), warc_format.DICTIONARY_MAGIC
        )
        for batch in batches:
            rendered = (
                warc_format.render_record(page, date) for page in batch.to_pylist()
            )
            frames = map(compressor.compress, rendered)
            yield pa.record_batch({"frames": [b"".join([header, *frames])]})
            header = b""

    chunks = records.mapInArrow(compress, "frames binary").select(
        col("frames").cast("string")
    )
    chunks.write.text(
        path, compression="none", lineSep=warc_format.build_skippable_frame().decode()
    )
    fs, output_dir = files.resolve_hadoop_path(records.sparkSession, path)
    for status in fs.listStatus(output_dir):
        if (name := status.getPath().getName()).endswith(".txt"):
            if not fs.rename(
                status.getPath(),
                output_dir.suffix(f"/{name.removesuffix('.txt')}{SUFFIX}"),
            ):
                raise OSError(f"could not name the archive {name} in {path}")


def write_archives(
    pages: DataFrame,
    path: str,
    config: ArchiveConfig = ArchiveConfig(),
    fetched_at: datetime | None = None,
) -> None:
    """Write one WARC record per page (page_id, url, html) to the new directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes
    the response record and the rest become revisit records. Duplicates are detected by digest alone,
    and pages are shuffled once, with no skew from duplicates. ``fetched_at`` defaults to now.

    Null html becomes an empty payload, and long payloads are never truncated. Null ids are preserved
    and rank lowest; a row hash breaks ties. Duplicate rows each get a record with a unique record id.
    A null or empty url becomes ``about:blank``, and characters invalid in a URI are percent-encoded.
    Other columns are ignored. Empty input produces a directory with no records.
    """
    spark = pages.sparkSession
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with workspace(spark):
        with_payload = _add_payload_columns(pages)
        index = materialize(with_payload.drop("payload"))
        n_pages, n_bytes = index.agg(count("*"), F.sum("payload_bytes")).first()
        dictionary = _train_dictionary(pages, n_pages, date, config)
        is_revisit = (col("original.key") != col("key")) | (col("copy") > 0)
        n_files = compute_num_partitions(
            spark, n_bytes or 0, _MIN_FILE_BYTES, config.file_bytes
        )
        records = (
            with_payload.repartition(n_files, "key")
            .withColumn(
                "copy", row_number().over(Window.partitionBy("key").orderBy("key")) - 1
            )
            .join(_find_originals(index, config.min_revisit_bytes), "key", "left")
            .withColumn("original", when(is_revisit, col("original")))
        )
        _write_files(records, path, dictionary, date, config.level)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for batch in batches:
        for file, content in zip(batch["path"].to_pylist(), batch["content"]):
            for offset, stored_bytes, record in warc_format.read_frames(
                content.as_py()
            ):
                location = {
                    "file": file,
                    "offset": offset,
                    "stored_bytes": stored_bytes,
                }
                records.append(warc_format.parse_record(record) | location)
                buffered_bytes += len(record)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
                    records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives under ``path`` as one row per record, with its file, offset and compressed size.

    Revisit records have a null ``payload`` but carry the digest and length of the referenced payload.
    A corrupt frame or a payload digest mismatch fails the job.
    """
    ship_code(spark)
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    return archives.select("path", "content").mapInArrow(
        _read_files, from_arrow_schema(_RECORDS_SCHEMA)
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return (page_id, url, html) for every record, resolving revisits to their response's payload."""
    responses = records.where("record_type = 'response'").withColumn(
        "html", col("payload").cast("string")
    )
    payloads = responses.select(col("record_id").alias("refers_to_record"), "html")
    revisits = records.where("record_type = 'revisit'").select(
        "page_id", "url", "refers_to_record"
    )
    columns = ("page_id", "url", "html")
    return responses.select(*columns).union(
        revisits.join(payloads, "refers_to_record").select(*columns)
    )
