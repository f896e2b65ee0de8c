"""Test that archives are standard Zstandard-compressed WARC files and round-trip pages losslessly."""

import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard

from strainscope.llm import queries, warc, warc_format
from tests.llm.corpus import sort_rows, generate_text, run_sql, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic test data, including a page body and a URL that imitate WARC headers.
EDGE_CASE_PAGES = [
    (1, "http://example.org/a", "é" * 500),
    (5, "http://example.org/b", "é" * 500),
    (5, "http://example.org/b", "é" * 500),
    (None, None, "é" * 500),
    (6, "http://example.org/short", "x" * 999),
    (7, "http://example.org/short", "x" * 999),
    (8, "", None),
    (9, "http://example.org/ü b\r\nWARC-Type: revisit", ""),
    (
        0,
        "http://example.org/nested",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00" * 30,
    ),
    (
        -1,
        "http://example.org/nested",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00" * 30,
    ),
    (11, "http://example.org/long", generate_text("long", 400_000)),
]


def test_query_matches_sql(spark, sample_dir, folder_of):
    for data_dir in sample_dir, folder_of(
        pages=spark.createDataFrame(EDGE_CASE_PAGES, PAGES_SCHEMA)
    ):
        expected = run_sql(queries.ARCHIVED_PAGES_SQL, data_dir, "pages")
        assert sort_rows(
            queries.archived_pages(spark, data_dir).collect()
        ) == sort_rows(expected)


def test_edge_case_pages_round_trip(spark, tmp_path):
    warc.write_archives(
        with_clashing_columns(spark.createDataFrame(EDGE_CASE_PAGES, PAGES_SCHEMA)),
        f"{tmp_path}/out",
    )
    records_df = warc.read_archives(spark, f"{tmp_path}/out")
    restored = warc.restore_pages(records_df).collect()
    assert sort_rows(row[::2] for row in restored) == sort_rows(
        (n, html or "") for n, _, html in EDGE_CASE_PAGES
    )
    urls = {row.page_id: row.url for row in restored}
    assert urls[8] == urls[None] == "about:blank"
    assert urls[9] == "http://example.org/%C3%BC%20b%0D%0AWARC-Type:%20revisit"
    revisits = (
        records_df.filter("record_type = 'revisit'")
        .select("page_id", "refers_to")
        .collect()
    )
    assert sort_rows(revisits) == sort_rows([(1, 5), (5, 5), (None, 5), (-1, 0)])
    assert records_df.select("record_id").distinct().count() == len(EDGE_CASE_PAGES)


def test_each_file_starts_with_dictionary_that_improves_record_compression(
    spark, tmp_path
):
    template = f"<html><nav>{generate_text('menu', 80)}</nav><p>{{}}</p></html>"
    pages = [
        (n, f"http://example.org/{n}", template.format(generate_text(n, 20)))
        for n in range(400)
    ]
    config = warc.ArchiveConfig(file_bytes=60_000)
    date = datetime(2024, 3, 4, tzinfo=UTC)
    warc.write_archives(
        spark.createDataFrame(pages, PAGES_SCHEMA), f"{tmp_path}/out", config, date
    )
    records = warc.read_archives(spark, f"{tmp_path}/out").collect()
    assert (
        len({record.file for record in records})
        == len(list(tmp_path.glob("out/*.warc.zst")))
        > 4
    )
    bytes_without_dictionary = 0
    for record in records:
        content = (tmp_path / "out" / Path(record.file).name).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        frame = content[record.offset : record.offset + record.stored_bytes]
        assert magic == 0x184D2A5D
        assert zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() > 0
        text = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert (
            text.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2024-03-04T00:00:00Z\r\n" in text
        )
        assert text.endswith(pages[record.page_id][2].encode() + b"\r\n\r\n")
        bytes_without_dictionary += len(zstandard.compress(text, config.level))
    assert (
        sum(record.stored_bytes for record in records) < 0.5 * bytes_without_dictionary
    )


@pytest.mark.parametrize(
    "pages", [[], [(None, None, None)]], ids=["no page", "one blank page"]
)
def test_handles_input_too_small_for_dictionary_training(spark, tmp_path, pages):
    warc.write_archives(spark.createDataFrame(pages, PAGES_SCHEMA), f"{tmp_path}/out")
    assert warc.read_archives(spark, f"{tmp_path}/out").count() == len(pages)


def test_rejects_digest_mismatch_and_truncated_frame():
    # Synthetic record with a deliberately incorrect digest.
    page = {
        "page_id": 1,
        "url": None,
        "key": "k",
        "digest": "00" * 20,
        "payload": b"abc",
        "payload_bytes": 3,
    }
    record = warc_format.render_record(page, "2024-03-04T00:00:00Z")
    with pytest.raises(ValueError, match="digest"):
        warc_format.parse_record(record)
    with pytest.raises(ValueError, match="cut off"):
        list(warc_format.read_frames(zstandard.compress(record)[:-3]))
