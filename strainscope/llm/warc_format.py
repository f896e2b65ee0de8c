"""Serialize and parse WARC 1.1 records and the Zstandard frames of a ``.warc.zst`` file."""

import base64
import hashlib
import string
import struct
from collections.abc import Iterator, Mapping
from typing import Any
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import zstandard

# Skippable frame magic numbers: the first of the 16 reserved values, and the dictionary frame's.
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_SKIPPABLE_HEADER = struct.Struct("<II")
_HEADER_TERMINATOR = b"\r\n\r\n"
_READ_BYTES = 1 << 14


def build_skippable_frame(content: bytes = b"", magic: int = SKIPPABLE_MAGIC) -> bytes:
    """Wrap ``content`` in a frame that Zstandard decoders skip."""
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def read_frames(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield (offset, compressed size, decompressed bytes) for each record in a file."""
    decompressor = zstandard.ZstdDecompressor()
    start = 0
    while start < len(content):
        magic, size = _SKIPPABLE_HEADER.unpack_from(content, start)
        if magic & ~0xF == SKIPPABLE_MAGIC:
            start += _SKIPPABLE_HEADER.size + size
            if magic == DICTIONARY_MAGIC:
                dictionary = content[start - size : start]
                if dictionary.startswith(zstandard.FRAME_HEADER):
                    dictionary = zstandard.decompress(dictionary)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            continue
        decoder = decompressor.decompressobj()
        parts = []
        end = start
        while not decoder.eof:
            if not (chunk := content[end : end + _READ_BYTES]):
                raise ValueError(f"the record at byte {start} is cut off")
            parts.append(decoder.decompress(chunk))
            end += len(chunk)
        end -= len(decoder.unused_data)
        yield start, end - start, b"".join(parts)
        start = end


def _render_headers(first_line: str, headers: Mapping[str, Any]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _HEADER_TERMINATOR


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_HEADER_TERMINATOR)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _record_id(page_key: str, copy_index: int) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_key}/{copy_index}').urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def render_record(page: Mapping[str, Any], date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record if ``original`` is set."""
    original = page.get("original")
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _render_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else page["payload"]
    )
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["key"], page.get("copy", 0)),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "Page-ID": page["page_id"],
    }
    if original:
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["key"], 0),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _render_headers("WARC/1.1", warc_headers) + block + _HEADER_TERMINATOR


def parse_record(record: bytes) -> dict[str, Any]:
    """Parse a serialized record into its fields. Raise ``ValueError`` on a payload digest mismatch."""
    warc_headers, body = _split_headers(record)
    http_headers, payload = _split_headers(body[: int(warc_headers["Content-Length"])])
    digest = base64.b32decode(warc_headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_response = warc_headers["WARC-Type"] == "response"
    if is_response and hashlib.sha1(payload).digest() != digest:
        raise ValueError(
            f"the payload of {warc_headers['WARC-Record-ID']} doesn't match its digest"
        )
    page_id, refers_to = (
        warc_headers.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": warc_headers["WARC-Target-URI"],
        "record_type": warc_headers["WARC-Type"],
        "record_id": warc_headers["WARC-Record-ID"],
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": warc_headers.get("WARC-Refers-To"),
        "payload_digest": digest.hex(),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload": payload if is_response else None,
    }
