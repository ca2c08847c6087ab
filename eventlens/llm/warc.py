"""Read and write web pages as indexed WARC 1.1 archives (ISO 28500).

``<folder>/archives`` holds the files, with one gzip member per record. ``<folder>/index`` is a
Parquet table of every record's file, offset, length, URL and digest. Readers select index rows and
fetch only those byte ranges, in order, coalescing nearby ranges into a single read. The index is
either written along with the archives or built in one pass over existing crawler output.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import closing
from datetime import datetime, timezone
from itertools import chain, islice
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from eventlens.llm.arrays import text_spans
from eventlens.llm.storage import (
    RecordAppender,
    RangeReader,
    folder_uri,
    open_input_stream,
)
from eventlens.llm.tables import lookup_join, map_wide_rows, materialize
from eventlens.operators.skew import Salting, salted_join
from eventlens.session import get_shuffle_partitions

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 2
_SCAN_BYTES = 1 << 16
_ENTRIES_PER_BATCH = 4096
_BLANK_LINE = b"\r\n\r\n"
_NO_URL = "about:invalid"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_RECORD_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_id": pa.string(),
    "record_type": pa.string(),
    "original_id": pa.string(),
}
_INDEX_SCHEMA = pa.schema(
    {
        **_RECORD_FIELDS,
        "digest": pa.string(),
        "file": pa.string(),
        "offset": "int64",
        "length": "int64",
    }
)
_CONTENT_SCHEMA = pa.schema({**_RECORD_FIELDS, "payload": pa.binary()})


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured: datetime | None = None,
) -> None:
    """Write one record for each row's ``page_id``, ``url`` and ``html`` into a new ``folder``.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest (id, URL) is written as a
    response and the others as revisit records. Null ids sort first. Duplicate rows produce
    duplicate records. In headers, unsafe URL characters are percent-encoded and a missing URL
    becomes ``about:invalid``; the index keeps the original URLs. Pages are never split across
    records, and empty input produces an empty index.
    """
    archives_uri = f"{folder_uri(pages.sparkSession, folder)}/archives"
    date = (
        (captured or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(
        F.struct(F.col("page_id").cast("bigint").alias("page_id"), "url").alias("page"),
        payload.alias("payload"),
        F.when(F.length(payload) >= min_revisit_bytes, F.sha2(payload, 256)).alias(
            "content"
        ),
    )
    counts = rows.groupBy("content").agg(
        F.max("page").alias("original"), F.count("*").alias("n")
    )
    originals = materialize(counts.where(F.col("n") > 1).drop("n"), "originals")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(
            RecordAppender(
                archives_uri,
                ".warc.gz",
                lambda name: _build_warcinfo_record(name, date),
            )
        ) as writer:
            for batch in batches:
                for span in text_spans(batch["payload"]):
                    records = (
                        _build_page_record(**row, date=date)
                        for row in batch[span].to_pylist()
                    )
                    entries = [
                        entry | writer.append(member) for entry, member in records
                    ]
                    yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)

    joined = lookup_join(rows, originals, "content", "left").drop("content")
    map_wide_rows(
        joined, write_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{folder}/index")


def index_archives(spark: SparkSession, folder: str) -> None:
    """Write an index for the ``.warc.gz`` files in ``<folder>/archives``, from any WARC writer.

    Every record with a URL is indexed, regardless of type. ``page_id`` is null unless the record
    specifies one. A revisit without ``WARC-Refers-To`` is resolved to a response with the same
    digest, if one exists. The job fails if a file is truncated or isn't compressed per record.
    """
    archives_uri = f"{folder_uri(spark, folder)}/archives"

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            with open_input_stream(f"{archives_uri}/{quote(file)}") as stream:
                entries = (
                    entry
                    for entry in _scan_archive(stream, file)
                    if entry["url"] is not None
                )
                while chunk := [*islice(entries, _ENTRIES_PER_BATCH)]:
                    yield pa.RecordBatch.from_pylist(chunk, _INDEX_SCHEMA)

    listing = spark.read.load(
        f"{folder}/archives", "binaryFile", pathGlobFilter="*.warc.gz"
    )
    files = listing.select(F.substring_index("path", "/", -1).alias("file"))
    index = materialize(
        files.mapInArrow(scan_partition, from_arrow_schema(_INDEX_SCHEMA)), "records"
    )

    is_unresolved = (F.col("record_type") == "revisit") & F.isnull("original_id")
    unresolved = index.where(is_unresolved).drop("original_id")
    responses = index.where(F.col("record_type") == "response").groupBy("digest")
    originals = responses.agg(F.min("record_id").alias("original_id"))
    resolved = salted_join(unresolved, originals, ["digest"], "record_id", "left")
    index.where(~is_unresolved).unionByName(resolved).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one index row per record. ``original_id`` is the ``record_id`` a revisit refers to."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(index_df: DataFrame, folder: str) -> DataFrame:
    """Read the archive records listed in ``index_df``. A revisit's ``payload`` is empty.

    The read fails if a record is truncated or its gzip checksum or payload digest doesn't match.
    """
    archives_uri = f"{folder_uri(index_df.sparkSession, folder)}/archives"

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(RangeReader(archives_uri)) as reader:
            for group in coalesce_ranges(
                chain.from_iterable(batch.to_pylist() for batch in batches)
            ):
                start = group[0]["offset"]
                data = reader.read(
                    group[0]["file"], start, _end_offset(group[-1]) - start
                )
                members = (
                    data[entry["offset"] - start : _end_offset(entry) - start]
                    for entry in group
                )
                yield pa.RecordBatch.from_pylist(
                    [*map(_parse_member, members, group)], _CONTENT_SCHEMA
                )

    ranges = index_df.select("file", "offset", "length", "original_id")
    partitioned = ranges.repartitionByRange(
        get_shuffle_partitions(index_df), "file", "offset"
    )
    sorted_ranges = partitioned.sortWithinPartitions("file", "offset")
    return map_wide_rows(
        sorted_ranges, read_partition, from_arrow_schema(_CONTENT_SCHEMA)
    )


def read_pages(index_df: DataFrame, folder: str) -> DataFrame:
    """Return ``page_id``, ``url``, ``record_type`` and the full ``payload`` for ``index_df`` rows.

    A revisit gets the payload of the response it references, and that page's id as ``refers_to``.
    Each referenced response is read once, whether or not it is in ``index_df``. If it is missing
    from the archive's index, both columns are null.
    """
    is_revisit = F.col("record_type") == "revisit"
    revisits = index_df.where(is_revisit)
    original_ids = revisits.select(F.col("original_id").alias("record_id")).distinct()
    original_entries = read_index(index_df.sparkSession, folder).join(
        original_ids, "record_id"
    )
    originals = read_records(
        original_entries.dropDuplicates(["record_id"]), folder
    ).select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        "payload",
    )
    salting = Salting(revisits, ["original_id"], "record_id")
    revisit_records = read_records(revisits, folder).drop("payload")
    resolved = salting.join(revisit_records, originals.hint("merge"), "left")
    responses = read_records(index_df.where(~is_revisit), folder)
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", "url", "record_type", "refers_to", "payload"
    )


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int = 1 << 16, max_bytes: int = 1 << 21
) -> Iterator[list[dict]]:
    """Group sorted byte ranges that are cheaper to fetch in a single read, gaps included."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["file"] != group[0]["file"]
            or entry["offset"] - _end_offset(group[-1]) > max_gap
            or _end_offset(entry) - group[0]["offset"] > max_bytes
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _format_sha1_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _build_gzip_member(fields: dict[str, object], block: bytes) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    return (
        compressor.compress(header + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def _build_warcinfo_record(file: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file),
        "WARC-Date": date,
        "WARC-Filename": file,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: eventlens\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(
    page: dict, payload: bytes, original: dict | None, date: str
) -> tuple[dict, bytes]:
    """Build the index entry and gzip member for a page."""
    sha1 = hashlib.sha1(payload).digest()
    is_revisit = original not in (None, page)
    entry = page | {
        "record_id": _record_id(*page.values(), sha1),
        "record_type": "revisit" if is_revisit else "response",
        "original_id": _record_id(*original.values(), sha1) if is_revisit else None,
        "digest": sha1.hex(),
    }
    fields = {
        "WARC-Type": entry["record_type"],
        "WARC-Record-ID": entry["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": _format_sha1_digest(sha1),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": entry["original_id"],
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    block = http_header % len(payload) + _BLANK_LINE + (b"" if is_revisit else payload)
    return entry, _build_gzip_member(fields, block)


def _target_uri(page: dict) -> str:
    return quote(page["url"] or _NO_URL, safe=punctuation)


def _scan_archive(stream: pa.NativeFile, file: str) -> Iterator[dict]:
    """Yield an index entry for each gzip member, holding one record in memory at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_SCAN_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_SCAN_BYTES)):
                raise ValueError(f"{file} ends within the record at byte {offset}")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        entry = _parse_record(b"".join(chunks))
        payload = entry.pop("payload")
        if entry["record_type"] != "revisit":
            entry["digest"] = hashlib.sha1(payload).hexdigest()
        yield entry | {"file": file, "offset": offset, "length": length}
        offset += length


def _parse_member(member: bytes, entry: dict) -> dict:
    """Parse and verify a gzip member, taking a missing ``original_id`` from its index ``entry``."""
    record = _parse_record(zlib.decompress(member, _GZIP_WBITS))
    digest = hashlib.sha1(record["payload"]).hexdigest()
    if record["record_type"] == "response" and record["digest"] not in (None, digest):
        raise ValueError(
            f"the payload of {record['record_id']} doesn't have its digest"
        )
    return record | {"original_id": record["original_id"] or entry["original_id"]}


def _parse_record(data: bytes) -> dict:
    """Parse a record's fields, declared ``digest`` and ``payload`` (excluding any HTTP headers)."""
    header, _, body = data.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    fields = {
        name.lower(): value.strip()
        for name, value in (line.split(":", 1) for line in lines)
    }
    length = int(fields["content-length"])
    if len(body) < length or body[length:].strip():
        raise ValueError(
            f"{fields['warc-record-id']} doesn't fill a gzip member of its own"
        )
    payload = body[:length]
    url = fields.get("warc-target-uri")
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    return {
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        # WARC 1.0 allowed angle brackets around a URL.
        "url": url.strip("<>") if url and header.startswith(b"WARC/1.0") else url,
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "original_id": fields.get("warc-refers-to"),
        "digest": _parse_sha1_digest(fields.get("warc-payload-digest", "")),
        "payload": payload,
    }


def _parse_sha1_digest(labelled_digest: str) -> str | None:
    """Convert a base32 or base16 SHA-1 digest to hex. Return None for any other algorithm."""
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm not in ("sha1", "sha-1"):
        return None
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value
