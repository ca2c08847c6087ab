"""All pages are made up for the tests."""

import gzip
import hashlib
import re
import shutil
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import pytest

from eventlens.llm import warc
from tests.llm.corpus import to_multiset, generate_text, table

PAGE_SCHEMA = "page_id bigint, url string, html string"
LARGE, SMALL = "é" * 500, "é" * 499 + "."
ROWS = [
    (1, "http://a.example/", LARGE),
    (1, "http://a.example/", LARGE),
    (None, "http://b.example/", LARGE),
    (9, "http://c.example/", LARGE),
    (9, "http://c.example/", LARGE),
    (2, "http://d.example/", SMALL),
    (3, "http://e.example/", SMALL),
    (4, None, None),
    (5, "", ""),
    (6, "http://f.example/ü x\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (7, "http://g.example/", generate_text(0, 600_000)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("warc"))
    captured_at = datetime(2025, 5, 31, tzinfo=timezone.utc)
    warc.write_archives(
        table(spark, PAGE_SCHEMA, ROWS), output_dir, captured=captured_at
    )
    return output_dir


def test_pages_round_trip_with_payloads(spark, folder):
    pages = warc.read_pages(warc.read_index(spark, folder), folder)
    assert to_multiset(
        pages, "page_id", "record_type", "refers_to", "payload"
    ) == Counter(
        (
            page_id,
            *(("revisit", 9) if page_id in (1, None) else ("response", None)),
            (html or "").encode(),
        )
        for page_id, _, html in ROWS
    )


def test_revisit_resolves_response_excluded_by_filter(spark, folder, small_parts):
    index = warc.read_index(spark, folder)
    selected = index.filter("url = 'http://b.example/' OR page_id IN (4, 6)")
    assert set(to_multiset(warc.read_pages(selected, folder), "url", "payload")) == {
        ("http://b.example/", LARGE.encode()),
        ("about:invalid", b""),
        (
            "http://f.example/%C3%BC%20x%0D%0AWARC-Type:%20forged",
            b"\r\n\r\nWARC/1.1\r\n\r\n",
        ),
    }


def test_archives_can_be_read_sequentially_without_index(folder):
    type_counts = Counter()
    for file in Path(folder, "archives").iterdir():
        data = gzip.decompress(file.read_bytes())
        assert data.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        while data:
            header, _, data = data.partition(b"\r\n\r\n")
            fields = dict(re.findall(r"\n([\w-]+): ([^\r]*)", header.decode()))
            length = int(fields["Content-Length"])
            assert fields["WARC-Date"] == "2025-05-31T00:00:00Z"
            assert data[length : length + 4] == b"\r\n\r\n"
            assert fields["WARC-Type"] != "revisit" or length < 100
            type_counts[fields["WARC-Type"]] += 1
            data = data[length + 4 :]
    assert (type_counts["response"], type_counts["revisit"]) == (8, 3)


def test_coalesces_nearby_byte_ranges_within_file():
    ranges = [
        ("a", 0, 10),
        ("a", 15, 10),
        ("a", 31, 10),
        ("a", 41, 40),
        ("a", 81, 1),
        ("b", 82, 1),
    ]
    entries = [dict(zip(("file", "offset", "length"), values)) for values in ranges]
    groups = warc.coalesce_ranges(entries, max_gap=5, max_bytes=50)
    assert [[entry["offset"] for entry in group] for group in groups] == [
        [0, 15],
        [31, 41],
        [81],
        [82],
    ]


def test_corrupt_record_fails_only_reads_that_select_it(spark, tmp_path, no_broadcasts):
    warc.write_archives(table(spark, PAGE_SCHEMA, ROWS[5:7]).coalesce(1), str(tmp_path))
    index = warc.read_index(spark, str(tmp_path))
    entry = index.filter("page_id = 2").first()
    with open(tmp_path / "archives" / entry.file, "r+b") as file:
        file.seek(entry.offset + entry.length - 8)
        file.write(bytes(4))
    assert warc.read_records(index.filter("page_id = 3"), str(tmp_path)).count() == 1
    with pytest.raises(Exception, match="incorrect data check"):
        warc.read_records(index, str(tmp_path)).collect()


def test_empty_input_writes_empty_index(spark, tmp_path):
    warc.write_archives(table(spark, PAGE_SCHEMA, []), str(tmp_path))
    assert (
        warc.read_pages(warc.read_index(spark, str(tmp_path)), str(tmp_path)).count()
        == 0
    )


def test_rebuilt_index_matches_original(spark, folder, tmp_path):
    shutil.copytree(Path(folder, "archives"), tmp_path / "archives")
    warc.index_archives(spark, str(tmp_path))
    original_df, rebuilt_df = (
        warc.read_index(spark, str(path)).drop("url") for path in (folder, tmp_path)
    )
    assert to_multiset(rebuilt_df, "*") == to_multiset(original_df, "*")


def make_legacy_warc_record(
    record_id: int, record_type: str, block: bytes, *extra_headers: str
) -> bytes:
    """Build a WARC/1.0 record with lowercase header names."""
    headers = (
        f"warc-type:{record_type}",
        f"warc-record-id: <urn:{record_id}>",
        f"content-length: {len(block)}",
    )
    return b"\r\n\r\n".join(
        ["\r\n".join(["WARC/1.0", *headers, *extra_headers]).encode(), block, b""]
    )


def write_crawl_file(output_dir: Path, content: bytes) -> str:
    (output_dir / "archives").mkdir()
    (output_dir / "archives" / "crawl 1%.warc.gz").write_bytes(content)
    return str(output_dir)


def test_indexes_and_reads_external_crawler_archives(spark, tmp_path):
    headers = (
        "warc-target-uri: <http://a.example/>",
        "content-type:\r\n\tapplication/http",
    )
    digest = f"warc-payload-digest: SHA1:{hashlib.sha1(b'<p>').hexdigest()}"
    records = [
        make_legacy_warc_record(0, "warcinfo", b"software: none"),
        make_legacy_warc_record(1, "request", b"GET / HTTP/1.1\r\n\r\n", *headers),
        make_legacy_warc_record(2, "response", b"HTTP/1.1 200 OK\r\n\r\n<p>", *headers),
        make_legacy_warc_record(3, "revisit", b"", *headers, digest),
        make_legacy_warc_record(
            4, "revisit", b"", *headers, "warc-refers-to: <urn:elsewhere>"
        ),
        make_legacy_warc_record(5, "conversion", b"plain\r\n\r\ntext", headers[0]),
    ]
    crawl_dir = write_crawl_file(tmp_path, b"".join(map(gzip.compress, records)))
    warc.index_archives(spark, crawl_dir)
    selected = warc.read_index(spark, crawl_dir).filter("url = 'http://a.example/'")
    assert to_multiset(
        warc.read_pages(selected, crawl_dir), "record_type", "payload"
    ) == {
        ("request", b""): 1,
        ("response", b"<p>"): 1,
        ("revisit", b"<p>"): 1,
        ("revisit", None): 1,
        ("conversion", b"plain\r\n\r\ntext"): 1,
    }


@pytest.mark.parametrize(
    "n_records, end, error",
    [(1, -3, "ends within the record"), (2, None, "member of its own")],
)
def test_rejects_truncated_or_multi_record_gzip_members(
    spark, tmp_path, n_records, end, error
):
    content = gzip.compress(
        n_records * make_legacy_warc_record(0, "warcinfo", b"software: none")
    )[:end]
    with pytest.raises(Exception, match=error):
        warc.index_archives(spark, write_crawl_file(tmp_path, content))
