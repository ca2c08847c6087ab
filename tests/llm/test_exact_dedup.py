import hashlib
import re
from collections import Counter

import pytest
import xxhash

from eventlens.llm import hash_directory
from eventlens.llm.exact_dedup import (
    FIRST_VERSION,
    find_exact_duplicates,
    read_directory,
    drop_exact_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    to_multiset,
    documents,
    generate_text,
    table,
)

ROWS = [
    *EDGE_CASE_DOCS,
    *((500 - i, generate_text(i % 70 if i % 3 else 99, 9)) for i in range(300)),
]


def reference_dedup(rows: list[tuple]) -> Counter:
    texts = [re.sub("[\x20\x09-\x0d]+", " ", text or "").encode() for _, text in rows]
    expected = Counter()
    for (doc_id, _), text in zip(rows, texts):
        group = [
            other_id
            for (other_id, _), other_text in zip(rows, texts)
            if other_text == text
        ]
        keep_id = min(set(group) - {None}, default=None)
        digest = hashlib.sha256(text).hexdigest()
        expected[doc_id, keep_id, len(group), doc_id == keep_id, digest] += 1
    return expected


@pytest.mark.parametrize(
    "capacity, hash_of",
    [
        (4096, xxhash.xxh64_intdigest),
        (7, xxhash.xxh64_intdigest),
        (7, lambda text: len(text) % 3 << 62),
    ],
    ids=["one bucket", "split buckets and a crowded key", "colliding keys"],
)
def test_duplicate_groups_match_brute_force(spark, tmp_path, capacity, hash_of):
    result = find_exact_duplicates(
        documents(spark, ROWS), str(tmp_path), capacity, hash_of
    )
    assert to_multiset(
        result, "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    ) == reference_dedup(ROWS)

    directory = hash_directory.with_slots(
        read_directory(spark, str(tmp_path))
    ).collect()
    depth = max(row.depth for row in directory)
    slots = {row.bucket: range(row.first_slot, row.last_slot + 1) for row in directory}
    entries = spark.read.parquet(str(tmp_path / FIRST_VERSION / "buckets")).collect()
    assert sum(map(len, slots.values())) == 2**depth
    assert all(entry.key >> (63 - depth) in slots[entry.bucket] for entry in entries)
    assert (
        max(Counter({row.key: row.bucket for row in entries}.values()).values())
        <= capacity
    )
    assert (depth == 0) == (capacity == 4096)


@pytest.mark.parametrize(
    "hash_of",
    [xxhash.xxh64_intdigest, lambda text: len(text) % 16 << 60],
    ids=["plain", "weak"],
)
def test_incremental_batches_extend_index(spark, tmp_path, hash_of):
    keep_ids, group_sizes, n_slots, base_version = {}, Counter(), [], None
    for version, rows in {
        "a": [],
        "b": ROWS[:20],
        "c": ROWS[5:],
        "d": ROWS[::7],
    }.items():
        seen, batch_results = set(keep_ids), [*reference_dedup(rows).elements()]
        keep_ids = {
            digest: keep_id for _, keep_id, _, _, digest in batch_results
        } | keep_ids
        group_sizes.update(digest for *_, digest in batch_results)
        docs = documents(spark, rows)
        result = find_exact_duplicates(
            docs, str(tmp_path), 40, hash_of, version, base_version
        )
        assert to_multiset(
            result, "doc_id", "keep_id", "group_size", "kept", "is_known"
        ) == Counter(
            (
                doc_id,
                keep_ids[digest],
                group_sizes[digest],
                kept and digest not in seen,
                digest in seen,
            )
            for doc_id, _, _, kept, digest in batch_results
        )
        n_slots.append(
            spark.read.parquet(str(tmp_path / version / "directory")).count()
        )
        base_version = version
    assert n_slots[1] == 1 < n_slots[2]


def test_drops_duplicate_in_later_batch_despite_smaller_id(spark, tmp_path):
    drop_exact_duplicates(documents(spark, [(5, "an old text")]), str(tmp_path))
    second_batch = documents(
        spark, [(1, "an  old text"), (5, "an old text"), (7, "new"), (6, "new")]
    )
    result = drop_exact_duplicates(
        second_batch, str(tmp_path), "second", extends=FIRST_VERSION
    )
    assert to_multiset(result, "doc_id") == {(6,): 1}


def test_splits_only_buckets_over_capacity(spark):
    prefix_counts = {0b000: 4, 0b100: 1, 0b110: 3, 0b111: 2}
    keys = [
        (1, prefix << 60 | i << 20)
        for prefix, n in prefix_counts.items()
        for i in range(n)
    ]
    keys = table(spark, "bucket bigint, key bigint", keys)
    initial_directory = hash_directory.create_initial_directory(spark)

    def get_slot_ranges(capacity: int) -> list[tuple]:
        directory = hash_directory.with_slots(
            hash_directory.grown(initial_directory, keys, capacity, "a")
        )
        return sorted(
            to_multiset(directory, "first_slot", "last_slot", "depth").elements()
        )

    assert get_slot_ranges(4) == [(0, 3, 1), (4, 5, 2), (6, 6, 3), (7, 7, 3)]
    assert get_slot_ranges(10) == [(0, 0, 0)]
    assert get_slot_ranges(3)[:3] == [(0, 0, 42), (1, 1, 42), (2, 3, 41)]


def test_one_new_document_rewrites_one_bucket(spark, tmp_path):
    index_dir = str(tmp_path)
    rows = [(i, f"text {i}") for i in range(400)]
    find_exact_duplicates(documents(spark, rows), index_dir, 40)
    find_exact_duplicates(
        documents(spark, [(900, "new")]), index_dir, 40, version="b", extends="first"
    )
    assert len([*tmp_path.glob("b/buckets/bucket=*")]) == 1
    assert to_multiset(read_directory(spark, index_dir, "b"), "version")["first",] >= 10
    duplicate_docs = documents(spark, [*rows, (901, "new")])
    result = find_exact_duplicates(
        duplicate_docs, index_dir, 40, version="c", extends="b"
    )
    assert to_multiset(result, "is_known", "group_size") == {(True, 2): 401}


@pytest.mark.parametrize(
    "rows, kept",
    [(EDGE_CASE_DOCS, [3, 4, -7, 2**62, None, 8, 8, 10, 11, 12]), ([], [])],
)
def test_keeps_one_row_per_group(spark, tmp_path, no_broadcasts, rows, kept):
    docs = documents(spark, rows)
    result = drop_exact_duplicates(docs, str(tmp_path))
    assert result.dtypes == docs.dtypes and to_multiset(result, "doc_id") == Counter(
        zip(kept)
    )
