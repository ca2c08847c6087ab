"""Tests for the queries and the pipeline on a sample corpus."""

import os
import re
import struct
import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from eventlens.catalog import plain_sql
from eventlens.files import Location
from eventlens.llm import queries
from eventlens.llm.tables import read_table, materialize
from eventlens.session import get_shared_dir
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    to_multiset,
    documents,
    compute_component_ids,
    table,
)
from tests.llm.test_simhash import find_near_pairs, plain_fingerprint
from tests.support import connect_duckdb


@pytest.fixture(scope="module")
def texts(corpus_dir) -> dict[int, str]:
    columns = (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    return dict(zip(columns["doc_id"], columns["text"]))


@pytest.fixture(scope="module")
def packed_ids(texts, library) -> dict[int, bytes]:
    encodings = library.encode_batch([*texts.values()], add_special_tokens=False)
    return {
        doc_id: struct.pack(f"<{len(enc)}I", *enc.ids)
        for doc_id, enc in zip(texts, encodings)
    }


@pytest.mark.parametrize("query", [queries.exact_duplicates, queries.warc_round_trip])
def test_query_matches_reference_sql(spark, corpus_dir, query):
    result = query(spark, corpus_dir)
    with connect_duckdb(corpus_dir) as db:
        expected = db.sql(plain_sql(query))
        assert result.columns == expected.columns
        assert to_multiset(result, "*") == Counter(expected.fetchall())


def test_token_file_checksums(spark, corpus_dir, packed_ids):
    terminated_ids = [ids + bytes(4) for ids in packed_ids.values()]
    sizes = [len(ids) // 4 for ids in terminated_ids]
    expected = zip(
        packed_ids, accumulate(sizes, initial=0), sizes, map(zlib.crc32, terminated_ids)
    )
    assert to_multiset(queries.token_file_checksums(spark, corpus_dir), "*") == Counter(
        expected
    )


def test_bpe_round_trip(spark, corpus_dir, texts, packed_ids):
    assert to_multiset(queries.bpe_round_trip(spark, corpus_dir), "*") == Counter(
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(texts[doc_id].encode()).hexdigest(),
        )
        for doc_id, ids in packed_ids.items()
    )


def test_url_verdicts_learn_from_labels(spark, corpus_dir):
    verdicts = queries.url_verdicts(spark, corpus_dir).collect()
    assert len(verdicts) == read_table(spark, corpus_dir, "pages").count()
    assert {row.verdict for row in verdicts} == {"allow", "block"}
    assert all(0 <= row.bad_share_bound < row.bad_share < 0.5 for row in verdicts)


def test_license_notices(spark, corpus_dir, texts):
    rows = queries.license_notices(spark, corpus_dir).collect()
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if re.search("Licensed?|rights reserved", text)
    }
    assert len(rows) == len(texts) and expected_ids == {
        row.doc_id for row in rows if row.n_licenses
    }


def test_toxicity_on_held_out_labels(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = scores.join(read_table(spark, data_dir, "labels"), "doc_id").collect()
    confusion = Counter((row.toxic, row.predicted) for row in rows)
    assert confusion[1, 1] > 0.93 * (
        confusion[1, 1] + max(confusion[1, 0], confusion[0, 1])
    )
    assert abs(sum(row.score - row.toxic for row in rows)) < 0.02 * len(rows)
    neighbour_ids = {
        int(doc_id)
        for row in rows
        for doc_id in re.findall(r'"doc_id":(\d+)', row.neighbours)
    }
    assert neighbour_ids and all(
        zlib.crc32(str(doc_id).encode()) % 4 != 2 for doc_id in neighbour_ids
    )


@pytest.fixture(scope="module", params=[0, 3], ids=["no rows", "only nulls"])
def blank_tables(spark, tmp_path_factory, request) -> tuple[str, int]:
    schemas = {
        "documents": "doc_id bigint, text string, source string",
        "embeddings": "vec_id bigint, embedding array<float>, label int",
        "labels": "doc_id bigint, quality int, toxic int",
        "pages": "page_id bigint, url string, html string",
    }
    data_dir = tmp_path_factory.mktemp("blank")
    for name, schema in schemas.items():
        df = table(spark, schema, [(1,), (None,), (None,)][: request.param])
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir), request.param


@pytest.mark.parametrize(
    "query",
    [
        queries.bpe_round_trip,
        queries.embedding_duplicates,
        queries.exact_duplicates,
        queries.license_notices,
        queries.quality_scores,
        queries.simhash_duplicates,
        queries.source_mix,
        queries.token_file_checksums,
        queries.tokenizer_alignment,
        queries.toxicity_scores,
        queries.url_verdicts,
        queries.warc_round_trip,
    ],
)
def test_preserves_row_count_for_empty_and_null_input(spark, blank_tables, query):
    data_dir, n_rows = blank_tables
    assert len(query(spark, data_dir).collect()) == n_rows


def test_each_stage_processes_previous_stage_output(
    spark, corpus_dir, texts, packed_ids
):
    docs = source_docs = read_table(spark, corpus_dir, "documents")
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == source_docs.dtypes
        docs = materialize(stage(spark, docs, corpus_dir), name)
        ids_by_stage.append(
            sorted(row.doc_id for row in docs.select("doc_id").collect())
        )
    non_toxic_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, encoded_ids = (
        ids_by_stage
    )

    scores = queries.toxicity_scores(spark, corpus_dir).collect()
    assert non_toxic_ids == sorted(row.doc_id for row in scores if not row.predicted)
    min_id_by_text = {
        re.sub("[ \t-\r]+", " ", texts[doc_id]): doc_id
        for doc_id in reversed(non_toxic_ids)
    }
    assert exact_dedup_ids == sorted(min_id_by_text.values())
    edges = find_near_pairs(
        [plain_fingerprint(texts[doc_id]) for doc_id in exact_dedup_ids], 4
    )
    assert near_dedup_ids == sorted(set(compute_component_ids(exact_dedup_ids, edges)))
    assert len(texts) > len(non_toxic_ids) > len(exact_dedup_ids) > len(near_dedup_ids)

    assert Counter(mixed_ids) <= Counter(near_dedup_ids * 2)
    n_words = [
        sum(len(texts[doc_id].split()) for doc_id in ids)
        for ids in (mixed_ids, near_dedup_ids)
    ]
    assert n_words[0] == pytest.approx(1.5 * n_words[1], rel=0.03)
    assert encoded_ids == mixed_ids and all(
        row.ids == packed_ids[row.doc_id] for row in docs.collect()
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_cases_and_empty_tables(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, "doc_id bigint, toxic int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    shared_dir = Location(spark, get_shared_dir(spark))
    names_before = set(shared_dir.names())
    copies = Counter(
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    )
    assert [
        name.partition("-")[0] for name in names_before ^ set(shared_dir.names())
    ] == ["bpe"]
    expected_ids = [-7, None, 8, 8, 10, 11, 12] if rows else []
    assert Counter(expected_ids) <= copies <= Counter(expected_ids * 2)
