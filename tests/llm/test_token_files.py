from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from eventlens.llm import range_coder
from eventlens.llm.queries import TOKENIZER
from eventlens.llm.token_files import (
    pack_block,
    read_token_files,
    unpack_block,
    write_token_files,
)
from eventlens.llm.vocabulary import IDS_TYPE, tokenizer_path
from tests.llm.corpus import EDGE_CASE_DOCS, to_multiset, documents, generate_text


def bits_per_id(ids: np.ndarray, vocabulary_size: int) -> float:
    encoded = range_coder.encode(ids, vocabulary_size)
    assert np.array_equal(range_coder.decode(encoded, len(ids), vocabulary_size), ids)
    return 8 * len(encoded) / max(len(ids), 1)


@pytest.mark.parametrize("vocabulary_size", [1, 2, 50_257, range_coder.MAX_VOCABULARY])
@pytest.mark.parametrize("n_ids", [0, 1, 249, 250, 251, 499, 500, 501, 30_011])
def test_range_coder_round_trip(n_ids, vocabulary_size):
    rng = np.random.default_rng(n_ids)
    bits_per_id(rng.integers(vocabulary_size, size=n_ids), vocabulary_size)
    bits_per_id(
        np.where(rng.random(n_ids) < 0.001, 0, vocabulary_size - 1), vocabulary_size
    )


@pytest.mark.parametrize("order, most_bits", [(0, 6.6), (1, 1.0), (2, 1.5)])
def test_range_coder_learns_each_context_order(order, most_bits):
    """IDs are uniformly distributed (6 bits each) and depend on the previous ``order`` IDs."""
    rng = np.random.default_rng(0)
    ids = rng.integers(64, size=200_000)
    permutation = rng.permutation(64)
    for i in range(2, len(ids)) if order else ():
        ids[i] = (ids[i - order] + (permutation[ids[i - 1]] if order == 2 else 1)) % 64
    assert bits_per_id(ids, 50_257) < most_bits


def test_encode_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError, match="must lie in a vocabulary"):
        range_coder.encode(np.array([3, 10]), 10)


def test_unpack_block_detects_truncation_and_bit_flips():
    block = pack_block(pa.array([7, None]), pa.array([[1, 2, 0], [0]], IDS_TYPE), 3)
    assert [column.to_pylist() for column in unpack_block(block)] == [
        [7, None],
        [[1, 2, 0], [0]],
    ]
    for i in range(len(block)):
        for corrupted in (
            block[:i],
            block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :],
        ):
            with pytest.raises(ValueError, match="damaged"):
                unpack_block(corrupted)


@pytest.mark.parametrize("n_rows", [200, 0])
def test_token_files_contain_all_documents_in_order(
    spark, tmp_path, library, many_tasks, n_rows
):
    rows = [
        *EDGE_CASE_DOCS,
        *((seed * 37 % 101, generate_text(seed, seed)) for seed in range(100)),
    ][:n_rows]
    output_dir = str(tmp_path / "token files")
    write_token_files(
        documents(spark, rows), output_dir, tokenizer_path(TOKENIZER), 0, block_ids=900
    )
    # Simulate an orphaned file left by a lost executor.
    (tmp_path / "token files" / "ids").mkdir(exist_ok=True)
    (tmp_path / "token files" / "ids" / "000000-lost.ids").write_bytes(b"TKB1")

    tokens_df = read_token_files(spark, output_dir)
    expected = [(doc_id, (*library.encode(text or "").ids, 0)) for doc_id, text in rows]
    assert to_multiset(tokens_df, "doc_id", "ids") == {
        row: expected.count(row) for row in expected
    }
    sorted_rows = sorted(tokens_df.collect(), key=lambda row: row.start)
    assert sorted_rows == sorted(
        sorted_rows, key=lambda row: (row.doc_id is None, row.doc_id)
    )
    offsets = [0, *accumulate(len(row.ids) for row in sorted_rows)]
    assert [row.start for row in sorted_rows] == offsets[:-1]
