import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventlens.llm import queries, spill_runs
from eventlens.llm.alignment import align_tokenizers
from eventlens.llm.arrays import tallied
from eventlens.llm.spill_counts import SpillCounter
from eventlens.llm.vocabulary import byte_alphabet, tokenizer_path
from eventlens.llm.word_alignment import WordAligner
from tests.llm.corpus import EDGE_CASE_DOCS, to_multiset, documents, generate_text


@pytest.fixture(scope="module")
def aligner() -> WordAligner:
    return WordAligner(
        tokenizer_path(queries.TOKENIZER), tokenizer_path(queries.PIECE_TOKENIZER)
    )


def reference_alignment(rows: list[tuple]) -> tuple[Counter, Counter]:
    """Compute both expected tables by aligning the two libraries' full-text tokens byte by byte."""
    bpe = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER))
    bpe.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=tokenizer_path(queries.PIECE_TOKENIZER))
    alphabet = byte_alphabet()
    a_bytes = {
        idx: bytes(map(alphabet.index, token)) for token, idx in bpe.get_vocab().items()
    }
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if model.is_byte(idx)
            else piece.replace("▁", " ").encode()
        )
        for idx, piece in enumerate(map(model.id_to_piece, range(len(model))))
    ]

    def align(text: str | None) -> tuple:
        a = bpe.encode(f" {text}", add_special_tokens=False).ids
        b = model.encode(text or "")
        token_bytes = [a_bytes[idx] for idx in a], [b_bytes[idx] for idx in b]
        if not text or any(
            b"".join(side) != f" {text}".encode() for side in token_bytes
        ):
            return 0, 0, [], []
        byte_to_token = (
            [i for i, token in enumerate(side) for _ in token] for side in token_bytes
        )
        links = [(a[i], b[j]) for i, j in dict.fromkeys(zip(*byte_to_token))]
        end_offsets = [[*accumulate(map(len, side))] for side in token_bytes]
        shared_ends = set(end_offsets[0]) & set(end_offsets[1])
        side_groups = (
            "".join(
                f"{idx}{' ' if end in shared_ends else ','}"
                for idx, end in zip(ids, ends)
            ).split()
            for ids, ends in zip((a, b), end_offsets)
        )
        return len(a), len(b), [*map("|".join, zip(*side_groups))], links

    aligned = [(doc_id, *align(text)) for doc_id, text in rows]
    counts = Counter(pair for *_, links in aligned for pair in set(links))
    max_counts = {a: n for (a, _), n in reversed(counts.most_common())}
    per_document = Counter(
        (
            *(doc_id, n_a, n_b, len(groups), len(links)),
            sum(counts[a, b] == max_counts[a] for a, b in links),
            sum(counts[pair] for pair in links),
            sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for doc_id, n_a, n_b, groups, links in aligned
    )
    return per_document, Counter(
        (a, b, n, n == max_counts[a]) for (a, b), n in counts.items()
    )


def generate_adversarial_texts(n_texts: int) -> list[tuple]:
    rng = random.Random(0)
    fragments = [
        *"     \n\t\r\xa0　\x00\x1c'.,é日🙂�",
        "'s",
        "the",
        "12",
        "<s>",
        "<0x41>",
        "ing",
    ]
    fragments += ["<|endoftext|>", " " * 17]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(n_texts)
    ]
    return [
        (doc_id, text + " a▁b" * (doc_id % 29 == 0))
        for doc_id, text in enumerate(texts, 100)
    ]


@pytest.mark.parametrize(
    "counter",
    [
        SpillCounter(),
        SpillCounter(buffer_records=400, radix_bits=1, fan_in=3, frame_pairs=7),
    ],
    ids=["one merge", "a tree of merges"],
)
def test_edge_case_alignment_matches_brute_force(spark, aligner, counter):
    rows = [*EDGE_CASE_DOCS, *generate_adversarial_texts(500), *[(7, "a copy")] * 300]
    actual = align_tokenizers(documents(spark, rows), aligner, counter)
    assert (
        to_multiset(actual.documents, "*"),
        to_multiset(actual.pairs, "*"),
    ) == reference_alignment(rows)


def test_multi_chunk_text_is_aligned_as_one_document(spark, aligner):
    long_text = " ".join([generate_text(1, 20_000)] * 21)
    rows = [(1, "before"), (2, long_text), (3, long_text + " lossy▁end"), (4, "after")]
    actual = align_tokenizers(documents(spark, rows).coalesce(1), aligner).documents
    assert len(long_text.encode()) > 2 << 20
    assert (
        to_multiset(actual, "*")
        == reference_alignment([*rows[:2], (3, None), rows[3]])[0]
    )


def test_handles_document_count_above_per_spill_limit(spark, aligner):
    docs = (
        spark.range(70_000, numPartitions=1)
        .toDF("doc_id")
        .withColumn("text", F.lit("the"))
    )
    actual = align_tokenizers(docs, aligner).documents
    assert actual.groupBy("n_best", "count_sum").count().collect() == [
        (1, 70_000, 70_000)
    ]


def test_empty_input_returns_empty_tables(spark, aligner):
    assert [
        table.count() for table in align_tokenizers(documents(spark, []), aligner)
    ] == [0, 0]


def test_alignment_query_matches_brute_force(spark, corpus_dir):
    columns = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    expected, _ = reference_alignment([*zip(columns["doc_id"], columns["text"])])
    assert to_multiset(queries.tokenizer_alignment(spark, corpus_dir), "*") == expected


class InMemoryFrames(list):
    def append(self, record: bytes) -> dict:
        self.extend([record])
        return {"offset": len(self) - 1}

    def read(self, offset: int) -> bytes:
        return self[offset]


def test_merge_reads_frames_lazily_and_keeps_each_left_id_in_one_block():
    rng = np.random.default_rng(0)
    files = InMemoryFrames()
    n_read = Counter()
    samples = rng.integers(0, 3000, (5, 9000)) << spill_runs.ID_BITS | rng.integers(
        0, 4, (5, 9000)
    )
    runs = [
        spill_runs.write_run(files, [tallied(pairs)], frame_pairs=20)
        for pairs in samples
    ]
    tracked_runs = [(n_read.update("n") or frame for frame in run) for run in runs]
    blocks = spill_runs.merge_runs(
        [spill_runs.read_run(files, run) for run in tracked_runs]
    )
    first_block = next(blocks)
    assert n_read["n"] < 30 < len(files) / 30
    pairs, counts = zip(first_block, *blocks)
    assert np.array_equal(
        [np.concatenate(pairs), np.concatenate(counts)], tallied(samples.ravel())
    )
    left_ids = [set((block >> spill_runs.ID_BITS).tolist()) for block in pairs]
    assert sum(map(len, left_ids)) == len(set.union(*left_ids))


def test_reading_corrupt_frame_raises():
    files = InMemoryFrames()
    address = spill_runs.write_frame(files, [np.arange(100)])
    # Deliberately corrupt one byte of the frame.
    files[0] = files[0][:20] + b"\xff" + files[0][21:]
    with pytest.raises(zstandard.ZstdError):
        spill_runs.read_frame(files, address)
