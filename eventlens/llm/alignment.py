"""Align the output of two tokenizers over a corpus, for mapping one vocabulary to the other.

Token sequences are split into *groups* at shared byte boundaries. A *link* is a pair of tokens with
overlapping byte ranges. Each text is encoded once, map-side. Links are spilled to shared storage
and aggregated there across the corpus, and the counts are streamed back (see ``spill_counts``).
"""

from collections.abc import Iterator
from contextlib import closing
from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from eventlens.llm.arrays import (
    get_bytes_and_offsets,
    columns_to_numpy,
    lengths_to_offsets,
    tallied,
    text_batches,
)
from eventlens.llm.spill_counts import (
    DOCUMENT_BITS,
    SPILLED_RUN_TYPE,
    SpillCounter,
    compute_document_contributions,
    count_pairs,
    map_file_tasks,
)
from eventlens.llm.spill_runs import Block
from eventlens.llm.storage import ADDRESS_TYPE, RecordAppender, RangeReader, folder_uri
from eventlens.llm.tables import (
    doc_id,
    map_wide_rows,
    materialize,
    broadcast_model,
    valid_text,
    with_exclusive_prefix_sum,
)
from eventlens.llm.word_alignment import WordAligner
from eventlens.llm.words import pieces, split_before_spaces
from eventlens.session import new_scratch_path

_DOCUMENTS_PER_SPILL = 1 << DOCUMENT_BITS

_SIZE_FIELDS = dict.fromkeys(
    ["doc_id", "n_a", "n_b", "n_groups", "n_links"], pa.int64()
)
_COUNT_FIELDS = dict.fromkeys(["n_best", "count_sum"], pa.int64())
_SUMMARY_SCHEMA = pa.schema({**_SIZE_FIELDS, "groups_sha256": pa.string()})
_DOCUMENT_SCHEMA = pa.schema(
    {**_SIZE_FIELDS, **_COUNT_FIELDS, "groups_sha256": pa.string()}
)
_SPILL_SCHEMA = pa.schema(
    {"summaries": ADDRESS_TYPE, "runs": pa.list_(SPILLED_RUN_TYPE)}
)


class Alignment(NamedTuple):
    """Per-document and per-pair alignment statistics. See ``align_tokenizers`` for the columns."""

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    docs: DataFrame, aligner: WordAligner, counter: SpillCounter = SpillCounter()
) -> Alignment:
    """Align both encodings of each full, space-prefixed ``text``, with special tokens as plain text.

    ``pairs`` contains each linked pair of token ids ``a`` and ``b``, its document frequency
    ``n_docs``, and ``is_best``, which marks the most frequent pair for each ``a``, including ties.

    ``documents`` contains each row's ``doc_id``; its token, group and link counts; ``n_best``, the
    number of links whose pair is best; ``count_sum``, the sum of ``n_docs`` over its links; and
    ``groups_sha256``, the digest of its groups serialized as ``a1,a2|b1;a3|b2,b3``.

    Texts that are null, empty, or fail a byte-exact round trip through either tokenizer get zero
    counts and an empty digest. Very long texts are processed in chunks. Duplicate rows count as
    separate documents, ids may be null, and empty input returns two empty tables.
    """
    spark = docs.sparkSession
    spill_dir = folder_uri(spark, new_scratch_path(spark, "link-runs"))
    broadcast_aligner = broadcast_model(spark, aligner)

    def spill_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(RecordAppender(spill_dir, ".zst")) as appender:
            for summaries, link_counts in _iter_spill_buffers(
                batches, broadcast_aligner.value, counter.buffer_records
            ):
                address = appender.append(summaries.serialize().to_pybytes())
                yield pa.record_batch(
                    [[address], [counter.spill(appender, link_counts)]],
                    schema=_SPILL_SCHEMA,
                )

    text = F.when(valid_text() != "", F.concat(F.lit(" "), valid_text())).alias("text")
    spills_df = map_wide_rows(
        docs.select(doc_id(), text), spill_partition, from_arrow_schema(_SPILL_SCHEMA)
    )
    spills_df = with_exclusive_prefix_sum(
        materialize(spills_df, "spills"), [F.col("summaries")], F.lit(1), "run"
    )
    runs_df = spills_df.select("run", F.inline("runs"))
    counted_runs_df, pairs_df = count_pairs(
        runs_df, spills_df.count(), spill_dir, counter
    )
    runs = F.collect_list(F.struct("counts", "documents", "reply")).alias("runs")
    spills_df = spills_df.drop("runs").join(
        counted_runs_df.groupBy("run").agg(runs), "run", "left"
    )
    return Alignment(
        map_file_tasks(spills_df, spill_dir, _read_spill_documents, _DOCUMENT_SCHEMA),
        pairs_df,
    )


def _iter_spill_buffers(
    batches: Iterator[pa.RecordBatch], aligner: WordAligner, buffer_records: int
) -> Iterator[tuple[pa.RecordBatch, list[Block]]]:
    """Yield summaries and link counts in document order, about ``buffer_records`` records at a time."""
    summaries, link_counts, n_documents = [], [], 0
    for batch in text_batches(batches, n_bytes=buffer_records):
        while len(batch):
            remaining_capacity = _DOCUMENTS_PER_SPILL - n_documents
            summary, batch_counts = _align_batch(
                batch[:remaining_capacity], aligner, n_documents
            )
            summaries.append(summary)
            link_counts += batch_counts
            batch = batch[remaining_capacity:]
            n_documents = n_documents + len(summary)
            is_full = sum(len(records) for records, _ in link_counts) >= buffer_records
            if is_full or n_documents == _DOCUMENTS_PER_SPILL:
                yield pa.concat_batches(summaries), link_counts
                summaries, link_counts, n_documents = [], [], 0
    if summaries:
        yield pa.concat_batches(summaries), link_counts


def _align_batch(
    batch: pa.RecordBatch, aligner: WordAligner, doc_offset: int
) -> tuple[pa.RecordBatch, list[Block]]:
    """Return per-document summaries and link counts, indexing documents from ``doc_offset``."""
    doc_stats, link_counts, digests = np.zeros((5, len(batch)), np.int64), [], {}
    for first_row, chunk in pieces(batch["text"], 2 << 20):
        words = split_before_spaces(chunk)
        encoded, offsets = words.values.dictionary_encode(), words.offsets.to_numpy()
        alignments = (
            aligner.aligned(encoded.dictionary)
            .drop_columns("word")
            .take(encoded.indices)
        )
        rows = first_row + np.arange(len(chunk))
        n_links = np.diff(alignments["links"].offsets.to_numpy()[offsets])
        word_stats = columns_to_numpy(alignments, "is_lossy", "n_a", "n_b", "n_groups")
        doc_stats[:, rows] += [
            *(np.diff(lengths_to_offsets(column)[offsets]) for column in word_stats),
            n_links,
        ]
        pairs = alignments["links"].flatten().to_numpy()
        link_counts.append(
            tallied(pairs << DOCUMENT_BITS | np.repeat(doc_offset + rows, n_links))
        )

        group_bytes, group_offsets = get_bytes_and_offsets(alignments["groups"])
        for row, (start, end) in enumerate(
            pairwise(group_offsets[offsets].tolist()), first_row
        ):
            if row in digests:
                digests[row].update(group_bytes[start:end])
            elif start < end:
                digests[row] = sha256(group_bytes[start + 1 : end])

    has_tokens = (doc_stats[0] == 0) & (doc_stats[1] > 0)
    if doc_stats[0].any():
        valid_masks = [
            has_tokens[records % _DOCUMENTS_PER_SPILL - doc_offset]
            for records, _ in link_counts
        ]
        link_counts = [
            (records[mask], counts[mask])
            for (records, counts), mask in zip(link_counts, valid_masks)
        ]
    hex_digests = [
        digests[row].hexdigest() if is_valid else ""
        for row, is_valid in enumerate(has_tokens)
    ]
    columns = [batch["doc_id"], *doc_stats[1:] * has_tokens, hex_digests]
    return pa.record_batch(columns, schema=_SUMMARY_SCHEMA), link_counts


def _read_spill_documents(
    spill: dict, source: RangeReader, _: RecordAppender
) -> Iterator[dict]:
    summaries = pa.ipc.read_record_batch(
        source.read(**spill["summaries"]), _SUMMARY_SCHEMA
    )
    counts = compute_document_contributions(source, spill["runs"] or [], len(summaries))
    yield dict(
        zip([*_SUMMARY_SCHEMA.names, *_COUNT_FIELDS], [*summaries.columns, *counts])
    )
