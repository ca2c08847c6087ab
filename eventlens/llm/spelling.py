"""Group spelling variants at edit distance 1 and map them to a canonical form.

Each word's candidate edits are probed map-side against broadcast Bloom filters of the vocabulary.
Only candidates that pass are shuffled, and an exact join drops the false positives.
"""

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import columns_to_numpy, text_spans
from eventlens.llm.edit_probes import MAX_SHARD, BloomShards, CodePointBatch
from eventlens.llm.tables import (
    doc_id,
    lookup_join,
    materialize,
    broadcast_model,
    valid_text,
)
from eventlens.operators.rows import union_all
from eventlens.session import new_scratch_path

_LETTER = r"[A-Za-zÀ-ÿ]"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_BLOCK_BYTES = 8
_PROBE_BATCH_BYTES = 1 << 18
_POSITIVES_SCHEMA = "word_no bigint, key bigint, position bigint, new_letter string"


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each sequence of at least ``min_length`` Latin-1 letters.

    Texts are never truncated, and null or empty texts yield no words. Only A-Z are lowercased.
    Input rows are not deduplicated.
    """
    tokens = F.regexp_extract_all(
        valid_text(), F.lit(f"{_LETTER}{{{max(min_length, 1)},}}"), 0
    )
    token = F.col("run")
    word = F.when(
        token.rlike("[A-Z]"), F.translate(token, _CAPITALS, _CAPITALS.lower())
    ).otherwise(token)
    return docs.select(doc_id(), F.explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_variants(
    words: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    min_frequency_ratio: int = 10,
    max_filter_bytes: int = 16 << 20,
) -> DataFrame:
    """Map each distinct ``word`` to its canonical spelling.

    ``words`` has one row per occurrence. The result has one row per word with at least
    ``min_length`` code points and ``min_count`` occurrences, with its frequency in ``n``.

    ``n_near`` counts a word's neighbours: words that differ by one inserted, deleted or substituted
    code point. ``form`` is the most frequent neighbour, with ties broken by sort order, provided
    it is at least ``min_frequency_ratio`` times as frequent as the word. Otherwise ``form`` and its
    frequency ``form_n`` are null. ``root`` resolves ``form`` transitively, and is the word itself
    if ``form`` is null.

    Null words are ignored, word length is unlimited, and empty input gives an empty result. No
    broadcast exceeds ``max_filter_bytes``: larger Bloom filters are probed in multiple passes.
    """
    if min_frequency_ratio <= 1:
        raise ValueError(
            "a form must be more frequent than its variants, or forms would loop"
        )
    sanitized = words.select(F.make_valid_utf8("word").alias("word"))
    counts = (
        sanitized.filter(F.length("word") >= min_length)
        .groupBy("word")
        .count()
        .toDF("word", "n")
    )
    vocabulary = materialize(
        _with_keys(counts.filter(F.col("n") >= min_count)), "vocabulary"
    )

    directions = permutations([F.struct("word", "n"), F.col("near")])
    directed_pairs = F.array(
        *(F.struct(src.alias("own"), dst.alias("other")) for src, dst in directions)
    )
    candidate = F.struct((-F.col("other.n")).alias("minus_n"), "other.word").alias(
        "rival"
    )
    edges = (
        _find_near_pairs(vocabulary, max_filter_bytes)
        .select(F.inline(directed_pairs))
        .select("own.*", candidate)
    )
    candidate_count = -F.col("rival.minus_n")
    meets_ratio = F.call_function(
        "div", candidate_count, F.lit(min_frequency_ratio)
    ) >= F.col("n")
    word_forms = (
        union_all([vocabulary.select("word", "n"), edges])
        .groupBy("word", "n")
        .agg(F.count("rival").alias("n_near"), F.min("rival").alias("rival"))
        .withColumn("form", F.when(meets_ratio, F.col("rival.word")))
        .withColumn("form_n", F.when(meets_ratio, candidate_count))
        .drop("rival")
    )
    return _with_roots(materialize(word_forms, "forms")).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _find_near_pairs(vocabulary: DataFrame, max_filter_bytes: int) -> DataFrame:
    """Return each word pair at edit distance 1 once, as ``word``, ``n`` and the ``near`` struct.

    ``vocabulary`` must already be materialized.
    """
    words_per_shard = dict(vocabulary.groupBy("shard").count().collect())
    shards = BloomShards.sized_for(words_per_shard)
    alphabet = _alphabet(vocabulary)
    positives_dir = new_scratch_path(vocabulary.sparkSession, "positives")
    blocks_per_pass = max(max_filter_bytes // _BLOCK_BYTES, 1)
    for start in range(0, shards.n_blocks, blocks_per_pass):
        blocks = range(start, min(start + blocks_per_pass, shards.n_blocks))
        _write_positives(
            vocabulary, shards, blocks, alphabet, f"{positives_dir}/from-{start}"
        )

    positives = vocabulary.sparkSession.read.schema(_POSITIVES_SCHEMA).parquet(
        f"{positives_dir}/from-*"
    )
    edited_word = F.overlay(
        "word", "new_letter", (F.col("position") + 1).cast("int"), 1
    )
    return (
        positives.join(
            vocabulary.select("key", F.struct("word", "n").alias("near")), "key"
        )
        .join(vocabulary.select("word_no", "word", "n"), "word_no")
        .filter(edited_word == F.col("near.word"))
        .select("word", "n", "near")
    )


def _with_keys(counts: DataFrame) -> DataFrame:
    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            yield batch.append_column(
                "key", pa.array(CodePointBatch(batch["word"]).keys.view(np.int64))
            )

    return counts.mapInArrow(add_keys, "word string, n bigint, key bigint").withColumns(
        {
            "shard": F.least(F.length("word"), F.lit(MAX_SHARD)),
            "word_no": F.monotonically_increasing_id(),
        }
    )


def _alphabet(vocabulary: DataFrame) -> np.ndarray:
    """Collect the distinct code points, most frequent first. Unicode bounds the result size."""
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter"))
    counts = letters.filter(F.col("letter") != "").groupBy("letter").count().toArrow()
    sorted_counts = counts.sort_by([("count", "descending"), ("letter", "ascending")])
    return np.array([*map(ord, sorted_counts["letter"].to_pylist())], np.int64)


def _write_positives(
    vocabulary: DataFrame,
    shards: BloomShards,
    blocks: range,
    alphabet: np.ndarray,
    output_dir: str,
) -> None:
    """Build the given Bloom filter ``blocks`` and write the candidate edits that match them."""
    spark = vocabulary.sparkSession
    first_shard = shards.shard_of(blocks[0])
    last_shard = shards.shard_of(blocks[-1])

    def locate_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, lengths = columns_to_numpy(batch, "key", "shard")
            yield pa.record_batch(
                [*shards.locate(keys.view(np.uint64), lengths)], ["at", "bits"]
            )

    set_bits = (
        vocabulary.filter(F.col("shard").between(first_shard, last_shard))
        .select("key", "shard")
        .mapInArrow(locate_bits, "at bigint, bits bigint")
        .filter(F.col("at").between(blocks[0], blocks[-1]))
        .groupBy("at")
        .agg(F.bit_or("bits").alias("bits"))
    )
    block_indices, bits = columns_to_numpy(set_bits.toArrow(), "at", "bits")
    bitset = np.zeros(len(blocks), np.int64)
    bitset[block_indices - blocks[0]] = bits
    filters = broadcast_model(spark, bitset)

    def probe_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            words = CodePointBatch(batch["word"])
            positive_batches = []
            for edits in words.edits(alphabet):
                hits = shards.passing(edits, blocks[0], filters.value)
                char_indices = edits.places[hits]
                columns = {
                    "word_no": batch["word_no"].take(words.rows[char_indices]),
                    "key": edits.keys[hits].view(np.int64),
                    "position": words.positions[char_indices],
                    "new_letter": pa.repeat(edits.new_letter, len(hits)),
                }
                positive_batches.append(pa.record_batch(columns))
            yield pa.concat_batches(positive_batches)

    # Include one extra shard, since a deletion moves a word into the previous length shard.
    probe_words = vocabulary.filter(F.col("shard").between(first_shard, last_shard + 1))
    probe_words.select("word_no", "word").mapInArrow(
        probe_filters, _POSITIVES_SCHEMA
    ).write.parquet(output_dir)
    filters.destroy()


def _with_roots(word_forms: DataFrame) -> DataFrame:
    """Add ``root`` by resolving ``form`` chains with pointer doubling, in at most six iterations."""
    variants = word_forms.filter(F.isnotnull("form"))
    roots = variants.select(F.col("word").alias("form"), F.col("form").alias("root"))
    roots = materialize(
        roots.join(variants.select("form").distinct(), "form", "left_semi"), "roots"
    )
    while True:
        next_hops = lookup_join(roots, roots.toDF("root", "further"), "root", "left")
        if next_hops.filter(F.isnotnull("further")).isEmpty():
            break
        roots = materialize(
            next_hops.select("form", F.coalesce("further", "root").alias("root")),
            "roots",
        )
    # Avoid skew on null join keys: with no form, use the word itself, which never matches.
    keyed = word_forms.withColumn("start", F.coalesce("form", "word"))
    joined = lookup_join(keyed, roots.toDF("start", "root"), "start", "left")
    return joined.withColumn("root", F.coalesce("root", "start"))


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[span]
        for batch in batches
        for span in text_spans(batch["word"], _PROBE_BATCH_BYTES)
    )
