"""Quality scoring with logistic regression over hashed word n-grams.

Examples are partitioned into shards of bounded size. In each round, every shard starts from the
shared state and applies follow-the-regularised-leader (FTRL) updates in its own task. Spark then
averages the shards per feature, weighted by the squared gradients each accumulated for that feature
(Agarwal et al., 2014). The model weights are broadcast, so documents are scored without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import (
    SparseRows,
    merge_counts,
    columns_to_numpy,
    build_list_array,
    hash_strings,
    splitmix64,
    tallied,
    text_batches,
)
from eventlens.llm.examples import labelled_sample
from eventlens.llm.ftrl import Ftrl, predict_probabilities
from eventlens.llm.tables import doc_id, map_wide_rows, broadcast_model, valid_text
from eventlens.llm.words import pieces, split_words_and_symbols

_BIAS = 0
_EXAMPLES_PER_STEP = 8
_FEATURES_PER_ROW = 1 << 12
_MAX_FEATURE_BITS = 22

# At this batch size the allocator reuses array memory instead of mapping new pages for each batch.
_SCORING_BATCH_BYTES = 1 << 18

# A word's shape is the first of these tests that it passes. Symbols pass none.
_SHAPE_TESTS = (
    "utf8_is_lower",
    "utf8_is_title",
    "utf8_is_upper",
    "utf8_is_alpha",
    "utf8_is_alnum",
)
_SYMBOLS = len(_SHAPE_TESTS)
_SAME_AGAIN = len(_SHAPE_TESTS) + 1


@dataclass(frozen=True)
class NgramHasher:
    """Hashes all n-grams of up to ``longest`` words into ``2 ** bits`` features.

    A word is a run of letters, numbers or symbols. N-grams are built from both the words and their
    shapes, such as uppercase or a repeat of the previous word. Shapes generalise to unseen words.
    """

    longest: int = 2
    bits: int = 18

    def __post_init__(self):
        if self.longest < 1 or not 1 <= self.bits <= _MAX_FEATURE_BITS:
            raise ValueError(
                f"n-grams need a word, and features 1 to {_MAX_FEATURE_BITS} bits"
            )

    def rows(self, texts: pa.Array) -> SparseRows:
        """Return the square root of each feature's relative frequency per text, and a bias of 1."""
        row_start_keys = np.arange(len(texts) + 1) << self.bits
        bias = row_start_keys[:-1] + _BIAS, np.ones(len(texts), np.int64)
        keys, counts = merge_counts([bias, *map(tallied, self._ngrams(texts))])
        offsets = np.searchsorted(keys, row_start_keys)
        frequencies = counts / np.repeat(
            np.add.reduceat(counts, offsets[:-1]), np.diff(offsets)
        )
        frequencies[offsets[:-1]] = 1
        features = (keys & (1 << self.bits) - 1).astype(np.int32)
        return SparseRows(offsets, features, np.sqrt(frequencies).astype(np.float32))

    def _ngrams(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield packed (row, feature) n-gram keys, carrying trailing words into the next chunk."""
        words = np.zeros((3, 0), np.int64)
        for first_row, chunk in pieces(texts):
            n_carried = min(words.shape[1], self.longest)
            words = np.hstack(
                [
                    words[:, words.shape[1] - n_carried :],
                    _extract_word_features(chunk, first_row),
                ]
            )
            rows, hashes, shapes = words
            is_repeat = np.append(
                False, (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
            )
            keys = []
            for tokens in (
                hashes,
                np.where(is_repeat[: len(rows)], _SAME_AGAIN, shapes),
            ):
                ngrams = np.zeros(len(tokens) + 1, np.uint64)
                for lag in range(min(self.longest, len(tokens))):
                    ngrams = splitmix64(ngrams[:-1] + tokens[lag:].view(np.uint64))
                    is_new = rows[lag:] == rows[: len(ngrams)]
                    is_new[: max(n_carried - lag, 0)] = False
                    features = ngrams[is_new] % np.uint64(
                        (1 << self.bits) - 1
                    ) + np.uint64(1)
                    keys.append(
                        rows[lag:][is_new] << self.bits | features.view(np.int64)
                    )
            if keys:
                yield np.concatenate(keys)


@dataclass(frozen=True)
class QualityModel:
    """Linear model with one weight per ``hasher`` feature, at most 32 MB for any corpus size."""

    hasher: NgramHasher
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        rows = self.hasher.rows(texts)
        return predict_probabilities(rows, self.weights[rows.features])


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    hasher: NgramHasher = NgramHasher(),
    optimizer: Ftrl = Ftrl(),
    n_rounds: int = 2,
    n_epochs: int = 4,
    shard_bytes: int = 4 << 20,
) -> QualityModel:
    """Train a classifier on ``docs``, joined on ``doc_id`` to the binary ``quality`` in ``labels``.

    Training uses the full texts of a deduplicated sample of at most ``max_examples``. Null labels
    and ids are ignored, and a document with conflicting labels counts as positive. With no
    examples, as for an empty table, all weights are zero and every text scores 0.5.
    """
    examples = labelled_sample(docs, labels, "quality", max_examples)
    n_bytes = examples.agg(F.sum(F.octet_length("text"))).first()[0]
    n_shards = math.ceil((n_bytes or 1) / shard_bytes)
    example_hash = F.xxhash64("text", "label")
    shard = F.pmod(example_hash, F.lit(n_shards)).cast("int").alias("shard")
    shards = examples.select(shard, example_hash.alias("draw"), "label", "text")
    shards = shards.repartitionById(n_shards, "shard")
    state = np.zeros((2, 1 << hasher.bits))
    for _ in range(n_rounds):
        state = _train_round(shards, state, hasher, optimizer, n_epochs)
    return QualityModel(hasher, optimizer.weights(*state))


def scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and the quality ``score``, from 0 to 1, of its full ``text``.

    A null text is scored like an empty one, using only the bias. Long texts are processed in chunks
    without losing n-grams. Duplicate rows get the same score. Empty input gives an empty result.
    """
    return _with_scores(docs, doc_id(), model)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows of ``docs``, with all columns, that score at least ``threshold``."""
    scored = _with_scores(docs, F.struct("*").alias("doc"), model)
    return scored.filter(F.col("score") >= threshold).select("doc.*")


def _extract_word_features(texts: pa.Array, first_row: int) -> np.ndarray:
    """Return the row index, hash and shape of every word."""
    words = split_words_and_symbols(texts)
    encoded = words.values.dictionary_encode()
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    rows = np.repeat(first_row + np.arange(len(texts)), np.diff(words.offsets))
    return np.stack(
        [rows, hash_strings(vocabulary)[word_ids], _word_shapes(vocabulary)[word_ids]]
    )


def _word_shapes(words: pa.Array) -> np.ndarray:
    shapes = np.full(len(words), _SYMBOLS)
    unclassified = np.arange(len(words))
    for shape, predicate in enumerate(_SHAPE_TESTS):
        is_match = np.asarray(pc.call_function(predicate, [words]))
        shapes[unclassified[is_match]] = shape
        words = words.filter(~is_match)
        unclassified = unclassified[~is_match]
    return shapes


def _train_round(
    shards: DataFrame,
    state: np.ndarray,
    hasher: NgramHasher,
    optimizer: Ftrl,
    n_epochs: int,
) -> np.ndarray:
    """Train each shard from ``state`` and return the merged linear terms and squared gradients."""
    shared_state = broadcast_model(shards.sparkSession, state)
    offsets = np.append(np.arange(0, state.shape[1], _FEATURES_PER_ROW), state.shape[1])

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        rows = hasher.rows(shard["text"].combine_chunks())
        labels = shard["label"].to_numpy()
        linear, squared_grads = shared_state.value.copy()
        for start in n_epochs * [*range(0, len(labels), _EXAMPLES_PER_STEP)]:
            end = start + _EXAMPLES_PER_STEP
            optimizer.update(
                linear, squared_grads, rows.between(start, end), labels[start:end]
            )
        gains = squared_grads - shared_state.value[1]
        arrays = (
            build_list_array(values.astype(np.float32), offsets)
            for values in (linear, gains)
        )
        return pa.table([offsets[:-1], *arrays], ["first", "pull", "gain"])

    gain = F.col("entry.gain").cast("double")
    merged = (
        shards.groupBy("shard")
        .applyInArrow(train_shard, "first bigint, pull array<float>, gain array<float>")
        .repartition("first")
        .select(
            "first", F.posexplode(F.arrays_zip("pull", "gain")).alias("place", "entry")
        )
        .filter(gain > 0)
        .groupBy("first", "place")
        .agg(F.sum(F.col("entry.pull") * gain).alias("pull"), F.sum(gain).alias("gain"))
        .select((F.col("first") + F.col("place")).alias("feature"), "pull", "gain")
    )
    features, weighted_linear, gains = columns_to_numpy(
        merged.toArrow(), "feature", "pull", "gain"
    )
    state = state.copy()
    state[0, features] = weighted_linear / gains
    state[1, features] += gains
    return state


def _with_scores(
    docs: DataFrame, passthrough: Column, model: QualityModel
) -> DataFrame:
    shared_model = broadcast_model(docs.sparkSession, model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, _SCORING_BATCH_BYTES):
            batch_scores = pa.array(shared_model.value.score(batch["text"]))
            yield batch.drop_columns("text").append_column("score", batch_scores)

    schema = docs.select(passthrough).schema.add("score", "double")
    return map_wide_rows(docs.select(passthrough, valid_text()), score_batches, schema)
