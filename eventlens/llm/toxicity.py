"""k-nearest-neighbour toxicity scoring by exact TF-IDF cosine similarity over all words.

The labelled examples' vectors are stored in the shared folder rather than collected or broadcast.
Each task loads them into a block-max index and queries it for every input text.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from eventlens.llm.arrays import (
    SparseRows,
    columns_to_numpy,
    build_list_array,
    text_batches,
)
from eventlens.llm.block_max import BlockMaxIndex
from eventlens.llm.examples import labelled_sample
from eventlens.llm.storage import folder_uri, read_batches
from eventlens.llm.tables import doc_id, map_wide_rows, broadcast_model, valid_text
from eventlens.llm.term_space import TermSpace, fit_term_space
from eventlens.session import new_scratch_path

_NEWTON_STEPS = 60
_VOTE_POWER = 4
_CHUNK_ROWS = 512
_SCORING_BATCH_BYTES = 1 << 20

_EXAMPLE_SCHEMA = "doc_id bigint, label boolean, terms array<int>, weights array<float>"
_LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "label": pa.bool_()})
_NEIGHBOUR_TYPE = pa.struct(
    {"doc_id": pa.int64(), "toxic": pa.bool_(), "cosine": pa.float64()}
)
_PREDICTION_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "terms": pa.list_(pa.string()),
        "neighbours": pa.list_(_NEIGHBOUR_TYPE),
    }
)


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic curve that maps a k-NN vote to a probability (Platt, 1999)."""

    intercept: float = -4.0
    slope: float = 8.0

    def __call__(self, votes: np.ndarray | float) -> np.ndarray | float:
        return 0.5 + np.tanh((self.intercept + self.slope * votes) / 2) / 2

    @classmethod
    def fitted(
        cls, votes: np.ndarray, labels: np.ndarray, penalty: float = 0.1
    ) -> "Calibration":
        """Fit by damped Newton steps. An L2 ``penalty`` toward the defaults prevents divergence."""
        features = np.stack([np.ones_like(votes), votes])
        prior = params = np.array([cls.intercept, cls.slope])
        for _ in range(_NEWTON_STEPS):
            probs = cls(*params)(votes)
            gradient = features @ (labels - probs) + penalty * (prior - params)
            hessian = features * probs * (1 - probs) @ features.T + penalty * np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            params = params + step / max(1, np.abs(step).max())
        return cls(*params)


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated k-NN classifier over the example vectors stored in ``folder``."""

    space: TermSpace
    folder: str
    n_neighbours: int
    curve: Calibration = Calibration()

    @cached_property
    def examples(self) -> tuple[np.ndarray, np.ndarray, BlockMaxIndex]:
        """The examples' ids, toxicity labels and search index, loaded once per worker."""

        def read_chunks() -> Iterator[SparseRows]:
            return map(
                _to_sparse_rows,
                read_batches(self.folder, ["terms", "weights"], _CHUNK_ROWS),
            )

        labels = pa.Table.from_batches(
            read_batches(self.folder, _LABEL_SCHEMA.names), _LABEL_SCHEMA
        )
        ids, is_toxic = columns_to_numpy(labels, *_LABEL_SCHEMA.names)
        index = BlockMaxIndex(read_chunks, ids, self.space.n_terms)
        pa.default_memory_pool().release_unused()
        return ids, is_toxic, index

    def judge(self, texts: pa.Array, n_evidence: int) -> pa.Array:
        (ids, is_toxic, index), stem_names = self.examples, self.space.stem_names
        vectors = self.space.vectors(texts)
        predictions = []
        for row in range(len(texts)):
            _, terms, weights = vectors.between(row, row + 1)
            nearest, cosines = index.nearest(terms, weights, self.n_neighbours)
            top_terms, top_hits = (
                terms[np.argsort(-weights)[:n_evidence]],
                nearest[:n_evidence],
            )
            prediction = {
                "score": self.curve(vote(is_toxic[nearest], cosines)),
                "terms": [
                    stem_names[term]
                    for term in top_terms.tolist()
                    if term in stem_names
                ],
                "neighbours": [
                    *zip(ids[top_hits].tolist(), is_toxic[top_hits].tolist(), cosines)
                ],
            }
            predictions.append(prediction)
        return pa.array(predictions, _PREDICTION_TYPE)

    def votes_of_others(self, examples: pa.RecordBatch) -> Iterator[float]:
        """Yield the leave-one-out vote for each stored example."""
        (ids, is_toxic, index), vectors = self.examples, _to_sparse_rows(examples)
        for row, query_id in enumerate(examples["doc_id"].to_pylist()):
            _, terms, weights = vectors.between(row, row + 1)
            nearest, cosines = index.nearest(
                terms, weights.astype(float), self.n_neighbours + 1
            )
            other_indices = np.flatnonzero(ids[nearest] != query_id)[
                : self.n_neighbours
            ]
            yield vote(is_toxic[nearest[other_indices]], cosines[other_indices])


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    n_neighbours: int = 15,
) -> ToxicityModel:
    """Train on the ``docs`` that have a ``toxic`` label in ``labels``, matched on ``doc_id``.

    A deduplicated sample of at most ``max_examples`` labelled texts is indexed, without truncation.
    Document frequencies are computed over all ``docs``. Null labels and ids are ignored, and a
    document with conflicting labels is treated as toxic. With no examples, such as for an empty
    table, all texts get a low score.
    """
    spark = docs.sparkSession
    examples = labelled_sample(docs, labels, "toxic", max_examples)
    space = fit_term_space(examples, docs)

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            offsets, terms, weights = space.vectors(batch["text"])
            yield (
                batch.select(["doc_id", "label"])
                .append_column(
                    "terms", build_list_array(terms.astype(np.int32), offsets)
                )
                .append_column(
                    "weights", build_list_array(weights.astype(np.float32), offsets)
                )
            )

    folder = new_scratch_path(spark, "example-vectors")
    map_wide_rows(examples, vectorise, _EXAMPLE_SCHEMA).write.parquet(folder)
    model = ToxicityModel(space, folder_uri(spark, folder), n_neighbours)
    uncalibrated_bc = broadcast_model(spark, model)

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = np.fromiter(uncalibrated_bc.value.votes_of_others(batch), float)
            yield pa.record_batch({"vote": votes, "label": batch["label"]})

    vectors_df = spark.read.schema(_EXAMPLE_SCHEMA).parquet(folder)
    votes = (
        map_wide_rows(vectors_df, compute_votes, "vote double, label boolean")
        .toArrow()
        .sort_by("vote")
    )
    uncalibrated_bc.destroy()
    return replace(
        model, curve=Calibration.fitted(*columns_to_numpy(votes, "vote", "label"))
    )


def scores(docs: DataFrame, model: ToxicityModel, n_evidence: int = 3) -> DataFrame:
    """Return each row's ``doc_id``, the ``score`` of its full ``text``, and supporting evidence.

    The evidence is the predictive stems among its top-weighted ``terms`` and its nearest
    ``neighbours``, with ties broken by lowest id. Only a text without words, such as a null or
    empty one, has no neighbours; it is scored as a vote of zero. Very long texts are processed in
    chunks. Identical texts and duplicate rows get identical results. Empty input returns no rows.
    """
    return _with_predictions(docs, doc_id(), model, n_evidence).select(
        "doc_id", "verdict.*"
    )


def filter_by_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    scored_df = _with_predictions(docs, F.struct("*").alias("doc"), model, n_evidence=0)
    return scored_df.where(F.col("verdict.score") < threshold).select("doc.*")


def vote(is_toxic: np.ndarray, cosines: np.ndarray) -> float:
    """Return the similarity-weighted fraction of toxic neighbours.

    A non-toxic pseudocount of one lowers the result when the neighbours are distant.
    """
    weights = cosines**_VOTE_POWER
    return weights @ is_toxic / (weights.sum() + 1)


def _to_sparse_rows(examples: pa.RecordBatch) -> SparseRows:
    terms = examples["terms"]
    weights = examples["weights"]
    offsets = terms.offsets.to_numpy()
    return SparseRows(
        offsets - offsets[0], *(col.flatten().to_numpy() for col in (terms, weights))
    )


def _with_predictions(
    docs: DataFrame, passthrough_col: Column, model: ToxicityModel, n_evidence: int
) -> DataFrame:
    model_bc = broadcast_model(docs.sparkSession, model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, _SCORING_BATCH_BYTES):
            encoded = batch["text"].dictionary_encode()
            predictions = model_bc.value.judge(encoded.dictionary, n_evidence).take(
                encoded.indices
            )
            yield batch.drop_columns("text").append_column("verdict", predictions)

    schema = docs.select(passthrough_col).schema.add(
        "verdict", from_arrow_type(_PREDICTION_TYPE)
    )
    return map_wide_rows(docs.select(passthrough_col, valid_text()), predict, schema)
