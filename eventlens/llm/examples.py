"""Bounded sampling of labelled texts for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import doc_id, lookup_join, materialize, valid_text

_DEDUP_SHINGLE_WORDS = 5


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents as ``doc_id``, boolean ``label`` and full ``text``.

    Labels come from ``label_col`` in ``labels``. Null labels and ids are ignored, and conflicting
    labels resolve to true. Null text is treated as empty. Texts are deduplicated within each label
    so that a heavily duplicated text does not dominate the sample.
    """
    doc_labels = labels.select(
        doc_id(), F.col(label_col).cast("boolean").alias("label")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    doc_labels = materialize(
        doc_labels.join(docs.select(doc_id()).distinct(), "doc_id", "left_semi"),
        "labels",
    )
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(doc_labels.count(), 1)))
    sample = (
        doc_labels.filter(sample_key < 2 * max_examples)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    examples = lookup_join(
        docs.select(doc_id(), "text"), materialize(sample, "sample"), "doc_id"
    )

    minhash = F.transform(F.array(F.split(valid_text(), r"\s+")), _min_shingle_hash)[0]
    examples = examples.select(
        "doc_id", "label", valid_text(), minhash.alias("likeness")
    )
    examples = materialize(
        examples.withColumn("row", F.monotonically_increasing_id()), "examples"
    )
    first_rows = examples.groupBy("likeness", "label").agg(
        F.min_by("row", "doc_id").alias("row")
    )
    first_rows = (
        first_rows.orderBy(F.xxhash64("likeness"), "label")
        .limit(max_examples)
        .select("row")
    )
    return lookup_join(examples, materialize(first_rows, "firsts"), "row").select(
        "doc_id", "label", "text"
    )


def _min_shingle_hash(words: Column) -> Column:
    """Return a MinHash of word shingles, shared by exact duplicates and most near duplicates."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words) - _DEDUP_SHINGLE_WORDS + 1, F.lit(1))
    )
    hashes = F.transform(
        starts, lambda pos: F.xxhash64(F.slice(words, pos, _DEDUP_SHINGLE_WORDS))
    )
    return F.array_min(hashes)
