from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm import selection
from eventlens.llm.storage import read_partition
from eventlens.llm.tables import row_key
from tests.llm.corpus import EDGE_CASE_DOCS, to_multiset, documents, table

ROWS = [
    *EDGE_CASE_DOCS,
    *((i, f"text {i}") for i in range(20, 80)),
    *[(100, "a hot row")] * 40,
]
COPY_COUNT_EXPR = "pmod(coalesce(doc_id, 2), 3)"


@pytest.fixture
def stored(spark, tmp_path, monkeypatch, no_broadcasts) -> DataFrame:
    """Return ``ROWS`` from three files of several row ranges, shadowing Spark's ``_metadata``."""
    monkeypatch.setattr(selection, "_STRETCH_BITS", 3)
    docs = documents(spark, ROWS).withColumn("_metadata", F.lit("extra"))
    docs.repartition(3).write.parquet(str(tmp_path / "docs"))
    return spark.read.parquet(str(tmp_path / "docs"))


def replicate_docs(docs: DataFrame) -> DataFrame:
    copy_counts = docs.select(
        row_key("text"), F.expr(COPY_COUNT_EXPR).alias("copies")
    ).distinct()
    return selection.replicate_by_key(docs, row_key("text"), copy_counts)


def has_shuffle(df: DataFrame, capsys) -> bool:
    df.explain()
    return "Exchange" in capsys.readouterr().out


@pytest.mark.parametrize("condition", ["true", "doc_id % 2 = 0", "doc_id = -1"])
def test_replicates_stored_rows_without_shuffle(stored, capsys, condition):
    docs = stored.filter(condition)
    result, expected = replicate_docs(docs), Counter()
    for *row, copies in docs.selectExpr("*", COPY_COUNT_EXPR).collect():
        expected[tuple(row)] += copies
    assert result.dtypes == docs.dtypes and to_multiset(result, "*") == +expected
    assert not has_shuffle(result, capsys)


def test_keeps_one_stored_row_per_group_without_shuffle(stored, capsys):
    members = stored.select(row_key("text"), F.lower("text").alias("group"))
    result = selection.keep_first_per_group(stored, members, "group")
    assert to_multiset(result, "doc_id", "text") == Counter(
        set(ROWS) - {(2**62, "one"), (None, "One")}
    )
    assert result.dtypes == stored.dtypes and not has_shuffle(result, capsys)


def test_distinguishes_rows_exploded_from_same_stored_row(stored):
    exploded = stored.filter("doc_id = 20").select(F.posexplode(F.split("text", " ")))
    docs = exploded.select(F.col("pos").alias("doc_id"), F.col("col").alias("text"))
    assert to_multiset(replicate_docs(docs), "doc_id", "text") == {(1, "20"): 1}


def test_repeats_rows_in_batches(spark):
    result = selection.repeat_rows(
        table(spark, "times bigint", [(1,), (3,), (7,)]), "times", step=3
    )
    assert to_multiset(result, "times") == {(1,): 1, (3,): 3, (7,): 7}


def test_missing_partition_returns_none_but_missing_root_raises(tmp_path):
    assert read_partition(tmp_path.as_uri(), "stretch=1") is None
    with pytest.raises(FileNotFoundError):
        read_partition((tmp_path / "unmounted").as_uri(), "stretch=1")
