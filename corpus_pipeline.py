"""Convert raw documents to token ids: filter toxic text, deduplicate, mix sources, and tokenize.

Each stage takes the session, the previous stage's output, and the input table directory. Its output
is materialized in shared storage to avoid recomputation, and the run's earlier intermediate data is
then deleted. Every stage processes texts without truncation, preserves or ignores extra columns,
and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from eventlens.files import Location
from eventlens.llm import exact_dedup, mixing, queries, simhash, toxicity
from eventlens.llm.tables import read_table
from eventlens.session import build_session, new_scratch_path, transient_scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as toxic. Null and empty texts are kept."""
    return toxicity.filter_by_toxicity(
        docs, queries.train_toxicity_model(docs, sf_dir), queries.TOXICITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(
        docs, new_scratch_path(spark, "hash-index")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Null text has fingerprint 0."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by the mix plan. Repeated rows keep their id; texts with no words are dropped."""
    return mixing.apply_mix_plan(docs, queries.build_mix_plan(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode rows as packed token ``ids`` with id and text checksums. Null text has no tokens."""
    return queries.encode_bpe_with_checksums(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input returns no rows."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        stage_output = Location(spark, new_scratch_path(spark, name))
        with transient_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_output.path)
        if previous_output:
            previous_output.remove()
        docs = spark.read.parquet(stage_output.path)
        previous_output = stage_output
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
