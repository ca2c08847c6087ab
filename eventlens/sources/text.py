"""Read plain text log files and assign a ``seq`` that preserves file and line order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.sources.logs import stream_files

# Sequence numbers reserved per file, one for each byte of a 1 TiB file.
POSITIONS_PER_FILE = 1 << 40

# The partition for unknown feeds, where each line is prefixed with its URL-encoded feed name.
FALLBACK_FEED = "other"


def read_lines(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read the text files at ``path`` with the file metadata that ``number_lines`` needs."""
    return _select_lines_with_file_metadata(spark.read.text(path), feed)


def stream_lines(
    spark: SparkSession, path: str, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the text files at ``path``. Pass each micro-batch to ``number_lines``."""
    text_df = stream_files(
        spark, spark.readStream.format("text"), path, files_per_batch
    )
    return _select_lines_with_file_metadata(text_df, feed)


def stream_feeds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream all feeds with ``stream_lines`` from a directory written by ``sinks.text``."""
    lines = stream_lines(spark, f"{input_dir}/feed=*", FALLBACK_FEED)
    partition = F.regexp_extract("file", "/feed=([^/]+)/[^/]+$", 1)
    is_fallback = partition == FALLBACK_FEED
    parts = F.split("line", " ", 2)
    return lines.withColumns(
        {
            "feed": F.coalesce(
                F.when(is_fallback, F.try_url_decode(F.get(parts, 0))), partition
            ),
            "line": F.when(is_fallback, F.get(parts, 1)).otherwise(F.col("line")),
        }
    )


def number_lines(lines: DataFrame, after_seq: int = -1) -> DataFrame:
    """Assign each line a ``seq`` greater than ``after_seq``, in file name and line order.

    The blocks of a file are numbered independently, each from its own byte offset. A block has
    fewer lines than bytes, so the ranges of two blocks never overlap.
    """
    first_file_no = after_seq // POSITIONS_PER_FILE + 1
    file_no = (
        F.row_number().over(Window.orderBy("feed", "file")).cast("bigint")
        + first_file_no
        - 1
    )
    files = lines.select("feed", "file").distinct().withColumn("file_no", file_no)
    line_no = F.row_number().over(
        Window.partitionBy("feed", "file", "block").orderBy("read_no")
    )
    seq = F.col("file_no") * POSITIONS_PER_FILE + F.col("block") + F.col("line_no")
    return (
        lines.withColumn("read_no", F.monotonically_increasing_id())
        .withColumn("line_no", line_no)
        .join(files, ["feed", "file"])
        .select(seq.alias("seq"), "feed", "line")
    )


def _select_lines_with_file_metadata(text_df: DataFrame, feed: str) -> DataFrame:
    return text_df.select(
        F.lit(feed).alias("feed"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )
