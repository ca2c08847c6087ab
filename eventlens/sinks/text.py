"""Export a table of raw log lines as text files, one directory per feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.sources.feeds import FEEDS
from eventlens.sources.text import FALLBACK_FEED

# Characters that a text reader would strip or split on, mapped to their placeholders.
_CHAR_REPLACEMENTS = {
    "\n": "␊",
    "\r": "␍",
    "\N{BYTE ORDER MARK}": "\N{REPLACEMENT CHARACTER}",
}


def write_feeds(log_lines: DataFrame, output_dir: str) -> None:
    """Write each row as exactly one line under ``<output_dir>/feed=<name>``, ordered by ``seq``.

    Each task writes one ``seq`` range, so a feed's file names sort in the same order. Null lines
    are written as empty lines. Every line keeps its field count and its validity.
    """
    line = F.coalesce("line", F.lit(""))
    for character, replacement in _CHAR_REPLACEMENTS.items():
        line = F.replace(line, F.lit(character), F.lit(replacement))
    is_known_feed = F.col("feed").isin(*FEEDS)
    output_df = log_lines.select(
        "seq",
        F.when(is_known_feed, F.col("feed")).otherwise(FALLBACK_FEED).alias("feed"),
        F.concat_ws(" ", F.when(~is_known_feed, F.url_encode("feed")), line).alias(
            "value"
        ),
    )
    sorted_df = output_df.repartitionByRange("feed", "seq").sortWithinPartitions(
        "feed", "seq"
    )
    sorted_df.drop("seq").write.partitionBy("feed").text(output_dir)
