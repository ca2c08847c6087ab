"""Extract the public suffix and registered domain from host names.

Rules use Public Suffix List syntax: ``co.uk`` is a suffix, the wildcard ``*.ck`` matches every name
directly under ``ck``, and ``!www.ck`` is an exception to it. Any top-level domain is also a suffix.
"""

from collections import defaultdict
from collections.abc import Iterable
from itertools import product
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Generic second-level labels used under country-code TLDs, as in co.uk or gob.mx.
_GENERIC_LABELS = "ac co com edu go gob gouv gov mil ne net or org sch".split()

# Hosting services that give each customer a subdomain.
_SHARED_HOSTS = (
    "appspot.com azurewebsites.net blogspot.com cloudfront.net github.io gitlab.io herokuapp.com "
    "netlify.app pages.dev vercel.app web.app wordpress.com"
).split()

# Approximate the full list by treating every generic label under every country code as a suffix.
DEFAULT_SUFFIXES = (
    *_SHARED_HOSTS,
    *(
        f"{label}.{a}{b}"
        for label, a, b in product(_GENERIC_LABELS, *2 * [ascii_lowercase])
    ),
)


def parse_suffix_list(text: str) -> list[str]:
    """Parse rules in Public Suffix List format, adding the Punycode form of non-ASCII rules."""
    first_words = (
        line.split()[0].lower() for line in text.splitlines() if line.strip()
    )
    rules = {word for word in first_words if not word.startswith("//")}
    return sorted(
        rules | {".".join(map(_to_punycode, rule.split("."))) for rule in rules}
    )


def with_domain_and_suffix(
    df: DataFrame, host_col: str, rules: Iterable[str]
) -> DataFrame:
    """Add ``domain`` and ``suffix`` columns for the lowercase host names in ``host_col``.

    Exception rules take precedence; otherwise the longest match applies. An IP address is a domain
    with an empty suffix, and a bare suffix is its own domain. The rules are broadcast, since the
    full list has only about ten thousand entries.
    """

    def last_labels(n_labels: Column) -> Column:
        return F.call_function(
            "substring_index", F.col(host_col), F.lit("."), -n_labels
        )

    rule_types = defaultdict(set)
    for rule in rules:
        rule_types[rule.lstrip("!*.")].add(rule[0] if rule[0] in "!*" else "=")
    lookup = {"_name": [*rule_types], "_kinds": [*map("".join, rule_types.values())]}
    schema = pa.schema(dict.fromkeys(lookup, pa.string()))
    lookup = F.broadcast(df.sparkSession.createDataFrame(pa.table(lookup, schema)))

    matched_df = df.withColumns(
        {"_longest": F.lit(1), "_excepted": F.lit(None).cast("int")}
    )
    for n in range(1, max((name.count(".") for name in rule_types), default=0) + 2):
        has_rule = F.col("_kinds").contains
        has_subdomain = F.col("_name") != F.col(host_col)
        match_length = F.when(has_rule("*") & has_subdomain, n + 1).when(
            has_rule("="), n
        )
        matched_df = (
            matched_df.withColumn("_name", last_labels(F.lit(n)))
            .join(lookup, "_name", "left")
            .withColumn("_longest", F.greatest("_longest", match_length))
            .withColumn(
                "_excepted", F.when(has_rule("!"), n - 1).otherwise(F.col("_excepted"))
            )
            .drop("_name", "_kinds")
        )

    is_ip_address = F.col(host_col).rlike(r"^(\[.*\]|[0-9.]+)$")
    n_labels = F.coalesce("_excepted", "_longest")
    return matched_df.select(
        *df.columns,
        F.when(is_ip_address, F.col(host_col))
        .otherwise(last_labels(n_labels + 1))
        .alias("domain"),
        F.when(is_ip_address, "").otherwise(last_labels(n_labels)).alias("suffix"),
    )


def _to_punycode(label: str) -> str:
    if (name := label.removeprefix("!")).isascii():
        return label
    return label.replace(name, f"xn--{name.encode('punycode').decode()}")
