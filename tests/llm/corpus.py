"""Small corpora. All texts are made up for the tests."""

import random
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that collide with the operators' own columns.
CONFLICTING_COLUMNS = (
    "address bucket component_id content copies doc host ids kept key n node page payload row_key "
    "rule score site size toxic verdict weight words _origin _salt"
).split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = ("ba", "ke", "li", "mo", "nu", "pé", "ra", "so", "tü", "vi")
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


# Nulls, empty and very long texts, unusual whitespace, duplicate rows and duplicate ids.
EDGE_CASE_DOCS = [
    (5, None),
    (3, ""),
    (4, " \t\r\n\v\f"),
    (-7, "One"),
    (2**62, "one"),
    (None, "A text without an id."),
    (None, "One"),
    (8, "The  same\trow twice. "),
    (8, "The  same\trow twice. "),
    (8, "The same id, another text."),
    (9, "The same row twice.\n"),
    (10, "ÄÖ\xa0İß \u2003 日本語 🙂\x00 it's <|endoftext|>  \x1c\x85"),
    (11, generate_text(0, 60_000)),
    (12, "x" * 50_000),
]


def table(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of ``rows`` plus any missing ``CONFLICTING_COLUMNS``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    data = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMNS
        if name not in arrow_schema.names
    }
    return spark.createDataFrame(data).withColumns(extra)


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from tuples of ``doc_id``, ``text`` and optionally ``source``."""
    return table(spark, "doc_id bigint, text string, source string", rows)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect ``columns`` as a multiset of tuples, converting arrays to tuples."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in df.select(*columns).collect()
    )


def compute_component_ids(
    ids: Sequence[Hashable], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the smallest non-null id in each node's connected component. Edges are index pairs."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return [
        min({ids[i] for i in component} - {None}, default=None)
        for component in components
    ]
