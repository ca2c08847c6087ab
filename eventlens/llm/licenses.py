"""License notice detection with MinHash LSH, using only built-in Spark functions.

A shingle is a word bigram. Templates are split into chunks of a few shingles, and texts into
overlapping windows twice that size, so that every chunk of a passage falls within one window.

- Short templates use chunks of 2. Sufficient containment leaves at least one chunk intact, and its
  Jaccard similarity to its window is 0.5.
- Long templates use chunks of 8, which rarely resemble ordinary prose. Edits may affect every
  chunk, but on average the chunks have the same containment as the template.

The number of bands is derived from these similarities and the allowed miss probability. Each
candidate template is then verified once per location, by its exact containment in that passage.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import lookup_join, row_key, materialize
from eventlens.operators.rows import union_all

_SHORT_PIECE, _LONG_PIECE = 2, 8
_MIN_LONG_PIECES = 4
_ROWS_PER_BAND = 2
_BANDS_PER_PASS = 1_000_000
_BIN_WORDS = 64
_MATCH_TYPE = (
    "struct<license: string, containment: double, first_word: int, last_word: int>"
)


class _Scale(NamedTuple):
    """LSH settings for chunks of ``piece`` shingles. A window must share ``min_shared`` of them."""

    piece: int
    min_shared: int
    n_bands: int


def n_bands(miss_prob: float, similarity: float = 0.5, n_chunks: int = 1) -> int:
    """Return the band count that caps the probability of missing all chunks at ``miss_prob``."""
    return math.ceil(
        math.log(miss_prob) / math.log(1 - similarity**_ROWS_PER_BAND) / n_chunks
    )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    min_containment: float = 0.85,
    miss_prob: float = 0.001,
) -> DataFrame:
    """Return each row's ``doc_id``, the sorted ``licenses`` in its ``text``, and the ``matches``.

    ``templates`` have a ``license`` and a ``text`` of at least three words; shorter ones are
    ignored. Words are case-insensitive runs of letters and digits. A template matches a passage
    that contains at least ``min_containment`` of its shingles, and all shingles of its optional
    ``required`` phrase. Each match has a ``license``, a ``containment``, and zero-based
    ``first_word`` and ``last_word`` positions. Among matches at the same location, only the highest
    scoring one (shingles found minus shingles missing) is kept, along with other licenses that tie.

    Null and empty texts have no matches, and long texts are never truncated. Duplicate rows and
    null ids are preserved. Empty input gives an empty result.
    """
    if not 2 / 3 < min_containment <= 1:
        raise ValueError(
            "only a containment above two thirds is sure to leave a piece whole"
        )
    templates = _shingle_templates(templates)
    texts = docs.select(row_key("text"), "text")
    is_long = F.size("shingles") >= _MIN_LONG_PIECES * _LONG_PIECE
    long_bands = n_bands(
        miss_prob, min_containment / (3 - min_containment), _MIN_LONG_PIECES
    )
    scales = {
        _Scale(_SHORT_PIECE, _SHORT_PIECE, n_bands(miss_prob)): templates.filter(
            ~is_long
        ),
        _Scale(_LONG_PIECE, _LONG_PIECE // 2 - 1, long_bands): templates.filter(
            is_long
        ),
    }
    hits = union_all(
        _retrieve_candidates(texts, subset, scale) for scale, subset in scales.items()
    )

    passages = lookup_join(
        materialize(_passages(texts, hits), "passages"), templates, "template"
    )
    match = _let(
        _shingles(F.col("passage")),
        lambda shingles: _verify_candidate(shingles, min_containment),
    )
    verified = passages.select("row_key", F.explode(match).alias("match"))
    joined = lookup_join(
        texts,
        materialize(_suppress_overlapping_matches(verified), "matches"),
        "row_key",
        "left",
    )

    matches = F.coalesce("matches", F.array().cast(f"array<{_MATCH_TYPE}>")).alias(
        "matches"
    )
    licenses = F.sort_array(F.array_distinct(matches["license"])).alias("licenses")
    return joined.select("row_key.doc_id", licenses, matches)


def _shingle_templates(templates: DataFrame) -> DataFrame:
    if "required" not in templates.columns:
        templates = templates.withColumn("required", F.lit(""))
    shingles, required = (
        _let(_words(column), _shingles) for column in ("text", "required")
    )
    required = F.coalesce(required, F.array().cast("array<bigint>"))
    shingled = templates.select(
        "license", shingles.alias("shingles"), required.alias("required")
    )
    keyed = shingled.distinct().withColumn("template", F.xxhash64("*"))
    return materialize(keyed, "templates").filter(F.size("shingles") >= _SHORT_PIECE)


def _retrieve_candidates(
    texts: DataFrame, templates: DataFrame, scale: _Scale
) -> DataFrame:
    """Return candidate templates with their ``size`` in shingles and estimated ``start`` word.

    Chunks are broadcast, in several passes if they do not fit in one. Texts are never shuffled.
    """
    seeds = F.explode(
        F.array(*(F.xxhash64(F.lit(band)) for band in range(scale.n_bands)))
    )
    size = F.size("shingles")
    offset = F.col("offset")
    chunk = F.col("piece")
    offsets = _positions(
        size - scale.piece, 1 if scale.piece == _SHORT_PIECE else scale.piece
    )
    # If every word is required, a few chunks are enough. The last ones are the most selective.
    is_needed = (F.col("required") != F.col("shingles")) | (
        offset >= size - scale.piece**2
    )
    chunks = (
        templates.withColumn("offset", F.explode(offsets))
        .filter(is_needed)
        .groupBy(F.slice("shingles", offset + 1, scale.piece).alias("piece"))
        .agg(
            F.collect_list(F.struct("template", size.alias("size"), offset)).alias(
                "uses"
            )
        )
    )
    chunks = materialize(chunks.withColumn("piece_key", F.xxhash64(chunk)), "pieces")
    n_occurrences = chunks.agg(F.sum(F.size("uses"))).first()[0] or 0
    n_passes = max(math.ceil(n_occurrences * scale.n_bands / _BANDS_PER_PASS), 1)
    chunk_band_key = _band_key([chunk[i] for i in range(scale.piece)])

    words, position = F.col("words"), F.col("at")
    window = {
        f"shingle_{i}": _shingle(words, position + i) for i in range(2 * scale.piece)
    }
    window_bands = (
        texts.filter(F.lit(n_occurrences > 0))
        .select("row_key", _words().alias("words"))
        .withColumn(
            "at",
            F.explode(_positions(F.size(words) - 1 - scale.piece, scale.piece + 1)),
        )
        .withColumns(window)
        .withColumn("seed", seeds)
        .withColumn("band_key", _band_key([*map(F.col, window)]))
    )
    is_shared = [chunk[i].isin(*map(F.col, window)) for i in range(scale.piece)]
    anchor = F.coalesce(*(F.when(shared, i) for i, shared in enumerate(is_shared)))
    start = (
        position
        + F.array_position(F.array(*window), F.get(chunk, anchor))
        - 1
        - anchor
        - offset
    )

    def find_hits(chunk_batch: DataFrame) -> DataFrame:
        chunk_bands = chunk_batch.withColumn("seed", seeds).select(
            "piece_key", chunk_band_key
        )
        return (
            window_bands.join(F.broadcast(chunk_bands), "band_key")
            .join(F.broadcast(chunk_batch), "piece_key")
            .filter(sum(shared.cast("int") for shared in is_shared) >= scale.min_shared)
            .select("*", F.inline("uses"))
            .select("row_key", "template", "size", start.alias("start"))
        )

    pass_id = F.pmod("piece_key", F.lit(n_passes))
    return union_all(find_hits(chunks.filter(pass_id == i)) for i in range(n_passes))


def _passages(texts: DataFrame, hits: DataFrame) -> DataFrame:
    """Extract the ``passage`` and its ``start`` word for each candidate location in ``hits``.

    Passages are padded beyond the template length on both sides to allow for inserted words.
    """
    padding = F.floor(F.col("size") / 4)
    start = F.greatest(F.min("start") - padding, F.lit(0))
    length = F.max("start") + F.col("size") + 1 + padding - start
    span = F.struct(
        "template", start.cast("int").alias("start"), length.cast("int").alias("n")
    )
    spans = (
        hits.groupBy(
            "row_key", "template", "size", F.floor(F.col("start") / (padding + 1))
        )
        .agg(span.alias("place"))
        .groupBy("row_key")
        .agg(F.collect_list("place").alias("places"))
    )
    passage = F.slice("words", F.col("start") + 1, F.col("n")).alias("passage")
    return (
        lookup_join(texts, materialize(spans, "places"), "row_key")
        .select("row_key", "places", _words().alias("words"))
        .select("row_key", "words", F.inline("places"))
        .select("row_key", "template", "start", passage)
    )


def _verify_candidate(passage_shingles: Column, min_containment: float) -> Column:
    """Return an array of one match if the passage contains enough of its template, else null."""
    n_total = F.size(F.array_distinct("shingles"))
    start = F.col("start")

    def build_match(shared: Column) -> Column:
        reversed_shingles = F.reverse(passage_shingles)
        n_before = F.array_position(passage_shingles, shared[0]) - 1
        n_after = (
            F.array_position(
                reversed_shingles, F.array_intersect(reversed_shingles, shared)[0]
            )
            - 1
        )
        match = F.struct(
            "license",
            (F.size(shared) / n_total).alias("containment"),
            (start + n_before).cast("int").alias("first_word"),
            (start + F.size(passage_shingles) - n_after).cast("int").alias("last_word"),
            (2 * F.size(shared) - n_total).alias("merit"),
        )
        has_required = F.size(F.array_except("required", passage_shingles)) == 0
        return F.when(
            (F.size(shared) / n_total >= min_containment) & has_required, F.array(match)
        )

    return _let(F.array_intersect(passage_shingles, "shingles"), build_match)


def _suppress_overlapping_matches(verified: DataFrame) -> DataFrame:
    """Collect each text's ``matches``, dropping any whose midpoint lies within a better match.

    Matches are compared within small bins of words, because a long text may have thousands.
    """

    def midpoint(match: Column) -> Column:
        return (match["first_word"] + match["last_word"]) / 2

    def suppresses(other: Column, match: Column) -> Column:
        score_diff = other["merit"] - match["merit"]
        is_duplicate = (
            (score_diff == 0) & (other["license"] == match["license"]) & (other < match)
        )
        covers_midpoint = midpoint(match).between(
            other["first_word"], other["last_word"]
        )
        return covers_midpoint & ((score_diff > 0) | is_duplicate)

    def is_best(match: Column) -> Column:
        is_midpoint_bin = F.floor(midpoint(match) / _BIN_WORDS) == F.col("stretch")
        return is_midpoint_bin & ~F.exists(
            "rivals", lambda other: suppresses(other, match)
        )

    bin_bounds = (
        F.floor(F.col(f"match.{field}") / _BIN_WORDS)
        for field in ("first_word", "last_word")
    )
    return (
        verified.withColumn("stretch", F.explode(F.sequence(*bin_bounds)))
        .groupBy("row_key", "stretch")
        .agg(F.collect_set("match").alias("rivals"))
        .select("row_key", F.explode(F.filter("rivals", is_best)).alias("match"))
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_list(F.col("match").dropFields("merit"))).alias(
                "matches"
            )
        )
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _words(text: str = "text") -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _positions(last: Column, step: int = 1) -> Column:
    return F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step)))


def _shingle(words: Column, position: Column) -> Column:
    return F.xxhash64(F.get(words, position), F.get(words, position + 1))


def _shingles(words: Column) -> Column:
    return F.transform(
        _positions(F.size(words) - 2), lambda position: _shingle(words, position)
    )


def _band_key(shingles: Sequence[Column]) -> Column:
    """Combine the MinHash values of ``shingles`` into one key for the band given by ``seed``."""
    salts = (F.col("seed").bitwiseXOR(row) for row in range(_ROWS_PER_BAND))
    minhashes = (
        F.least(*(F.xxhash64(x.bitwiseXOR(salt)) for x in shingles)) for salt in salts
    )
    return F.xxhash64(*minhashes).alias("band_key")
