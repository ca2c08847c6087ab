"""Exact top-N co-occurring items for each item, ranked by the number of shared baskets.

Enumerating the pairs in a basket is feasible only for small baskets. For large baskets, items that
appear in exactly the same ones are grouped into an equivalence class, called a *kind*. Only the
lowest item ids of a kind can reach the top N without additional counts from small baskets.

A *narrow* kind appears in few large baskets. Its candidates are found by joining on subsets of
those baskets, at a cost independent of basket size. Only a *wide* kind is paired with every kind
in its baskets.

In small baskets, candidates whose support is too low to reach the top N are pruned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.rows import top_n
from eventlens.operators.skew import Salting, salted_join, with_group_total
from eventlens.session import checkpointed

_BLOCK_ITEMS = 256
_MOST_LISTED_BASKETS = 8


def top_cooccurring_items(
    entries: DataFrame, n: int, largest_small_basket: int = 256
) -> DataFrame:
    """Return the top ``n`` ``other_item`` values per ``item``, given (``basket``, ``item``) rows.

    Results are ranked as ``row_num`` by ``baskets`` descending, then by ``other_item``.
    """
    entries = checkpointed(_with_basket_sizes(entries.distinct()))
    support = F.count("*").alias("support")
    entries = checkpointed(with_group_total(entries, "item", support, "basket"))
    large_entries = entries.filter(F.col("size") > largest_small_basket)
    pairs = _count_candidate_pairs(
        entries.filter(F.col("size") <= largest_small_basket), n
    )
    if not large_entries.isEmpty():
        pairs = _add_large_baskets(pairs, large_entries, n)
    non_self_pairs = pairs.filter(F.col("item") != F.col("other_item"))
    return top_n(non_self_pairs, ["item"], [F.desc("baskets"), "other_item"], n)


def _count_candidate_pairs(entries: DataFrame, n: int) -> DataFrame:
    """Count ``baskets`` per (``item``, ``other_item``), exactly for any possible top-``n`` pair.

    Pairing items with each basket's most popular items gives ``bar``, a lower bound on the ``n``-th
    highest count. Candidates with lower ``support`` are pruned. If either item appears in only one
    basket, the pair ties with the rest of that basket, so only the lowest item ids can qualify.
    """
    member = F.struct("support", "item")
    baskets = entries.groupBy("basket").agg(
        F.sort_array(F.collect_list(member), asc=False).alias("members"),
        F.slice(F.sort_array(F.collect_list("item")), 1, n + 1).alias("lowest"),
    )

    def count_pairs(df: DataFrame, candidates: Column) -> DataFrame:
        other_item = F.explode(F.array_remove(candidates, F.col("item"))).alias(
            "other_item"
        )
        pairs = df.join(baskets, "basket").select("item", other_item)
        return pairs.groupBy("item", "other_item").agg(F.count("*").alias("baskets"))

    is_shared = F.col("support") > 1
    popular_pairs = count_pairs(
        entries.filter(is_shared), F.slice("members.item", 1, n + 1)
    )
    nth_pairs = top_n(popular_pairs, ["item"], [F.desc("baskets")], n).filter(
        F.col("row_num") == n
    )
    thresholds = nth_pairs.select("item", F.col("baskets").alias("bar"))
    eligible = F.filter(
        "members", lambda other: other["support"] >= F.greatest("bar", F.lit(2))
    )
    candidates = F.when(is_shared, F.array_union(eligible["item"], "lowest")).otherwise(
        F.col("lowest")
    )
    return count_pairs(
        salted_join(entries, thresholds, ["item"], "basket", "left"), candidates
    )


def _add_large_baskets(
    small_pairs: DataFrame, large_entries: DataFrame, n: int
) -> DataFrame:
    kinds = checkpointed(_kinds(large_entries))
    other_kinds = kinds.toDF("other_item", "other_kind")
    kind_entries = salted_join(large_entries, kinds, ["item"], "basket").select(
        "basket", "kind"
    )
    wide_pairs = checkpointed(
        _wide_pairs(_with_basket_sizes(kind_entries.distinct(), "kind"))
    )

    # Keep n + 1 because an item may itself be among the top candidates for its kind.
    lowest_items = checkpointed(
        top_n(other_kinds, ["other_kind"], ["other_item"], n + 1).drop("row_num")
    )
    narrow_df = _find_narrow_candidates(lowest_items, n + 1)
    wide_df = salted_join(wide_pairs, lowest_items, ["other_kind"], "kind").select(
        *narrow_df.columns
    )
    top_df = top_n(
        narrow_df.union(wide_df),
        ["kind"],
        [F.desc("large_baskets"), "other_item"],
        n + 1,
    )
    large_pairs = salted_join(kinds, top_df, ["kind"], "item")

    small_pairs = checkpointed(small_pairs)
    with_kinds = salted_join(small_pairs, kinds, ["item"], "other_item")
    with_kinds = Salting(small_pairs, ["other_item"], "item").join(
        with_kinds, other_kinds
    )
    combined = salted_join(
        checkpointed(with_kinds), wide_pairs, ["kind", "other_kind"], "item", "left"
    )
    intersection_size = F.size(F.array_intersect("kind.baskets", "other_kind.baskets"))
    total = F.col("baskets") + F.coalesce("large_baskets", intersection_size)
    return (
        small_pairs.union(large_pairs.select("item", "other_item", "large_baskets"))
        .union(combined.select("item", "other_item", total))
        .groupBy("item", "other_item")
        .agg(F.max("baskets").alias("baskets"))
    )


def _kinds(entries: DataFrame) -> DataFrame:
    """Compute each ``item``'s ``kind``: a 128-bit hash of its baskets and, if narrow, their ids."""
    entries = with_group_total(entries, "item", F.count("*").alias("breadth"), "basket")
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(half), "basket")).alias(half)
        for half in ("high", "low")
    )
    basket_ids = F.collect_list(
        F.when(F.col("breadth") <= _MOST_LISTED_BASKETS, F.col("basket"))
    )
    kind = F.struct(*hashes, F.sort_array(basket_ids).alias("baskets"))
    return entries.groupBy("item").agg(kind.alias("kind"))


def _find_narrow_candidates(lowest_items: DataFrame, n: int) -> DataFrame:
    """Pair each narrow ``kind`` with every narrow ``other_item`` that could be in its top ``n``.

    A top-``n`` item must be among the ``n`` lowest ids in the exact subset of baskets the two
    share, since lower ids would outrank it. ``large_baskets`` is therefore exact for such items
    and never an overestimate for the rest.
    """
    kinds = lowest_items.filter(F.size("other_kind.baskets") > 0).groupBy("other_kind")
    kinds = kinds.agg(F.collect_list("other_item")).toDF("kind", "items")
    masks = F.sequence(
        F.lit(1), F.pow(F.lit(2), F.size("kind.baskets")).cast("int") - 1
    )
    subset = F.filter("kind.baskets", lambda _, index: F.bit_get("mask", index) == 1)
    subsets = kinds.withColumn("mask", F.explode(masks)).withColumn("subset", subset)
    subsets = checkpointed(subsets.drop("mask"))
    subset_items = subsets.select("subset", F.explode("items").alias("other_item"))
    top_items = top_n(subset_items, ["subset"], ["other_item"], n).drop("row_num")
    pairs = salted_join(subsets.drop("items"), top_items, ["subset"], "kind")
    return pairs.groupBy("kind", "other_item").agg(
        F.max(F.size("subset")).alias("large_baskets")
    )


def _wide_pairs(entries: DataFrame) -> DataFrame:
    """Count ``large_baskets`` per (``kind``, ``other_kind``) where at least one kind is wide.

    Each basket is split into blocks of kinds for the join.
    """
    is_wide = F.size("kind.baskets") == 0
    n_blocks = F.ceil(F.col("size") / _BLOCK_ITEMS)
    kinds = entries.select(
        "basket", "kind", F.pmod(F.xxhash64("kind"), n_blocks).alias("block")
    )
    wide_kinds = entries.filter(is_wide).select(
        "basket",
        F.col("kind").alias("other_kind"),
        F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block"),
    )
    pairs = kinds.join(wide_kinds, ["basket", "block"]).groupBy("kind", "other_kind")
    pairs = pairs.agg(F.count("*").alias("large_baskets"))
    return pairs.union(
        pairs.filter(~is_wide).select("other_kind", "kind", "large_baskets")
    )


def _with_basket_sizes(entries: DataFrame, member_col: str = "item") -> DataFrame:
    return with_group_total(
        checkpointed(entries), "basket", F.count("*").alias("size"), member_col
    )
