"""Exact item co-occurrence counts that avoid generating every pair in large baskets.

Pair generation is quadratic in basket size, so four optimizations are applied, none of which affects the result:

* Support pruning: an item below the minimum support (basket count) cannot be part of a frequent pair.
* Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): each item skips up to ``min_baskets - 1`` of its largest
  baskets. A frequent pair is still generated from its smallest common basket, and skipped baskets are then checked by
  lookup. A very large basket therefore only pairs items that also appear in enough even larger baskets.
* Bitmap filtering: each item has a small bitmap of its basket hashes. Two bitmaps give an upper bound on a pair's
  support, so pairs that cannot reach the minimum are dropped in the join, or at the latest before checkpointing.
* Blocking: the remaining items of each basket are split into blocks to distribute pair generation across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    get,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallystar.operators.joins import Lookup, lookup_join, apply_lookups
from tallystar.operators.ordering import top_n_per_group
from tallystar.runtime import checkpoint, get_shuffle_partitions, stage

# Up to this many items, generating a basket's pairs directly is cheaper than skipping it and looking it up later.
SMALL_BASKET_SIZE = 16
# Target number of items that one task pairs with the rest of the basket. Blocks grow once their count hits the cap.
BLOCK_SIZE = 64

_BITMAP_WORDS = 4


def find_frequent_pairs(
    df: DataFrame, basket_col: str, item_col: str, min_baskets: int
) -> DataFrame:
    """Find pairs of distinct items that co-occur in at least ``min_baskets`` baskets.

    Returns ``item_a < item_b``, ``pair_baskets``, ``baskets_a``, ``baskets_b`` and ``lift``, the ratio of the pair's
    basket count to the count expected by chance. Rows with a null are ignored, and an item counts once per basket.
    """
    basket_items = stage(
        df.select(col(basket_col).alias("basket"), col(item_col).alias("item"))
        .dropna()
        .distinct()
    )
    basket_sizes = stage(basket_items.groupBy("basket").agg(count("*").alias("size")))
    pairable_items = stage(
        lookup_join(basket_items, basket_sizes.where("size > 1"), ["basket"], "inner")
    )
    large_basket_items = pairable_items.where(col("size") > SMALL_BASKET_SIZE)
    items = stage(_find_frequent_items(basket_items, large_basket_items, min_baskets))

    prefix_items = lookup_join(pairable_items, items, ["item"], "inner").where(
        "NOT array_contains(sat_out.basket, basket)"
    )
    candidates = checkpoint(
        _find_candidate_pairs(
            stage(prefix_items.select("basket", "item", "sketch")), min_baskets
        )
    )

    items = items.drop("sketch")
    lookups = [
        Lookup(
            items.toDF(f"item_{s}", f"baskets_{s}", f"sat_out_{s}"),
            [f"item_{s}"],
            "inner",
        )
        for s in "ab"
    ]
    pairs = _add_skipped_basket_counts(
        checkpoint(apply_lookups(candidates, lookups)), large_basket_items, min_baskets
    )
    expected = (
        col("baskets_a").cast("double")
        * col("baskets_b")
        / max(basket_sizes.count(), 1)
    )
    return pairs.withColumn("lift", col("pair_baskets") / expected)


def _find_frequent_items(
    basket_items: DataFrame, large_basket_items: DataFrame, min_baskets: int
) -> DataFrame:
    """Return ``(item, baskets, sat_out, sketch)`` for each item that meets the minimum support.

    ``sat_out`` lists the item's skipped (largest) baskets as ``(size, basket)``. The sketch holds bitmaps of all its
    baskets (``seen``) and the ``skipped`` ones, the skip count (``skips``) and the hash collision count (``clash``).
    """
    counts = basket_items.groupBy("item").agg(
        count("*").alias("baskets"), _basket_bitmap_agg().alias("seen")
    )
    largest_baskets = top_n_per_group(
        large_basket_items, ["item"], [desc("size"), desc("basket")], min_baskets - 1
    )
    skipped_baskets = sort_array(collect_list(struct("size", "basket"))).alias(
        "sat_out"
    )
    skipped_by_item = largest_baskets.groupBy("item").agg(
        skipped_baskets, _basket_bitmap_agg().alias("skipped")
    )
    items = counts.where(col("baskets") >= min_baskets).join(
        skipped_by_item, "item", "left"
    )
    sketch = struct(
        "seen",
        "skipped",
        size("sat_out").alias("skips"),
        (
            col("baskets")
            - sum(bit_count(col("seen")[word]) for word in range(_BITMAP_WORDS))
        ).alias("clash"),
    )
    items = items.withColumn("sat_out", coalesce("sat_out", array()))
    return items.select("item", "baskets", "sat_out", sketch.alias("sketch"))


def _basket_bitmap_agg() -> Column:
    """Aggregate basket hashes into a bitmap stored as an array of longs."""
    bit = f"pmod(hash(basket), {64 * _BITMAP_WORDS})"
    words = (
        f"bit_or(IF({bit} div 64 = {word}, shiftleft(1L, {bit} % 64), 0))"
        for word in range(_BITMAP_WORDS)
    )
    return array(*map(expr, words))


def _find_candidate_pairs(prefix_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return pairs that can still reach the minimum support, with their partial co-occurrence count in ``met``."""
    num_blocks = least(
        ceil(col("count") / BLOCK_SIZE),
        lit(4 * get_shuffle_partitions(prefix_items.sparkSession)),
    )
    block_counts = (
        prefix_items.groupBy("basket")
        .count()
        .where("count > 1")
        .select("basket", num_blocks.alias("blocks"))
    )
    prefix_items = stage(
        lookup_join(prefix_items, stage(block_counts), ["basket"], "inner")
    )
    blocked_items = prefix_items.select(
        "basket", pmod(xxhash64("item"), "blocks"), "item", "sketch"
    )
    replicated_items = prefix_items.select(
        "basket", explode(sequence(lit(0), col("blocks") - 1)), "item", "sketch"
    )

    def bit_count_sql(word_template: str) -> str:
        return " + ".join(
            f"bit_count({word_template.format(word)})" for word in range(_BITMAP_WORDS)
        )

    def max_missed_sql(side: str, other: str) -> str:
        return f"{side}.skips - zeroifnull({bit_count_sql(f'{side}.skipped[{{0}}] & ~{other}.seen[{{0}}]')})"

    max_support = (
        f"{bit_count_sql('a.seen[{0}] & b.seen[{0}]')} + least(a.clash, b.clash)"
    )
    max_missed = f"least(a.skips, b.skips, greatest({max_missed_sql('a', 'b')}, {max_missed_sql('b', 'a')}))"
    # Force a sort-merge join: a broadcast would limit pair generation to the few tasks that read blocked_items.
    return (
        blocked_items.toDF("basket", "block", "item_a", "a")
        .hint("merge")
        .join(
            replicated_items.toDF("basket", "block", "item_b", "b"), ["basket", "block"]
        )
        .where(f"item_a < item_b AND {max_support} >= {min_baskets}")
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("met"), expr(f"max({max_missed}) AS most_missed"))
        .where(col("met") + col("most_missed") >= min_baskets)
    )


def _add_skipped_basket_counts(
    pairs: DataFrame, large_basket_items: DataFrame, min_baskets: int
) -> DataFrame:
    """Add co-occurrences from skipped baskets and keep the pairs that meet the minimum support.

    An item skips all its baskets from a size cutoff upwards. Every uncounted common basket was therefore skipped by
    the item with the lower cutoff, and only the other item needs to be looked up in those baskets.
    """
    cutoff_a = get("sat_out_a", 0)
    cutoff_b = get("sat_out_b", 0)
    a_has_lower_cutoff = cutoff_b.isNull() | (cutoff_a <= cutoff_b)
    pair_cols = ["item_a", "item_b", "baskets_a", "baskets_b", "met"]
    skipped_baskets = when(a_has_lower_cutoff, col("sat_out_a.basket")).otherwise(
        col("sat_out_b.basket")
    )
    other_item = when(a_has_lower_cutoff, col("item_b")).otherwise(col("item_a"))
    probes = pairs.select(
        *pair_cols,
        other_item.alias("item"),
        explode_outer(skipped_baskets).alias("basket"),
    )
    return (
        lookup_join(probes, large_basket_items, ["basket", "item"])
        .groupBy(*pair_cols)
        .agg((col("met") + count("size")).alias("pair_baskets"))
        .where(col("pair_baskets") >= min_baskets)
        .select("item_a", "item_b", "pair_baskets", "baskets_a", "baskets_b")
    )
