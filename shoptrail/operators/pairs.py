"""Exact item co-occurrence counts that avoid generating all pairs in the largest baskets.

A basket is any group of items, such as one buyer's or one day's purchases. Input rows (memberships)
are distinct (basket, item_id) with the item's `support`, its number of baskets. Columns named in
`group_keys` split the memberships into groups that are processed independently.

A basket of n items yields n(n-1)/2 pairs, which is too expensive for a guest account or reseller. But a
pair with at least k shared baskets is still found if each item defers its k - 1 largest baskets. Two
items are not paired within a basket that both have deferred; such baskets are counted by intersecting
the two items' short deferred lists instead. No basket is dropped and no count is approximated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.skew import SaltedRows
from shoptrail.session import WIDE_BASKET_ITEMS, shuffle_partitions
from shoptrail.workspace import materialize, release_materialized

# Maximum length of an item's deferred list. Any further large baskets are paired normally.
MAX_DEFERRED_BASKETS = 32


def with_support(memberships: DataFrame, min_support: int) -> DataFrame:
    """Add `support` to materialized, distinct (basket, item_id) rows and drop items below `min_support`."""
    supports = memberships.groupBy("item_id").agg(F.count("*").alias("support"))
    return materialize(
        SaltedRows(memberships, ["item_id"]).join(
            supports.filter(F.col("support") >= min_support)
        )
    )


def find_cooccurrences(
    memberships: DataFrame, min_shared: int, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return rows (basket, item_a < item_b) covering every pair with at least `min_shared` shared baskets.

    `set_aside` lists the baskets deferred by both items, which have no row of their own.
    """
    annotated = with_largest_baskets(
        memberships, group_keys, min(min_shared - 1, MAX_DEFERRED_BASKETS)
    )
    is_deferred = F.array_contains("widest", F.col("basket"))
    items = annotated.withColumn(
        "item", F.struct("item_id", "support", "widest", is_deferred.alias("is_aside"))
    )
    is_ordered = F.col("one.item_id") < F.col("other.item_id")

    def select_field(field: str, use_left: Column) -> Column:
        return F.when(use_left, F.col("one")[field]).otherwise(F.col("other")[field])

    return (
        pair_in_tiles(items.filter(~is_deferred), items, group_keys)
        .filter(is_ordered | F.col("other.is_aside"))
        .select(
            *group_keys,
            "basket",
            select_field("item_id", is_ordered).alias("item_a"),
            select_field("item_id", ~is_ordered).alias("item_b"),
            select_field("support", is_ordered).alias("support_a"),
            select_field("support", ~is_ordered).alias("support_b"),
            F.array_intersect("one.widest", "other.widest").alias("set_aside"),
        )
    )


def pair_in_tiles(
    left: DataFrame, right: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Pair each `item` in `left` (as `one`) with each in `right` (as `other`) by joining on basket, salted by tile."""
    basket_keys = [*group_keys, "basket"]
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    item_tile = F.pmod(F.xxhash64("item.item_id"), F.col("tiles"))
    replicated_left = left.select(
        *basket_keys, F.col("item").alias("one"), all_tiles.alias("tile")
    )
    salted_right = right.select(
        *basket_keys, F.col("item").alias("other"), item_tile.alias("tile")
    )
    # The output is far larger than the input, so AQE must not coalesce partitions based on input size.
    return replicated_left.repartition(
        shuffle_partitions(left.sparkSession), *basket_keys, "tile"
    ).join(salted_right, [*basket_keys, "tile"])


def count_shared_baskets(
    cooccurrences: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `find_cooccurrences` output to one row per pair, with both supports and the exact `shared` count."""
    by_pair = cooccurrences.groupBy(
        *group_keys, "item_a", "item_b", "support_a", "support_b"
    )
    return by_pair.agg((F.count("*") + F.max(F.size("set_aside"))).alias("shared"))


def shared_baskets(
    cooccurrences: DataFrame, pair_counts: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return a row for every basket shared by each pair in `pair_counts`, using `find_cooccurrences` output."""
    pair_keys = [*group_keys, "item_a", "item_b"]
    matched = cooccurrences.join(pair_counts.select(*pair_keys, "shared"), pair_keys)
    deferred = matched.select(
        *pair_keys, "shared", F.explode("set_aside").alias("basket")
    ).distinct()
    return matched.select(*pair_keys, "shared", "basket").union(deferred)


def with_largest_baskets(
    memberships: DataFrame,
    group_keys: Sequence[str] = (),
    max_baskets: int = MAX_DEFERRED_BASKETS,
) -> DataFrame:
    """Add each basket's tile count (`tiles`) and each item's `max_baskets` largest baskets (`widest`), largest first."""
    basket_keys = [*group_keys, "basket"]
    item_keys = [*group_keys, "item_id"]
    basket_sizes = memberships.groupBy(*basket_keys).agg(F.count("*").alias("width"))
    with_sizes = materialize(SaltedRows(memberships, basket_keys).join(basket_sizes))
    largest_baskets = top_per_group(
        with_sizes, item_keys, [F.desc("width"), "basket"], max(max_baskets, 1)
    )
    sorted_baskets = F.slice(
        F.sort_array(F.collect_list(F.struct("rank", "basket")))["basket"],
        1,
        max_baskets,
    )
    joined = SaltedRows(with_sizes, item_keys).join(
        largest_baskets.groupBy(*item_keys).agg(sorted_baskets.alias("widest"))
    )
    num_tiles = F.ceil(F.col("width") / WIDE_BASKET_ITEMS.of(memberships.sparkSession))
    annotated = materialize(joined.withColumn("tiles", num_tiles).drop("width"))
    release_materialized(with_sizes)
    return annotated
