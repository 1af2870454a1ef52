"""Market basket analysis: item pairs, co-purchase groups and frequent itemsets."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.clock import event_day
from shoptrail.functions.events import has_valid_fields, is_action
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.overlap import overlapping_pairs
from shoptrail.operators.pairs import (
    count_shared_baskets,
    find_cooccurrences,
    shared_baskets,
    with_support,
)
from shoptrail.schema import BUY
from shoptrail.workspace import (
    materialize,
    materialize_and_measure,
    release_materialized,
)


def items_bought_together(events: DataFrame, min_buyers: int = 3) -> DataFrame:
    """Return item pairs with at least `min_buyers` buyers in common, with confidence and lift."""
    purchases = _get_basket_items(events, F.col("user_id"))
    pairs = count_shared_baskets(
        find_cooccurrences(with_support(purchases, min_buyers), min_buyers)
    )
    shared = F.col("shared")
    buyers_a = F.col("support_a")
    buyers_b = F.col("support_b")
    return pairs.filter(shared >= min_buyers).select(
        "item_a",
        "item_b",
        shared.alias("shared_buyers"),
        (shared / buyers_a).alias("confidence_ab"),
        (shared / buyers_b).alias("confidence_ba"),
        (
            shared.cast("double")
            * _count_baskets(purchases)
            / (buyers_a.cast("double") * buyers_b)
        ).alias("lift"),
    )


def co_purchase_groups(
    events: DataFrame, min_buyers: int = 2, min_overlap: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Return each purchased item with its group's id (the smallest item_id) and size.

    Two items share an edge if at least `min_buyers` users bought both and the Jaccard similarity of
    their buyers is at least `min_overlap`. Groups are the connected components of this graph.
    """
    purchases = _get_basket_items(events, F.col("user_id"))
    edges = overlapping_pairs(
        with_support(purchases, min_buyers), min_overlap, min_buyers
    )
    components = connected_components(
        edges.select(F.col("item_a").alias("a"), F.col("item_b").alias("b"))
    )
    return (
        purchases.select("item_id")
        .distinct()
        .join(components.withColumnRenamed("node", "item_id"), "item_id", "left")
        .select(
            "item_id",
            F.coalesce("smallest", "item_id").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def frequent_baskets(
    events: DataFrame, min_baskets: int = 3, max_items: int = 4
) -> DataFrame:
    """Find itemsets of 2 to `max_items` items in at least `min_baskets` baskets (one user's purchases on one day).

    Itemsets grow one item per level by pairing the last items of frequent itemsets that share a
    prefix, so candidates with an infrequent prefix are never generated.
    """
    purchases = _get_basket_items(
        events.filter(has_valid_fields("timestamp")),
        F.concat_ws(":", event_day(), "user_id"),
    )
    basket_items = with_support(purchases, min_baskets).withColumn(
        "prefix", F.array().cast("array<string>")
    )
    levels = []
    for size in range(2, max_items + 1):
        cooccurrences = find_cooccurrences(basket_items, min_baskets, ["prefix"])
        cooccurrences = (
            cooccurrences if size == max_items else materialize(cooccurrences)
        )
        frequent_itemsets, metrics = materialize_and_measure(
            count_shared_baskets(cooccurrences, ["prefix"]).filter(
                F.col("shared") >= min_baskets
            ),
            sets=F.count("*"),
        )
        levels.append(frequent_itemsets)
        if size == max_items or metrics["sets"] <= size:
            break
        basket_items = materialize(
            shared_baskets(cooccurrences, frequent_itemsets, ["prefix"]).select(
                F.array_append("prefix", F.col("item_a")).alias("prefix"),
                "basket",
                F.col("item_b").alias("item_id"),
                F.col("shared").alias("support"),
            )
        )
        release_materialized(cooccurrences)
    return reduce(DataFrame.unionByName, levels).select(
        F.concat("prefix", F.array("item_a", "item_b")).alias("item_ids"),
        F.col("shared").alias("basket_count"),
        (F.col("shared") / _count_baskets(purchases)).alias("support"),
    )


def _get_basket_items(events: DataFrame, basket_key: Column) -> DataFrame:
    purchases = events.filter(is_action(BUY) & has_valid_fields("user_id", "item_id"))
    return materialize(
        purchases.select(basket_key.alias("basket"), "item_id").distinct()
    )


def _count_baskets(purchases: DataFrame) -> Column:
    return purchases.agg(F.count_distinct("basket")).scalar()
