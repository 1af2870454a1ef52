"""All-pairs Jaccard similarity join on items' basket sets, using prefix filtering (Bayardo et al., WWW 2007).

See `pairs` for the definitions of baskets and memberships. A pair with at least k shared baskets still shares
one after each item defers its k - 1 largest, provided all items order baskets the same way. Here k grows
with item support, so items are paired only in their smaller baskets, and accounts that interact with
every item generate no candidate pairs.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.pairs import (
    MAX_DEFERRED_BASKETS,
    pair_in_tiles,
    with_largest_baskets,
)
from shoptrail.operators.skew import SaltedRows
from shoptrail.workspace import materialize

# Number of 64-bit words in an item's XOR sketch. Each of the item's baskets flips one bit.
_SKETCH_WORDS = 4


def overlapping_pairs(
    memberships: DataFrame, min_jaccard: Fraction, min_shared: int = 1
) -> DataFrame:
    """Return all pairs item_a < item_b that reach `min_shared` baskets and `min_jaccard`, with their exact `jaccard`."""
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"min_jaccard must be above 0 and at most 1, not {min_jaccard}"
        )
    annotated = with_largest_baskets(memberships)
    pair_keys = ["small", "large", "sizes"]
    shared = F.col("shared")

    # Any shared baskets not counted here all lie within the deferred baskets of one of the two items.
    prefix_counts = (
        candidate_cooccurrences(annotated, min_jaccard, min_shared)
        .groupBy(*pair_keys, "small_aside", "large_aside")
        .count()
    )
    max_overlap = F.col("count") + F.greatest("small_aside", "large_aside")
    candidates = materialize(
        prefix_counts.filter(
            max_overlap >= _required_overlap(F.col("sizes"), min_jaccard, min_shared)
        )
    )

    largest_baskets = annotated.filter(F.col("basket") == F.get("widest", 0)).select(
        "item_id", "widest"
    )
    deferred = candidates
    for side in ("small", "large"):
        joined = deferred.join(largest_baskets.toDF(side, "widest"), side)
        deferred = joined.withColumn(
            f"{side}_list", F.slice("widest", 1, f"{side}_aside")
        ).drop("widest")
    deferred = deferred.select(
        *pair_keys, F.explode(F.array_union("small_list", "large_list")).alias("basket")
    )
    for side in ("small", "large"):
        deferred = deferred.join(
            memberships.withColumnRenamed("item_id", side),
            [side, "basket"],
            "left_semi",
        )

    partial_counts = candidates.select(*pair_keys, "count").union(
        deferred.select(*pair_keys, F.lit(1))
    )
    overlap_counts = partial_counts.groupBy(*pair_keys).agg(
        F.sum("count").alias("shared")
    )
    return overlap_counts.filter(
        shared >= _required_overlap(F.col("sizes"), min_jaccard, min_shared)
    ).select(
        F.least("small", "large").alias("item_a"),
        F.greatest("small", "large").alias("item_b"),
        (shared / (F.col("sizes") - shared)).alias("jaccard"),
    )


def candidate_cooccurrences(
    annotated: DataFrame, min_jaccard: Fraction, min_shared: int
) -> DataFrame:
    """Return a row per item pair and shared basket that neither item defers, pruning pairs by size and sketch."""
    small, large = F.col("one"), F.col("other")
    total_support = small["support"] + large["support"]
    min_overlap = _required_overlap(total_support, min_jaccard, min_shared)
    # Each bit that differs between the sketches implies a basket that contains only one of the items.
    hamming_distance = sum(
        F.bit_count(small["sketch"][i].bitwiseXOR(large["sketch"][i]))
        for i in range(_SKETCH_WORDS)
    )
    tie_break = (small["support"] == large["support"]) & (
        small["item_id"] < large["item_id"]
    )
    return (
        pair_in_tiles(*build_prefixes(annotated, min_jaccard, min_shared))
        .filter((small["support"] < large["support"]) | tie_break)
        .filter(
            (small["support"] >= min_overlap)
            & (hamming_distance <= total_support - 2 * min_overlap)
        )
        .select(
            small["item_id"],
            large["item_id"],
            total_support,
            small["aside"],
            large["aside"],
        )
        .toDF("small", "large", "sizes", "small_aside", "large_aside")
    )


def build_prefixes(
    annotated: DataFrame, min_jaccard: Fraction, min_shared: int
) -> tuple[DataFrame, DataFrame]:
    """Return each item's prefix memberships as the smaller and as the larger item of a pair, for `pair_in_tiles`."""
    bit_index = F.pmod(F.xxhash64("basket"), F.lit(64 * _SKETCH_WORDS)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index % 64)
    words = (
        F.bit_xor(F.when(F.floor(bit_index / 64) == word_index, mask).otherwise(0))
        for word_index in range(_SKETCH_WORDS)
    )
    sketched = SaltedRows(annotated, ["item_id"]).join(
        annotated.groupBy("item_id").agg(F.array(*words).alias("sketch"))
    )

    def select_prefix(min_overlap: Column) -> DataFrame:
        num_deferred = F.least(min_overlap - 1, F.lit(MAX_DEFERRED_BASKETS)).cast("int")
        prefix = sketched.filter(
            ~F.array_position("widest", F.col("basket")).between(1, num_deferred)
        )
        return prefix.withColumn(
            "item",
            F.struct("item_id", "support", "sketch", num_deferred.alias("aside")),
        )

    support = F.col("support")
    min_overlap_as_larger = F.greatest(
        F.lit(min_shared),
        F.ceil(support * min_jaccard.numerator / min_jaccard.denominator),
    )
    return select_prefix(
        _required_overlap(2 * support, min_jaccard, min_shared)
    ), select_prefix(min_overlap_as_larger)


def _required_overlap(
    total_support: Column, min_jaccard: Fraction, min_shared: int
) -> Column:
    """Return the minimum number of shared baskets for two items whose supports sum to `total_support`."""
    ratio = min_jaccard / (1 + min_jaccard)
    return F.greatest(
        F.lit(min_shared), F.ceil(total_support * ratio.numerator / ratio.denominator)
    )
