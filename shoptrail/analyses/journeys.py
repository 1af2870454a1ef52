"""Customer journeys across categories: first-purchase sequences and Markov chain attribution."""

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.events import has_valid_fields, is_action, build_sum_aggs
from shoptrail.operators.markov import compute_absorption
from shoptrail.operators.running import with_running_aggregates, time_slice
from shoptrail.operators.skew import SaltedRows, apply_with_skew_handling
from shoptrail.schema import BUY, CLICK
from shoptrail.session import empty_dataframe
from shoptrail.workspace import materialize, materialize_and_measure

# PrefixSpan processes a prefix in a single task only once its projected database has at most this many items.
_MAX_LOCAL_SEQUENCE_ITEMS = 1_000_000


def category_buy_sequences(
    events: DataFrame,
    min_buyers: int = 3,
    min_share: Fraction = Fraction(1, 200),
    max_length: int = 4,
) -> DataFrame:
    """Find frequent sequences of 2 to `max_length` categories, ordered by a buyer's first purchase in each.

    A buyer supports a sequence if those first purchases have strictly increasing timestamps. Infrequent
    categories are filtered out before each buyer's sequence is built, which keeps it short.
    """
    purchases = events.filter(
        is_action(BUY) & has_valid_fields("user_id", "category", "timestamp")
    )
    first_purchases = materialize(
        purchases.groupBy("user_id", "category").agg(
            F.min("timestamp").alias("entered")
        )
    )
    min_support_count = max(
        min_buyers,
        math.ceil(first_purchases.select("user_id").distinct().count() * min_share),
    )
    frequent_categories = (
        first_purchases.groupBy("category")
        .count()
        .filter(F.col("count") >= min_support_count)
        .select("category")
    )
    sequences, metrics = materialize_and_measure(
        SaltedRows(first_purchases, ["category"])
        .join(frequent_categories, "left_semi")
        .repartition("user_id")
        .groupBy("user_id", "entered")
        .agg(F.collect_list("category").alias("together"))
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("entered", "together")))[
                "together"
            ].alias("sequence")
        ),
        size=F.count("*"),
    )
    if metrics["size"] < min_support_count:
        return empty_dataframe(
            events.sparkSession, "categories array<string>, buyers bigint"
        )
    prefix_span = PrefixSpan(
        minSupport=(min_support_count - 0.5) / metrics["size"],
        maxPatternLength=max_length,
        maxLocalProjDBSize=_MAX_LOCAL_SEQUENCE_ITEMS,
    )
    patterns = prefix_span.findFrequentSequentialPatterns(sequences).withColumn(
        "categories", F.flatten("sequence")
    )
    has_only_singletons = F.size("categories") == F.size("sequence")
    return patterns.filter(has_only_singletons & (F.size("sequence") >= 2)).select(
        "categories", F.col("freq").alias("buyers")
    )


def category_removal_effect(events: DataFrame) -> DataFrame:
    """Compute each category's removal effect: the share of purchases lost if journeys ended on entering it.

    A journey is a user's clicks up to a purchase, or up to their last click. Transitions between
    categories are modelled as a Markov chain. The conversion lost by removing a category is the
    probability of reaching it times the probability of a purchase from there. The probability of
    reaching it is its clicks per journey divided by the expected visits of a walk that starts there.
    """
    transition_count = F.col("moves")
    transitions, totals = materialize_and_measure(
        journey_transitions(events),
        journeys=F.sum(F.when(~has_valid_fields("source"), transition_count)),
        purchases=F.sum(
            F.when(~has_valid_fields("target"), transition_count).otherwise(0)
        ),
    )
    states = transitions.filter(has_valid_fields("target")).groupBy(
        F.col("target").alias("state")
    )
    states = states.agg(
        F.sum(transition_count).alias("clicks"), *build_sum_aggs("journeys")
    )
    chain = transitions.drop("journeys").join(
        states.withColumnRenamed("state", "source"), "source"
    )
    absorption = compute_absorption(
        chain.select(
            "source", "target", (transition_count / F.col("clicks")).alias("chance")
        )
    )
    purchases = F.lit(totals["purchases"]).cast("double")
    lost_purchases = F.least(
        F.coalesce(
            F.col("clicks") / F.col("visits") * F.col("goal_chance"), F.lit(0.0)
        ),
        purchases,
    )
    return states.join(absorption, "state", "left").select(
        F.col("state").alias("category"),
        "journeys",
        ((purchases - lost_purchases) / totals["journeys"]).alias("conversion_without"),
        F.try_divide(lost_purchases, purchases).alias("removal_effect"),
    )


def journey_transitions(events: DataFrame) -> DataFrame:
    """Count transitions between categories as `moves`. A null source is a journey's start, a null target a purchase.

    Each journey that visits a target is counted in `journeys` on exactly one of that target's rows.
    """

    def count_transitions(rows: DataFrame, hot: bool) -> DataFrame:
        steps = with_running_aggregates(
            rows.distinct(),
            ["user_id"],
            ["timestamp", "is_buy", "category"],
            sums={"journey": F.col("is_buy").cast("int")},
            lasts={"previous": F.struct("is_buy", "category")},
            slice_by=time_slice(hot),
        )
        source = F.when(~F.col("previous.is_buy"), F.col("previous.category")).alias(
            "source"
        )
        target = F.when(~F.col("is_buy"), F.col("category")).alias("target")
        per_journey = (
            steps.groupBy("user_id", "journey", source, target)
            .count()
            .filter(has_valid_fields("source") | has_valid_fields("target"))
        )
        row_number = F.row_number().over(
            Window.partitionBy("user_id", "journey", "target").orderBy("source")
        )
        return per_journey.select(
            "source", "target", "count", (row_number == 1).alias("counts_journey")
        )

    valid_events = events.filter(
        is_action(CLICK, BUY) & has_valid_fields("user_id", "timestamp", "category")
    )
    rows = valid_events.select(
        "user_id", "timestamp", is_action(BUY).alias("is_buy"), "category"
    )
    return (
        apply_with_skew_handling(rows, ["user_id"], count_transitions)
        .groupBy("source", "target")
        .agg(
            F.sum("count").alias("moves"),
            F.count_if("counts_journey").alias("journeys"),
        )
    )
