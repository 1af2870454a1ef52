"""Purchase analyses: time to purchase, cart abandonment, refunds and click attribution."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.clock import DAY, HOUR, WEEK, period_number
from shoptrail.functions.events import has_valid_fields, is_action
from shoptrail.functions.ratios import percent
from shoptrail.operators.ranking import exact_quantiles
from shoptrail.operators.running import with_running_aggregates, time_slice
from shoptrail.operators.skew import apply_with_skew_handling
from shoptrail.schema import BUY, CART, CLICK, COLLECT, PATH_KEYS, REFUND


def time_to_purchase(events: DataFrame) -> DataFrame:
    """Summarize, per category, the seconds from a user's first click on an item to their next purchase of it."""
    valid_events = events.filter(has_valid_fields(*PATH_KEYS, "timestamp")).withColumn(
        "path", F.struct(*PATH_KEYS, "category")
    )
    first_clicks = (
        valid_events.filter(is_action(CLICK))
        .groupBy("path")
        .agg(F.min("timestamp").alias("click_time"))
    )
    purchases = (
        valid_events.filter(is_action(BUY)).select("path", "timestamp").distinct()
    )
    delay = F.col("timestamp") - F.col("click_time")
    delays = (
        purchases.join(first_clicks, "path")
        .filter(delay >= 0)
        .groupBy("path")
        .agg(F.min(delay).alias("delay"))
    )
    quantiles = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}
    delay_stats = exact_quantiles(
        delays.select("path.category", "delay"), "category", "delay", quantiles
    )
    return delay_stats.withColumnsRenamed({"size": "purchases", "mean": "mean_seconds"})


def flag_conversions(
    events: DataFrame, start_action: str, goal_action: str, within: int
) -> DataFrame:
    """Return distinct `start_action` events (user_id, item_id, timestamp) with a `followed` conversion flag.

    An event converts if a `goal_action` event for the same user and item occurs 0 to `within` seconds later.
    Events are bucketed into periods of that length. Only the last goal in the same period and the first
    goal in the next need checking, so one aggregation is enough and each group holds at most one value
    per second of its period.
    """
    event_time = F.col("timestamp")
    event_period = period_number(event_time, within)
    periods = F.when(
        is_action(goal_action), F.array(event_period - 1, event_period)
    ).otherwise(F.array(event_period))
    period_summaries = (
        events.filter(
            is_action(start_action, goal_action)
            & has_valid_fields(*PATH_KEYS, "timestamp")
        )
        .withColumn("period", F.explode(periods))
        .groupBy(*PATH_KEYS, "period")
        .agg(
            F.collect_set(F.when(is_action(start_action), event_time)).alias("starts"),
            F.max(
                F.when(
                    is_action(goal_action) & (event_period == F.col("period")),
                    event_time,
                )
            ).alias("last_goal"),
            F.min(F.when(event_period > F.col("period"), event_time)).alias(
                "next_goal"
            ),
        )
    )
    is_converted = (F.col("last_goal") >= event_time) | (
        F.col("next_goal") <= event_time + within
    )
    start_events = period_summaries.withColumn("timestamp", F.explode("starts"))
    return start_events.select(
        *PATH_KEYS, event_time, F.coalesce(is_converted, F.lit(False)).alias("followed")
    )


def cart_outcomes(events: DataFrame, within: int = DAY) -> DataFrame:
    """Return distinct cart events (user_id, item_id, cart_time), flagged `bought` if purchased `within` seconds."""
    return flag_conversions(events, CART, BUY, within).toDF(
        *PATH_KEYS, "cart_time", "bought"
    )


def cart_abandonment(events: DataFrame, within: int = DAY) -> DataFrame:
    """Return the cart event count per item and the percentage not followed by a purchase `within` seconds."""
    return (
        cart_outcomes(events, within)
        .groupBy("item_id")
        .agg(
            F.count("*").alias("carts"), F.count_if(~F.col("bought")).alias("abandoned")
        )
        .withColumn("abandonment_rate", percent("abandoned", "carts"))
    )


def favourite_conversion(events: DataFrame, within: int = WEEK) -> DataFrame:
    """Return the favourite count per item and the percentage followed by a purchase `within` seconds."""
    favourites = flag_conversions(events, COLLECT, BUY, within)
    return _aggregate_item_conversion(favourites).toDF(
        "item_id", "favourites", "bought", "favourite_conversion_rate"
    )


def item_refund_rates(events: DataFrame, within: int = 2 * WEEK) -> DataFrame:
    """Return the distinct purchase count per item and the percentage refunded `within` seconds.

    Each distinct refund matches at most one purchase: the buyer's latest unmatched purchase of that item.
    Matching is therefore LIFO, with each refund paired to the last purchase at the same stack depth.
    """

    def match_refunds(df: DataFrame, is_skewed: bool) -> DataFrame:
        order_by = ["timestamp", "is_refund"]
        is_refund = F.col("is_refund")
        event_time = F.col("timestamp")
        depth_delta = {"depth": F.when(is_refund, -1).otherwise(1)}
        with_depth = with_running_aggregates(
            df.distinct(),
            PATH_KEYS,
            order_by,
            sums=depth_delta,
            slice_by=time_slice(is_skewed),
        )
        with_depth = with_depth.withColumn(
            "depth", F.col("depth") - is_refund.cast("int")
        )
        purchase_time = {"bought_at": F.when(~is_refund, event_time)}
        matched = with_running_aggregates(
            with_depth,
            [*PATH_KEYS, "depth"],
            order_by,
            lasts=purchase_time,
            slice_by=time_slice(is_skewed),
        )
        return matched.select(
            "item_id",
            is_refund,
            (is_refund & (event_time - F.col("bought_at") <= within)).alias("settles"),
        )

    valid_events = events.filter(
        is_action(BUY, REFUND) & has_valid_fields(*PATH_KEYS, "timestamp")
    )
    return (
        apply_with_skew_handling(
            valid_events.select(
                *PATH_KEYS, "timestamp", is_action(REFUND).alias("is_refund")
            ),
            PATH_KEYS,
            match_refunds,
        )
        .groupBy("item_id")
        .agg(
            F.count_if(~F.col("is_refund")).alias("purchases"),
            F.count_if("settles").alias("refunded"),
        )
        .filter(F.col("purchases") > 0)
        .withColumn("refund_rate", percent("refunded", "purchases"))
    )


def last_click_attribution(events: DataFrame, within: int = DAY) -> DataFrame:
    """Count purchases by the item the buyer last clicked, at most `within` seconds before the purchase.

    Ties between clicks in the same second are broken by the smallest item_id. Purchases with no
    qualifying click are attributed to a null item_id.
    """

    def attribute_purchases(df: DataFrame, is_skewed: bool) -> DataFrame:
        # Collapse each second's clicks into one row with a null `bought`, which sorts before that second's purchases.
        per_second = df.groupBy(
            "user_id",
            "timestamp",
            F.when(F.col("is_buy"), F.col("item_id")).alias("bought"),
        ).agg(F.min("item_id").alias("item_id"), F.count("*").alias("events"))
        click = F.when(~has_valid_fields("bought"), F.struct("timestamp", "item_id"))
        order_by = ["timestamp", "bought"]
        with_last_click = with_running_aggregates(
            per_second,
            ["user_id"],
            order_by,
            lasts={"click": click},
            slice_by=time_slice(is_skewed),
        )
        attributed_item = F.when(
            F.col("timestamp") - F.col("click.timestamp") <= within,
            F.col("click.item_id"),
        )
        return with_last_click.filter(has_valid_fields("bought")).select(
            attributed_item.alias("item_id"), "bought", "events"
        )

    valid_events = events.filter(
        is_action(CLICK, BUY) & has_valid_fields(*PATH_KEYS, "timestamp")
    )
    attributions = apply_with_skew_handling(
        valid_events.select(*PATH_KEYS, "timestamp", is_action(BUY).alias("is_buy")),
        ["user_id"],
        attribute_purchases,
    )
    return attributions.groupBy("item_id").agg(
        F.sum("events").alias("credited_buys"),
        F.sum(
            F.when(F.col("bought") == F.col("item_id"), F.col("events")).otherwise(0)
        ).alias("same_item_buys"),
    )


def match_clicks_to_buys(
    clicks: DataFrame, purchases: DataFrame, within: int = HOUR
) -> DataFrame:
    """Join clicks (click_time) to the same user's purchases of the item (buy_time) up to `within` seconds later.

    The join key includes a time bucket of that length, so each click is only compared with nearby purchases.
    """
    purchase_period = period_number("buy_time", within)
    return (
        clicks.withColumn("period", period_number("click_time", within))
        .join(
            purchases.withColumn(
                "period", F.explode(F.array(purchase_period - 1, purchase_period))
            ),
            [*PATH_KEYS, "period"],
        )
        .withColumn("delay_seconds", F.col("buy_time") - F.col("click_time"))
        .filter(F.col("delay_seconds").between(0, within))
        .drop("period")
    )


def _aggregate_item_conversion(start_events: DataFrame) -> DataFrame:
    total = F.count("*")
    converted = F.count_if("followed")
    return start_events.groupBy("item_id").agg(
        total, converted, percent(converted, total)
    )
