"""Predict the probability that an add-to-cart event converts to a purchase within a day."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.analyses.purchases import cart_outcomes
from shoptrail.functions.clock import MINUTE
from shoptrail.functions.events import (
    build_action_count_aggs,
    has_valid_fields,
    is_action,
)
from shoptrail.models import classifier
from shoptrail.operators.narrowing import bloom_filter_rows
from shoptrail.operators.running import with_running_aggregates, time_slice
from shoptrail.operators.skew import repartition_by_row_count, apply_with_skew_handling
from shoptrail.schema import CART, FUNNEL_STEPS, MESSAGE_COLUMNS, PATH_KEYS
from shoptrail.workspace import materialize

_REG_PARAM = 1e-3
_RECENT_WINDOW_SECONDS = 30 * MINUTE


def build_cart_features(events: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Return each distinct cart event with its `bought` label and user activity features from strictly earlier seconds.

    `only` (user_id, item_id, cart_time) restricts the output rows. Other carts still contribute to the features.
    """

    def compute_prior_activity(df: DataFrame, is_skewed: bool) -> DataFrame:
        per_second = df.groupBy("user_id", "timestamp").agg(
            *build_action_count_aggs(*FUNNEL_STEPS)
        )
        count_columns = per_second.columns[2:]
        cumulative = with_running_aggregates(
            per_second,
            ["user_id"],
            ["timestamp"],
            sums={f"earlier_{name}": F.col(name) for name in count_columns},
            lasts={
                f"last_{name}": F.when(F.col(name) > 0, F.col("timestamp"))
                for name in ("collects", "buys")
            },
            slice_by=time_slice(is_skewed),
        )
        return (
            cumulative.filter(F.col("carts") > 0)
            .drop(*count_columns)
            .withColumnRenamed("timestamp", "cart_time")
        )

    funnel_events = events.filter(
        is_action(*FUNNEL_STEPS) & has_valid_fields("user_id", "timestamp")
    )
    activity = apply_with_skew_handling(
        funnel_events.select("user_id", "timestamp", "action"),
        ["user_id"],
        compute_prior_activity,
    )
    join_keys = ["user_id", "cart_time"]
    cart_count = funnel_events.filter(is_action(CART)).count()
    outcomes = (
        cart_outcomes(events)
        if only is None
        else cart_outcomes(events).join(only, only.columns, "left_semi")
    )
    return repartition_by_row_count(outcomes, join_keys, cart_count).join(
        repartition_by_row_count(activity, join_keys, cart_count), join_keys
    )


def train(cart_features: DataFrame) -> LogisticRegressionModel:
    """Train on the output of `build_cart_features`. Carts must be at least a day old so their labels are final."""
    return classifier.fit(
        cart_features, _feature_columns(), F.col("bought"), _REG_PARAM
    )


def score(model: LogisticRegressionModel, cart_features: DataFrame) -> DataFrame:
    """Predict the purchase `probability` for each cart from `build_cart_features`."""
    probability = classifier.predict_probability(model, _feature_columns()).alias(
        "probability"
    )
    return cart_features.select(
        "user_id", "item_id", "cart_time", "bought", probability
    )


def score_feed(model_path: str, history: DataFrame, feed: DataFrame) -> DataFrame:
    """Score the feed's carts with the model at `model_path`, building features from both `history` and `feed`."""
    feed_events = materialize(
        feed.select(*MESSAGE_COLUMNS).distinct().drop("message_id")
    )
    carts = feed_events.filter(is_action(CART)).select(
        *PATH_KEYS, F.col("timestamp").alias("cart_time")
    )
    events = bloom_filter_rows(history, carts.select("user_id")).unionByName(
        feed_events
    )
    return score(
        LogisticRegressionModel.load(model_path),
        build_cart_features(events, only=carts.distinct()),
    )


def _feature_columns() -> list[Column]:
    # On a log scale, any ratio between the counts, such as purchases per cart, is a linear combination.
    log_counts = [F.log1p(f"earlier_{action}s") for action in FUNNEL_STEPS]
    recency_flags = [
        F.col("cart_time") - F.col(name) <= _RECENT_WINDOW_SECONDS
        for name in ("last_collects", "last_buys")
    ]
    return [
        *log_counts,
        *(F.coalesce(flag, F.lit(False)).cast("double") for flag in recency_flags),
    ]
