"""Anomaly detection for accounts such as bots, resellers and shared logins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.clock import (
    DAY,
    MINUTE,
    local_epoch_seconds,
    period_number,
    period_start,
)
from shoptrail.functions.events import (
    build_action_count_aggs,
    has_valid_fields,
    build_sum_aggs,
)
from shoptrail.operators.skew import apply_with_skew_handling
from shoptrail.schema import BUY, CLICK
from shoptrail.workspace import materialize

# Interquartile range (IQR) of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

# Floor on the log-scale standard deviation, so differences under about 20% are never anomalous, even at low variance.
_MIN_STDDEV = 0.2

# Pseudo-count of events used to smooth each account's action mix toward the average mix.
_PRIOR_EVENTS = 20


def unusual_user_scores(events: DataFrame) -> DataFrame:
    """Return each account's metrics, its anomaly scores for pace, breadth and action mix, and an overall `score`.

    Each metric is log-transformed and converted to a robust z-score using the median and IQR, so
    outliers cannot shift the baseline. Pace and breadth are scored only when high, while the mix is
    scored in both directions. `score` is the Euclidean norm of the three, and `main_reason` names
    the largest. Scores above about 5 are worth reviewing.
    """
    valid_events = events.filter(has_valid_fields("user_id")).select(
        "user_id", "item_id", "action", "timestamp"
    )
    accounts = materialize(
        apply_with_skew_handling(
            valid_events, ["user_id"], lambda df, _: _compute_account_metrics(df)
        )
    )
    mean_shares = accounts.agg(
        *(
            F.avg(F.col(name) / F.col("events")).alias(name)
            for name in ("clicks", "buys")
        )
    ).first()

    def log_odds(name: str) -> Column:
        prior_share = min(max(mean_shares[name] or 0.0, 0.01), 0.99)
        other_count = F.col("events") - F.col(name)
        return F.log(
            (F.col(name) + _PRIOR_EVENTS * prior_share)
            / (other_count + _PRIOR_EVENTS * (1 - prior_share))
        )

    metrics = {
        "peak": F.log1p("peak_events"),
        "daily": F.log1p(F.col("events") / F.greatest("active_days", F.lit(1))),
        "seen": F.log1p("items"),
        "bought": F.log1p("bought_items"),
        "clicking": log_odds("clicks"),
        "buying": log_odds("buys"),
    }
    quartiles = accounts.agg(
        *(F.percentile_approx(value, [0.25, 0.5, 0.75]) for value in metrics.values())
    ).first()
    z_scores = {
        name: _robust_z_score(value, *(bounds or (0, 0, 0)))
        for (name, value), bounds in zip(metrics.items(), quartiles)
    }
    subscores = {
        "pace": F.greatest(z_scores["peak"], z_scores["daily"], F.lit(0.0)),
        "breadth": F.greatest(z_scores["seen"], z_scores["bought"], F.lit(0.0)),
        "mix": F.greatest(F.abs(z_scores["clicking"]), F.abs(z_scores["buying"])),
    }
    scored = accounts.withColumns(
        {f"{name}_score": value for name, value in subscores.items()}
    )
    reasons = [
        F.struct(F.col(f"{name}_score").alias("size"), F.lit(name).alias("name"))
        for name in subscores
    ]
    overall_score = F.sqrt(sum(F.col(f"{name}_score") ** 2 for name in subscores))
    return scored.withColumns(
        {"score": overall_score, "main_reason": F.greatest(*reasons)["name"]}
    )


def _compute_account_metrics(events: DataFrame) -> DataFrame:
    """Compute each account's event, item and active-day counts, and its peak event count per clock minute."""
    per_item = events.groupBy("user_id", "item_id").agg(
        F.count("*").alias("events"), *build_action_count_aggs(CLICK, BUY)
    )
    totals = per_item.groupBy("user_id").agg(
        *build_sum_aggs("events", "clicks", "buys"),
        F.count("item_id").alias("items"),
        F.count_if(has_valid_fields("item_id") & (F.col("buys") > 0)).alias(
            "bought_items"
        ),
    )
    per_minute = events.groupBy(
        "user_id", period_start(local_epoch_seconds(), MINUTE).alias("minute")
    ).count()
    daily_peaks = per_minute.groupBy(
        "user_id", period_number("minute", DAY).alias("day")
    ).agg(F.max("count").alias("peak"))
    pace_metrics = daily_peaks.groupBy("user_id").agg(
        F.count("day").alias("active_days"),
        F.max(F.when(has_valid_fields("day"), F.col("peak")).otherwise(0)).alias(
            "peak_events"
        ),
    )
    return totals.join(pace_metrics, "user_id")


def _robust_z_score(value: Column, q1: float, median: float, q3: float) -> Column:
    return (value - median) / max((q3 - q1) / _IQR_PER_STDDEV, _MIN_STDDEV)
