"""Churn prediction for recently active users."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.clock import DAY, date_to_epoch_day, event_day
from shoptrail.functions.events import has_valid_fields
from shoptrail.models import classifier
from shoptrail.workspace import materialize

_REG_PARAM = 1e-2


def predict_churn(
    events: DataFrame, as_of: date, horizon_days: int = 14, history_days: int = 28
) -> DataFrame:
    """Predict the churn `probability` of users active in the `horizon_days` before `as_of`.

    Churn means no activity in the next `horizon_days`. The training cutoff is one horizon earlier, so the model
    sees no data from `as_of` onward. `churned` is the observed outcome, limited to the period `events` covers.
    """
    as_of_day = date_to_epoch_day(as_of)
    cutoffs = [as_of_day - horizon_days, as_of_day]
    day, cutoff = F.col("day"), F.col("cutoff")
    in_time_range = F.col("timestamp").between(
        (cutoffs[0] - history_days) * DAY, (as_of_day + horizon_days) * DAY - 1
    )

    def before_cutoff(value: Column) -> Column:
        return F.when(day < cutoff, value)

    user_features = materialize(
        events.filter(has_valid_fields("user_id") & in_time_range)
        .groupBy("user_id", event_day().alias("day"))
        .agg(F.count("*").alias("events"), F.max("timestamp").alias("last_time"))
        .withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .filter(day.between(cutoff - history_days, cutoff + horizon_days - 1))
        .groupBy("user_id", cutoff)
        .agg(
            F.min(before_cutoff(cutoff - F.col("last_time") / DAY)).alias(
                "days_silent"
            ),
            F.max(before_cutoff(cutoff - day)).alias("days_known"),
            F.count(before_cutoff(day)).alias("active_days"),
            F.sum(before_cutoff(F.col("events"))).alias("events"),
            F.bool_and(day < cutoff).alias("churned"),
        )
        .filter(F.col("days_silent") <= horizon_days)
    )
    model = classifier.fit(
        user_features.filter(cutoff < as_of_day),
        _feature_columns(),
        F.col("churned"),
        _REG_PARAM,
    )
    probability = classifier.predict_probability(model, _feature_columns()).alias(
        "probability"
    )
    return user_features.filter(cutoff == as_of_day).select(
        "user_id", "churned", probability
    )


def _feature_columns() -> list[Column]:
    # Inactivity is a stronger signal for frequent visitors. Adding three days smooths the rate for new users.
    visit_rate = F.col("active_days") / (F.col("days_known") - F.col("days_silent") + 3)
    missed_visits = F.col("days_silent") * visit_rate
    return [
        F.log1p(value)
        for value in ("days_silent", "active_days", "events", missed_visits)
    ]
