"""Incrementally updated day-2 retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.analyses.retention import (
    compute_retention,
    user_active_days,
    with_retention_rate,
)
from shoptrail.functions.clock import explode_date_range, event_date
from shoptrail.functions.events import has_valid_fields
from shoptrail.incremental.deliveries import BackfillableResult
from shoptrail.sources.stored import Journal, CounterTable, hash_slot


class Retention(BackfillableResult):
    """Maintain active dates per user, and active and retained user counts per date.

    A new active date updates the counts for that date, and for the next date if the user was also
    active then. This only requires reading the user's adjacent dates.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        schema = "user_id string, active_date date"
        counters = ["current_active_user", "retained_user"]
        self._active = Journal(
            spark,
            f"{state_dir}/active_days",
            schema,
            "active_date",
            hash_slot("user_id"),
        )
        self._dates = CounterTable(
            spark,
            f"{state_dir}/retention",
            ["active_date date"],
            counters,
            derive=with_retention_rate,
        )

    def result(self) -> DataFrame:
        """Return the active user count, retained user count and retention rate for each date."""
        return self._dates.read()

    def _take_in_history(self, events: DataFrame, batch_id: int) -> None:
        """Backfill active days and retention counts from historical events."""
        self._dates.add(
            compute_retention(self._active.write(user_active_days(events), batch_id)),
            batch_id,
        )

    def _take_in(self, messages: DataFrame, batch_id: int) -> None:
        """Record the batch's new active days and update the counts for each of those dates and the day after."""
        new_days = self._active.add(
            messages.select("user_id", event_date().alias("active_date")), batch_id
        )
        lookup_keys = new_days.withColumn(
            "active_date", explode_date_range("active_date", back=1, ahead=1)
        )
        nearby_days = self._active.read(near=lookup_keys, on=["user_id"])

        # Count a retained user once, in the batch that completes the pair of consecutive days.
        user_window = Window.partitionBy("user_id").orderBy("active_date")
        is_consecutive = (
            F.datediff("active_date", F.lag("active_date").over(user_window)) == 1
        )
        completes_pair = is_consecutive & (
            F.greatest("delivery", F.lag("delivery").over(user_window)) == batch_id
        )
        deltas = (
            nearby_days.withColumns(
                {"is_new": F.col("delivery") == batch_id, "is_retained": completes_pair}
            )
            .filter(F.col("is_new") | F.col("is_retained"))
            .groupBy("active_date")
            .agg(
                F.count_if(has_valid_fields("user_id") & F.col("is_new")).alias(
                    "current_active_user"
                ),
                F.count_if(has_valid_fields("user_id") & F.col("is_retained")).alias(
                    "retained_user"
                ),
            )
        )
        self._dates.add(deltas, batch_id)
