"""Item category history (SCD Type 2), restated as late events arrive."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.clock import day_to_date, event_date
from shoptrail.functions.events import has_valid_fields
from shoptrail.incremental.deliveries import BackfillableResult
from shoptrail.incremental.messages import MessageDeduplicator
from shoptrail.operators.narrowing import bloom_filter_rows
from shoptrail.operators.skew import repartition_by_row_count
from shoptrail.sources.stored import KeyedTable, CounterTable, hash_slot
from shoptrail.workspace import materialize_and_measure, release_materialized

_PERIODS_SCHEMA = (
    "item_id string, periods array<struct<valid_from: date, category: string>>"
)

# At most this fraction of a batch's items, those with the oldest events, have their full history recomputed.
_LATE_ITEM_FRACTION = 0.02

# Above this many items, a batch touches nearly every bucket, so bucket pruning is not worth the extra pass.
_FEW_ITEMS = 5000


class CategoryHistory(BackfillableResult):
    """Validity periods per item, each a maximal run of dates with the same most frequent category.

    Ties go to the category that sorts first, and dates without events do not end a period. An item's periods
    (at most one per date) are stored in a single row, so an upsert leaves no stale periods behind.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        keys = ["item_id string", "event_date date", "category string"]
        self._seen = MessageDeduplicator(spark, f"{folder}/messages")
        self._counts = CounterTable(
            spark, f"{folder}/counts", keys, ["events"], hashed=["item_id"]
        )
        self._items = KeyedTable(
            spark,
            f"{folder}/periods",
            _PERIODS_SCHEMA,
            ["item_id"],
            slot=hash_slot("item_id"),
        )

    def result(self) -> DataFrame:
        """Return one row per period, with a one-based `version`. `valid_to` is the next period's start, or null."""
        periods = self._items.read().select(
            "*", F.posexplode("periods").alias("place", "period")
        )
        version = F.col("place") + 1
        valid_to = F.get("periods.valid_from", version).alias("valid_to")
        return periods.select(
            "item_id",
            version.alias("version"),
            "period.category",
            "period.valid_from",
            valid_to,
        )

    def _take_in_history(self, events: DataFrame, delivery: int) -> None:
        """Backfill validity periods from historical events."""
        self._seen.admit_none(delivery)
        self._restate(_filter_categorized_events(events), delivery)

    def _take_in(self, messages: DataFrame, delivery: int) -> None:
        """Deduplicate the messages and recompute validity periods for the affected items."""
        self._restate(
            self._seen.admit(_filter_categorized_events(messages), delivery), delivery
        )

    def _restate(self, events: DataFrame, delivery: int) -> None:
        increments = events.withColumns(
            {"event_date": event_date(), "events": F.lit(1)}
        )
        if delivery == 0:
            updated_df = self._counts.add(increments, delivery)
            self._items.write(
                _build_validity_periods(
                    _leaders(
                        repartition_by_row_count(
                            updated_df, ["item_id"], updated_df.count()
                        )
                    )
                ),
                delivery,
            )
            return
        changes, batch_stats = _summarize_changes(increments)
        pruning_keys = changes if batch_stats["items"] <= _FEW_ITEMS else None
        cutoff = day_to_date(F.lit(batch_stats["usual_day"]))

        # Scan the stored counts once and reuse them to update both the counts and the periods.
        stored_df = self._counts.read(
            pruning_keys,
            delivery,
            sift=lambda df: _filter_affected_counts(df, changes, cutoff),
        )
        stored_df, stored_stats = materialize_and_measure(stored_df, size=F.count("*"))
        updated_df = self._counts.add(increments, delivery, stored_df)
        # Counts only increase, so stale rows in the union cannot change a date's top category.
        counts = stored_df.unionByName(updated_df.select(*stored_df.columns))
        top_categories = _leaders(
            repartition_by_row_count(
                counts, ["item_id"], stored_stats["size"] + batch_stats["events"]
            )
        )

        stored_periods = self._items.read(
            delivery,
            pruning_keys,
            sift=lambda df: bloom_filter_rows(df, changes.select("item_id")),
        )
        period_starts = stored_periods.select(
            "item_id", F.inline("periods"), F.lit(False).alias("restated")
        )
        item_dates = (
            top_categories.withColumn("restated", F.lit(True))
            .unionByName(period_starts)
            .join(changes, "item_id")
        )
        self._items.write(
            _build_validity_periods(
                item_dates.filter(
                    F.col("restated") | (F.col("valid_from") < F.col("since"))
                )
            ),
            delivery,
        )
        release_materialized(changes, stored_df)


def _summarize_changes(events: DataFrame) -> tuple[DataFrame, dict]:
    """Materialize each item's earliest event date (`since`) and collect batch metrics.

    The metrics are the `items` and `events` counts and `usual_day`, the cutoff before which an item counts as late.
    """
    return materialize_and_measure(
        events.groupBy("item_id").agg(
            F.min("event_date").alias("since"), F.count("*").alias("events")
        ),
        items=F.count("*"),
        events=F.coalesce(F.sum("events"), F.lit(0)),
        usual_day=F.percentile_approx(F.unix_date("since"), _LATE_ITEM_FRACTION),
    )


def _filter_affected_counts(
    counts: DataFrame, changes: DataFrame, cutoff: Column
) -> DataFrame:
    """Keep at least each changed item's counts from `since` onward. Only late items need those before `cutoff`."""
    is_old_flags = F.when(F.col("since") < cutoff, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    filter_keys = changes.select("item_id", F.explode(is_old_flags).alias("is_old"))
    return bloom_filter_rows(
        counts.withColumn("is_old", F.col("event_date") < cutoff), filter_keys
    ).drop("is_old")


def _leaders(counts: DataFrame) -> DataFrame:
    """Return the most frequent `category` per item and date, with the date aliased to `valid_from`."""
    top_category = F.min(F.struct(-F.col("events"), "category"))["category"].alias(
        "category"
    )
    return counts.groupBy("item_id", F.col("event_date").alias("valid_from")).agg(
        top_category
    )


def _build_validity_periods(item_dates: DataFrame) -> DataFrame:
    """Collapse each item's dated categories into `periods`. The input must include every period's start date."""
    prev_category = F.lag("category").over(
        Window.partitionBy("item_id").orderBy("valid_from")
    )
    period_starts = item_dates.withColumn(
        "goes_on", prev_category.eqNullSafe(F.col("category"))
    ).filter(~F.col("goes_on"))
    periods = F.sort_array(F.collect_list(F.struct("valid_from", "category"))).alias(
        "periods"
    )
    return period_starts.groupBy("item_id").agg(periods)


def _filter_categorized_events(events: DataFrame) -> DataFrame:
    return events.filter(has_valid_fields("item_id", "category", "timestamp"))
