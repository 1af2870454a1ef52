"""Most clicked items per sliding window, restated when late clicks arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.analyses.items import hot_items, window_clicks
from shoptrail.functions.clock import HOUR, seconds_to_date, event_date, period_number
from shoptrail.functions.events import has_valid_fields, is_action
from shoptrail.incremental.deliveries import MaintainedResult
from shoptrail.incremental.messages import event_hour, expand_to_adjacent_hours
from shoptrail.schema import CLICK, MESSAGE_COLUMNS, MESSAGE_SCHEMA
from shoptrail.sources.stored import Journal, KeyedTable

_CLICKS_SCHEMA = f"{MESSAGE_SCHEMA}, hour bigint, event_date date"
_RANKING_SCHEMA = (
    "start_date date, window_start bigint, rank int, item_id string, click_count bigint"
)


class HotItems(MaintainedResult):
    """The top `n` items by clicks in one-hour windows that slide every 15 minutes.

    Counts only increase, so the only candidates are a window's previous top items and the newly clicked items.
    Only the latter are recounted, from the hour before each new click through the hour after it.
    """

    def __init__(self, spark: SparkSession, folder: str, n: int = 3):
        super().__init__(spark, folder)
        self._n = n
        self._clicks = Journal(
            spark, f"{folder}/clicks", _CLICKS_SCHEMA, "event_date", F.col("hour")
        )
        keys = ["start_date", "window_start", "rank"]
        start_hour = period_number("window_start", HOUR)
        self._ranking = KeyedTable(
            spark, f"{folder}/ranking", _RANKING_SCHEMA, keys, "start_date", start_hour
        )

    def result(self) -> DataFrame:
        """Return the ranking for every window with at least one click."""
        return self._ranking.read().drop("start_date")

    def _take_in(self, messages: DataFrame, delivery: int) -> None:
        """Append previously unseen clicks and re-rank the affected windows."""
        clicks = messages.filter(
            is_action(CLICK) & has_valid_fields("item_id", "timestamp")
        ).select(*MESSAGE_COLUMNS)
        new_clicks = self._clicks.add(
            clicks.withColumns({"hour": event_hour(), "event_date": event_date()}),
            delivery,
        )

        adjacent_clicks = self._clicks.read(
            near=expand_to_adjacent_hours(new_clicks).withColumn("hour", event_hour()),
            on=["item_id", "hour"],
        )
        windows = (
            window_clicks(new_clicks)
            .select("window_start", seconds_to_date("window_start").alias("start_date"))
            .distinct()
        )
        stored_ranking = self._ranking.read(delivery, near=windows).drop("start_date")
        # An item with no new click in a window may be only partially recounted, so max() keeps its stored count.
        candidates = (
            window_clicks(adjacent_clicks)
            .unionByName(stored_ranking.drop("rank"))
            .groupBy("window_start", "item_id")
            .agg(F.max("click_count").alias("click_count"))
        )
        self._ranking.write(
            hot_items(candidates, self._n).join(windows, "window_start"), delivery
        )
