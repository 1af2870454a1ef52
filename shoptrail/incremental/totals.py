"""Running totals without deduplication. Each batch is aggregated and added to the stored totals."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analyses.counts import action_totals
from shoptrail.analyses.quality import hourly_arrivals
from shoptrail.analyses.web_traffic import daily_video_traffic
from shoptrail.functions.clock import seconds_to_date
from shoptrail.incremental.deliveries import MaintainedResult
from shoptrail.sources.stored import CounterTable
from shoptrail.workspace import materialize, release_materialized


class ActionTotals(MaintainedResult):
    """Maintain event counts per action."""

    recognises_repeats = False

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self._totals = CounterTable(
            spark, f"{state_dir}/totals", ["action string"], ["total_count"]
        )

    def result(self) -> DataFrame:
        """Return the total event count for each action."""
        return self._totals.read()

    def _take_in(self, events: DataFrame, batch_id: int) -> None:
        self._totals.add(action_totals(events), batch_id)


class VideoTraffic(MaintainedResult):
    """Maintain request counts and total traffic per date and video."""

    recognises_repeats = False

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        keys = ["request_date date", "video_id string"]
        counters = ["request_count", "total_traffic"]
        self._totals = CounterTable(
            spark, f"{state_dir}/totals", keys, counters, date="request_date"
        )

    def result(self) -> DataFrame:
        """Return the totals for each date and video."""
        return self._totals.read()

    def _take_in(self, requests: DataFrame, batch_id: int) -> None:
        # CounterTable.add evaluates its input twice, so materialize it to avoid reparsing the logs.
        deltas = materialize(daily_video_traffic(requests))
        self._totals.add(deltas, batch_id)
        release_materialized(deltas)


class FeedHealth(MaintainedResult):
    """Maintain the feed's `hourly_arrivals` metrics, handling late and out-of-order files."""

    recognises_repeats = False

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        keys = ["arrival_date date", "hour_start bigint"]
        counters = ["received", "untimed", "over_an_hour_late", "over_a_day_late"]
        self._hours = CounterTable(
            spark,
            f"{state_dir}/totals",
            keys,
            counters,
            maxima=["longest_delay"],
            date="arrival_date",
        )

    def result(self) -> DataFrame:
        """Return the arrival metrics for each hour."""
        return self._hours.read().drop("arrival_date")

    def _take_in(self, messages: DataFrame, batch_id: int) -> None:
        self._hours.add(
            hourly_arrivals(messages).withColumn(
                "arrival_date", seconds_to_date("hour_start")
            ),
            batch_id,
        )
