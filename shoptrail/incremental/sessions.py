"""Incremental sessionization that extends and merges sessions as late events arrive."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.analyses.sessions import (
    SESSION_GAP,
    event_spans,
    joined_span,
    number_sessions,
    period_spans,
)
from shoptrail.functions.clock import DAY, seconds_to_date, explode_date_range
from shoptrail.functions.events import has_valid_fields
from shoptrail.incremental.deliveries import MaintainedResult
from shoptrail.incremental.messages import MessageDeduplicator
from shoptrail.sources.stored import KeyedTable, hash_slot

_SCHEMA = """start_date date, user_id string, session_start bigint, session_end bigint,
    event_count bigint, buy_count bigint"""
_BOUND_COLUMNS = ("session_start", "session_end")


class Sessions(MaintainedResult):
    """Maintain all sessions, including open ones. Superseded sessions are tombstoned with null counts and hidden.

    Sessions are partitioned by start date, so a batch reads only the partitions near its events.
    The few sessions longer than a day go in the null partition, which every batch reads.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, gap_seconds: int = SESSION_GAP
    ):
        super().__init__(spark, state_dir)
        keys = ["start_date", "user_id", *_BOUND_COLUMNS]
        self._gap = gap_seconds
        self._seen = MessageDeduplicator(spark, f"{state_dir}/messages")
        self._sessions = KeyedTable(
            spark,
            f"{state_dir}/sessions",
            _SCHEMA,
            keys,
            "start_date",
            hash_slot("user_id"),
        )

    def result(self) -> DataFrame:
        """Return one row per session, excluding tombstones."""
        return (
            self._sessions.read()
            .filter(has_valid_fields("event_count"))
            .drop("start_date")
        )

    def _take_in(self, messages: DataFrame, batch_id: int) -> None:
        """Merge new events with each user's stored sessions within the session gap, and upsert the changes."""
        events = self._seen.admit(
            messages.filter(has_valid_fields("user_id", "timestamp")), batch_id
        )
        gap_days = math.ceil(self._gap / DAY)
        start_dates = events.select(
            "user_id",
            explode_date_range("event_date", back=gap_days + 1, ahead=gap_days).alias(
                "start_date"
            ),
        )
        lookup_keys = start_dates.unionByName(
            events.select("user_id"), allowMissingColumns=True
        )
        stored_sessions = self._sessions.read(
            batch_id, lookup_keys, on=["user_id"]
        ).filter(has_valid_fields("event_count"))
        new_spans = period_spans(event_spans(events), self._gap)
        merged_sessions = (
            number_sessions(
                new_spans.unionByName(stored_sessions, allowMissingColumns=True),
                self._gap,
            )
            .groupBy("user_id", "session")
            .agg(
                *joined_span(),
                F.count("period").alias("new_pieces"),
                F.collect_list(
                    F.when(~has_valid_fields("period"), F.struct(*_BOUND_COLUMNS))
                ).alias("absorbed"),
            )
            .filter(F.col("new_pieces") > 0)
        )
        self._sessions.write(_build_upserts_and_tombstones(merged_sessions), batch_id)


def _build_upserts_and_tombstones(merged_sessions: DataFrame) -> DataFrame:
    """Return an upsert for each merged session and a tombstone (null counts) for each stored session it supersedes."""
    versions = merged_sessions.withColumn(
        "bounds",
        F.explode(F.array_union("absorbed", F.array(F.struct(*_BOUND_COLUMNS)))),
    )
    is_current = F.col("bounds") == F.struct(*_BOUND_COLUMNS)
    counts = [
        F.when(is_current, F.col(name)).alias(name)
        for name in ("event_count", "buy_count")
    ]
    start_date = F.when(
        F.col("session_end") - F.col("session_start") <= DAY,
        seconds_to_date("session_start"),
    )
    return versions.select("user_id", "bounds.*", *counts).withColumn(
        "start_date", start_date
    )
