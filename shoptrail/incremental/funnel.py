"""Incremental positional funnel over a feed with out-of-order events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.analyses.funnel import get_step_user_columns
from shoptrail.functions.evaluation import evaluate_once
from shoptrail.functions.events import has_valid_fields, step_number, build_sum_aggs
from shoptrail.incremental.deliveries import MaintainedResult
from shoptrail.operators.ranking import top_per_group
from shoptrail.schema import FUNNEL_STEPS, PATH_KEYS
from shoptrail.sources.stored import KeyedTable, CounterTable, hash_slot

# The first two fields are the sort key within a path; all five form the deduplication key.
_EVENT_FIELDS = ("timestamp", "step", "message_id", "action", "category")
_PATH_PREFIX_SCHEMA = """user_id string, item_id string, steps_before array<int>,
    head array<struct<timestamp: bigint, step: int, message_id: bigint, action: string, category: string>>"""


class FunnelUsers(MaintainedResult):
    """Distinct user counts for each funnel step.

    Only the prefix of each path (`head`, as many events as there are steps) is stored, since later events
    and their duplicates can never move into it. A late-arriving event that changes a prefix updates the
    user's match count per step, and the totals change when a match count moves to or from zero.
    """

    def __init__(
        self, spark: SparkSession, folder: str, steps: Sequence[str] = FUNNEL_STEPS
    ):
        super().__init__(spark, folder)
        self._steps = steps
        self._columns = get_step_user_columns(steps)
        self._heads = KeyedTable(
            spark,
            f"{folder}/heads",
            _PATH_PREFIX_SCHEMA,
            PATH_KEYS,
            slot=hash_slot(*PATH_KEYS),
        )
        self._hits = CounterTable(
            spark,
            f"{folder}/hits",
            ["user_id string"],
            self._columns,
            hashed=["user_id"],
        )
        self._totals = CounterTable(spark, f"{folder}/totals", [], self._columns)

    def result(self) -> DataFrame:
        """Return a single row of user counts as of the latest batch."""
        return self._totals.read().agg(*build_sum_aggs(*self._columns)).fillna(0)

    def _take_in(self, messages: DataFrame, delivery: int) -> None:
        """Merge the messages into their path prefixes and propagate the deltas to the totals."""

        def matches_step(steps_column: str, index: int) -> Column:
            return F.get(steps_column, index).eqNullSafe(index + 1).cast("int")

        def has_matches(count_column: str) -> Column:
            return (F.col(count_column) > 0).cast("int")

        prefixes = self._heads.write(self._changed_heads(messages, delivery), delivery)
        match_deltas = {
            name: matches_step("head.step", i) - matches_step("steps_before", i)
            for i, name in enumerate(self._columns)
        }
        user_matches = self._hits.add(prefixes.withColumns(match_deltas), delivery)
        user_deltas = {
            name: has_matches(name) - has_matches(f"{name}_before")
            for name in self._columns
        }
        self._totals.add(user_matches.withColumns(user_deltas), delivery)

    def _changed_heads(self, messages: DataFrame, delivery: int) -> DataFrame:
        prefix_length = len(self._steps)
        events = messages.filter(has_valid_fields("user_id")).withColumn(
            "step", step_number(self._steps)
        )
        incoming_df = (
            top_per_group(
                events.select(*PATH_KEYS, *_EVENT_FIELDS).distinct(),
                PATH_KEYS,
                _EVENT_FIELDS,
                prefix_length,
            )
            .groupBy(*PATH_KEYS)
            .agg(F.collect_list(F.struct(*_EVENT_FIELDS)).alias("arrived"))
        )
        stored_df = self._heads.read(delivery, near=events, on=PATH_KEYS).select(
            *PATH_KEYS, "head"
        )
        combined_df = (
            incoming_df.unionByName(stored_df, allowMissingColumns=True)
            .groupBy(*PATH_KEYS)
            .agg(
                *(
                    F.flatten(F.collect_list(name)).alias(name)
                    for name in ("head", "arrived")
                )
            )
        )
        merged_df = combined_df.withColumn(
            "merged",
            evaluate_once(
                F.slice(
                    F.sort_array(F.array_union("head", "arrived")), 1, prefix_length
                )
            ),
        )
        changed_df = merged_df.filter(F.col("merged") != F.col("head"))
        return changed_df.select(
            *PATH_KEYS,
            F.col("head.step").alias("steps_before"),
            F.col("merged").alias("head"),
        )
