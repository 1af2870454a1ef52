"""Absorbing Markov chains, represented as transitions (source, target, chance) where a null target is the goal state.

If a state's outgoing probabilities sum to less than 1, the remainder is its probability of terminating
without reaching the goal.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import build_sum_aggs
from shoptrail.workspace import (
    materialize,
    materialize_and_measure,
    release_materialized,
)

# Each side of the self-join is salted into this many tiles, spreading a hub state over _TILES ** 2 join keys.
_TILES = 8


def compute_absorption(transitions: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Compute each start `state`'s probability of reaching the goal (`goal_chance`) and expected `visits` to itself.

    Powers of the transition matrix are summed by self-joins over reachable state pairs. Each iteration doubles
    the number of steps covered, until the total probability of all longer walks is at most `tolerance`.
    """
    walks = materialize(transitions.withColumn("arrivals", F.col("chance")))
    remaining_mass = 1.0
    states = materialize(
        walks.select(F.explode(F.array("source", "target")).alias("state"))
        .dropna()
        .distinct()
    )
    while remaining_mass > tolerance:
        extended_walks, metrics = materialize_and_measure(
            _double_walk_length(walks), left=F.sum("chance")
        )
        release_materialized(walks)
        walks = extended_walks
        remaining_mass = metrics["left"] or 0.0

    def sum_arrivals_at(target):
        return F.sum(
            F.when(F.col("target").eqNullSafe(target), F.col("arrivals")).otherwise(0.0)
        )

    outcomes = walks.groupBy(F.col("source").alias("state")).agg(
        sum_arrivals_at(None).alias("goal_chance"),
        (sum_arrivals_at(F.col("source")) + 1).alias("visits"),
    )
    return states.join(outcomes, "state", "left").fillna(
        {"goal_chance": 0.0, "visits": 1.0}
    )


def _double_walk_length(walks: DataFrame) -> DataFrame:
    """Extend k-step walks to 2k steps by squaring the transition matrix.

    `chance` is the probability of being at the target after exactly k steps, and `arrivals` is the
    expected number of arrivals there within k steps.
    """

    def assign_tiles(
        df: DataFrame, endpoint: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        salted = df.withColumn(hashed_axis, F.pmod(F.hash(endpoint), F.lit(_TILES)))
        return salted.withColumn(
            replicated_axis, F.explode(F.sequence(F.lit(0), F.lit(_TILES - 1)))
        )

    active_walks = walks.filter(F.col("chance") > 0)
    first_half = active_walks.select(
        "source", F.col("target").alias("via"), F.col("chance").alias("weight")
    )
    second_half = assign_tiles(
        walks.withColumnRenamed("source", "via"), "target", "column", "row"
    )
    joined = assign_tiles(first_half, "source", "row", "column").join(
        second_half, ["via", "row", "column"]
    )
    weighted_columns = [
        (F.col("weight") * F.col(name)).alias(name) for name in ("chance", "arrivals")
    ]
    combined = joined.select("source", "target", *weighted_columns).unionByName(
        walks.withColumn("chance", F.lit(0.0))
    )
    return combined.groupBy("source", "target").agg(
        *build_sum_aggs("chance", "arrivals")
    )
