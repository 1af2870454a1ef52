"""Mix sources to target weights using weighted fair queueing.

Each source is a shuffled queue of documents, repeated for up to `max_epochs` epochs. A document's virtual
finish time is its source's cumulative token count (inclusive) divided by the source's target. Documents
are sorted globally by finish time and truncated at the token budget, so the source proportions hold in
every contiguous range of the mix as well as overall.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from math import floor, inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.rows import (
    document_key,
    pick_documents,
    hash_to_unit_interval,
    get_unused_column_name,
)
from shoptrail.llm.texts import null_to_empty, word_count
from shoptrail.operators.running import (
    with_running_aggregates,
    with_global_running_sums,
)
from shoptrail.session import shuffle_partitions
from shoptrail.workspace import materialize, materialize_and_measure

MAX_EPOCHS = 3

# Targets are computed per source on the driver and then broadcast, so inputs with more sources are rejected.
MAX_SOURCES = 100_000

# Each source's running sum is split into this many slices per task to avoid skew from large sources.
_SLICES_PER_TASK = 4

Source = str | None


@dataclass(frozen=True)
class Mix:
    """Result of `mix_sources`. `queue` has one row per document and epoch, with selected rows flagged `chosen`.

    `key`, `source` and `size` are the expressions that derive the queue columns of the same names from `docs`.
    """

    docs: DataFrame
    id_column: str
    key: Column
    source: Column
    size: Column
    seed: int
    queue: DataFrame

    def report(self) -> DataFrame:
        """Return each input row's id, `size`, tokens `taken`, `copies`, and its source's `source_size` and `target`."""
        grouped = self.queue.groupBy(
            "row", "key", "source", "size", "source_size", "target"
        )
        copy_counts = grouped.agg(F.count_if("chosen").alias("copies"))
        sampled_tokens = (F.col("copies") * F.col("size")).alias("taken")
        doc_id = F.col("key.id").alias(self.id_column)
        return copy_counts.select(
            doc_id, "size", "source_size", "target", sampled_tokens, "copies", "source"
        )

    def documents(self, position_column: str | None = None) -> DataFrame:
        """Return the input rows with all columns, each repeated as many times as it was sampled.

        Copy counts are derived from each source's budget cutoff, so texts are replicated map-side.
        Only duplicate rows that straddle a cutoff are shuffled.

        `position_column` adds or replaces a column with each copy's zero-based position, at the cost of a full shuffle.
        """
        selected = self.queue.filter("chosen")
        if position_column:
            return pick_documents(
                self.docs,
                self.key,
                selected.select("key", F.col("position").alias(position_column)),
            )
        cutoffs, metrics = materialize_and_measure(
            self._cuts(), parting=F.count_if("parts_repeats")
        )
        cutoff_column = get_unused_column_name(self.docs, "_cut")
        cutoff = F.col(cutoff_column)
        shuffle_key = _build_shuffle_key(self.key, self.seed)
        broadcast_cutoffs = F.broadcast(
            cutoffs.select(F.struct("*").alias(cutoff_column))
        )
        joined = self.docs.filter(self.size > 0).join(
            broadcast_cutoffs, self.source.eqNullSafe(cutoff["source"])
        )
        straddles_cutoff = cutoff["parts_repeats"] & (shuffle_key == cutoff["place"])
        copies = F.array_repeat(
            F.lit(0), cutoff["epoch"] + (shuffle_key <= cutoff["place"]).cast("int")
        )
        mixed = (
            joined.filter(~straddles_cutoff)
            .withColumn(cutoff_column, F.explode(copies))
            .drop(cutoff_column)
        )
        if not metrics["parting"]:
            return mixed
        return mixed.union(
            pick_documents(
                joined.filter(straddles_cutoff).drop(cutoff_column),
                self.key,
                selected.select("key"),
            )
        )

    def _cuts(self) -> DataFrame:
        """Return the `epoch` and `place` of each source's last selected row, and whether a duplicate is excluded."""
        sort_key = F.struct(
            "epoch", _build_shuffle_key(F.col("key"), self.seed).alias("place")
        )
        last_selected = F.max(F.when(F.col("chosen"), sort_key))
        first_excluded = F.min(F.when(~F.col("chosen"), sort_key))
        by_source = self.queue.filter(F.col("size") > 0).groupBy("source")
        cutoffs = by_source.agg(
            last_selected.alias("last"),
            last_selected.eqNullSafe(first_excluded).alias("parts_repeats"),
        )
        return cutoffs.filter(F.col("last").isNotNull()).select(
            "source", "last.*", "parts_repeats"
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    size: Callable[[Column], Column] = word_count,
) -> Mix:
    """Sample whole documents up to `budget` tokens (default: the corpus total), allocated by `compute_source_targets`.

    `size` counts a text's tokens. Each source deviates from its target by less than its largest document,
    and leftover budget goes to the next documents in the queue. The result depends only on the rows and
    `seed`, not on row order or partitioning. Finish-time ties are broken by source name in code point order.

    Null is treated as a regular source and sorts last; sources without a weight are excluded. Documents with
    no tokens, including null texts, are never sampled, and long ones are never truncated. Null ids and duplicate
    rows are queued normally. Empty input produces an empty mix. Other columns are passed through.
    """
    if max_epochs < 1 or min(weights.values(), default=0) < 0 or (budget or 0) < 0:
        raise ValueError(
            "max_epochs must be at least 1, and neither a weight nor the budget may be negative"
        )
    spark = docs.sparkSession
    key = document_key(id_column, text_column, source_column)
    source_name = F.col(source_column).cast("string")
    token_count = size(null_to_empty(text_column)).cast("bigint")
    row_id = F.monotonically_increasing_id()
    doc_sizes = materialize(
        docs.select(
            key.alias("key"),
            row_id.alias("row"),
            source_name.alias("source"),
            token_count.alias("size"),
        )
    )
    sizes = dict(_collect_per_source(doc_sizes.groupBy("source").agg(F.sum("size"))))
    targets = compute_source_targets(
        sizes, weights, sum(sizes.values()) if budget is None else budget, max_epochs
    )
    sources = pa.table(
        {
            "name": pa.array(sizes, pa.string()),
            "turn": pa.array(range(len(sizes)), pa.int32()),
            "source_size": pa.array(sizes.values(), pa.int64()),
            "target": pa.array(
                [float(targets[source]) for source in sizes], pa.float64()
            ),
        }
    )
    joined = doc_sizes.join(
        F.broadcast(spark.createDataFrame(sources)),
        F.col("source").eqNullSafe(F.col("name")),
    )
    queue = with_global_running_sums(
        _compute_finish_times(joined.drop("name"), max_epochs, seed),
        ["finish", "turn", "row", "epoch"],
        {"spent": F.col("size"), "position": F.lit(1)},
    )
    is_selected = (F.col("finish") < inf) & (
        F.col("spent") + F.col("size") <= floor(sum(targets.values()))
    )
    return Mix(
        docs,
        id_column,
        key,
        source_name,
        token_count,
        seed,
        queue.withColumn("chosen", is_selected),
    )


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: int,
    max_epochs: int = MAX_EPOCHS,
) -> dict[Source, Fraction]:
    """Allocate `budget` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    shares = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    budget_left = Fraction(budget)
    weight_left = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        targets[source] = min(
            budget_left * shares[source] / weight_left,
            Fraction(max_epochs * sizes[source]),
        )
        budget_left = budget_left - targets[source]
        weight_left = weight_left - shares[source]
    return targets


def list_sources(docs: DataFrame, source_column: str = "source") -> list[Source]:
    """Return the distinct sources in code point order, nulls last."""
    return [
        name
        for (name,) in _collect_per_source(
            docs.select(F.col(source_column).cast("string")).distinct()
        )
    ]


def _collect_per_source(rows: DataFrame) -> list[tuple]:
    collected = rows.orderBy(rows[0].asc_nulls_last()).take(MAX_SOURCES + 1)
    if len(collected) > MAX_SOURCES:
        raise ValueError(
            f"there are more than {MAX_SOURCES} sources; put them into groups first"
        )
    return collected


def _build_shuffle_key(key: Column, seed: int) -> Column:
    """Build the sort key that randomizes a source's queue: a seeded `draw` in [0, 1), with `key` as tiebreaker."""
    return F.struct(
        hash_to_unit_interval(F.xxhash64(F.lit(seed), key)).alias("draw"),
        key.alias("key"),
    )


def _compute_finish_times(docs: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    """Compute each document's `finish` time per `epoch` (infinity if ineligible). All epochs use the same order."""
    shuffled = docs.withColumn("draw", _build_shuffle_key(F.col("key"), seed)["draw"])
    slice_id = F.floor(
        F.col("draw") * (_SLICES_PER_TASK * shuffle_partitions(docs.sparkSession))
    )
    queued = with_running_aggregates(
        shuffled,
        ["turn"],
        ["draw", "key", "row"],
        sums={"before": F.col("size")},
        slice_by=slice_id,
    )
    epochs = queued.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    cumulative_tokens = (
        F.col("epoch") * F.col("source_size") + F.col("before") + F.col("size")
    )
    finish_time = F.when(
        (F.col("size") > 0) & (F.col("target") > 0), cumulative_tokens / F.col("target")
    ).otherwise(inf)
    return epochs.withColumn("finish", finish_time).drop("draw", "before")
