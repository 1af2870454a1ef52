"""Recommend the items each user is likely to buy next.

A ranking model scores an item by the user's interest in it, their affinity for its category and its popularity.
It is trained on an earlier snapshot of the history, with subsequent purchases as labels.

The score is non-decreasing in every feature. An item that a user has not interacted with therefore ranks
below every more popular item in its category and, if they never visited that category, below every more
popular item overall. So scoring the items they interacted with plus the top of those popularity lists
yields the same top items as scoring the whole catalogue.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.clock import (
    DAY,
    is_in_date_range,
    date_to_epoch_day,
    period_number,
)
from shoptrail.functions.events import (
    has_valid_fields,
    is_action,
    step_number,
    build_sum_aggs,
)
from shoptrail.models import classifier
from shoptrail.operators.ranking import descending_order, top_per_group
from shoptrail.operators.running import (
    with_running_aggregates,
    with_global_running_sums,
    repeat_rows,
)
from shoptrail.operators.skew import (
    SaltedRows,
    repartition_by_row_count,
    hot_key_condition,
)
from shoptrail.schema import BUY, CART, FUNNEL_STEPS, PATH_KEYS
from shoptrail.session import run_concurrently
from shoptrail.workspace import materialize

# Interest weights for a click, a favourite, a cart addition and a purchase.
_FUNNEL_STEP_WEIGHTS = [1.0, 2.0, 3.0, 5.0]

# Each user who interacted with an item adds 1 to its popularity; a buyer adds this much on top.
_BUYER_WEIGHT = 20

_INTEREST_DECAY = 3 * DAY
_REG_PARAM = 1e-6

# ID of the global popularity list. Per-category lists use the category hash (`shelf`) as their ID.
_ALL_CATEGORIES = 0
_RANKS_PER_SLICE = 10_000

# Popularity lists are joined in pages of this many items, so most lookups need only one row.
_PAGE_SIZE = 32

_ITEM_COLUMNS = ("item_id", "shelf", "popularity", "shelf_share")
_USER_ITEM_COLUMNS = ("interest", "carted", "bought", "freshness", "taste", "hit")


def recommend(
    events: DataFrame,
    first_day: date,
    last_day: date,
    n: int = 10,
    horizon_days: int = 14,
) -> DataFrame:
    """Recommend `n` unpurchased items per user, covering the users and items seen from `first_day` to `last_day`.

    A user gets fewer only if no more items are available. `score` is the purchase probability within `horizon_days`.
    """
    interactions = build_interactions(
        events, first_day, last_day, last_day - timedelta(horizon_days)
    )
    ranker, candidate_items = run_concurrently(
        events.sparkSession,
        [partial(train, interactions, n), partial(candidates, interactions, n)],
    )
    return rank_candidates(candidate_items, ranker, n)


def build_interactions(
    events: DataFrame, first_day: date, last_day: date, split_day: date
) -> DataFrame:
    """Materialize one row of features per user and item in a single scan.

    `now` and `earlier` are snapshots at the end of `last_day` and `split_day`. `shelf` is the category
    hash, and `hit` labels items bought after `split_day`.
    """

    def build_snapshot(day: date) -> Column:
        cutoff = (date_to_epoch_day(day) + 1) * DAY

        def before_cutoff(value: Column) -> Column:
            return F.when(F.col("timestamp") < cutoff, value)

        return F.struct(
            F.max(before_cutoff(F.xxhash64("category"))).alias("shelf"),
            F.sum(
                before_cutoff(F.element_at(F.lit(_FUNNEL_STEP_WEIGHTS), step_number()))
            ).alias("interest"),
            F.max(before_cutoff(is_action(CART).cast("int"))).alias("carted"),
            F.max(before_cutoff(is_action(BUY).cast("int"))).alias("bought"),
            F.exp(
                (F.max(before_cutoff(F.col("timestamp"))) - cutoff) / _INTEREST_DECAY
            ).alias("freshness"),
        )

    label = F.bool_or(
        is_action(BUY) & is_in_date_range(split_day + timedelta(1), last_day)
    )
    by_user_item = events.filter(
        is_action(*FUNNEL_STEPS)
        & has_valid_fields(*PATH_KEYS)
        & is_in_date_range(first_day, last_day)
    ).groupBy(*PATH_KEYS)
    return materialize(
        by_user_item.agg(
            build_snapshot(last_day).alias("now"),
            build_snapshot(split_day).alias("earlier"),
            label.alias("hit"),
        )
    )


def train(touches: DataFrame, n: int) -> LogisticRegressionModel:
    """Fit the ranking model on candidates from the `earlier` snapshot, labelled by subsequent purchases."""
    return classifier.fit(
        candidates(touches, n, "earlier"),
        _feature_columns(),
        F.col("hit"),
        _REG_PARAM,
        rising=True,
    )


def candidates(touches: DataFrame, n: int, state: str = "now") -> DataFrame:
    """Generate unpurchased candidate items with ranking features, guaranteed to include each user's top `n`.

    All features are combined in one shuffle, which colocates each user's candidates in one task. Only
    hot users are spread across tasks, using an extra partition key (`lane`) set to the category.
    """
    touches = touches.select(*PATH_KEYS, f"{state}.*", "hit").filter(
        has_valid_fields("shelf") | F.col("hit")
    )
    observed = touches.filter(has_valid_fields("shelf"))
    catalogue = materialize(_build_item_catalogue(observed))
    affinities = materialize(_compute_category_affinity(observed))
    interacted_items = SaltedRows(touches.drop("shelf"), ["item_id"]).join(
        catalogue.select(*_ITEM_COLUMNS)
    )
    popular_items = _get_popular_candidates(affinities, catalogue, n)
    features = interacted_items.unionByName(popular_items, allowMissingColumns=True)
    features = features.unionByName(affinities.drop("bought"), allowMissingColumns=True)

    is_hot = hot_key_condition(observed, ["user_id"])
    salt_columns = {} if is_hot is None else {"lane": F.when(is_hot, F.col("shelf"))}
    partition_keys = ["user_id", *salt_columns]
    # A hit with no prior interaction is a candidate only if it also comes from a popularity list (null `hit`).
    is_candidate = F.bool_or(
        has_valid_fields("interest") | ~has_valid_fields("hit")
    ).alias("is_offered")
    return (
        repartition_by_row_count(
            features.withColumns(salt_columns),
            partition_keys,
            touches.count() + n * affinities.count(),
        )
        .groupBy(*partition_keys, *_ITEM_COLUMNS)
        .agg(is_candidate, *(F.max(name).alias(name) for name in _USER_ITEM_COLUMNS))
        .withColumn(
            "taste", F.max("taste").over(Window.partitionBy(*partition_keys, "shelf"))
        )
        .fillna(0)
        .fillna(False)
        .filter(
            has_valid_fields("item_id") & F.col("is_offered") & (F.col("bought") == 0)
        )
        .drop(*salt_columns, "is_offered")
    )


def rank_candidates(
    candidate_items: DataFrame, ranker: LogisticRegressionModel, n: int
) -> DataFrame:
    """Score the output of `candidates` and return each user's top `n`, breaking ties by popularity."""
    scored = candidate_items.withColumn(
        "score", classifier.predict_probability(ranker, _feature_columns())
    )
    top_items = top_per_group(
        scored,
        ["user_id"],
        [F.desc("score"), *descending_order("popularity", "item_id")],
        n,
    )
    return top_items.select("user_id", "rank", "item_id", "score")


def _feature_columns() -> list[Column]:
    # The last feature is the item's expected percentage of the user's interest, on a log scale.
    return [
        F.log1p("interest"),
        F.col("carted"),
        F.col("freshness"),
        F.log("popularity"),
        F.sqrt("taste"),
        F.log1p(100 * F.col("taste") * F.col("shelf_share")),
    ]


def _build_item_catalogue(touches: DataFrame) -> DataFrame:
    """Return each item's primary category, popularity, share of category popularity, and global and category ranks."""
    popularity = F.sum(1 + _BUYER_WEIGHT * F.col("bought")).alias("popularity")
    item_categories = touches.groupBy("item_id", "shelf").agg(popularity)
    primary_category = F.max(F.struct("popularity", "shelf"))["shelf"]
    items = item_categories.groupBy("item_id").agg(
        primary_category.alias("shelf"), *build_sum_aggs("popularity")
    )
    ranked = materialize(
        with_global_running_sums(
            items, descending_order("popularity", "item_id"), {"place": F.lit(1)}
        )
    )
    category_totals = ranked.groupBy("shelf").agg(
        F.sum("popularity").alias("shelf_popularity")
    )
    return with_running_aggregates(
        SaltedRows(ranked, ["shelf"]).join(category_totals),
        ["shelf"],
        ["place"],
        sums={"shelf_place": F.lit(1)},
        slice_by=period_number("place", _RANKS_PER_SLICE),
    ).withColumn("shelf_share", F.col("popularity") / F.col("shelf_popularity"))


def _compute_category_affinity(touches: DataFrame) -> DataFrame:
    """Compute each category's share of a user's interest (`taste`) and the number of its items they `bought`."""
    user_categories = touches.groupBy("user_id", "shelf").agg(
        *build_sum_aggs("interest", "bought")
    )
    affinity = F.col("interest") / F.sum("interest").over(Window.partitionBy("user_id"))
    return user_categories.select("user_id", "shelf", affinity.alias("taste"), "bought")


def _get_popular_candidates(
    affinities: DataFrame, catalogue: DataFrame, n: int
) -> DataFrame:
    """Return the most popular items overall and in each of a user's categories.

    Each list is limited to `n` plus the number of items the user bought from it.
    """
    category_lists = catalogue.select(
        F.col("shelf").alias("list"),
        F.col("shelf_place").alias("place"),
        *_ITEM_COLUMNS,
    )
    popularity_lists = category_lists.union(
        catalogue.select(F.lit(_ALL_CATEGORIES), "place", *_ITEM_COLUMNS)
    )
    by_page = popularity_lists.groupBy(
        "list", period_number("place", _PAGE_SIZE).alias("page")
    )
    pages = by_page.agg(
        F.collect_list(F.struct("place", *_ITEM_COLUMNS)).alias("items")
    )
    list_lengths = (
        affinities.withColumn(
            "list", F.explode(F.array("shelf", F.lit(_ALL_CATEGORIES)))
        )
        .groupBy("user_id", "list")
        .agg((F.sum("bought") + n).alias("length"))
        .withColumn("pages", F.ceil(F.col("length") / _PAGE_SIZE))
    )
    user_pages = SaltedRows(
        repeat_rows(list_lengths, "pages", "page"), ["list", "page"]
    ).join(pages)
    top_items = user_pages.select("user_id", "length", F.inline("items")).filter(
        F.col("place") < F.col("length")
    )
    return top_items.select("user_id", *_ITEM_COLUMNS)
