"""Item similarity based on the overlap between the users who clicked each item."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import has_valid_fields, is_action
from shoptrail.operators.overlap import overlapping_pairs
from shoptrail.operators.pairs import with_support
from shoptrail.schema import CLICK
from shoptrail.workspace import materialize


def similar_items(
    events: DataFrame, min_jaccard: Fraction = Fraction(1, 2), min_audience: int = 5
) -> DataFrame:
    """Return item pairs with at least `min_audience` users each and a Jaccard similarity of at least `min_jaccard`.

    Candidate pairs come only from each item's least active users, avoiding guests and crawlers without losing recall.
    """
    clicks = events.filter(is_action(CLICK) & has_valid_fields("user_id", "item_id"))
    audiences = materialize(
        clicks.select(F.col("user_id").alias("basket"), "item_id").distinct()
    )
    return overlapping_pairs(with_support(audiences, min_audience), min_jaccard)
