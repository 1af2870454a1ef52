"""Column expressions for ratios of counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, rounded half up to two decimals, or null if `total` is zero.

    Rounding uses integer arithmetic to avoid floating-point error: as doubles, 23 / 160 is just under 14.375%.
    """
    part, total = (
        F.col(count) if isinstance(count, str) else count for count in (part, total)
    )
    basis_points = F.call_function(
        "div", part.cast("bigint") * 20_000 + total, total.cast("bigint") * 2
    )
    return F.when(total != 0, basis_points / 100)
