"""Ordered carry-forward scans that stay parallel on a hot key.

``carry_forward`` gives each row the last non-NULL value of some columns among
the rows of its key that precede it (optionally including itself) in a total
order. A plain window partitioned by the key would sort a key holding a third
of all rows inside one task. Instead the rows of a key are cut into slices by
a coarse column that never decreases along the order (for example the day of
a timestamp):

1. a window partitioned by (key, slice) scans inside each slice;
2. a grouped aggregate keeps each slice's last non-NULL value, combined
   map-side;
3. a window over those small per-slice summaries carries values across
   slices;
4. a join on (key, slice) fills what a slice could not see from its own rows.

Only per-slice summaries are ordered per key, so the work spreads over
(key, slice) pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def carry_forward(df: DataFrame, keys: Sequence[str], slice_col: Column | str, order: Sequence[str],
                  values: Sequence[str], inclusive: bool, reverse: bool = False,
                  prefix: str = "carried_") -> DataFrame:
    """Add ``{prefix}{v}`` for each ``v`` in ``values``: the last non-NULL
    ``v`` among the key's rows before the row (and the row itself when
    ``inclusive``), in ascending ``order`` (descending when ``reverse``).

    ``order`` columns must be non-NULL apart from ties broken by later
    columns; ``slice_col`` must never be NULL and must not decrease along
    ``order``; key columns must not be NULL.

    ``slice_col`` may name a column of ``df``: scans chained over the same
    slice column then reuse the (key, slice) partitioning of the previous
    scan instead of shuffling again.
    """
    keys = list(keys)
    if isinstance(slice_col, str):
        sliced = df.withColumnRenamed(slice_col, "_slice") if slice_col != "_slice" else df
    else:
        sliced = df.withColumn("_slice", slice_col)
    ordering = [F.col(c).desc_nulls_last() if reverse else F.col(c).asc_nulls_first() for c in order]
    slice_order = F.col("_slice").desc_nulls_last() if reverse else F.col("_slice").asc_nulls_first()
    upper = 0 if inclusive else -1

    inside = Window.partitionBy(*keys, "_slice").orderBy(*ordering).rowsBetween(Window.unboundedPreceding, upper)
    local = sliced.select("*", *[F.last(v, ignorenulls=True).over(inside).alias(f"_local_{v}") for v in values])

    # Summaries come from the slice window's output, which is already
    # partitioned by (key, slice): no shuffle, and the input is read once.
    pick = F.min if reverse else F.max
    summaries = local.groupBy(*keys, "_slice").agg(
        *[pick(F.when(F.col(v).isNotNull(), F.struct(*[F.col(c) for c in order], F.col(v).alias("_v"))))["_v"]
          .alias(f"_last_{v}") for v in values])
    across = Window.partitionBy(*keys).orderBy(slice_order).rowsBetween(Window.unboundedPreceding, -1)
    carried = summaries.select(*keys, "_slice",
                               *[F.last(f"_last_{v}", ignorenulls=True).over(across).alias(f"_from_{v}")
                                 for v in values])

    # A plain equi-join on (key, slice) keeps the partitioning of the slice
    # window, so the large side is not shuffled again.
    joined = local.join(carried, [*keys, "_slice"], "left")
    if isinstance(slice_col, str) and slice_col != "_slice":
        joined = joined.withColumnRenamed("_slice", slice_col)
    return joined.select(
        *df.columns,
        *[F.coalesce(F.col(f"_local_{v}"), F.col(f"_from_{v}")).alias(f"{prefix}{v}") for v in values])
