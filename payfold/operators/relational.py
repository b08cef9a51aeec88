"""Relational building blocks used by the payroll reports.

They work on any schema. Each one is written so that a hot key (one
department or one worker holding a large share of the rows) never lands whole
in one task: groupings rely on partial aggregation before the shuffle, and the
per-group maximum uses a rank filter that Spark turns into a
``WindowGroupLimit`` on both sides of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, partition: Sequence[str], measure: str,
                  rank_col: str = "_rank") -> DataFrame:
    """Rows whose ``measure`` is the maximum of their group, keeping ties.

    A dense rank filtered to 1 lets Spark cut each map task's rows to its local
    leaders before the shuffle, so a department holding a third of all rows
    sends only its few leading rows across the network.
    """
    window = Window.partitionBy(*partition).orderBy(F.col(measure).desc())
    return (df.withColumn(rank_col, F.dense_rank().over(window))
              .where(F.col(rank_col) == 1)
              .drop(rank_col))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in a total order; each task keeps only its own
    first ``k`` before the final merge."""
    return df.orderBy(*order).limit(k)


def child_totals(child: DataFrame, key: str, amount: str, prefix: str = "") -> DataFrame:
    """Per parent key: sum of ``amount`` and number of child rows.

    Repeated identical child rows all count. The aggregation combines map-side,
    so a parent owning a large share of the child rows costs one partial row
    per task in the shuffle.
    """
    return (child.groupBy(key)
                 .agg(F.sum(amount).alias(f"{prefix}sum"),
                      F.count(F.lit(1)).alias(f"{prefix}count")))


def value_multiplicity(df: DataFrame, keys: Sequence[str], name: str = "multiplicity") -> DataFrame:
    """Distinct ``keys`` with how many rows carry them."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def shared_values(df: DataFrame, value: str, count_name: str = "holder_count") -> DataFrame:
    """Rows whose ``value`` is held by at least two rows, with the holder count.

    The count per value comes from a partially aggregated ``groupBy`` and is
    joined back, so no group is ever collected into one task.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)
    return df.join(counts, on=value, how="inner")


def anti_join_keys(rows: DataFrame, row_key: str, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose ``row_key`` is not among ``keys[key]`` (NULL never matches)."""
    distinct_keys = keys.select(F.col(key).alias("_anti_key")).distinct()
    return rows.join(distinct_keys, rows[row_key] == distinct_keys["_anti_key"], "left_anti")
