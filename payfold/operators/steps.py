"""The highest of many step functions over time, without sweeping a group in one task.

A sweep over all changes of a group in time order would put a group with a third of all
rows into one task. Here each span of time is cut into at most two aligned blocks of
every power-of-two length, and a grouped maximum, which combines map-side, keeps one
value for each block. The maximum at a moment is then the highest among the few blocks
that hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def highest_steps(spans: DataFrame, key: str, value: str, levels: int) -> DataFrame:
    """``(key, value, step_start, step_end)``: for each ``key``, the maximum of ``value``
    over the spans that hold a moment, as steps of unequal neighbours.

    ``spans`` has whole numbers ``span_start`` < ``span_end`` from 0 to 2 ** ``levels``,
    the end not included. Moments that no span of the key holds take the value before."""
    blocks = (spans.select(key, value, "span_start", "span_end",
                           F.explode(F.sequence(F.lit(0), F.lit(2 * levels + 1))).alias("_side"))
              .withColumn("_level", F.expr("cast(_side div 2 AS int)"))
              .withColumn("_low", F.expr("shiftright(span_start + shiftleft(1L, _level) - 1, _level)"))
              .withColumn("_high", F.expr("shiftright(span_end, _level)"))
              .withColumn("_block", F.expr("if(_side % 2 = 0, _low, _high - 1)"))
              # An odd first block or an even last one has its sibling outside the span.
              .where("_low < _high AND _block % 2 = 1 - _side % 2"))
    peaks = blocks.groupBy(key, "_level", "_block").agg(F.max(value).alias(value))
    moments = (spans.select(key, F.col("span_start").alias("step_start")).distinct()
               .withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(levels))))
               .withColumn("_block", F.expr("shiftright(step_start, _level)")))
    highest = moments.join(peaks, [key, "_level", "_block"]).groupBy(key, "step_start").agg(F.max(value).alias(value))
    in_order = Window.partitionBy(key).orderBy("step_start")
    return (highest.withColumn("_before", F.lag(value).over(in_order))
            .where(F.col("_before").isNull() | (F.col("_before") != F.col(value)))
            .select(key, value, "step_start",
                    F.lead("step_start", 1, 1 << levels).over(in_order).alias("step_end")))
