"""Who led each department in salary plus bonus, and from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payfold.functions.columns import full_name
from payfold.operators.steps import highest_steps
from payfold.session import cut_lineage


def top_earner_history(worker: DataFrame, bonus: DataFrame) -> DataFrame:
    """One row per worker and unbroken span of days with the department's highest earnings.

    Earnings on a day are the salary plus all bonus rows dated until then, negative ones
    included. ``led_from`` is NULL for who led before any bonus, ``led_to`` for who still
    leads; ``earnings`` are those at the start of the span. Bonus rows are summed per worker
    and day first, so whoever has a third of them still has one row a day."""
    daily = (bonus.groupBy(F.col("worker_ref_id").alias("worker_id"), F.unix_date(F.to_date("bonus_date")).alias("day"))
             .agg(F.sum("bonus_amount").alias("amount")))
    of_worker = Window.partitionBy("worker_id").orderBy(F.col("day").asc_nulls_first())
    changes = (worker.select("worker_id", F.lit(None).cast("int").alias("day"), F.col("salary").alias("amount"))
               .unionByName(daily.join(worker.select("worker_id"), "worker_id", "left_semi")))
    earned = cut_lineage(changes.select("worker_id", "day", F.sum("amount").over(of_worker).alias("earnings"),
                                        F.lead("day").over(of_worker).alias("next_day"))
                         .join(worker.select("worker_id", "department"), "worker_id"))

    # Days count from 1 on the first day with a bonus; 0 is all the time before it.
    first, last = earned.agg(F.min("day"), F.max("day")).first()
    first, last = first or 0, last or 0
    levels = (last - first + 2).bit_length()
    spans = earned.select("worker_id", "department", "earnings",
                          F.coalesce(F.col("day") - first + 1, F.lit(0)).cast("long").alias("span_start"),
                          F.coalesce(F.col("next_day") - first + 1, F.lit(1 << levels)).cast("long").alias("span_end"))
    steps = highest_steps(spans, "department", "earnings", levels)
    led = (spans.join(steps, ["department", "earnings"])
           .where("span_start < step_end AND step_start < span_end")
           .select("worker_id", "department", "earnings", F.greatest("span_start", "step_start").alias("start"),
                   F.least("span_end", "step_end").alias("end")))

    in_order = Window.partitionBy("worker_id").orderBy("start")
    new_span = F.coalesce(F.lag("end").over(in_order) != F.col("start"), F.lit(True))
    merged = (led.withColumn("_new", new_span.cast("int")).withColumn("_span", F.sum("_new").over(in_order))
              .groupBy("worker_id", "department", "_span")
              .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("earnings", "start").alias("earnings")))

    def day(offset: str, never: int) -> F.Column:
        return F.when(F.col(offset) != never, F.date_from_unix_date((F.col(offset) + (first - 1)).cast("int")))

    return (merged.join(worker.select("worker_id", full_name().alias("full_name")), "worker_id")
            .select("department", "worker_id", "full_name", day("start", 0).alias("led_from"),
                    day("end", 1 << levels).alias("led_to"), "earnings"))
