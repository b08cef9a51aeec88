"""Bonus totals kept current while bonus rows stream in.

Bonus rows may arrive long after their ``bonus_date``; the aggregates below
are keyed by department, day or worker, never by arrival time, so a late row
still lands in its own group. No watermark is set because a late row must never
be dropped; the state is one small row per group (departments, days, workers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payfold.model import BONUS_SCHEMA
from payfold.operators.relational import top_per_group
from payfold.functions.columns import full_name
from payfold.streaming.sinks import epoch_writer, latest_per_key, read_epochs, run_available


def read_bonus_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Bonus rows as a stream from Parquet files landing in ``source_dir``."""
    reader = spark.readStream.schema(BONUS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def department_bonus_updates(bonus_stream: DataFrame, worker: DataFrame) -> DataFrame:
    """Running ``(department, total_bonus, bonus_rows)`` over matched rows."""
    matched = bonus_stream.join(worker.select("worker_id", "department"),
                                bonus_stream["worker_ref_id"] == worker["worker_id"])
    return matched.groupBy("department").agg(F.sum("bonus_amount").alias("total_bonus"),
                                              F.count(F.lit(1)).alias("bonus_rows"))


def daily_bonus_updates(bonus_stream: DataFrame) -> DataFrame:
    """Running ``(bonus_day, bonus_rows, total_bonus)``; late rows count in
    the day of their ``bonus_date``."""
    return bonus_stream.groupBy(F.to_date("bonus_date").alias("bonus_day")).agg(
        F.count(F.lit(1)).alias("bonus_rows"), F.sum("bonus_amount").alias("total_bonus"))


def worker_bonus_updates(bonus_stream: DataFrame) -> DataFrame:
    """Running per-worker bonus sum and count."""
    return bonus_stream.groupBy(F.col("worker_ref_id").alias("worker_id")).agg(
        F.sum("bonus_amount").alias("bonus_sum"), F.count(F.lit(1)).alias("bonus_count"))


def run_updates(updates: DataFrame, results_dir: str, checkpoint: str) -> None:
    """Run a streaming aggregate in update mode into an epoch-folder table."""
    run_available(updates.writeStream.outputMode("update").foreachBatch(epoch_writer(results_dir)), checkpoint)


def department_bonus_results(spark: SparkSession, results_dir: str) -> DataFrame:
    return latest_per_key(read_epochs(spark, results_dir), ["department"]).select(
        "department", "total_bonus", "bonus_rows")


def daily_bonus_results(spark: SparkSession, results_dir: str) -> DataFrame:
    return latest_per_key(read_epochs(spark, results_dir), ["bonus_day"]).select(
        "bonus_day", "bonus_rows", "total_bonus")


def top_earners_from_totals(worker: DataFrame, totals: DataFrame | None) -> DataFrame:
    """Top earners per department from per-worker bonus totals; workers
    without bonus rows earn their salary alone."""
    zero = F.lit(0).cast("bigint")
    if totals is None:
        joined = worker.withColumn("bonus_sum", zero)
    else:
        joined = worker.join(totals.select("worker_id", "bonus_sum"), "worker_id", "left")
    total_bonus = F.coalesce(F.col("bonus_sum"), zero)
    earners = joined.select("department", "worker_id", full_name().alias("full_name"), "salary",
                            total_bonus.alias("total_bonus"),
                            (F.col("salary") + total_bonus).alias("total_earnings"))
    return top_per_group(earners, ["department"], "total_earnings").orderBy("department", "worker_id")


def top_earner_results(spark: SparkSession, worker: DataFrame, results_dir: str) -> DataFrame:
    written = read_epochs(spark, results_dir)
    totals = None if written is None else latest_per_key(written, ["worker_id"])
    return top_earners_from_totals(worker, totals)
