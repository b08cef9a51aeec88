"""Department figures kept current while bonus rows and worker changes both stream in.

Both feeds run in one streaming query, so that one checkpoint orders their rows and a
replayed micro-batch meets the state that it met before. Kept in epoch folders:

* the state of ``WorkerChangeApplier``, which knows each changed worker;
* ``counted``: per touched worker, what the figures hold of that worker, with all bonus
  seen so far, even if the worker is yet to be inserted;
* ``figures``: all departments after each micro-batch, the results table.

A micro-batch takes the old share of the workers that it touches from their department's
figures and adds the new one. Nobody else's rows are summed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payfold.functions.columns import rounded_ratio
from payfold.streaming.changes import WorkerChangeApplier
from payfold.streaming.sinks import epoch_folder, latest_per_key, read_epochs, run_available, write_epoch

_SUMS = ("worker_count", "total_salary", "total_bonus", "recipient_count")


def both_feeds(bonus_stream: DataFrame, change_stream: DataFrame) -> DataFrame:
    """One stream with either a ``bonus`` or a ``change`` in each row."""
    return (bonus_stream.select(F.struct("*").alias("bonus"))
            .unionByName(change_stream.select(F.struct("*").alias("change")), allowMissingColumns=True))


def _share(department: Column, present: Column, salary: Column, bonus_sum: Column, bonus_rows: Column,
           removed: Column, sign: int) -> Column:
    """What a worker adds to a department's figures, or takes from them."""
    paid = present & ~removed
    return F.struct(F.when(present, department).alias("department"), F.lit(sign).cast("long").alias("worker_count"),
                    (sign * salary).alias("total_salary"), F.when(paid, sign * bonus_sum).otherwise(0).alias("total_bonus"),
                    F.when(paid & (bonus_rows > 0), sign).otherwise(0).cast("long").alias("recipient_count"))


class DepartmentDashboard:
    """``foreachBatch`` handler for ``both_feeds``, starting from the stored ``worker`` table."""

    def __init__(self, worker: DataFrame, state_dir: str):
        self.worker = worker
        self.changes = WorkerChangeApplier(worker, f"{state_dir}/changes")
        self.counted_dir = f"{state_dir}/counted"
        self.figures_dir = f"{state_dir}/figures"

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        self.changes(batch.where("change IS NOT NULL").select("change.*"), epoch)
        changed = (spark.read.parquet(epoch_folder(self.changes.current_dir, epoch))
                   .select("worker_id", F.col("present").alias("now_present"), F.col("department").alias("now_department"),
                           F.col("salary").alias("now_salary")))
        deleted = (spark.read.parquet(epoch_folder(self.changes.deleted_dir, epoch))
                   .select("worker_id", F.lit(True).alias("now_removed")))
        paid = (batch.where("bonus.worker_ref_id IS NOT NULL").groupBy(F.col("bonus.worker_ref_id").alias("worker_id"))
                .agg(F.sum("bonus.bonus_amount").alias("new_sum"), F.count("*").alias("new_rows")))
        touched = changed.join(paid, "worker_id", "full").join(deleted, "worker_id", "left")

        after = self._before(spark, touched.select("worker_id"), epoch).join(touched, "worker_id").select(
            "worker_id", F.struct("present", "department", "salary", "bonus_sum", "bonus_rows", "removed").alias("old"),
            F.coalesce("now_present", "present").alias("present"),
            F.when(F.col("now_present").isNull(), F.col("department")).otherwise(F.col("now_department")).alias("department"),
            F.when(F.col("now_present").isNull(), F.col("salary")).otherwise(F.col("now_salary")).alias("salary"),
            (F.col("bonus_sum") + F.coalesce("new_sum", F.lit(0))).alias("bonus_sum"),
            (F.col("bonus_rows") + F.coalesce("new_rows", F.lit(0))).alias("bonus_rows"),
            (F.col("removed") | F.coalesce("now_removed", F.lit(False))).alias("removed"))
        write_epoch(after, self.counted_dir, epoch)

        names = ("department", "present", "salary", "bonus_sum", "bonus_rows", "removed")
        moves = spark.read.parquet(epoch_folder(self.counted_dir, epoch)).select(F.inline(F.array(
            _share(*(F.col(f"old.{n}") for n in names), -1), _share(*(F.col(n) for n in names), 1))))
        write_epoch(self._figures(spark, epoch - 1).unionByName(moves.where("department IS NOT NULL"))
                    .groupBy("department").agg(*[F.sum(c).alias(c) for c in _SUMS]), self.figures_dir, epoch)

    def _before(self, spark: SparkSession, ids: DataFrame, epoch: int) -> DataFrame:
        """What the figures hold of the workers ``ids`` before the micro-batch ``epoch``."""
        first_seen = (ids.join(self.worker.select("worker_id", "department", "salary"), "worker_id", "left")
                      .select("worker_id", F.col("salary").isNotNull().alias("present"), "department", "salary",
                              F.lit(0).cast("long").alias("bonus_sum"), F.lit(0).cast("long").alias("bonus_rows"),
                              F.lit(False).alias("removed")))
        written = read_epochs(spark, self.counted_dir, before=epoch)
        if written is None:
            return first_seen
        known = latest_per_key(written.drop("old").join(ids, "worker_id", "left_semi"), ["worker_id"])
        return known.unionByName(first_seen.join(known.select("worker_id"), "worker_id", "left_anti"))

    def _figures(self, spark: SparkSession, epoch: int) -> DataFrame:
        """All departments after the micro-batch ``epoch``; -1 for the stored workers alone."""
        if epoch >= 0:
            return spark.read.parquet(epoch_folder(self.figures_dir, epoch))
        zero = F.lit(0).cast("long")
        return self.worker.groupBy("department").agg(F.count("*").alias("worker_count"), F.sum("salary").alias("total_salary")
                                                     ).select("*", zero.alias("total_bonus"), zero.alias("recipient_count"))

    def departments(self, spark: SparkSession) -> DataFrame:
        """The dashboard as it stands: a row for each department that has workers."""
        written = read_epochs(spark, self.figures_dir)
        last = -1 if written is None else written.agg(F.max("epoch")).first()[0]
        return (self._figures(spark, last).where("worker_count > 0")
                .select("department", "worker_count", rounded_ratio("total_salary", "worker_count").alias("avg_salary"),
                        "total_bonus", "recipient_count",
                        rounded_ratio("total_bonus", "worker_count").alias("bonus_per_employee")))


def run_dashboard(bonus_stream: DataFrame, change_stream: DataFrame, dashboard: DepartmentDashboard, checkpoint: str) -> None:
    run_available(both_feeds(bonus_stream, change_stream).writeStream.foreachBatch(dashboard), checkpoint)
