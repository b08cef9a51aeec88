"""Keeping the worker table current from a stream of change requests.

Changes arrive in ``change_id`` order but may carry an earlier ``change_ts``
than changes already applied, and replays repeat a ``change_id``. State kept
between micro-batches, all in epoch folders:

* ``log``: every change row received, partitioned by a hash bucket of
  ``worker_id``;
* ``current``: per touched worker, its state after the changes seen so far
  (present or not, its values) and the order key of the last change seen;
* ``deleted``: workers removed by an applied delete (the set only grows: a
  late change can move which delete removes a worker, never undo the removal).

Each micro-batch splits the workers it touches in two:

* in order: every new change comes after the last change seen for that
  worker, so the new changes are applied to the worker's current state; the
  log is not read;
* late: some new change sorts before one already applied, so the worker's
  whole history is replayed from its stored row. Only those workers' log
  buckets are read: the join carries the bucket, letting Spark prune the other
  bucket folders.

Writes are per epoch and idempotent, and each micro-batch reads only epochs
before its own, so a restart from the streaming checkpoint neither skips nor
repeats a change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payfold.model import WORKER_SCHEMA, Payroll
from payfold.operators.relational import anti_join_keys
from payfold.plans import changes
from payfold.sources import tables
from payfold.streaming.sinks import epoch_folder, latest_per_key, read_epochs, run_available, write_epoch

CHANGE_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("change_ts", T.TimestampNTZType()),
    T.StructField("op", T.StringType()),
    *[f for f in WORKER_SCHEMA.fields],
])

# Hash buckets of the change log; a late worker's history is read from its
# bucket only.
LOG_BUCKETS = 64


def read_change_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def _bucket(worker_id: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(worker_id), F.lit(LOG_BUCKETS)).cast("int")


def _order_key() -> F.Column:
    return F.struct(F.col("change_ts"), F.col("change_id"))


class WorkerChangeApplier:
    """``foreachBatch`` handler applying change micro-batches to ``worker``."""

    def __init__(self, worker: DataFrame, state_dir: str):
        self.worker = worker
        self.log_dir = f"{state_dir}/log"
        self.current_dir = f"{state_dir}/current"
        self.deleted_dir = f"{state_dir}/deleted"

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        (batch.select(*CHANGE_SCHEMA.fieldNames()).withColumn("bucket", _bucket(F.col("worker_id")))
              .repartition("bucket")
              .write.mode("overwrite").partitionBy("bucket").parquet(epoch_folder(self.log_dir, epoch)))
        arrived = spark.read.parquet(epoch_folder(self.log_dir, epoch))

        touched = arrived.groupBy("worker_id", "bucket").agg(
            F.min(_order_key()).alias("first_new"), F.max(_order_key()).alias("last_new"))
        written = read_epochs(spark, self.current_dir, before=epoch)
        if written is None:
            previous = spark.createDataFrame([], "worker_id bigint, present boolean, last_seen "
                                                 "struct<change_ts:timestamp_ntz,change_id:bigint>")
            previous = previous.select("worker_id", "present", *[F.lit(None).cast(f.dataType).alias(f.name)
                                                                  for f in WORKER_SCHEMA.fields[1:]], "last_seen")
        else:
            # Earlier states of touched workers only, so that no others are shuffled.
            previous = latest_per_key(written.join(touched.select("worker_id"), "worker_id", "left_semi"), ["worker_id"])
        judged = touched.join(previous, "worker_id", "left").select(
            "worker_id", "bucket", "last_new", "last_seen", "present", *changes.FIELDS,
            (F.col("last_seen").isNotNull() & (F.col("first_new") <= F.col("last_seen"))).alias("late"))
        judged = judged.persist()
        try:
            self._apply(spark, epoch, arrived, judged)
        finally:
            judged.unpersist()

    def _apply(self, spark: SparkSession, epoch: int, arrived: DataFrame, judged: DataFrame) -> None:
        in_order = judged.where(~F.col("late"))
        late = judged.where(F.col("late"))

        # In order: start from the current state (or the stored row when the
        # worker was never touched) and apply only the new changes. Late:
        # start from the stored row and replay the worker's whole history.
        # Workers never interact, so both groups share one replay.
        never_seen = judged.where(F.col("last_seen").isNull() | F.col("late")).select("worker_id")
        start = (in_order.where(F.col("last_seen").isNotNull() & F.col("present")).select(*changes.WORKER_COLUMNS)
                 .unionByName(self.worker.join(never_seen, "worker_id", "left_semi")))
        history = (read_epochs(spark, self.log_dir, before=epoch + 1)
                   .join(late.select("worker_id", "bucket"), ["worker_id", "bucket"], "left_semi"))
        events = (arrived.join(in_order.select("worker_id"), "worker_id", "left_semi").select(*CHANGE_SCHEMA.fieldNames())
                  .unionByName(history.select(*CHANGE_SCHEMA.fieldNames())))
        replayed = changes.replay(start, events).events.persist()
        try:
            log = changes.ChangeLog(replayed)
            last_seen = F.when(F.col("last_seen").isNull() | (F.col("last_new") > F.col("last_seen")),
                               F.col("last_new")).otherwise(F.col("last_seen"))
            states = changes.final_states(log).join(
                judged.select("worker_id", last_seen.alias("last_seen")), "worker_id")
            write_epoch(states, self.current_dir, epoch)
            write_epoch(changes.deleted_workers(log), self.deleted_dir, epoch)
        finally:
            replayed.unpersist()

    def workers(self, spark: SparkSession) -> DataFrame:
        """The worker table as it stands after the committed micro-batches."""
        written = read_epochs(spark, self.current_dir)
        if written is None:
            return self.worker
        current = latest_per_key(written, ["worker_id"])
        untouched = self.worker.join(current.select("worker_id"), "worker_id", "left_anti")
        return untouched.unionByName(current.where("present").select(*self.worker.columns))

    def cascade(self, spark: SparkSession, child: DataFrame) -> DataFrame:
        """Child rows whose worker was never removed by an applied delete."""
        deleted = read_epochs(spark, self.deleted_dir)
        return child if deleted is None else anti_join_keys(child, "worker_ref_id", deleted, "worker_id")

    def publish(self, payroll: Payroll, root: str) -> Payroll:
        """Write the worker table as it stands and ``payroll``'s bonus and title rows
        left by the deletes as the next version under ``root``; returns that version."""
        spark = payroll.worker.sparkSession
        tables.publish_version(Payroll(self.workers(spark), self.cascade(spark, payroll.bonus),
                                       self.cascade(spark, payroll.title)), root)
        return tables.current_version(spark, root, payroll)[0]


def run_worker_changes(change_stream: DataFrame, applier: WorkerChangeApplier, checkpoint: str) -> None:
    run_available(change_stream.writeStream.foreachBatch(applier), checkpoint)
