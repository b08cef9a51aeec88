"""Exactly-once result tables for Structured Streaming jobs.

Each micro-batch writes its output into its own ``epoch=N`` folder with
overwrite. A micro-batch replayed after a failure (the streaming checkpoint
re-runs the last uncommitted epoch with the same input) rewrites the same
folder, so nothing is lost or counted twice. Readers combine the epochs:
``latest_per_key`` keeps, for every key, the row from the newest epoch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def epoch_folder(root: str, epoch: int) -> str:
    return f"{root.rstrip('/')}/epoch={epoch}"


def write_epoch(df: DataFrame, root: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(epoch_folder(root, epoch))


def read_epochs(spark: SparkSession, root: str, schema: str | None = None,
                before: int | None = None) -> DataFrame | None:
    """All epochs written under ``root`` (only those below ``before`` when
    given), with an ``epoch`` column; ``None`` when nothing was written."""
    try:
        df = spark.read.option("basePath", root).parquet(f"{root.rstrip('/')}/epoch=*")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    if before is not None:
        df = df.where(F.col("epoch") < before)
    return df


def latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For every key, the row of the newest epoch (a map-side combined max)."""
    values = [c for c in df.columns if c not in keys and c != "epoch"]
    newest = F.max(F.struct(F.col("epoch"), *[F.col(c) for c in values])).alias("_newest")
    return df.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_newest.{c}").alias(c) for c in values])


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in
    ``checkpoint`` so the next run resumes after the last committed epoch."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def epoch_writer(root: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to its epoch folder."""
    def write(batch: DataFrame, epoch: int) -> None:
        write_epoch(transform(batch) if transform else batch, root, epoch)
    return write
