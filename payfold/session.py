"""Session helpers: building a session for command-line use and finding the
shared folder for durable intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str | None = None, app_name: str = "payfold",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The folder for durable intermediate data that the driver and all
    executors share: the session's checkpoint folder (``spark.checkpoint.dir``
    or the directory set on the SparkContext). Without one, a session that runs in
    a single process gets a new temporary folder, and on a cluster this raises, as
    any other folder may be local to one machine.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            root = tempfile.mkdtemp(prefix="payfold-")
        if not root:
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root, for one run of a job."""
    return f"{shared_root(spark)}/payfold-{name}-{uuid.uuid4().hex[:12]}"


#: Folders written by ``cut_lineage`` inside each open ``staging`` block.
_open_scopes: list[list[str]] = []


@contextmanager
def staging(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables that ``cut_lineage`` writes inside the
    block when it ends. For jobs that have written their result by then."""
    made: list[str] = []
    _open_scopes.append(made)
    try:
        yield
    finally:
        _open_scopes.remove(made)
        jvm = spark.sparkContext._jvm
        for folder in made:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


#: Largest table that ``broadcast_if_small`` sends to every executor.
BROADCAST_BYTES = 32 << 20


def broadcast_if_small(df: DataFrame, row_bytes: int, else_hint: str | None = None) -> DataFrame:
    """``df``, marked for a broadcast join if its rows of about ``row_bytes`` come to
    ``BROADCAST_BYTES`` at most, so that a wide other side needs no shuffle. A larger
    ``df`` joins as Spark plans it, or as the join hint ``else_hint`` says. Counts the
    rows: pass a written table."""
    if df.count() * row_bytes <= BROADCAST_BYTES:
        return F.broadcast(df)
    return df.hint(else_hint) if else_hint else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in a new shared folder and read it back.

    The plan runs once, nothing stays cached, and a lost executor cannot lose
    the result. Inside a ``staging`` block the table goes when the block ends;
    otherwise it stays, as the caller's frame still reads it.
    """
    folder = fresh_folder(df.sparkSession, "stage")
    if _open_scopes:
        _open_scopes[-1].append(folder)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
