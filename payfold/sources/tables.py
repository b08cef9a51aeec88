"""Writing payroll tables as Parquet folders.

Spark cannot overwrite a table that it reads, so every change writes new folders:

* ``publish_tables`` writes the three tables into one folder.
* ``publish_version`` does so for a numbered version that readers see only when all
  three tables are complete.
* ``append_batches`` adds a numbered load of upload lines, with the quarantine of
  rejected ones. A load that stopped part-way is invisible and is written anew.
* ``write_json_folders`` writes each table as JSON records to its own folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payfold.model import TABLE_NAMES, Payroll
from payfold.plans import uploads


def table_folder(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def publish_tables(payroll: Payroll, root: str) -> Payroll:
    """Write all three tables under ``root`` and return them read back."""
    for name, df in payroll.tables().items():
        df.write.mode("overwrite").parquet(table_folder(root, name))
    spark = payroll.worker.sparkSession
    return Payroll(*(spark.read.parquet(table_folder(root, n)) for n in TABLE_NAMES))


def publish_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write one table under ``root`` and return it read back."""
    df.write.mode("overwrite").parquet(table_folder(root, name))
    return df.sparkSession.read.parquet(table_folder(root, name))


def _numbers(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The log of finished loads or versions under ``root``; ``None`` before the first."""
    try:
        return spark.read.parquet(table_folder(root, name))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _last(log: DataFrame | None, column: str) -> int:
    return 0 if log is None else log.agg(F.max(column)).first()[0] or 0


def append_batches(payroll: Payroll, result: uploads.AppendResult, root: str) -> None:
    """Add one load to ``root``: the accepted batches' lines of each table and the
    quarantine, in folders of the load's own number, then its batches in the log.

    Readers only see loads in the log, so a load that stopped before that counts for
    nothing, and the next one writes over its folders.
    """
    spark = payroll.worker.sparkSession
    load = _last(_numbers(spark, root, "batches"), "load_id") + 1
    ok = result.status.where("accepted").select("batch_id")
    lines = result.uploads
    written = {name: cleaned.join(ok, "batch_id", "left_semi").select(*payroll.tables()[name].columns, "batch_id")
               for name, cleaned in (("worker", lines.worker), ("bonus", lines.bonus), ("title", lines.title))}
    written["quarantine"] = uploads.rejected_batch_lines(result)
    for name, df in written.items():
        df.write.mode("overwrite").parquet(f"{table_folder(root, name)}/load_id={load}")
    (result.status.withColumn("load_id", F.lit(load)).coalesce(1)
     .write.mode("append").parquet(table_folder(root, "batches")))


def loaded_batches(spark: SparkSession, root: str) -> DataFrame:
    """(batch_id, accepted, load_id) of every batch that a finished load judged."""
    log = _numbers(spark, root, "batches")
    return spark.createDataFrame([], "batch_id bigint, accepted boolean, load_id int") if log is None else log


def appended_tables(spark: SparkSession, payroll: Payroll, root: str) -> Payroll:
    """Stored rows plus the lines of all finished loads under ``root``."""
    last = _last(_numbers(spark, root, "batches"), "load_id")
    if not last:
        return payroll
    return Payroll(*(
        stored.unionByName(spark.read.schema(f"{_ddl(stored)}, load_id int").parquet(table_folder(root, name))
                           .where(F.col("load_id") <= last).select(*stored.columns))
        for name, stored in payroll.tables().items()))


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def append_counts(payroll: Payroll, grown: Payroll) -> DataFrame:
    """Per table: rows appended by all loads and rows afterwards."""
    parts = []
    for name, stored in payroll.tables().items():
        before, after = (df.select(F.count(F.lit(1))).scalar() for df in (stored, grown.tables()[name]))
        parts.append(stored.sparkSession.range(1).select(
            F.lit(name).alias("table_name"), (after - before).alias("appended_rows"), after.alias("row_count")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


#: Log of versions: ``content`` numbers the version folder that holds the tables, 0 the
#: tables from before the first. They differ where a version takes others back.
_VERSION_LOG = "version int, source_batch_id bigint, content int"


def _log_version(spark: SparkSession, root: str, version: int, source_batch_id: int | None, content: int) -> None:
    (spark.createDataFrame([(version, source_batch_id, content)], _VERSION_LOG).coalesce(1)
     .write.mode("append").parquet(table_folder(root, "versions")))


def publish_version(payroll: Payroll, root: str, source_batch_id: int | None = None,
                    **records: DataFrame) -> None:
    """Write all three tables, and ``records`` of how they came about, as the next
    version under ``root``. Readers switch to it when its number is in the log, which
    is written last."""
    spark = payroll.worker.sparkSession
    version = _last(_numbers(spark, root, "versions"), "version") + 1
    folder = f"{root.rstrip('/')}/version-{version}"
    for name, df in records.items():
        df.write.mode("overwrite").parquet(table_folder(folder, name))
    publish_tables(payroll, folder)
    _log_version(spark, root, version, source_batch_id, version)


def _version_log(spark: SparkSession, root: str) -> list:
    """All log entries, the newest first: a row a version."""
    log = _numbers(spark, root, "versions")
    return [] if log is None else spark.read.schema(_VERSION_LOG).parquet(table_folder(root, "versions")).withColumn(
        "content", F.coalesce("content", "version")).orderBy(F.desc("version")).collect()


def _before(log: list) -> tuple[int | None, int]:
    """(source batch, content) of the tables before the current ones were published."""
    return next(((r["source_batch_id"], r["content"]) for r in log if r["version"] == log[0]["content"] - 1), (None, 0))


def take_back_version(spark: SparkSession, root: str) -> bool:
    """Bring back the three tables as they were before the current version, and say whether
    there was one. Writes a log entry only, so readers of either version can go on; doing it
    again goes back one version more."""
    log = _version_log(spark, root)
    if not log or not log[0]["content"]:
        return False
    _log_version(spark, root, log[0]["version"] + 1, *_before(log))
    return True


def spare_versions(spark: SparkSession, root: str) -> list[str]:
    """Folders of versions that are neither current nor the one that taking back would bring
    up. Whoever runs the jobs can delete them once no reader that began earlier is left."""
    log = _version_log(spark, root)
    needed = {log[0]["content"], _before(log)[1]} if log else set()
    return [f"{root.rstrip('/')}/version-{r['content']}" for r in reversed(log)
            if r["version"] == r["content"] and r["content"] not in needed]


def current_version(spark: SparkSession, root: str, stored: Payroll) -> tuple[Payroll, int | None]:
    """The newest complete version under ``root`` and the batch that it came from;
    ``stored`` and ``None`` before the first."""
    log = _version_log(spark, root)
    if not log or not log[0]["content"]:
        return stored, None
    folder = f"{root.rstrip('/')}/version-{log[0]['content']}"
    return Payroll(*(spark.read.parquet(table_folder(folder, n)) for n in TABLE_NAMES)), log[0]["source_batch_id"]


#: Records of one compressed JSON file. Such a file is read by one task.
RECORDS_PER_FILE = 1_000_000


def write_json_folders(spark: SparkSession, frames: dict[str, DataFrame], root: str,
                       options: dict[str, str]) -> DataFrame:
    """Write each frame as JSON records into ``{root}/{name}`` and return
    ``(table_name, record)`` read back from the written files.

    Every record repeats the column names, so the files are compressed with gzip, unless
    ``options`` name another ``compression``."""
    options = {"compression": "gzip", "maxRecordsPerFile": str(RECORDS_PER_FILE), **options}
    parts = []
    for name, df in frames.items():
        path = table_folder(root, name)
        df.write.mode("overwrite").options(**options).json(path)
        parts.append(spark.read.text(path).select(F.lit(name).alias("table_name"), F.col("value").alias("record")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
