"""Ad hoc SQL over the payroll tables, user tables, row counts and JSON export.

The payroll tables are exposed to Spark SQL as views named ``worker``,
``bonus`` and ``title``; any statement Spark SQL accepts can then be run.
``payfold.sources.user_tables`` keeps the tables that users make that way.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payfold.model import BONUS_SCHEMA, Payroll, conform
from payfold.operators.relational import anti_join_keys
from payfold.session import cut_lineage

# Timestamps in exported records are written like the CSV input.
EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": EXPORT_TIMESTAMP_FORMAT,
                 "timestampFormat": EXPORT_TIMESTAMP_FORMAT}


def register_payroll(spark: SparkSession, payroll: Payroll) -> None:
    """Expose the three tables to SQL as temporary views."""
    for name, df in payroll.tables().items():
        df.createOrReplaceTempView(name)


def run_statement(spark: SparkSession, statement: str, args=None) -> DataFrame:
    """Run one SQL statement and return its rows.

    Positional ``?`` markers bind ``args`` in order (named ``:name`` markers bind
    a dict). Blank text is rejected. Writes and other statements without a result set
    run at once and return one row with ``affected_rows``: the rows that an insert wrote,
    as Spark counted them while writing, or NULL for statements that count none.
    """
    if not statement or not statement.strip():
        raise ValueError("SQL statement cannot be empty")
    result = spark.sql(statement, args=args)
    if result.columns:
        return result
    written = result._jdf.queryExecution().commandExecuted().commandPhysicalPlan().metrics().get("numOutputRows")
    return spark.range(1).select(F.lit(written.get().value() if written.isDefined() else None).cast("bigint").alias("affected_rows"))


def salary_above(spark: SparkSession, payroll: Payroll, bound: int = 300000) -> DataFrame:
    """Workers whose salary is strictly above a bound, via a bound parameter."""
    register_payroll(spark, payroll)
    return run_statement(spark, "SELECT * FROM worker WHERE salary > ?", args=[bound])


def insert_bonuses(payroll: Payroll, rows: DataFrame) -> tuple[Payroll, int]:
    """The tables with ``rows`` added to the bonus table, and how many they are.

    The rows are computed once. Raises ``ValueError``, and adds none of them, if any has a
    NULL or names a worker who is not in the worker table.
    """
    added = cut_lineage(conform(rows, BONUS_SCHEMA))
    missing = F.greatest(*(F.col(c).isNull() for c in added.columns))
    count, nulls = added.agg(F.count(F.lit(1)), F.count_if(missing)).first()
    if nulls:
        raise ValueError(f"{nulls} of {count} rows have a NULL")
    strangers = anti_join_keys(added.select("worker_ref_id").distinct(), "worker_ref_id", payroll.worker, "worker_id").count()
    if strangers:
        raise ValueError(f"the rows name {strangers} ids that no worker has")
    return replace(payroll, bonus=payroll.bonus.unionByName(added)), count


def update_where(payroll: Payroll, condition: Column, values: dict[str, Column]) -> tuple[DataFrame, int]:
    """The worker table with ``values`` set where ``condition`` is true, and the
    number of rows that it is true for. A condition that is NULL leaves the row alone.

    New values are computed from the old row. Raises ``ValueError`` when the update
    would set a column to NULL, repeat a worker_id, or change the id of a worker who
    has bonus or title rows.
    """
    columns = payroll.worker.columns
    after = cut_lineage(payroll.worker.select("*", F.coalesce(condition, F.lit(False)).alias("_hit")).select(
        *(F.when(F.col("_hit"), values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c) for c in columns),
        "_hit", F.col("worker_id").alias("_old_id")))
    changed = after.where("_hit")
    if values and changed.where(F.greatest(*(F.col(c).isNull().cast("int") for c in (*values, "worker_id"))) == 1).count():
        raise ValueError("the update sets a column to NULL")
    if "worker_id" in values:
        if after.groupBy("worker_id").count().where("count > 1").count():
            raise ValueError("the update repeats a worker_id")
        moved = changed.where("worker_id <> _old_id").select(F.col("_old_id").alias("worker_ref_id"))
        for child in (payroll.bonus, payroll.title):
            if child.select("worker_ref_id").distinct().join(moved, "worker_ref_id", "left_semi").count():
                raise ValueError("the update changes the id of a worker with bonus or title rows")
    return after.select(*columns), changed.count()


def delete_where(payroll: Payroll, condition: Column) -> tuple[Payroll, DataFrame]:
    """The three tables without the workers for whom ``condition`` is true and without
    their bonus and title rows, and (worker_id, bonus_rows, title_rows) of each one."""
    gone = cut_lineage(payroll.worker.where(condition).select("worker_id"))
    removed = gone
    for name, child in (("bonus_rows", payroll.bonus), ("title_rows", payroll.title)):
        counts = child.groupBy(F.col("worker_ref_id").alias("worker_id")).agg(F.count(F.lit(1)).alias("n"))
        removed = removed.join(counts, "worker_id", "left").withColumn(name, F.coalesce("n", F.lit(0).cast("bigint"))).drop("n")
    left = Payroll(payroll.worker.join(gone, "worker_id", "left_anti").select(*payroll.worker.columns),
                   anti_join_keys(payroll.bonus, "worker_ref_id", gone, "worker_id"),
                   anti_join_keys(payroll.title, "worker_ref_id", gone, "worker_id"))
    return left, removed


def table_counts(payroll: Payroll) -> DataFrame:
    """Row count of each payroll table, repeats counted."""
    parts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
             for name, df in payroll.tables().items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def row_counts(payroll: Payroll, source_batch_id: int | None) -> DataFrame:
    """``table_counts`` with the upload batch that the tables came from."""
    return table_counts(payroll).withColumn("source_batch_id", F.lit(source_batch_id).cast("bigint"))


def user_tables(spark: SparkSession) -> list[str]:
    """Names of every table and view in the current catalog and database."""
    return sorted({t.name for t in spark.catalog.listTables()})


def json_records(df: DataFrame) -> DataFrame:
    """Each row as one JSON object keyed by column name, NULLs kept as null
    and timestamps as ``yyyy-MM-dd HH:mm:ss``."""
    return df.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), JSON_OPTIONS).alias("record"))


def export_records(spark: SparkSession, names: list[str] | None = None) -> DataFrame:
    """Every user table in full as ``(table_name, record)``, repeats kept.

    The table list is catalog metadata; the rows themselves stay distributed.
    """
    names = names if names is not None else user_tables(spark)
    parts = [json_records(spark.table(f"`{n}`")).select(F.lit(n).alias("table_name"), "record") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

