"""Reading payroll CSV files and writing payroll tables.

CSV files are quoted UTF-8 (a byte-order mark is ignored) with a header row.
Columns are bound by header name, case-insensitively, so their order does not
matter and extra columns are ignored; every field is read as text and then
cleaned and parsed by the upload rules. A missing or empty file reads as a
table with no lines.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payfold.model import UPLOAD_FIELDS, Payroll, upload_schema
from payfold.plans import uploads
from payfold.plans.catalog import row_counts
from payfold.sources.tables import append_counts


def read_csv_lines(spark: SparkSession, path: str, table: str, batch_id: int = 1,
                   multi_line: bool = False) -> DataFrame:
    """Raw text lines of one payroll CSV file in the upload shape
    ``(batch_id, upload_file, line_no, fields...)``.

    ``line_no`` is a row key that increases in file order (it is not the
    physical line number). ``multi_line`` allows line breaks inside quoted
    fields, at the cost of a shuffle; they all become line feeds.
    """
    fields = UPLOAD_FIELDS[table]
    try:
        df = (spark.read.options(header=True, escape='"', enforceSchema=False,
                                 encoding="UTF-8", ignoreLeadingWhiteSpace=False,
                                 ignoreTrailingWhiteSpace=False).csv(path))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], upload_schema(table))
        raise
    if not df.columns:  # a file without a single line
        return spark.createDataFrame([], upload_schema(table))
    by_name = {c.lower().lstrip("﻿"): c for c in df.columns}
    missing = [f for f in fields if f not in by_name]
    if missing:
        raise ValueError(f"{path}: header lacks {missing}")
    place = F.input_file_name(), F.monotonically_increasing_id() + 2
    if multi_line:
        names = ", ".join(f"`{c.replace('`', '``')}` string" for c in df.columns)
        df = csv_records(spark, path).select("file", "line", F.from_csv("record", names, {
            "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}).alias("_fields")
        ).select("file", "line", *(F.col("_fields").getField(c).alias(c) for c in df.columns))
        place = F.col("file"), F.col("line") + 1
    return df.select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        place[0].alias("upload_file"), place[1].alias("line_no"),
        *[F.col(f"`{by_name[f]}`").cast(T.StringType()).alias(f) for f in fields])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, line, record) of every record below the header of each file, where a record may span lines.

    A line begins a record if the quotes before it in the file are even in number, as
    quotes inside a field are doubled. Each block of a file counts its own lines; running
    sums over one row a block then say how many quotes, and which open record, precede it.
    So no task reads more than a block. Line breaks inside a record become line feeds, and
    blank records are left out. A quote that is never closed takes in the rest of its file.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), quotes.alias("quotes"))
    in_block = Window.partitionBy("file", "block").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    # Where a record begins depends on whether the quotes before the block are even (0) or odd (1).
    lines = lines.withColumn("odd", (F.sum("quotes").over(in_block) - F.col("quotes")) % 2).select(
        "*", *(F.max(F.when(F.col("odd") == p, F.col("line"))).over(in_block).alias(f"begin{p}") for p in (0, 1)))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file", "block").agg(F.sum("quotes").alias("quotes"), F.min("line").alias("first"),
                                                 F.max("begin0").alias("last0"), F.max("begin1").alias("last1"))
              .withColumn("parity", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
              .withColumn("last", F.when(F.col("parity") == 0, F.col("last0")).otherwise(F.col("last1")))
              .select("file", "block", "parity", F.last("last", ignorenulls=True).over(before).alias("open"),
                      F.when(F.col("block") == 0, F.col("first")).alias("header")))
    own = F.when(F.col("parity") == 0, F.col("begin0")).otherwise(F.col("begin1"))
    whole = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line", "value"))), lambda x: x["value"]), "\n")
    return (lines.join(blocks, ["file", "block"]).withColumn("begin", F.coalesce(own, "open"))
            .groupBy("file", "begin").agg(whole.alias("record"), F.max(F.col("begin") == F.col("header")).alias("is_header"))
            .where(~F.coalesce("is_header", F.lit(False)) & (F.trim("record") != ""))
            .select("file", F.col("begin").alias("line"), "record"))


def read_csv_folder(spark: SparkSession, folder: str, batch_id: int = 1,
                    names: dict[str, str] | None = None) -> uploads.Uploads:
    """The three CSV files of a folder (``worker.csv``, ``bonus.csv``,
    ``title.csv`` unless ``names`` says otherwise) as one upload batch."""
    names = names or {t: f"{t}.csv" for t in UPLOAD_FIELDS}
    raw = {t: read_csv_lines(spark, f"{folder.rstrip('/')}/{names[t]}", t, batch_id) for t in UPLOAD_FIELDS}
    return uploads.Uploads.from_raw(raw["worker"], raw["bonus"], raw["title"])


def load_csv_replace(spark: SparkSession, folder: str, stored: Payroll) -> tuple[Payroll, DataFrame]:
    """Replace all three tables with a folder's CSV content when every line is
    valid and every key rule holds; otherwise keep ``stored``. Returns the
    resulting tables and ``(table_name, row_count, source_batch_id)``.

    A missing, empty or header-only file empties its table, but a folder without any
    of the three files raises an error."""
    batch = read_csv_folder(spark, folder).materialized()
    if not _has_files(spark, folder):
        raise FileNotFoundError(f"{folder} has none of {', '.join(f'{t}.csv' for t in UPLOAD_FIELDS)}")
    source = None if uploads.replacement_faults(batch).limit(1).count() else 1
    tables = stored if source is None else uploads.batch_content(stored, batch, source)
    return tables, row_counts(tables, source)


def _has_files(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    paths = [jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{t}.csv") for t in UPLOAD_FIELDS]
    files = paths[0].getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return any(files.exists(p) for p in paths)


def load_csv_append(spark: SparkSession, folder: str, stored: Payroll) -> tuple[Payroll, DataFrame]:
    """Append a folder's CSV content to ``stored`` if it breaks no rule
    against the stored rows; returns the tables and the per-table counts."""
    grown = uploads.appended_payroll(stored, uploads.append_uploads(stored, read_csv_folder(spark, folder)))
    return grown, append_counts(stored, grown)
