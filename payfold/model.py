"""The payroll data model: table schemas, keys and the bundle of tables.

A worker is the parent row; bonus and title rows refer to it through
``worker_ref_id`` (a cascading foreign key). Neither child table has a key:
identical bonus rows are real payments and a worker may hold several titles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WORKER_SCHEMA = T.StructType([
    T.StructField("worker_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("salary", T.LongType()),
    T.StructField("joining_date", T.TimestampNTZType()),
    T.StructField("department", T.StringType()),
])

BONUS_SCHEMA = T.StructType([
    T.StructField("worker_ref_id", T.LongType()),
    T.StructField("bonus_amount", T.LongType()),
    T.StructField("bonus_date", T.TimestampNTZType()),
])

TITLE_SCHEMA = T.StructType([
    T.StructField("worker_ref_id", T.LongType()),
    T.StructField("worker_title", T.StringType()),
    T.StructField("affected_from", T.TimestampNTZType()),
])

SCHEMAS = {"worker": WORKER_SCHEMA, "bonus": BONUS_SCHEMA, "title": TITLE_SCHEMA}

# Field columns of each raw upload file, in file order; every field is text.
UPLOAD_FIELDS = {
    "worker": ("worker_id", "first_name", "last_name", "salary", "joining_date", "department"),
    "bonus": ("worker_ref_id", "bonus_amount", "bonus_date"),
    "title": ("worker_ref_id", "worker_title", "affected_from"),
}


def upload_schema(table: str) -> T.StructType:
    """Schema of a raw upload table: batch, file, line and text fields."""
    return T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("upload_file", T.StringType()),
                         T.StructField("line_no", T.LongType()),
                         *[T.StructField(f, T.StringType()) for f in UPLOAD_FIELDS[table]]])


# Table names in load order: the parent first, then its children.
TABLE_NAMES = ("worker", "bonus", "title")

# Title given to a worker with no title row.
DEFAULT_TITLE = "Executive"


@dataclass(frozen=True)
class Payroll:
    """The three stored payroll tables."""

    worker: DataFrame
    bonus: DataFrame
    title: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"worker": self.worker, "bonus": self.bonus, "title": self.title}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet table ``{path}/{name}.parquet``."""
    return spark.read.parquet(f"{path}/{name}.parquet")


def read_payroll(spark: SparkSession, path: str) -> Payroll:
    """Read the stored worker, bonus and title tables from a folder."""
    return Payroll(*(conform(read_table(spark, path, n), SCHEMAS[n]) for n in TABLE_NAMES))


def empty_payroll(spark: SparkSession) -> Payroll:
    return Payroll(*(spark.createDataFrame([], SCHEMAS[n]) for n in TABLE_NAMES))
