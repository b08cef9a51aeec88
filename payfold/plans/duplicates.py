"""Merging workers who were entered twice under different ids."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from payfold.model import Payroll
from payfold.operators.relational import anti_join_keys
from payfold.session import broadcast_if_small, cut_lineage


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Letters and their accents as single characters (Unicode NFC), which Spark lacks."""
    return text.str.normalize("NFC")


def _comparable(name: str) -> Column:
    return F.lower(composed(F.btrim(F.col(name), F.lit(" \t\r\n"))))


def duplicate_workers(worker: DataFrame) -> DataFrame:
    """``(worker_id, merged_into)`` of everyone who was entered before under a smaller id.

    Workers are one person if they joined at the same moment and their names are equal but
    for case, white space at the ends and Unicode form. A missing value equals nothing."""
    person = ["joining_date", "first_name", "last_name"]
    known = cut_lineage(worker.select("worker_id", "joining_date", _comparable("first_name").alias("first_name"),
                                      _comparable("last_name").alias("last_name")))
    repeated = known.groupBy(*person).agg(F.min("worker_id").alias("merged_into"), F.count("*").alias("ids")).where("ids > 1")
    return known.join(repeated, person).where("worker_id <> merged_into").select("worker_id", "merged_into")


def merge_workers(payroll: Payroll, duplicates: DataFrame) -> tuple[Payroll, DataFrame]:
    """The tables without the ``duplicates`` (a written table), whose bonus and title rows go
    to the id that stays, and how many rows each of them brought."""
    moves = broadcast_if_small(duplicates.withColumnRenamed("worker_id", "worker_ref_id"), row_bytes=32)

    def moved(child: DataFrame) -> DataFrame:
        return (child.join(moves, "worker_ref_id", "left")
                .withColumn("worker_ref_id", F.coalesce("merged_into", "worker_ref_id")).select(*child.columns))

    def brought(child: DataFrame, name: str) -> DataFrame:
        return (child.join(moves, "worker_ref_id", "left_semi").groupBy(F.col("worker_ref_id").alias("worker_id"))
                .agg(F.count("*").alias(name)))

    merged = Payroll(anti_join_keys(payroll.worker, "worker_id", duplicates, "worker_id"),
                     moved(payroll.bonus), moved(payroll.title))
    report = (duplicates.join(brought(payroll.bonus, "bonus_rows"), "worker_id", "left")
              .join(brought(payroll.title, "title_rows"), "worker_id", "left")
              .fillna(0, ["bonus_rows", "title_rows"]))
    return merged, report
