"""Tables that users make with SQL statements, kept for later sessions.

Spark's own catalog can end with the session. A log in a shared folder therefore names
every user table with its place and schema, and each session registers those again.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payfold.plans.catalog import run_statement

_LOG_SCHEMA = "logged_at bigint, name string, provider string, location string, columns string"


class UserTables:
    """The user tables under ``root``, a folder that all sessions and executors share.

    Statements run in a database of the session's own, so two sessions never write to one
    folder when both create a table; views such as ``worker`` are visible there too. What a
    statement creates, alters or drops goes to the log when it has succeeded, and the last
    session to log a table's name decides it. Rows that another session inserts are visible
    at once. Files of a table that an earlier session made stay when it is dropped.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._log = spark, f"{root.rstrip('/')}/log"
        self._database = f"user_tables_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE {self._database} LOCATION '{root.rstrip('/')}/{self._database}'")
        for row in self._logged():
            spark.catalog.createTable(f"{self._database}.`{row['name']}`", path=row["location"], source=row["provider"],
                                      schema=T.StructType.fromJson(json.loads(row["columns"])))
        self._known = self._described()

    def _logged(self) -> list:
        """The newest entry of every table that was not dropped: metadata, a row a table."""
        try:
            log = self._spark.read.schema(_LOG_SCHEMA).parquet(self._log)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return []
            raise
        newest = log.groupBy("name").agg(F.max_by(F.struct("provider", "location", "columns"), "logged_at").alias("last"))
        return newest.select("name", "last.*").where("location is not null").collect()

    def _described(self) -> dict[str, tuple[str, str, str]]:
        """(provider, location, columns) of every table in the session's database."""
        found = {}
        for table in self._spark.catalog.listTables(self._database):
            if not table.isTemporary and table.tableType != "VIEW":
                name = f"{self._database}.`{table.name}`"
                about = json.loads(self._spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0])
                found[table.name] = about["provider"], about["location"], self._spark.table(name).schema.json()
        return found

    def run(self, statement: str, args=None) -> DataFrame:
        """Run one statement as ``run_statement`` does and log what it did to the tables."""
        catalog = self._spark.catalog
        before = catalog.currentDatabase()
        catalog.setCurrentDatabase(self._database)
        try:
            result = run_statement(self._spark, statement, args)
        finally:
            catalog.setCurrentDatabase(before)
        now = self._described()
        changed = [(time.time_ns(), name, *now.get(name, (None, None, None)))
                   for name in sorted(self._known.keys() | now.keys()) if self._known.get(name) != now.get(name)]
        if changed:
            self._spark.createDataFrame(changed, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log)
        self._known = now
        return result

    def tables(self) -> dict[str, DataFrame]:
        """Every user table by name."""
        return {name: self._spark.table(f"{self._database}.`{name}`") for name in sorted(self._known)}
