"""CSV records with line breaks, against Spark's one-task reader and Python's csv module.
The field texts are made up for the test."""

from __future__ import annotations

import csv
import io
import random

import pytest

from payfold.sources.csv import csv_records, read_csv_lines

FIELDS = ("worker_id", "first_name", "last_name", "salary", "joining_date", "department")


def rows(count: int, seed: int) -> list[tuple[str, ...]]:
    r = random.Random(seed)
    parts = ["Sales", "\n", "\r\n", ",", '"', '""', "\t", " ", "é", "\n\n", "a,b"]
    return [(str(i), "".join(r.choices(parts, k=r.randint(0, 6))), "x", "5", "2020-01-01",
             "".join(r.choices(parts, k=r.randint(0, 40)))) for i in range(count)]


def write(path, records) -> None:
    text = io.StringIO()
    out = csv.writer(text, quoting=csv.QUOTE_ALL, lineterminator="\n")
    out.writerows([FIELDS, *records])
    path.write_bytes(("﻿" + text.getvalue()).encode())


@pytest.fixture
def small_blocks(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
    spark.conf.set("spark.sql.files.openCostInBytes", before[1])


def test_records_over_many_blocks_stay_whole(spark, tmp_path, small_blocks):
    made = [*rows(250, 1), ("250", "long", "x", "5", "2020-01-01", "line\n" * 900), ("251", "after", "x", "5", "2020-01-01", "end")]
    write(tmp_path / "a.csv", made)
    write(tmp_path / "b.csv", [])
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    found = read_csv_lines(spark, str(tmp_path), "worker", multi_line=True).orderBy("line_no").collect()
    expected = [tuple(v.replace("\r\n", "\n") for v in r) for r in made]
    assert [tuple(r[c] or "" for c in FIELDS) for r in found] == expected
    # Spark's own reader of such files gives the same, in one task.
    plain = spark.read.options(header=True, multiLine=True, escape='"', ignoreLeadingWhiteSpace=False,
                               ignoreTrailingWhiteSpace=False).csv(str(tmp_path / "a.csv"))
    assert sorted(tuple((v or "").replace("\r\n", "\n") for v in r) for r in plain.collect()) == sorted(expected)


def test_blank_lines_and_files_without_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text('h\n\n"x"\n \n"y\n\nz"\n')
    assert [r["record"] for r in csv_records(spark, str(tmp_path)).orderBy("line").collect()] == ['"x"', '"y\n\nz"']
    write(tmp_path / "b.csv", [])
    assert read_csv_lines(spark, str(tmp_path / "b.csv"), "worker", multi_line=True).count() == 0
