"""A 16-worker sample loaded from CSV files, with its expected report
results worked out by hand. The rows are those of a public practice data set."""

from __future__ import annotations

import pytest

from payfold.model import empty_payroll
from payfold.plans import reports
from payfold.sources.csv import load_csv_append, load_csv_replace

WORKERS = [
    (1, "Monika", "Arora", 100000, "2014-02-20", "HR"),
    (2, "Niharika", "Verma", 80000, "2014-06-11", "Admin"),
    (3, "Vishal", "Singhal", 300000, "2014-02-20", "HR"),
    (4, "Amitabh", "Singh", 500000, "2014-02-20", "Admin"),
    (5, "Vivek", "Bhati", 500000, "2014-06-11", "Admin"),
    (6, "Vipul", "Diwan", 200000, "2014-06-11", "Account"),
    (7, "Satish", "Kumar", 75000, "2014-01-20", "Account"),
    (8, "Geetika", "Chauhan", 90000, "2014-04-11", "Admin"),
    (9, "Mo", "Ar", 90000, "2014-02-20", "Account"),
    (10, "Ni", "Ver", 80000, "2014-06-11", "Admin"),
    (11, "Vi", "Sing", 300000, "2014-02-20", "HR"),
    (12, "Ami", "Singh", 500000, "2014-02-20", "Admin"),
    (13, "Viv", "Bha", 500000, "2014-06-11", "Admin"),
    (14, "Vipul", "Diwan", 200000, "2014-06-11", "Admin"),
    (15, "Satish", "Kumar", 75000, "2014-01-20", "Account"),
    (16, "Gee", "Cha", 85000, "2014-04-11", "Account"),
]
BONUSES = [(1, 5000, "2016-02-20"), (2, 3000, "2016-06-11"), (3, 4000, "2016-02-20"),
           (1, 4500, "2016-02-20"), (2, 3500, "2016-06-11")]
TITLES = [(1, "Manager", "2016-02-20"), (2, "Executive", "2016-06-11"), (8, "Executive", "2016-06-11"),
          (5, "Manager", "2016-06-11"), (4, "Asst. Manager", "2016-06-11"), (7, "Executive", "2016-06-11"),
          (6, "Lead", "2016-06-11"), (3, "Lead", "2016-06-11")]


def write_csv(path, header, rows, final_newline=True):
    lines = [",".join(f'"{h}"' for h in header)]
    for r in rows:
        lines.append(",".join(f'"{v}"' for v in r))
    text = "\n".join(lines) + ("\n" if final_newline else "")
    path.write_bytes(b"\xef\xbb\xbf" + text.encode("utf-8"))


@pytest.fixture(scope="module")
def sample(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("sample")
    write_csv(folder / "worker.csv",
              ["WORKER_ID", "FIRST_NAME", "LAST_NAME", "SALARY", "JOINING_DATE", "DEPARTMENT"],
              [(*w[:4], f"{w[4]} 09:00:00", w[5]) for w in WORKERS], final_newline=False)
    write_csv(folder / "bonus.csv", ["WORKER_REF_ID", "BONUS_AMOUNT", "BONUS_DATE"],
              [(b[0], b[1], f"{b[2]} 00:00:00") for b in BONUSES])
    write_csv(folder / "title.csv", ["WORKER_REF_ID", "WORKER_TITLE", "AFFECTED_FROM"],
              [(t[0], t[1], f"{t[2]} 00:00:00") for t in TITLES])
    payroll, counts = load_csv_replace(spark, str(folder), empty_payroll(spark))
    return folder, payroll, counts


def test_load_counts(sample):
    _, _, counts = sample
    assert {r["table_name"]: r["row_count"] for r in counts.collect()} == {"worker": 16, "bonus": 5, "title": 8}


def test_avg_salary(sample):
    rows = [tuple(r) for r in reports.avg_salary_by_department(sample[1].worker).collect()]
    assert rows == [("Admin", 306250.0), ("HR", 233333.33), ("Account", 105000.0)]


def test_headcount(sample):
    rows = [tuple(r) for r in reports.headcount_by_department(sample[1].worker).collect()]
    assert rows == [("Admin", 8), ("Account", 5), ("HR", 3)]


def test_shared_salaries(sample):
    rows = {r["salary"]: (r["workers"], r["worker_count"]) for r in reports.shared_salaries(sample[1].worker).collect()}
    assert rows[500000] == ("Amitabh Singh, Vivek Bhati, Ami Singh, Viv Bha", 4)
    assert rows[200000] == ("Vipul Diwan, Vipul Diwan", 2)
    assert sorted(rows, reverse=True) == [500000, 300000, 200000, 90000, 80000, 75000]


def test_top_bonus_department(sample):
    p = sample[1]
    assert [tuple(r) for r in reports.top_bonus_department(p.worker, p.bonus).collect()] == [("HR", 13500)]


def test_top_earners(sample):
    p = sample[1]
    rows = [(r["department"], r["worker_id"]) for r in reports.top_earner_by_department(p.worker, p.bonus).collect()]
    assert rows == [("Account", 6), ("Admin", 4), ("Admin", 5), ("Admin", 12), ("Admin", 13), ("HR", 3)]


def test_top_titles(sample):
    p = sample[1]
    rows = [tuple(r) for r in reports.top_title_by_department(p.worker, p.title).collect()]
    assert rows == [("Account", "Executive", 325000), ("Admin", "Executive", 1450000),
                    ("HR", "Executive", 300000), ("HR", "Lead", 300000)]


def test_company_kpis_and_department_bonus(sample):
    p = sample[1]
    assert tuple(reports.company_kpis(p.worker, p.bonus).collect()[0]) == (16, 229687.5, 20000)
    rows = [tuple(r) for r in reports.department_bonus(p.worker, p.bonus).collect()]
    assert rows == [("HR", 13500, 2, 4500.0), ("Admin", 6500, 1, 812.5), ("Account", 0, 0, 0.0)]


def test_directory(sample):
    p = sample[1]
    rows = reports.employee_directory(p.worker, p.bonus, p.title).collect()
    assert [r["worker_id"] for r in rows] == list(range(1, 17))
    assert [r["worker_id"] for r in rows if r["is_title_defaulted"] == 1] == list(range(9, 17))
    assert [r["bonus_count"] for r in rows[:4]] == [2, 2, 1, 0]
    leaders = [r["worker_id"] for r in reports.earnings_leaderboard(p.worker, p.bonus, p.title).collect()]
    assert leaders == [4, 5, 12, 13, 3, 11, 6, 14, 1, 8, 9, 2, 16, 10, 7, 15]


def test_rounding_tie_goes_away_from_zero(spark, sample):
    p = sample[1]
    extra = spark.createDataFrame([(2, 1, None)], p.bonus.schema)
    rows = {r["department"]: r["bonus_per_employee"]
            for r in reports.department_bonus(p.worker, p.bonus.unionByName(extra)).collect()}
    assert rows["Admin"] == 812.63


def test_repeated_title_multiplies_bonus(spark, sample):
    p = sample[1]
    again = spark.createDataFrame([(1, "Manager", None)], p.title.schema)
    rows = reports.employee_directory(p.worker, p.bonus, p.title.unionByName(again)).where("worker_id = 1").collect()
    assert [(r["total_bonus"], r["bonus_count"]) for r in rows] == [(19000, 4)]


def test_appending_same_workers_is_rejected(spark, sample):
    folder, payroll, _ = sample
    _, counts = load_csv_append(spark, str(folder), payroll)
    assert {r["table_name"]: r["appended_rows"] for r in counts.collect()} == {"worker": 0, "bonus": 0, "title": 0}


def test_folder_without_payroll_files_is_an_error(spark, sample, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_csv_replace(spark, str(tmp_path), sample[1])


@pytest.mark.parametrize("header", ["", "worker_id,first_name,last_name,salary,joining_date,department\n"])
def test_missing_and_empty_files_empty_their_tables(spark, sample, tmp_path, header):
    (tmp_path / "worker.csv").write_text(header)
    payroll, counts = load_csv_replace(spark, str(tmp_path), sample[1])
    assert {r["table_name"]: r["row_count"] for r in counts.collect()} == {"worker": 0, "bonus": 0, "title": 0}
    assert tuple(reports.company_kpis(payroll.worker, payroll.bonus).collect()[0]) == (0, None, 0)
