"""Report bundles: the six preset reports and the dashboard, returned together.

Each bundle is a mapping from a name to a lazy DataFrame, so a caller can run
the parts it needs; ``as_records`` flattens a bundle into one
``(name, record)`` DataFrame of JSON rows for transport.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payfold.model import Payroll
from payfold.plans import reports
from payfold.plans.catalog import json_records
from payfold.session import cut_lineage


@dataclass(frozen=True)
class Preset:
    title: str
    description: str
    build: Callable[[Payroll], DataFrame]


PRESETS: dict[str, Preset] = {
    "Q1": Preset("Average salary per department",
                 "Mean salary of each department, rounded to two places, highest first.",
                 lambda p: reports.avg_salary_by_department(p.worker)),
    "Q2": Preset("Headcount per department",
                 "Number of workers in each department, largest first.",
                 lambda p: reports.headcount_by_department(p.worker)),
    "Q3": Preset("Workers sharing a salary",
                 "Salaries paid to two or more workers, with the names of those workers.",
                 lambda p: reports.shared_salaries(p.worker)),
    "Q4": Preset("Department with the largest bonus total",
                 "The department whose workers received the most bonus in total.",
                 lambda p: reports.top_bonus_department(p.worker, p.bonus)),
    "Q5": Preset("Top earner per department",
                 "Workers with the highest salary plus bonus in each department, ties kept.",
                 lambda p: reports.top_earner_by_department(p.worker, p.bonus)),
    "Q6": Preset("Top title by salary per department",
                 "Titles with the highest salary total in each department; untitled workers count as "
                 "'Executive'.",
                 lambda p: reports.top_title_by_department(p.worker, p.title)),
}


def run_presets(payroll: Payroll) -> dict[str, tuple[Preset, DataFrame]]:
    """Every preset with its lazily built result."""
    return {key: (preset, preset.build(payroll)) for key, preset in PRESETS.items()}


def presets_as_records(payroll: Payroll) -> DataFrame:
    """All preset results as ``(preset_id, title, description, record)``."""
    parts = [json_records(df).select(F.lit(key).alias("preset_id"), F.lit(p.title).alias("title"),
                                     F.lit(p.description).alias("description"), "record")
             for key, (p, df) in run_presets(payroll).items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dashboard_summary(payroll: Payroll) -> dict[str, DataFrame]:
    """Company totals, department summary, department bonus and the full
    earnings leaderboard.

    All parts need only what each worker was paid in all. Those totals are written
    once, one row a worker, and stand in for the bonus table, which is read once."""
    w, t = payroll.worker, payroll.title
    b = cut_lineage(reports.bonus_per_worker(payroll.bonus).select(
        F.col("worker_id").alias("worker_ref_id"), F.col("bonus_sum").alias("bonus_amount")))
    return {
        "company_kpis": reports.company_kpis(w, b),
        "department_summary": reports.department_summary(w),
        "department_bonus": reports.department_bonus(w, b),
        "earnings_leaderboard": reports.earnings_leaderboard(w, b, t),
    }


def as_records(bundle: dict[str, DataFrame], name_col: str = "section") -> DataFrame:
    """Flatten a bundle into ``(name_col, record)`` JSON rows."""
    parts = [json_records(df).select(F.lit(name).alias(name_col), "record") for name, df in bundle.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
