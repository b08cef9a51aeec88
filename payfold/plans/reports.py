"""Payroll reports: functions from the worker, bonus and title DataFrames to
one result DataFrame each.

Conventions shared by every report:

* Departments and titles compare exactly (binary): case, trailing tabs and
  Unicode forms make distinct values.
* Identical bonus rows are separate payments and all count.
* Several title rows per worker multiply title-based rows: a worker with the
  same title ``m`` times contributes ``m`` times its salary to that title, and
  the directory repeats the worker's bonus total ``m`` times. This is the
  documented behaviour of joining titles and bonuses to workers; callers who
  want one title per worker pass ``current_title`` output instead.
* Means are rounded half away from zero, exactly (see ``rounded_ratio``).
* Children are always aggregated per worker *before* joining to workers, so a
  worker owning a large share of the bonus rows is combined map-side and every
  join is one-to-one or one-to-few.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payfold.functions.columns import exact_mean, full_name, rounded_ratio
from payfold.model import DEFAULT_TITLE
from payfold.operators.relational import child_totals, shared_values, top_k, top_per_group, value_multiplicity
from payfold.session import broadcast_if_small, cut_lineage


# ---------------------------------------------------------------------------
# Shared per-worker aggregates
# ---------------------------------------------------------------------------

def bonus_per_worker(bonus: DataFrame) -> DataFrame:
    """``(worker_id, bonus_sum, bonus_count)`` for every worker id with bonus rows."""
    return (child_totals(bonus, "worker_ref_id", "bonus_amount", prefix="bonus_")
            .withColumnRenamed("worker_ref_id", "worker_id"))


def title_rows_per_worker(title: DataFrame) -> DataFrame:
    """``(worker_id, worker_title, title_rows)``: each distinct stored title of a
    worker with the number of rows carrying it."""
    return (value_multiplicity(title, ["worker_ref_id", "worker_title"], "title_rows")
            .withColumnRenamed("worker_ref_id", "worker_id"))


def with_earnings(worker: DataFrame, bonus: DataFrame) -> DataFrame:
    """Worker rows with ``total_bonus``, ``bonus_count`` (0 when none) and
    ``total_earnings`` = salary + total_bonus, from one left join to the
    per-worker bonus aggregate. Bonus rows without a worker are ignored."""
    joined = worker.join(bonus_per_worker(bonus), "worker_id", "left")
    total_bonus = F.coalesce(F.col("bonus_sum"), F.lit(0).cast("bigint"))
    return joined.select(
        *worker.columns,
        total_bonus.alias("total_bonus"),
        F.coalesce(F.col("bonus_count"), F.lit(0).cast("bigint")).alias("bonus_count"),
        (F.col("salary") + total_bonus).alias("total_earnings"),
    )


def worker_bonus_totals(worker: DataFrame, bonus: DataFrame) -> DataFrame:
    """Per worker: bonus sum and count (0 when none) and salary plus bonus."""
    return with_earnings(worker.select("worker_id", "department", "salary"), bonus)


def _titled_workers(worker: DataFrame, title: DataFrame, default_title: str) -> DataFrame:
    """Workers left-joined to their distinct titles: ``title`` (defaulted),
    ``title_rows`` (1 for the default) and ``is_title_defaulted``."""
    titles = title_rows_per_worker(title)
    joined = worker.join(titles, "worker_id", "left")
    return joined.select(
        *worker.columns,
        F.coalesce(F.col("worker_title"), F.lit(default_title)).alias("title"),
        F.coalesce(F.col("title_rows"), F.lit(1).cast("bigint")).alias("title_rows"),
        F.when(F.col("worker_title").isNull(), 1).otherwise(0).alias("is_title_defaulted"),
    )


# ---------------------------------------------------------------------------
# Worker-only reports
# ---------------------------------------------------------------------------

def avg_salary_by_department(worker: DataFrame) -> DataFrame:
    """Mean salary per department to two decimals, highest first."""
    return (worker.groupBy("department")
                  .agg(exact_mean("salary").alias("avg_salary"))
                  .orderBy(F.col("avg_salary").desc(), F.col("department")))


def headcount_by_department(worker: DataFrame) -> DataFrame:
    """Number of workers per department, largest first."""
    return (worker.groupBy("department")
                  .agg(F.count(F.lit(1)).alias("worker_count"))
                  .orderBy(F.col("worker_count").desc(), F.col("department")))


def department_summary(worker: DataFrame) -> DataFrame:
    """Headcount, mean salary and total salary per department, largest first."""
    return (worker.groupBy("department")
                  .agg(F.count(F.lit(1)).alias("worker_count"),
                       exact_mean("salary").alias("avg_salary"),
                       F.sum("salary").alias("total_salary"))
                  .orderBy(F.col("worker_count").desc(), F.col("department")))


# Worker ids that differ only in this many low bits have their names joined together.
NAME_RANGE_BITS = 16


def shared_salaries(worker: DataFrame) -> DataFrame:
    """Salaries held by two or more workers, with their full names joined by
    ``', '`` in worker-id order (repeated names kept), highest salary first.

    Names are joined within ranges of worker ids first and the ranges in order
    after that, so the workers of a common salary are sorted by many tasks. The
    finished list still grows with the data; ``shared_salary_members`` gives the
    same information one row per worker.
    """
    ranges = (worker.where(F.col("salary").isNotNull())
                    .select("salary", "worker_id", full_name().alias("full_name"),
                            F.shiftright("worker_id", NAME_RANGE_BITS).alias("id_range"))
                    .groupBy("salary", "id_range")
                    .agg(F.expr("listagg(full_name, ', ') WITHIN GROUP (ORDER BY worker_id)").alias("names"),
                         F.count(F.lit(1)).alias("range_count")))
    return (ranges.groupBy("salary")
                  .agg(F.expr("listagg(names, ', ') WITHIN GROUP (ORDER BY id_range)").alias("workers"),
                       F.sum("range_count").alias("worker_count"))
                  .where(F.col("worker_count") > 1)
                  .orderBy(F.col("salary").desc()))


def shared_salary_members(worker: DataFrame) -> DataFrame:
    """One row per worker whose salary is also paid to another worker."""
    return (shared_values(worker, "salary", "worker_count")
            .select("salary", "worker_id", full_name().alias("full_name"), "worker_count"))


def salary_rank_in_department(worker: DataFrame) -> DataFrame:
    """Dense rank of each worker's salary within its department, highest first.

    The rank is computed over the distinct (department, salary) pairs, which are
    few, and joined back; a department holding most workers is never sorted
    whole in one task.
    """
    pairs = worker.select("department", "salary").distinct()
    ranked = pairs.withColumn(
        "salary_rank",
        F.dense_rank().over(Window.partitionBy("department").orderBy(F.col("salary").desc())))
    return (worker.select("department", "worker_id", "salary")
                  .join(ranked, ["department", "salary"])
                  .select("department", "worker_id", "salary", "salary_rank"))


def headcount_by_joining_year(worker: DataFrame) -> DataFrame:
    """Workers and salary total per calendar year of joining."""
    return (worker.groupBy(F.year("joining_date").alias("joining_year"))
                  .agg(F.count(F.lit(1)).alias("worker_count"), F.sum("salary").alias("total_salary"))
                  .orderBy("joining_year"))


def department_variants(worker: DataFrame) -> DataFrame:
    """Department values that collide once surrounding white space (spaces,
    tabs, CR, LF) is removed and case is folded; the reports keep them apart."""
    counts = worker.groupBy("department").agg(F.count(F.lit(1)).alias("worker_count"))
    normalized = counts.withColumn("normalized", F.lower(F.btrim("department", F.lit(" \t\r\n"))))
    clashing = (normalized.groupBy("normalized").agg(F.count(F.lit(1)).alias("_values"))
                          .where(F.col("_values") > 1).select("normalized"))
    return (normalized.join(clashing, "normalized")
                      .select("department", "normalized", "worker_count")
                      .orderBy("normalized", "department"))


def shared_full_names(worker: DataFrame) -> DataFrame:
    """Full names, compared exactly, carried by more than one worker."""
    return (worker.groupBy(full_name().alias("full_name"))
                  .agg(F.count(F.lit(1)).alias("worker_count"))
                  .where(F.col("worker_count") > 1)
                  .orderBy(F.col("worker_count").desc(), "full_name"))


# ---------------------------------------------------------------------------
# Bonus reports
# ---------------------------------------------------------------------------

def top_bonus_department(worker: DataFrame, bonus: DataFrame) -> DataFrame:
    """The one department with the largest matched bonus total (ties go to the
    smallest department name); no row when no bonus matches a worker."""
    per_worker = bonus_per_worker(bonus)
    by_department = (worker.select("worker_id", "department").join(per_worker, "worker_id")
                           .groupBy("department").agg(F.sum("bonus_sum").alias("total_bonus")))
    return top_k(by_department, [F.col("total_bonus").desc(), F.col("department")], 1)


def top_earner_by_department(worker: DataFrame, bonus: DataFrame) -> DataFrame:
    """Workers with the highest salary plus all-time bonus in each department,
    ties kept, ordered by department and worker id."""
    earners = with_earnings(worker, bonus).select(
        "department", "worker_id", full_name().alias("full_name"), "salary",
        "total_bonus", "total_earnings")
    return top_per_group(earners, ["department"], "total_earnings").orderBy("department", "worker_id")


def top_k_earners(worker: DataFrame, bonus: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest earners (salary plus all-time bonus), ties by the
    smaller worker id, numbered from 1."""
    earners = with_earnings(worker, bonus).select(
        "worker_id", full_name().alias("full_name"), "department", "total_earnings")
    order = [F.col("total_earnings").desc(), F.col("worker_id")]
    best = top_k(earners, order, k)
    return (best.withColumn("position", F.row_number().over(Window.orderBy(*order)))
                .select("position", "worker_id", "full_name", "department", "total_earnings")
                .orderBy("position"))


def company_kpis(worker: DataFrame, bonus: DataFrame) -> DataFrame:
    """One row: number of workers, mean salary (NULL without workers) and the
    total of all bonus rows (0 without bonuses). Exists on empty tables."""
    facts = worker.select(F.lit(1).alias("is_worker"), F.col("salary"),
                          F.lit(None).cast("bigint").alias("bonus_amount")).unionByName(
        bonus.select(F.lit(0).alias("is_worker"), F.lit(None).cast("bigint").alias("salary"),
                     F.col("bonus_amount")))
    headcount = F.sum("is_worker").cast("bigint")
    return facts.agg(
        F.coalesce(headcount, F.lit(0).cast("bigint")).alias("total_workers"),
        rounded_ratio(F.sum("salary"), headcount).alias("avg_salary"),
        F.coalesce(F.sum("bonus_amount"), F.lit(0).cast("bigint")).alias("total_bonus"),
    )


def department_bonus(worker: DataFrame, bonus: DataFrame) -> DataFrame:
    """Per department: bonus total, distinct recipients and bonus per head over
    all staff; departments without bonuses are kept with 0."""
    totals = bonus_per_worker(bonus)
    joined = worker.select("worker_id", "department").join(totals, "worker_id", "left")
    total = F.coalesce(F.sum("bonus_sum"), F.lit(0).cast("bigint"))
    return (joined.groupBy("department")
                  .agg(total.alias("total_bonus"),
                       F.count("bonus_count").alias("recipient_count"),
                       rounded_ratio(total, F.count(F.lit(1))).alias("bonus_per_employee"))
                  .orderBy(F.col("total_bonus").desc(), "department"))


def department_overview(worker: DataFrame, bonus: DataFrame) -> DataFrame:
    """Per department: workers, their salaries and bonuses, and how many got a bonus."""
    return (with_earnings(worker.select("worker_id", "department", "salary"), bonus)
            .groupBy("department")
            .agg(F.count(F.lit(1)).alias("worker_count"), F.sum("salary").alias("total_salary"),
                 F.sum("total_bonus").alias("total_bonus"),
                 F.count_if(F.col("bonus_count") > 0).alias("recipient_count")))


def bonus_recipient_count(bonus: DataFrame) -> DataFrame:
    """Whole-table bonus rows, distinct recipients and amount, from one
    per-recipient aggregate combined map-side."""
    per_worker = bonus_per_worker(bonus)
    return per_worker.agg(
        F.coalesce(F.sum("bonus_count"), F.lit(0).cast("bigint")).alias("bonus_rows"),
        F.count(F.lit(1)).alias("recipients"),
        F.coalesce(F.sum("bonus_sum"), F.lit(0).cast("bigint")).alias("total_bonus"))


def bonus_by_month(bonus: DataFrame) -> DataFrame:
    """Bonus rows, amount and distinct recipients per month of payment.

    Rows are first combined per (month, worker), which also yields the
    distinct recipients; the month is formatted only on the result rows.
    """
    per_worker = (bonus.groupBy(F.trunc(F.to_date("bonus_date"), "month").alias("month"), "worker_ref_id")
                       .agg(F.count(F.lit(1)).alias("rows"), F.sum("bonus_amount").alias("amount")))
    return (per_worker.groupBy("month")
                      .agg(F.sum("rows").alias("bonus_rows"), F.sum("amount").alias("total_bonus"),
                           F.count(F.lit(1)).alias("recipients"))
                      .select(F.date_format("month", "yyyy-MM").alias("bonus_month"),
                              "bonus_rows", "total_bonus", "recipients")
                      .orderBy("bonus_month"))


def department_bonus_by_year(worker: DataFrame, bonus: DataFrame) -> DataFrame:
    """Matched bonus amount and rows per department and year of payment.

    Bonuses are first combined per (worker, year), so the join to workers sees
    at most one row per worker and year.
    """
    per_worker_year = (bonus.groupBy("worker_ref_id", F.year("bonus_date").alias("bonus_year"))
                            .agg(F.sum("bonus_amount").alias("amount"), F.count(F.lit(1)).alias("rows")))
    joined = per_worker_year.join(worker.select("worker_id", "department"),
                                  per_worker_year["worker_ref_id"] == worker["worker_id"])
    return (joined.groupBy("department", "bonus_year")
                  .agg(F.sum("amount").alias("total_bonus"), F.sum("rows").alias("bonus_rows"))
                  .orderBy("department", "bonus_year"))


def duplicate_bonus_rows(bonus: DataFrame) -> DataFrame:
    """Identical bonus rows occurring at least twice, with their copy count.
    Only a report: the copies stay in every other result."""
    return (bonus.groupBy("worker_ref_id", "bonus_amount", "bonus_date")
                 .agg(F.count(F.lit(1)).alias("copies"))
                 .where(F.col("copies") > 1))


def bonus_before_joining(worker: DataFrame, bonus: DataFrame) -> DataFrame:
    """Bonus rows dated before their worker's joining date: a data-quality
    report (the rows stay in every other report). Bonuses are matched to
    workers first, each bonus row to at most one worker.

    Bonus rows pass by a hash table of the workers, whole or by parts, so no task
    sorts bonus rows, however many one worker has."""
    hired = broadcast_if_small(worker.select("worker_id", "joining_date"), row_bytes=16, else_hint="shuffle_hash")
    joined = bonus.join(hired, bonus["worker_ref_id"] == hired["worker_id"])
    return (joined.where(F.col("bonus_date") < F.col("joining_date"))
                  .select("worker_ref_id", "bonus_amount", "bonus_date", "joining_date"))


def workers_without_bonus(worker: DataFrame, bonus: DataFrame) -> DataFrame:
    """Workers who never received a bonus row."""
    paid = bonus_per_worker(bonus).select("worker_id")
    return (worker.join(paid, "worker_id", "left_anti")
                  .select("worker_id", "department", "salary"))


# ---------------------------------------------------------------------------
# Title reports
# ---------------------------------------------------------------------------

def workers_without_title(worker: DataFrame, title: DataFrame) -> DataFrame:
    """Workers with no title row; the reports show them with the default title."""
    titled = title.groupBy(F.col("worker_ref_id").alias("worker_id")).agg(F.count(F.lit(1)).alias("_n"))
    return (worker.join(titled, "worker_id", "left_anti")
                  .select("worker_id", "department", "salary"))


def title_salary_by_department(worker: DataFrame, title: DataFrame,
                               default_title: str = DEFAULT_TITLE) -> DataFrame:
    """Salary total and row count of every (department, title); a worker counts
    once per title row and untitled workers count under the default title."""
    rows = _titled_workers(worker.select("worker_id", "department", "salary"), title, default_title)
    return (rows.groupBy("department", "title")
                .agg(F.sum(F.col("salary") * F.col("title_rows")).alias("total_salary"),
                     F.sum("title_rows").alias("title_rows")))


def top_title_by_department(worker: DataFrame, title: DataFrame,
                            default_title: str = DEFAULT_TITLE) -> DataFrame:
    """Titles with the highest salary total in each department, ties kept."""
    totals = title_salary_by_department(worker, title, default_title).drop("title_rows")
    return top_per_group(totals, ["department"], "total_salary").orderBy("department", "title")


def title_fanout(title: DataFrame) -> DataFrame:
    """Workers with several title rows, which multiply title-based reports."""
    per_title = value_multiplicity(title, ["worker_ref_id", "worker_title"], "n")
    return (per_title.groupBy("worker_ref_id")
                     .agg(F.sum("n").alias("title_rows"), F.count(F.lit(1)).alias("distinct_titles"))
                     .where(F.col("title_rows") > 1)
                     .withColumn("repeated_rows", F.col("title_rows") - F.col("distinct_titles")))


def current_title(title: DataFrame) -> DataFrame:
    """Each worker's latest title by ``affected_from``; on a tie the smallest
    title in code point order. A row-number filter lets Spark keep only each
    task's leading row per worker before the shuffle."""
    window = Window.partitionBy("worker_ref_id").orderBy(F.col("affected_from").desc(),
                                                         F.col("worker_title"))
    return (title.withColumn("_rn", F.row_number().over(window))
                 .where(F.col("_rn") == 1)
                 .select("worker_ref_id", F.col("worker_title").alias("title"), "affected_from"))


# ---------------------------------------------------------------------------
# Directory reports (worker x title x bonus)
# ---------------------------------------------------------------------------

def employee_directory(worker: DataFrame, bonus: DataFrame, title: DataFrame,
                       default_title: str = DEFAULT_TITLE) -> DataFrame:
    """One row per worker and distinct title with pay, bonus totals, joining
    date and whether the title was defaulted, by worker and title.

    A title held ``m`` times multiplies the worker's bonus sum and count by
    ``m``, as a join of both child tables would. ``is_title_defaulted`` is 1
    only when the worker has no title row; a stored default title gives 0.
    """
    return _directory_rows(worker, bonus, title, default_title).orderBy("worker_id", "title")


def _directory_rows(worker: DataFrame, bonus: DataFrame, title: DataFrame, default_title: str) -> DataFrame:
    totals = bonus_per_worker(bonus)
    titled = _titled_workers(worker, title, default_title)
    joined = titled.join(totals, "worker_id", "left")
    total_bonus = F.col("title_rows") * F.coalesce(F.col("bonus_sum"), F.lit(0).cast("bigint"))
    return joined.select(
        "worker_id", full_name().alias("full_name"), "first_name", "last_name", "department",
        "title", "salary",
        total_bonus.alias("total_bonus"),
        (F.col("salary") + total_bonus).alias("total_earnings"),
        "joining_date",
        F.col("is_title_defaulted").cast("int").alias("is_title_defaulted"),
        (F.col("title_rows") * F.coalesce(F.col("bonus_count"), F.lit(0).cast("bigint"))).alias("bonus_count"),
    )


def earnings_leaderboard(worker: DataFrame, bonus: DataFrame, title: DataFrame,
                         default_title: str = DEFAULT_TITLE) -> DataFrame:
    """Every worker and title by total earnings, highest first, unlimited."""
    rows = _directory_rows(worker, bonus, title, default_title)
    return (rows.select("worker_id", "full_name", "department", "title", "salary",
                        "total_bonus", "total_earnings")
                .orderBy(F.col("total_earnings").desc(), "worker_id", "title"))


def bonus_rows_by_worker(worker: DataFrame, bonus: DataFrame) -> DataFrame:
    """(worker_id, bonus_rows, total_bonus) of every worker, zeros without a bonus."""
    zero = F.lit(0).cast("bigint")
    return worker.select("worker_id").join(bonus_per_worker(bonus), "worker_id", "left").select(
        "worker_id", F.coalesce("bonus_count", zero).alias("bonus_rows"), F.coalesce("bonus_sum", zero).alias("total_bonus"))


def workers_with_counts(worker: DataFrame, bonus: DataFrame, title: DataFrame) -> DataFrame:
    """Every worker's row with ``bonus_rows``, ``total_bonus`` and ``title_rows``."""
    titles = title.groupBy(F.col("worker_ref_id").alias("worker_id")).agg(F.count(F.lit(1)).alias("title_rows"))
    return (worker.join(bonus_rows_by_worker(worker, bonus), "worker_id").join(titles, "worker_id", "left")
            .select(*worker.columns, "bonus_rows", "total_bonus",
                    F.coalesce("title_rows", F.lit(0).cast("bigint")).alias("title_rows")))


def leaderboard_pages(worker: DataFrame, bonus: DataFrame, title: DataFrame, page_rows: int = 100) -> DataFrame:
    """The earnings leaderboard with every row's ``position``, from 1, and ``page``.

    The sort deals the rows into ranges, and each row gets its place within its range
    there. Adding the sizes of the ranges before, one number a range, makes that a position
    in the whole board, so no task ever holds all of it.
    """
    placed = cut_lineage(earnings_leaderboard(worker, bonus, title).withColumn("_place", F.monotonically_increasing_id()))
    in_range = 33  # bits of the place that count rows; those above number the range
    part = F.shiftright("_place", in_range)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (placed.groupBy(part.alias("_range")).agg(F.count(F.lit(1)).alias("_rows"))
              .select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    position = F.col("_before") + F.col("_place").bitwiseAND((1 << in_range) - 1) + 1
    numbered = placed.withColumn("_range", part).join(F.broadcast(ranges), "_range").withColumn("position", position)
    return numbered.select(F.floor((F.col("position") - 1) / page_rows + 1).cast("bigint").alias("page"), "position",
                           *(c for c in placed.columns if c != "_place"))


def find_workers(worker: DataFrame, name_like: str, department_unlike: str) -> DataFrame:
    """Workers whose full name matches one pattern and whose department does not match another.

    ``%`` stands for any run of characters and ``_`` for one; all others stand for
    themselves. The case of A to Z plays no part, that of other letters does.
    """
    capitals, small = string.ascii_uppercase, string.ascii_lowercase

    def matches(column: str, pattern: str):
        # A backslash escapes in LIKE unless doubled.
        plain = pattern.translate(str.maketrans(capitals, small)).replace("\\", "\\\\")
        return F.translate(column, capitals, small).like(plain)

    return (worker.select("worker_id", full_name().alias("full_name"), "department")
            .where(matches("full_name", name_like) & ~matches("department", department_unlike)))


# ---------------------------------------------------------------------------
# Approximate reports
# ---------------------------------------------------------------------------

def approx_bonus_recipients_by_department(worker: DataFrame, bonus: DataFrame) -> DataFrame:
    """Distinct bonus recipients per department.

    Bonus rows are reduced to one row per recipient before the join, which makes
    the count exact and cheaper than a sketch over the bonus rows.
    """
    recipients = bonus.groupBy(F.col("worker_ref_id").alias("worker_id")).agg(F.count(F.lit(1)).alias("_n"))
    return (recipients.join(worker.select("worker_id", "department"), "worker_id")
            .groupBy("department").agg(F.count(F.lit(1)).alias("approx_recipients")))


def monthly_recipients(bonus: DataFrame) -> DataFrame:
    """(month, recipients, total_bonus): a sketch of each month's recipients, 16 KB at most.
    Sketches of any months together estimate how many different workers they paid."""
    return bonus.groupBy(F.trunc("bonus_date", "month").alias("month")).agg(
        F.hll_sketch_agg("worker_ref_id", 14).alias("recipients"), F.sum("bonus_amount").alias("total_bonus"))


def approx_recipients_by_span(monthly: DataFrame, months: int = 12) -> DataFrame:
    """For each calendar month from the first to the last in ``monthly_recipients``: the
    estimated recipients and the exact total of it and the ``months`` - 1 before it."""
    ends = monthly.agg(F.min("month").alias("low"), F.max("month").alias("high"))
    calendar = ends.where("low is not null").select(F.explode(F.expr("sequence(low, high, interval 1 month)")).alias("last"))
    spread = monthly.withColumn("last", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(months - 1)), lambda later: F.add_months("month", later))))
    spans = spread.groupBy("last").agg(F.hll_sketch_estimate(F.hll_union_agg("recipients")).alias("recipients"),
                                       F.sum("total_bonus").alias("total"))
    zero = F.lit(0).cast("bigint")
    return calendar.join(spans, "last", "left").select(
        F.date_format("last", "yyyy-MM").alias("last_month"), F.coalesce("recipients", zero).alias("approx_recipients"),
        F.coalesce("total", zero).alias("total_bonus"))


def approx_salary_quantiles(worker: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile salary per department from
    mergeable quantile summaries; rank error at most ``n / accuracy``."""
    quantiles = F.percentile_approx("salary", [0.5, 0.9], accuracy)
    return (worker.groupBy("department")
                  .agg(F.count(F.lit(1)).alias("worker_count"), quantiles.alias("_q"))
                  .select("department", "worker_count",
                          F.col("_q")[0].alias("p50_salary"), F.col("_q")[1].alias("p90_salary"))
                  .orderBy("department"))


def approx_heavy_bonus_workers(bonus: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Workers holding at least ``min_share`` of all bonus rows, with their rows.

    Rows are counted per worker before the shuffle, so the busiest worker costs one
    row a task, and the total is summed from the counts. The counts are exact.
    """
    counts = bonus.groupBy("worker_ref_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = bonus.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_rows") >= F.lit(min_share) * total)


def title_history(title: DataFrame) -> DataFrame:
    """Each worker's titles with the interval that each one held.

    A title holds until the worker's next later ``affected_from``, whatever that
    brings. Titles given on one day share their interval and their ``position``.
    """
    days = title.select("worker_ref_id", "affected_from").distinct()
    order = Window.partitionBy("worker_ref_id").orderBy("affected_from")
    intervals = days.select("worker_ref_id", "affected_from", F.lead("affected_from").over(order).alias("held_to"),
                            F.row_number().over(order).alias("position"))
    return (title.select("worker_ref_id", "worker_title", "affected_from").distinct()
            .join(intervals, ["worker_ref_id", "affected_from"])
            .select("worker_ref_id", F.col("worker_title").alias("title"), F.col("affected_from").alias("held_from"),
                    "held_to", "position"))


def bonus_by_title_held(bonus: DataFrame, title: DataFrame) -> DataFrame:
    """Bonus per title, each payment under the title its worker held that day.

    Payments are summed per worker and day first, so a worker with very many
    payments joins a few intervals with one row for each day.
    """
    paid = bonus.groupBy("worker_ref_id", "bonus_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("bonus_amount").alias("amount"))
    held = title_history(title).groupBy("worker_ref_id", "held_from", "held_to").agg(F.min("title").alias("title"))
    during = ((paid["worker_ref_id"] == held["worker_ref_id"]) & (paid["bonus_date"] >= held["held_from"])
              & (held["held_to"].isNull() | (paid["bonus_date"] < held["held_to"])))
    return (paid.join(held, during, "left")
            .groupBy(F.coalesce("title", F.lit("Executive")).alias("title"), paid["worker_ref_id"])
            .agg(F.sum("rows").alias("rows"), F.sum("amount").alias("amount"))
            .groupBy("title").agg(F.sum("rows").alias("bonus_rows"), F.sum("amount").alias("total_bonus"),
                                  F.count(F.lit(1)).alias("recipient_count")))
