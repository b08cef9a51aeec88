"""Runnable jobs: each takes a session and the folder holding the Parquet
tables, and returns the result DataFrame without running it.

These are the entry points a scheduler or notebook calls; the functions they
wrap take DataFrames and can be composed freely.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payfold.model import TABLE_NAMES, WORKER_SCHEMA, read_payroll, read_table
from payfold.plans import bundles, catalog, changes, duplicates, leaders, reports, uploads
from payfold.session import cut_lineage, fresh_folder, shared_root, staging
from payfold.sources import tables
from payfold.sources.csv import load_csv_replace, read_csv_lines
from payfold.sources.user_tables import UserTables

logger = logging.getLogger(__name__)


def _payroll(spark: SparkSession, path: str):
    return read_payroll(spark, path)


# --- worker-only reports ---------------------------------------------------

def avg_salary_by_department(spark: SparkSession, path: str) -> DataFrame:
    return reports.avg_salary_by_department(_payroll(spark, path).worker)


def headcount_by_department(spark: SparkSession, path: str) -> DataFrame:
    return reports.headcount_by_department(_payroll(spark, path).worker)


def department_summary(spark: SparkSession, path: str) -> DataFrame:
    return reports.department_summary(_payroll(spark, path).worker)


def shared_salaries(spark: SparkSession, path: str) -> DataFrame:
    return reports.shared_salaries(_payroll(spark, path).worker)


def shared_salary_members(spark: SparkSession, path: str) -> DataFrame:
    return reports.shared_salary_members(_payroll(spark, path).worker)


def salary_rank_in_department(spark: SparkSession, path: str) -> DataFrame:
    return reports.salary_rank_in_department(_payroll(spark, path).worker)


def headcount_by_joining_year(spark: SparkSession, path: str) -> DataFrame:
    return reports.headcount_by_joining_year(_payroll(spark, path).worker)


def department_variants(spark: SparkSession, path: str) -> DataFrame:
    return reports.department_variants(_payroll(spark, path).worker)


def shared_full_names(spark: SparkSession, path: str) -> DataFrame:
    return reports.shared_full_names(_payroll(spark, path).worker)


def approx_salary_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return reports.approx_salary_quantiles(_payroll(spark, path).worker)


# --- bonus reports -----------------------------------------------------------

def top_bonus_department(spark: SparkSession, path: str) -> DataFrame:
    p = _payroll(spark, path)
    return reports.top_bonus_department(p.worker, p.bonus)


def top_earner_by_department(spark: SparkSession, path: str) -> DataFrame:
    p = _payroll(spark, path)
    return reports.top_earner_by_department(p.worker, p.bonus)


def top_earner_history(spark: SparkSession, path: str) -> DataFrame:
    p = _payroll(spark, path)
    return leaders.top_earner_history(p.worker, p.bonus)


def top_k_earners(spark: SparkSession, path: str, k: int = 100) -> DataFrame:
    p = _payroll(spark, path)
    return reports.top_k_earners(p.worker, p.bonus, k)


def worker_bonus_totals(spark: SparkSession, path: str) -> DataFrame:
    p = _payroll(spark, path)
    return reports.worker_bonus_totals(p.worker, p.bonus)


def company_kpis(spark: SparkSession, path: str) -> DataFrame:
    p = _payroll(spark, path)
    return reports.company_kpis(p.worker, p.bonus)


def department_bonus(spark: SparkSession, path: str) -> DataFrame:
    p = _payroll(spark, path)
    return reports.department_bonus(p.worker, p.bonus)


def bonus_recipient_count(spark: SparkSession, path: str) -> DataFrame:
    return reports.bonus_recipient_count(_payroll(spark, path).bonus)


def bonus_by_month(spark: SparkSession, path: str) -> DataFrame:
    return reports.bonus_by_month(_payroll(spark, path).bonus)


def department_bonus_by_year(spark: SparkSession, path: str) -> DataFrame:
    p = _payroll(spark, path)
    return reports.department_bonus_by_year(p.worker, p.bonus)


def duplicate_bonus_rows(spark: SparkSession, path: str) -> DataFrame:
    return reports.duplicate_bonus_rows(_payroll(spark, path).bonus)


def bonus_before_joining(spark: SparkSession, path: str) -> DataFrame:
    p = _payroll(spark, path)
    return reports.bonus_before_joining(p.worker, p.bonus)


def workers_without_bonus(spark: SparkSession, path: str) -> DataFrame:
    p = _payroll(spark, path)
    return reports.workers_without_bonus(p.worker, p.bonus)


def approx_bonus_recipients_by_department(spark: SparkSession, path: str) -> DataFrame:
    p = _payroll(spark, path)
    return reports.approx_bonus_recipients_by_department(p.worker, p.bonus)


def approx_heavy_bonus_workers(spark: SparkSession, path: str) -> DataFrame:
    return reports.approx_heavy_bonus_workers(_payroll(spark, path).bonus)


# --- title reports -----------------------------------------------------------

def top_title_by_department(spark: SparkSession, path: str) -> DataFrame:
    p = _payroll(spark, path)
    return reports.top_title_by_department(p.worker, p.title)


def title_salary_by_department(spark: SparkSession, path: str) -> DataFrame:
    p = _payroll(spark, path)
    return reports.title_salary_by_department(p.worker, p.title)


def workers_without_title(spark: SparkSession, path: str) -> DataFrame:
    p = _payroll(spark, path)
    return reports.workers_without_title(p.worker, p.title)


def title_fanout(spark: SparkSession, path: str) -> DataFrame:
    return reports.title_fanout(_payroll(spark, path).title)


def current_title(spark: SparkSession, path: str) -> DataFrame:
    return reports.current_title(_payroll(spark, path).title)


def employee_directory(spark: SparkSession, path: str) -> DataFrame:
    p = _payroll(spark, path)
    return reports.employee_directory(p.worker, p.bonus, p.title)


def earnings_leaderboard(spark: SparkSession, path: str) -> DataFrame:
    p = _payroll(spark, path)
    return reports.earnings_leaderboard(p.worker, p.bonus, p.title)


def leaderboard_pages(spark: SparkSession, path: str, page_rows: int = 100, out_dir: str | None = None) -> DataFrame:
    """Write the numbered leaderboard under ``out_dir`` and return it. It is stored in
    order, so a reader who filters on ``page`` skips the files and row groups of others."""
    p = _payroll(spark, path)
    with staging(spark):
        board = reports.leaderboard_pages(p.worker, p.bonus, p.title, page_rows)
        return tables.publish_table(board, out_dir or fresh_folder(spark, "leaderboard"), "leaderboard")


def approx_recipients_by_rolling_year(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Write a summary of each month's recipients under ``out_dir``, and estimate from
    those alone how many workers each twelve months paid."""
    monthly = tables.publish_table(reports.monthly_recipients(_payroll(spark, path).bonus),
                                   out_dir or fresh_folder(spark, "recipients"), "monthly_recipients")
    return reports.approx_recipients_by_span(monthly, months=12)


# --- uploads -----------------------------------------------------------------

def _uploads(spark: SparkSession, path: str) -> uploads.Uploads:
    return uploads.Uploads.from_raw(read_table(spark, path, "worker_upload"),
                                    read_table(spark, path, "bonus_upload"),
                                    read_table(spark, path, "title_upload"))


def _append(spark: SparkSession, path: str):
    payroll = _payroll(spark, path)
    return payroll, uploads.append_uploads(payroll, _uploads(spark, path))


def clean_worker_upload(spark: SparkSession, path: str) -> DataFrame:
    return uploads.clean_worker_upload(read_table(spark, path, "worker_upload"))


def clean_bonus_upload(spark: SparkSession, path: str) -> DataFrame:
    return uploads.clean_bonus_upload(read_table(spark, path, "bonus_upload"))


def clean_title_upload(spark: SparkSession, path: str) -> DataFrame:
    return uploads.clean_title_upload(read_table(spark, path, "title_upload"))


def check_not_null(spark: SparkSession, path: str) -> DataFrame:
    return uploads.check_not_null(_uploads(spark, path))


def check_primary_key(spark: SparkSession, path: str) -> DataFrame:
    return uploads.check_primary_key(_payroll(spark, path).worker, _uploads(spark, path))


def check_foreign_key(spark: SparkSession, path: str) -> DataFrame:
    return uploads.check_foreign_key(_payroll(spark, path).worker, _uploads(spark, path))


def upload_violations(spark: SparkSession, path: str) -> DataFrame:
    return uploads.upload_violations(_append(spark, path)[1])


def upload_batch_status(spark: SparkSession, path: str) -> DataFrame:
    return uploads.upload_batch_status(_append(spark, path)[1])


def load_append(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Judge every batch that ``out_dir`` (a new folder when not given) has not
    loaded yet, against the stored rows and all earlier loads there, and add the
    accepted batches' lines and the quarantine. Returns, per table, the rows that all
    loads in the folder appended and the rows afterwards."""
    folder = out_dir or fresh_folder(spark, "load-append")
    payroll = _payroll(spark, path)
    with staging(spark):
        known = tables.loaded_batches(spark, folder).select("batch_id")
        raw = {t: read_table(spark, path, f"{t}_upload").join(known, "batch_id", "left_anti") for t in TABLE_NAMES}
        new = uploads.Uploads.from_raw(*(raw[t] for t in TABLE_NAMES))
        if new.batch_ids().limit(1).count():
            result = uploads.append_uploads(tables.appended_tables(spark, payroll, folder), new)
            tables.append_batches(payroll, result, folder)
    return tables.append_counts(payroll, tables.appended_tables(spark, payroll, folder))


def upload_batch_diff(spark: SparkSession, path: str) -> DataFrame:
    payroll, result = _append(spark, path)
    return uploads.upload_batch_diff(payroll.worker, result)


def rejected_batch_lines(spark: SparkSession, path: str) -> DataFrame:
    return uploads.rejected_batch_lines(_append(spark, path)[1])


def directory_after_load(spark: SparkSession, path: str) -> DataFrame:
    payroll, result = _append(spark, path)
    loaded = uploads.appended_payroll(payroll, result)
    return reports.employee_directory(loaded.worker, loaded.bonus, loaded.title)


def directory_after_reload(spark: SparkSession, path: str, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the newest version under ``out_dir``, or the tables of ``path`` before the
    first, by the CSV files in ``csv_dir``: all three tables together, or none if a file
    breaks a rule. Returns the employee directory over the tables after that."""
    folder = out_dir or fresh_folder(spark, "reload")
    stored, _ = tables.current_version(spark, folder, _payroll(spark, path))
    with staging(spark):
        loaded, counts = load_csv_replace(spark, csv_dir, stored)
        for row in counts.collect():
            logger.info("%s: %d rows after the reload", row["table_name"], row["row_count"])
        tables.publish_version(loaded, folder)
    current, _ = tables.current_version(spark, folder, stored)
    return reports.employee_directory(current.worker, current.bonus, current.title)


def load_worker_csv(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Load CSV files whose quoted fields may hold line breaks as a worker table, write it
    under ``out_dir`` and return it. Raises ``ValueError`` if a line breaks a rule."""
    lines = cut_lineage(uploads.clean_worker_lines(read_csv_lines(spark, csv_path, "worker", multi_line=True)))
    rows, valid, ids = lines.agg(F.count(F.lit(1)), F.count_if("valid"), F.count_distinct("worker_id")).first()
    if rows > min(valid, ids):
        raise ValueError(f"of {rows} lines, {rows - valid} have a missing or unreadable field; there are {ids} different ids")
    logger.info("%d workers loaded", rows)
    return tables.publish_table(lines.select(*WORKER_SCHEMA.names), out_dir or fresh_folder(spark, "worker-csv"), "worker")


def load_replace(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Try each batch as a full replacement and publish the last valid one as the
    next version under ``out_dir``, all three tables together. Without a valid batch
    the newest version there stays, or the stored tables. Returns row counts and the
    batch that they came from."""
    folder = out_dir or fresh_folder(spark, "load-replace")
    payroll = _payroll(spark, path)
    with staging(spark):
        batch = _uploads(spark, path).materialized()
        source = uploads.replace_source_batch(batch)
        if source is not None:
            tables.publish_version(uploads.batch_content(payroll, batch, source), folder, source)
    return catalog.row_counts(*tables.current_version(spark, folder, payroll))


def undo_reload(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Reload the tables from all batches as ``load_replace`` does, then take the last valid
    one back, so that worker, bonus and title are those of the valid batch before it, or the
    newest from before. Returns every worker with its bonus and title rows.

    Only the last two valid batches are written: no reader could ever need the others."""
    folder = out_dir or fresh_folder(spark, "undo-reload")
    payroll = _payroll(spark, path)
    with staging(spark):
        batch = _uploads(spark, path).materialized()
        valid = uploads.replacement_batches(batch, 2)
        for source in valid:
            tables.publish_version(uploads.batch_content(payroll, batch, source), folder, source)
    if valid:
        tables.take_back_version(spark, folder)
    for spare in tables.spare_versions(spark, folder):
        logger.info("%s is not needed any more", spare)
    current, _ = tables.current_version(spark, folder, payroll)
    return reports.workers_with_counts(current.worker, current.bonus, current.title)


# --- change feed -------------------------------------------------------------

def _change_log(spark: SparkSession, path: str, materialize: bool = False):
    """The stored tables, the feed and its replay; ``materialize`` computes
    the replay once for jobs that read it several times."""
    payroll = _payroll(spark, path)
    feed = read_table(spark, path, "worker_change")
    log = changes.replay(payroll.worker, feed)
    if materialize:
        log = changes.ChangeLog(cut_lineage(log.events))
    return payroll, feed, log


def apply_worker_changes(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Replay the feed and write the new worker, bonus and title tables (bonus
    and title with the deleted workers' rows removed) and each change's outcome
    under ``out_dir``; returns the new worker table."""
    folder = out_dir or fresh_folder(spark, "worker-changes")
    with staging(spark):
        payroll, feed, log = _change_log(spark, path, materialize=True)
        tables.publish_table(changes.change_outcomes(payroll.worker, feed, log), folder, "outcomes")
        return tables.publish_tables(changes.changed_payroll(payroll, feed, log), folder).worker


def change_outcomes(spark: SparkSession, path: str) -> DataFrame:
    payroll, feed, log = _change_log(spark, path)
    return changes.change_outcomes(payroll.worker, feed, log)


def cascade_delete_bonus(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Write the bonus table without the rows of deleted workers; returns it."""
    payroll, _, log = _change_log(spark, path)
    return tables.publish_table(changes.cascade_delete(payroll.bonus, log),
                                out_dir or fresh_folder(spark, "cascade"), "bonus")


def cascade_delete_title(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Write the title table without the rows of deleted workers; returns it."""
    payroll, _, log = _change_log(spark, path)
    return tables.publish_table(changes.cascade_delete(payroll.title, log),
                                out_dir or fresh_folder(spark, "cascade"), "title")


def _affected(spark: SparkSession, path: str, op: str, out_dir: str | None) -> DataFrame:
    """Apply the feed, write the new worker table (and, for deletes, the bonus
    and title tables without the deleted workers' rows), and count applied
    changes of ``op``."""
    payroll, feed, log = _change_log(spark, path, materialize=True)
    folder = out_dir or fresh_folder(spark, f"{op}-rows")
    if op == "delete":
        tables.publish_tables(changes.changed_payroll(payroll, feed, log), folder)
    else:
        tables.publish_table(changes.apply_worker_changes(payroll.worker, feed, log), folder, "worker")
    return changes.affected_rows(log, op)


def insert_rows(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    return _affected(spark, path, "insert", out_dir)


def update_rows(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    return _affected(spark, path, "update", out_dir)


def delete_rows(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    return _affected(spark, path, "delete", out_dir)


def worker_change_history(spark: SparkSession, path: str) -> DataFrame:
    payroll, feed, log = _change_log(spark, path)
    return changes.worker_change_history(payroll.worker, feed, log)


def directory_after_changes(spark: SparkSession, path: str) -> DataFrame:
    """The enriched employee directory over the tables as the change feed and
    its cascading deletes leave them."""
    payroll, feed, log = _change_log(spark, path, materialize=True)
    changed = changes.changed_payroll(payroll, feed, log)
    return reports.employee_directory(changed.worker, changed.bonus, changed.title)


def department_movements_by_month(spark: SparkSession, path: str) -> DataFrame:
    return changes.department_movements_by_month(_change_log(spark, path)[2])


def net_worker_changes(spark: SparkSession, path: str) -> DataFrame:
    return changes.net_worker_changes(_change_log(spark, path)[2])


def nightly_payroll_run(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Append the upload batches, apply the change feed to what that leaves, and
    publish the three tables together as the next version under ``out_dir``, with the
    lines of rejected batches and each change's outcome. Returns an overview of the
    new tables by department. A run that stops midway leaves the version before."""
    folder = out_dir or fresh_folder(spark, "nightly")
    with staging(spark):
        payroll, result = _append(spark, path)
        loaded = uploads.appended_payroll(payroll, result)
        feed = read_table(spark, path, "worker_change")
        log = changes.ChangeLog(cut_lineage(changes.replay(loaded.worker, feed).events))
        tables.publish_version(changes.changed_payroll(loaded, feed, log), folder,
                               quarantine=uploads.rejected_batch_lines(result),
                               outcomes=changes.change_outcomes(loaded.worker, feed, log))
    current, _ = tables.current_version(spark, folder, payroll)
    return reports.department_overview(current.worker, current.bonus)


def top_earner_after_changes(spark: SparkSession, path: str) -> DataFrame:
    payroll, feed, log = _change_log(spark, path)
    worker = changes.apply_worker_changes(payroll.worker, feed, log)
    return reports.top_earner_by_department(worker, changes.cascade_delete(payroll.bonus, log))


# --- SQL, catalog and bundles ----------------------------------------------------

# A typical ad hoc statement: salary and headcount per department and title.
DEPARTMENT_TITLE_PAY_SQL = """
    SELECT w.department, COALESCE(t.worker_title, 'Executive') AS title,
           count(DISTINCT w.worker_id) AS workers, sum(w.salary) AS salary_rows_total
    FROM worker w LEFT JOIN title t ON w.worker_id = t.worker_ref_id
    GROUP BY w.department, COALESCE(t.worker_title, 'Executive')
"""

# A result kept as a user table: pay per department, for later queries.
DEPARTMENT_PAY_SQL = """
    SELECT department, count(*) AS worker_count, sum(salary) AS total_salary FROM worker GROUP BY department
"""


def table_counts(spark: SparkSession, path: str) -> DataFrame:
    return catalog.table_counts(_payroll(spark, path))


def sql_parameters(spark: SparkSession, path: str, bound: int = 300000) -> DataFrame:
    return catalog.salary_above(spark, _payroll(spark, path), bound)


def sql_query(spark: SparkSession, path: str, statement: str = DEPARTMENT_TITLE_PAY_SQL) -> DataFrame:
    """The rows of a user's statement, or the number of rows that it wrote."""
    catalog.register_payroll(spark, _payroll(spark, path))
    return catalog.run_statement(spark, statement)


def _user_tables(spark: SparkSession, tables_dir: str | None) -> UserTables:
    return UserTables(spark, tables_dir or f"{shared_root(spark)}/user-tables")


def sql_create_table(spark: SparkSession, path: str, name: str = "department_pay",
                     tables_dir: str | None = None) -> DataFrame:
    """Keep a query result as a table for later queries and export, in place of an
    earlier table of that name. Later sessions that name ``tables_dir`` find it there;
    without one it lasts as long as the session."""
    catalog.register_payroll(spark, _payroll(spark, path))
    mine = _user_tables(spark, tables_dir)
    mine.run(f"DROP TABLE IF EXISTS `{name}`")
    mine.run(f"CREATE TABLE `{name}` AS {DEPARTMENT_PAY_SQL}")
    return mine.tables()[name]


def saved_query_result(spark: SparkSession, path: str, name: str = "salary_review",
                       tables_dir: str | None = None) -> DataFrame:
    """Keep the best-paid workers as a user table, add the lowest-paid, read it back.
    ``tables_dir`` is as in ``sql_create_table``."""
    catalog.register_payroll(spark, _payroll(spark, path))
    mine = _user_tables(spark, tables_dir)
    mine.run(f"DROP TABLE IF EXISTS `{name}`")
    mine.run(f"CREATE TABLE `{name}` AS SELECT * FROM worker WHERE salary > 100000")
    added = mine.run(f"INSERT INTO `{name}` SELECT * FROM worker WHERE salary < 50000").first()["affected_rows"]
    logger.info("%d rows added to %s", added, name)
    return mine.run(f"SELECT * FROM `{name}`")


#: A year-end round: those without a bonus yet, then everyone whom a change names.
BONUS_ROUND_SQL = (
    """SELECT worker_id AS worker_ref_id, 1000 AS bonus_amount, TIMESTAMP_NTZ '2026-12-31' AS bonus_date
       FROM worker LEFT ANTI JOIN bonus ON worker_id = worker_ref_id""",
    """SELECT DISTINCT worker_id AS worker_ref_id, 500 AS bonus_amount, TIMESTAMP_NTZ '2026-12-31' AS bonus_date
       FROM worker_change""",
    """SELECT DISTINCT worker_id AS worker_ref_id, 500 AS bonus_amount, TIMESTAMP_NTZ '2026-12-31' AS bonus_date
       FROM worker_change LEFT SEMI JOIN worker USING (worker_id)""",
)


def pay_bonus_round(spark: SparkSession, path: str, queries: tuple[str, ...] = BONUS_ROUND_SQL,
                    out_dir: str | None = None) -> DataFrame:
    """Add the rows of each query to the bonus table, in order; each sees what the ones
    before left. A query with a row that breaks a rule adds none, and the next one runs.

    Writes the new bonus table and, as ``statements``, the affected rows or the error of
    each query under ``out_dir``. Returns every worker's bonus rows and total."""
    folder = out_dir or fresh_folder(spark, "bonus-round")
    payroll = _payroll(spark, path)
    read_table(spark, path, "worker_change").createOrReplaceTempView("worker_change")
    outcomes = []
    with staging(spark):
        for number, query in enumerate(queries, 1):
            catalog.register_payroll(spark, payroll)
            try:
                payroll, affected = catalog.insert_bonuses(payroll, catalog.run_statement(spark, query))
                outcomes.append((number, affected, None))
            except ValueError as refused:
                outcomes.append((number, None, str(refused)))
        bonus = tables.publish_table(payroll.bonus, folder, "bonus")
    tables.publish_table(spark.createDataFrame(outcomes, "statement int, affected_rows bigint, error string"), folder, "statements")
    return reports.bonus_rows_by_worker(payroll.worker, bonus)


def find_workers(spark: SparkSession, path: str, name_like: str = "zo_ %", department_unlike: str = "op%") -> DataFrame:
    return reports.find_workers(_payroll(spark, path).worker, name_like, department_unlike)


def update_where(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Raise low salaries in Operations, write the new worker table and return it."""
    low = (F.col("department") == "Operations") & (F.col("salary") < 100000)
    worker, affected = catalog.update_where(_payroll(spark, path), low, {"salary": F.lit(100000).cast("bigint")})
    logger.info("%d workers updated", affected)
    return tables.publish_table(worker, out_dir or fresh_folder(spark, "update"), "worker")


def delete_where(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Delete the workers who joined before 2006, write the three new tables and
    return what was removed with each worker."""
    left, removed = catalog.delete_where(_payroll(spark, path), F.col("joining_date") < F.lit("2006-01-01").cast("timestamp_ntz"))
    tables.publish_tables(left, out_dir or fresh_folder(spark, "delete"))
    logger.info("%d workers deleted", removed.count())
    return removed


def merge_duplicate_workers(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Merge workers who are one person in the newest version under ``out_dir``, or the tables
    of ``path`` before the first, and publish all three tables together as the next version.
    Returns the removed ids with the id and number of rows that each one's rows went to."""
    folder = out_dir or fresh_folder(spark, "merged")
    with staging(spark):
        stored, _ = tables.current_version(spark, folder, _payroll(spark, path))
        merged, report = duplicates.merge_workers(stored, cut_lineage(duplicates.duplicate_workers(stored.worker)))
        removed = tables.publish_table(report, folder, "merged_workers")
        tables.publish_version(merged, folder)
    return removed


def title_history(spark: SparkSession, path: str) -> DataFrame:
    return reports.title_history(_payroll(spark, path).title)


def bonus_by_title_held(spark: SparkSession, path: str) -> DataFrame:
    payroll = _payroll(spark, path)
    return reports.bonus_by_title_held(payroll.bonus, payroll.title)


def export_tables(spark: SparkSession, path: str, out_dir: str | None = None,
                  tables_dir: str | None = None) -> DataFrame:
    """Write the payroll tables and every table that users made, in this session or under
    ``tables_dir``, as JSON records to its own folder under ``out_dir``. Returns
    ``(table_name, record)`` read from those files."""
    frames = {**_user_tables(spark, tables_dir).tables(), **_payroll(spark, path).tables()}
    return tables.write_json_folders(spark, frames, out_dir or fresh_folder(spark, "export"),
                                     catalog.JSON_OPTIONS)


def run_presets(spark: SparkSession, path: str) -> DataFrame:
    return bundles.presets_as_records(_payroll(spark, path))


def dashboard_summary(spark: SparkSession, path: str) -> DataFrame:
    return bundles.as_records(bundles.dashboard_summary(_payroll(spark, path)))
