"""Applying the worker change feed: inserts, partial updates and deletes.

Changes apply one at a time in ascending ``(change_ts, change_id)``, starting
from the stored worker table; a replayed change (same ``change_id``) counts
once. Changes to different workers never interact, so the feed is a set of
independent per-worker state machines, and each machine reduces to two
carry-forward scans:

* Presence. A complete insert always leaves the worker present (applied when
  absent, a duplicate key when present) and a delete always leaves it absent;
  every other change keeps presence as it was. So presence before a change is
  simply the last such "setter" before it, or the stored row.
* Values. An applied insert sets every field and an applied update sets its
  non-NULL fields, so a field's value after a change is its last non-NULL value
  among the applied changes (and the stored row) so far.

Both scans use ``carry_forward``, which splits a busy worker's changes into
daily slices, so one worker receiving a third of all changes is still scanned
by many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payfold.model import Payroll
from payfold.operators.relational import anti_join_keys
from payfold.operators.scan import carry_forward
from payfold.session import cut_lineage

OPERATIONS = ("insert", "update", "delete")
FIELDS = ("first_name", "last_name", "salary", "joining_date", "department")
WORKER_COLUMNS = ("worker_id", *FIELDS)

# Outcome of a change.
APPLIED, BAD_OP, DUPLICATE_KEY, INCOMPLETE, NO_TARGET = (
    "applied", "bad_op", "duplicate_key", "incomplete", "no_target")

_ORDER = ["_seq", "change_ts", "change_id"]


def normalized_op(op: F.Column) -> F.Column:
    """The operation trimmed of spaces and lower-cased; NULL if unknown."""
    cleaned = F.lower(F.btrim(op, F.lit(" ")))
    return F.when(cleaned.isin(*OPERATIONS), cleaned)


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``; replays are whole copies of the row."""
    return changes.dropDuplicates(["change_id"])


# Slice of the stored rows, which have no change time: before every real day.
_STORED_SLICE = -(2 ** 31)


def _day_slice() -> F.Column:
    """Day of the change, the unit in which a busy worker's history is split."""
    return F.coalesce(F.unix_date(F.to_date("change_ts")), F.lit(_STORED_SLICE))


@dataclass(frozen=True)
class ChangeLog:
    """Every stored row and distinct change, in application order, with
    ``outcome`` and the worker's full values after it (``v_*``)."""

    events: DataFrame

    def changes(self) -> DataFrame:
        return self.events.where(F.col("_seq") == 1)


def replay(worker: DataFrame, changes: DataFrame) -> ChangeLog:
    """Run the feed over the stored workers."""
    ch = distinct_changes(changes)
    events = ch.select(
        F.lit(1).alias("_seq"), "change_id", "change_ts", normalized_op(F.col("op")).alias("op"),
        "worker_id", *FIELDS)
    stored = worker.select(
        F.lit(0).alias("_seq"), F.lit(None).cast("bigint").alias("change_id"),
        F.lit(None).cast("timestamp_ntz").alias("change_ts"), F.lit("stored").alias("op"),
        "worker_id", *FIELDS)
    complete = F.lit(True)
    for f in FIELDS:
        complete = complete & F.col(f).isNotNull()
    rows = stored.unionByName(events).withColumn(
        "_setter",
        F.when(F.col("op") == "stored", 1)
         .when((F.col("op") == "insert") & complete, 1)
         .when(F.col("op") == "delete", 0)).withColumn("_slice", _day_slice())

    # Each scan reads its input twice (the slice window and the per-slice
    # summaries), so the input of each is materialised once; otherwise every
    # scan would recompute everything before it twice over.
    rows = carry_forward(cut_lineage(rows), ["worker_id"], "_slice", _ORDER, ["_setter"], inclusive=False,
                         prefix="_before")
    present = F.coalesce(F.col("_before_setter"), F.lit(0)) == 1
    outcome = (F.when(F.col("op") == "stored", APPLIED)
               .when(F.col("op").isNull(), BAD_OP)
               .when(F.col("op") == "insert",
                     F.when(present, DUPLICATE_KEY).when(~complete, INCOMPLETE).otherwise(APPLIED))
               .otherwise(F.when(present, APPLIED).otherwise(NO_TARGET)))
    rows = rows.withColumn("outcome", outcome).withColumn(
        "_present_after", F.coalesce(F.col("_setter"), F.coalesce(F.col("_before_setter"), F.lit(0))) == 1)

    sets_values = (F.col("outcome") == APPLIED) & (F.col("op") != "delete")
    for f in FIELDS:
        rows = rows.withColumn(f"_set_{f}", F.when(sets_values, F.col(f)))
    rows = carry_forward(cut_lineage(rows), ["worker_id"], "_slice", _ORDER, [f"_set_{f}" for f in FIELDS],
                         inclusive=True, prefix="v")
    rows = rows.select(*[c for c in rows.columns if not c.startswith("_set_")])
    return ChangeLog(rows)


def apply_worker_changes(worker: DataFrame, changes: DataFrame, log: ChangeLog | None = None) -> DataFrame:
    """The worker table after the whole feed: one row per worker present at
    the end, with its final values; untouched workers unchanged.

    The last event of each worker is found with a grouped ``max`` over a
    struct, which combines map-side however busy the worker is.
    """
    log = log or replay(worker, changes)
    return (final_states(log).where(F.col("present"))
                             .select(*WORKER_COLUMNS))


def final_states(log: ChangeLog) -> DataFrame:
    """Per worker id seen in the log: ``present`` at the end and its last values."""
    last = F.max(F.struct(*[F.col(c) for c in _ORDER], F.col("_present_after").alias("present"),
                          *[F.col(f"v_set_{f}").alias(f) for f in FIELDS])).alias("last")
    return (log.events.groupBy("worker_id").agg(last)
               .select("worker_id", F.col("last.present").alias("present"),
                       *[F.col(f"last.{f}").alias(f) for f in FIELDS]))


def change_outcomes(worker: DataFrame, changes: DataFrame, log: ChangeLog | None = None) -> DataFrame:
    """For every distinct change: applied, or why it was ignored."""
    log = log or replay(worker, changes)
    return (log.changes().select("change_id", "change_ts", "op", "worker_id", "outcome"))


def deleted_workers(log: ChangeLog) -> DataFrame:
    """Worker ids removed by at least one applied delete."""
    return (log.changes().where((F.col("op") == "delete") & (F.col("outcome") == APPLIED))
               .select("worker_id").distinct())


def cascade_delete(child: DataFrame, log: ChangeLog) -> DataFrame:
    """Child rows of workers never removed by an applied delete, unchanged and
    with repeats kept (rows of a worker deleted and inserted again are gone)."""
    return anti_join_keys(child, "worker_ref_id", deleted_workers(log), "worker_id")


def affected_rows(log: ChangeLog, op: str) -> DataFrame:
    """One row: how many distinct changes of ``op`` were applied."""
    return log.changes().agg(
        F.count(F.when((F.col("op") == op) & (F.col("outcome") == APPLIED), 1)).alias("affected_rows"))


def changed_payroll(payroll: Payroll, changes: DataFrame, log: ChangeLog | None = None) -> Payroll:
    """The three tables after the feed and its cascading deletes."""
    log = log or replay(payroll.worker, changes)
    return Payroll(apply_worker_changes(payroll.worker, changes, log),
                   cascade_delete(payroll.bonus, log), cascade_delete(payroll.title, log))


def worker_change_history(worker: DataFrame, changes: DataFrame, log: ChangeLog | None = None) -> DataFrame:
    """Every version of every worker with the interval during which it held.

    A version is a worker's full row after an applied insert or update (the
    stored row is the first version, valid from NULL). It holds until the next
    applied change to the worker, found by a reverse carry-forward scan.
    """
    log = log or replay(worker, changes)
    events = log.events.withColumn(
        "_next_ts", F.when((F.col("outcome") == APPLIED) & (F.col("_seq") == 1), F.col("change_ts")))
    events = carry_forward(cut_lineage(events), ["worker_id"], "_slice", _ORDER, ["_next_ts"], inclusive=False,
                           reverse=True, prefix="_following")
    versions = events.where((F.col("outcome") == APPLIED) & (F.col("op") != "delete"))
    return (versions.select(
                "worker_id", *[F.col(f"v_set_{f}").alias(f) for f in FIELDS],
                F.col("change_ts").alias("valid_from"),
                F.col("_following_next_ts").alias("valid_to"),
                "change_id"))


def department_movements_by_month(log: ChangeLog) -> DataFrame:
    """Hires, leavers, transfers and salary change per month and department.

    Every applied change counts once for the department of the worker's row before
    it and once for that of the row after it. Stored headcount plus all hires and
    arrivals minus all leavers and departures is the headcount after the feed, and
    the same holds for salaries.
    """
    events = log.events.withColumns({"_salary": F.col("v_set_salary"), "_department": F.col("v_set_department")})
    events = carry_forward(cut_lineage(events), ["worker_id"], "_slice", _ORDER, ["_salary", "_department"],
                           inclusive=False, prefix="old")
    moved = (F.col("op") == "update") & ~F.col("old_department").eqNullSafe(F.col("_department"))
    before = F.struct(F.col("old_department").alias("department"), (-F.col("old_salary")).alias("salary"),
                      F.lit(False).alias("hired"), (F.col("op") == "delete").alias("left"),
                      F.lit(False).alias("moved_in"), moved.alias("moved_out"))
    after = F.struct(F.col("_department").alias("department"), F.col("_salary").alias("salary"),
                     (F.col("op") == "insert").alias("hired"), F.lit(False).alias("left"),
                     moved.alias("moved_in"), F.lit(False).alias("moved_out"))
    sides = F.when(F.col("op") == "insert", F.array(after)).when(F.col("op") == "delete", F.array(before))
    return (events.where((F.col("_seq") == 1) & (F.col("outcome") == APPLIED))
            .select(F.date_format("change_ts", "yyyy-MM").alias("change_month"),
                    F.inline(sides.otherwise(F.array(before, after))))
            .groupBy("change_month", "department")
            .agg(F.count_if("hired").alias("hires"), F.count_if("left").alias("leavers"),
                 F.count_if("moved_in").alias("moved_in"), F.count_if("moved_out").alias("moved_out"),
                 F.sum("salary").alias("salary_change")))


def net_worker_changes(log: ChangeLog) -> DataFrame:
    """The fewest changes that do to another copy of the payroll what the whole feed does.

    An ``update`` names only the columns that differ in the end. A stored worker who was
    deleted and inserted again gives both rows, as the delete also removes the worker's
    bonus and title rows. Apply deletes first. Who came and went gives no row."""
    stored = F.col("_seq") == 0
    removed = (F.col("op") == "delete") & (F.col("outcome") == APPLIED)
    ends = log.events.groupBy("worker_id").agg(
        F.max(F.when(stored, F.struct(*FIELDS))).alias("old"),
        F.max(F.struct(*_ORDER, F.col("_present_after").alias("present"),
                       *[F.col(f"v_set_{f}").alias(f) for f in FIELDS])).alias("new"),
        F.bool_or(removed).alias("removed"))
    known, present = F.col("old").isNotNull(), F.col("new.present")
    differs = [~F.col(f"old.{f}").eqNullSafe(F.col(f"new.{f}")) for f in FIELDS]

    def row(op: str, values: list[F.Column]) -> F.Column:
        return F.struct(F.lit(op).alias("op"), *[v.alias(f) for f, v in zip(FIELDS, values, strict=True)])

    delete = row("delete", [F.when(F.lit(False), F.col(f"new.{f}")) for f in FIELDS])
    insert = row("insert", [F.col(f"new.{f}") for f in FIELDS])
    update = row("update", [F.when(d, F.col(f"new.{f}")) for d, f in zip(differs, FIELDS, strict=True)])
    rows = (F.when(known & ~present, F.array(delete))
            .when(~known & present, F.array(insert))
            .when(known & F.coalesce("removed", F.lit(False)), F.array(delete, insert))
            .when(known & reduce(or_, differs), F.array(update)))
    return ends.select("worker_id", F.inline(rows))
