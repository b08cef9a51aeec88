"""Loading raw CSV uploads into the payroll tables.

An upload batch is three files sent together (workers, bonuses, titles), kept
as one row per data line with every field still text. This module

* cleans lines into typed rows (``clean_*_upload``),
* reports the not-null, primary-key and foreign-key rules (``check_*``),
* resolves the ordered, all-or-nothing append of batches (``resolve_append``),
  from which the violation list, batch status, load counts, quarantine and the
  appended tables all follow, and
* resolves the replace-style load, where each valid batch is a whole new
  content for the three tables.

The append is inherently ordered: whether batch ``b`` is accepted depends on
which earlier batches were. Batches that share no new worker id are
independent, so the resolution runs in rounds over the (few) contested
dependencies only: each round decides every batch whose earlier holders of
the worker ids it touches are all decided. Every round is a pair of joins and
aggregations over per-worker-id state; nothing is collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payfold.functions.columns import clean_text, parse_datetime, parse_long
from payfold.model import Payroll
from payfold.session import cut_lineage

ACCEPTED, REJECTED, UNDECIDED = "accepted", "rejected", "undecided"

# Rule names, in the order they are listed for a line.
RULES = ("not_null", "primary_key", "foreign_key")

# Required number and date fields of each upload file (text fields turn NULL
# into '' and so can never be missing).
REQUIRED_FIELDS = {
    "worker": ("worker_id", "salary", "joining_date"),
    "bonus": ("worker_ref_id", "bonus_amount", "bonus_date"),
    "title": ("worker_ref_id", "affected_from"),
}

CLEAN_COLUMNS = {
    "worker": ("batch_id", "line_no", "worker_id", "first_name", "last_name", "salary",
               "joining_date", "department", "valid"),
    "bonus": ("batch_id", "line_no", "worker_ref_id", "bonus_amount", "bonus_date", "valid"),
    "title": ("batch_id", "line_no", "worker_ref_id", "worker_title", "affected_from", "valid"),
}


# ---------------------------------------------------------------------------
# Cleaning
# ---------------------------------------------------------------------------

def _kept(raw: DataFrame, key: str) -> DataFrame:
    """Lines whose key field is neither NULL nor empty before cleaning."""
    return raw.where(F.col(key).isNotNull() & (F.col(key) != ""))


def _text(name: str):
    return F.coalesce(clean_text(name), F.lit("")).alias(name)


def _valid(fields) -> F.Column:
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f).isNotNull()
    return cond


def clean_worker_lines(raw: DataFrame) -> DataFrame:
    """Typed worker lines, with ``upload_file`` kept for reporting."""
    typed = _kept(raw, "worker_id").select(
        "batch_id", "line_no", "upload_file",
        parse_long(clean_text("worker_id")).alias("worker_id"),
        _text("first_name"), _text("last_name"),
        parse_long(clean_text("salary")).alias("salary"),
        parse_datetime(clean_text("joining_date")).alias("joining_date"),
        _text("department"))
    return typed.withColumn("valid", _valid(REQUIRED_FIELDS["worker"]))


def clean_bonus_lines(raw: DataFrame) -> DataFrame:
    typed = _kept(raw, "worker_ref_id").select(
        "batch_id", "line_no", "upload_file",
        parse_long(clean_text("worker_ref_id")).alias("worker_ref_id"),
        parse_long(clean_text("bonus_amount")).alias("bonus_amount"),
        parse_datetime(clean_text("bonus_date")).alias("bonus_date"))
    return typed.withColumn("valid", _valid(REQUIRED_FIELDS["bonus"]))


def clean_title_lines(raw: DataFrame) -> DataFrame:
    typed = _kept(raw, "worker_ref_id").select(
        "batch_id", "line_no", "upload_file",
        parse_long(clean_text("worker_ref_id")).alias("worker_ref_id"),
        _text("worker_title"),
        parse_datetime(clean_text("affected_from")).alias("affected_from"))
    return typed.withColumn("valid", _valid(REQUIRED_FIELDS["title"]))


def clean_worker_upload(raw: DataFrame) -> DataFrame:
    """Parse raw worker lines: spaces and double quotes trimmed, integers and
    dates parsed strictly, lines with an empty key skipped, ``valid`` marking
    lines whose id, salary and joining date all parsed."""
    return clean_worker_lines(raw).select(*CLEAN_COLUMNS["worker"])


def clean_bonus_upload(raw: DataFrame) -> DataFrame:
    """Parse raw bonus lines; zero and negative amounts are valid."""
    return clean_bonus_lines(raw).select(*CLEAN_COLUMNS["bonus"])


def clean_title_upload(raw: DataFrame) -> DataFrame:
    """Parse raw title lines; a missing title becomes ''."""
    return clean_title_lines(raw).select(*CLEAN_COLUMNS["title"])


@dataclass(frozen=True)
class Uploads:
    """Cleaned upload lines of every batch, plus the raw tables for skip counts."""

    worker: DataFrame
    bonus: DataFrame
    title: DataFrame
    raw_worker: DataFrame
    raw_bonus: DataFrame
    raw_title: DataFrame

    @classmethod
    def from_raw(cls, worker_upload: DataFrame, bonus_upload: DataFrame,
                 title_upload: DataFrame) -> Uploads:
        return cls(clean_worker_lines(worker_upload), clean_bonus_lines(bonus_upload),
                   clean_title_lines(title_upload), worker_upload, bonus_upload, title_upload)

    def lines(self) -> DataFrame:
        """Every non-skipped line as ``(table_name, batch_id, line_no, upload_file, valid)``."""
        cols = ["batch_id", "line_no", "upload_file", "valid"]
        return (self.worker.select(F.lit("worker").alias("table_name"), *cols)
                .unionByName(self.bonus.select(F.lit("bonus").alias("table_name"), *cols))
                .unionByName(self.title.select(F.lit("title").alias("table_name"), *cols)))

    def child_refs(self) -> DataFrame:
        """Valid bonus and title lines as ``(table_name, batch_id, line_no, upload_file, ref)``."""
        cols = ["batch_id", "line_no", "upload_file", F.col("worker_ref_id").alias("ref")]
        return (self.bonus.where("valid").select(F.lit("bonus").alias("table_name"), *cols)
                .unionByName(self.title.where("valid").select(F.lit("title").alias("table_name"), *cols)))

    def materialized(self) -> Uploads:
        """The same lines with the cleaned tables computed once and kept in the
        checkpoint folder, so the many checks of a load read them instead of
        re-parsing the raw text."""
        return Uploads(cut_lineage(self.worker), cut_lineage(self.bonus), cut_lineage(self.title),
                       self.raw_worker, self.raw_bonus, self.raw_title)

    def batch_ids(self) -> DataFrame:
        return (self.raw_worker.select("batch_id")
                .unionByName(self.raw_bonus.select("batch_id"))
                .unionByName(self.raw_title.select("batch_id"))
                .distinct())


# ---------------------------------------------------------------------------
# Order-independent checks
# ---------------------------------------------------------------------------

def check_not_null(uploads: Uploads) -> DataFrame:
    """One row per non-skipped line and required field that is NULL after
    cleaning. One pass per file: the missing fields of a line are exploded
    from an array, with no shuffle."""
    parts = []
    for table, df in (("worker", uploads.worker), ("bonus", uploads.bonus), ("title", uploads.title)):
        missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FIELDS[table]]),
                           lambda x: x.isNotNull())
        parts.append(df.where(~F.col("valid")).select(
            F.lit(table).alias("table_name"), "batch_id", "line_no",
            F.explode(missing).alias("column_name")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_primary_key(worker: DataFrame, uploads: Uploads) -> DataFrame:
    """Worker ids occurring more than once across stored workers and all valid
    uploaded worker lines of every batch, with their number of rows."""
    ids = worker.select("worker_id").unionByName(uploads.worker.where("valid").select("worker_id"))
    return (ids.groupBy("worker_id").agg(F.count(F.lit(1)).alias("occurrences"))
               .where(F.col("occurrences") > 1))


def check_foreign_key(worker: DataFrame, uploads: Uploads) -> DataFrame:
    """Valid uploaded bonus and title lines whose worker id matches no stored
    worker and no valid uploaded worker line of any batch.

    Distinct referenced ids are found missing first (both sides reduced
    map-side), then the lines are picked by a join with that small set, so a
    heavily referenced worker never meets a shuffle whole.
    """
    known = worker.select("worker_id").unionByName(uploads.worker.where("valid").select("worker_id"))
    refs = uploads.child_refs()
    missing = (refs.select(F.col("ref").alias("worker_id")).distinct()
                   .join(known.distinct(), "worker_id", "left_anti"))
    return (refs.join(missing, refs["ref"] == missing["worker_id"], "left_semi")
                .select("table_name", "batch_id", "line_no", F.col("ref").alias("worker_ref_id")))


# ---------------------------------------------------------------------------
# Ordered append
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class AppendResult:
    """Outcome of appending batches in ascending ``batch_id``.

    ``status``: ``(batch_id, accepted)`` for every batch.
    ``violations``: ``(table_name, batch_id, line_no, upload_file, rule)``.
    """

    uploads: Uploads
    status: DataFrame
    violations: DataFrame


def resolve_append(stored_worker_ids: DataFrame, uploads: Uploads) -> AppendResult:
    """Decide which batches the ordered all-or-nothing append accepts.

    A batch is judged against the stored workers plus the workers of earlier
    accepted batches. It is rejected by any invalid line, by a worker id
    repeated within it, already stored, or held by an earlier accepted batch,
    and by a bonus or title id that is neither stored, nor its own, nor held by
    an earlier accepted batch.
    """
    uploads = uploads.materialized()
    valid_workers = uploads.worker.where("valid").select("batch_id", "line_no", "upload_file", "worker_id")
    # Only stored ids that the uploads name matter: what follows grows with the uploads.
    named = valid_workers.select("worker_id").unionByName(
        uploads.child_refs().select(F.col("ref").alias("worker_id"))).distinct()
    stored = cut_lineage(stored_worker_ids.select("worker_id").join(named, "worker_id", "left_semi").distinct())

    # Facts that need no ordering.
    own = valid_workers.groupBy("batch_id", "worker_id").agg(F.count(F.lit(1)).alias("copies"))
    own_new = own.join(stored, "worker_id", "left_anti")
    first_holder = own_new.groupBy("worker_id").agg(F.min("batch_id").alias("first_batch"))
    ext_refs = (uploads.child_refs().select("batch_id", F.col("ref").alias("worker_id")).distinct()
                .join(stored, "worker_id", "left_anti")
                .join(own.select("batch_id", "worker_id"), ["batch_id", "worker_id"], "left_anti"))
    ext_refs = ext_refs.join(first_holder, "worker_id", "left")

    intrinsic_bad = (
        uploads.lines().where(~F.col("valid")).select("batch_id")
        .unionByName(own.where(F.col("copies") > 1).select("batch_id"))
        .unionByName(own.join(stored, "worker_id", "left_semi").select("batch_id"))
        .unionByName(ext_refs.where(F.coalesce(F.col("first_batch") >= F.col("batch_id"), F.lit(True)))
                             .select("batch_id"))
        .distinct().withColumn("bad", F.lit(True)))

    # Dependencies on earlier batches: own ids held earlier (conflicts if that
    # holder was accepted) and outside references held earlier (satisfied if
    # a holder was accepted).
    deps = (own_new.join(first_holder, "worker_id")
                   .where(F.col("first_batch") < F.col("batch_id"))
                   .select("batch_id", "worker_id", F.lit("pk").alias("kind"))
            .unionByName(ext_refs.where(F.col("first_batch") < F.col("batch_id"))
                                 .select("batch_id", "worker_id", F.lit("fk").alias("kind"))))
    has_deps = deps.select("batch_id").distinct().withColumn("has_deps", F.lit(True))

    status = (uploads.batch_ids()
              .join(intrinsic_bad, "batch_id", "left")
              .join(has_deps, "batch_id", "left")
              .select("batch_id",
                      F.when(F.col("bad"), REJECTED)
                       .when(F.col("has_deps"), UNDECIDED)
                       .otherwise(ACCEPTED).alias("status")))
    status = cut_lineage(status)

    def open_batches() -> bool:
        return status.where(F.col("status") == UNDECIDED).limit(1).count() > 0

    if open_batches():
        holders = cut_lineage(own_new.select("worker_id", "batch_id").join(
            deps.select("worker_id").distinct(), "worker_id", "left_semi"))
        deps = cut_lineage(deps)
        while open_batches():
            status = cut_lineage(_resolve_round(status, deps, holders))

    status = status.select("batch_id", (F.col("status") == ACCEPTED).alias("accepted"))
    return AppendResult(uploads, status, _violations(stored, uploads, status, own))


def _resolve_round(status: DataFrame, deps: DataFrame, holders: DataFrame) -> DataFrame:
    """One round: decide each undecided batch whose dependencies are settled."""
    holder_state = (holders.join(status, "batch_id")
                    .groupBy("worker_id")
                    .agg(F.min(F.when(F.col("status") == ACCEPTED, F.col("batch_id"))).alias("first_accepted"),
                         F.min(F.when(F.col("status") == UNDECIDED, F.col("batch_id"))).alias("first_open")))
    open_deps = deps.join(status.where(F.col("status") == UNDECIDED).select("batch_id"), "batch_id", "left_semi")
    judged = open_deps.join(holder_state, "worker_id", "left")
    owned = F.coalesce(F.col("first_accepted") < F.col("batch_id"), F.lit(False))
    settled = F.coalesce(F.col("first_open") >= F.col("batch_id"), F.lit(True))
    is_pk = F.col("kind") == "pk"
    fails = F.when(is_pk, owned).otherwise(settled & ~owned)
    passes = F.when(is_pk, settled & ~owned).otherwise(owned)
    verdict = (judged.groupBy("batch_id")
               .agg(F.max(fails.cast("int")).alias("any_fail"), F.min(passes.cast("int")).alias("all_pass"))
               .select("batch_id",
                       F.when(F.col("any_fail") == 1, REJECTED)
                        .when(F.col("all_pass") == 1, ACCEPTED)
                        .otherwise(UNDECIDED).alias("new_status")))
    return (status.join(verdict, "batch_id", "left")
                  .select("batch_id", F.coalesce("new_status", "status").alias("status")))


def _violations(stored: DataFrame, uploads: Uploads, status: DataFrame, own: DataFrame) -> DataFrame:
    """Every broken rule of every non-skipped line, judged against the tables
    as the accepted batches before it left them."""
    owner = (own.join(status.where("accepted"), "batch_id")
                .groupBy("worker_id").agg(F.min("batch_id").alias("owner_batch")))
    stored_flag = stored.withColumn("is_stored", F.lit(True))

    not_null = (uploads.lines().where(~F.col("valid"))
                .select("table_name", "batch_id", "line_no", "upload_file", F.lit("not_null").alias("rule")))

    workers = uploads.worker.where("valid").select("batch_id", "line_no", "upload_file", "worker_id")
    pk_keys = (own.join(stored_flag, "worker_id", "left")
                  .join(owner, "worker_id", "left")
                  .where((F.col("copies") > 1) | F.col("is_stored").isNotNull()
                         | F.coalesce(F.col("owner_batch") < F.col("batch_id"), F.lit(False)))
                  .select("batch_id", "worker_id"))
    primary_key = (workers.join(pk_keys, ["batch_id", "worker_id"], "left_semi")
                   .select(F.lit("worker").alias("table_name"), "batch_id", "line_no", "upload_file",
                           F.lit("primary_key").alias("rule")))

    refs = uploads.child_refs()
    ref_keys = (refs.select("batch_id", F.col("ref").alias("worker_id")).distinct()
                .join(stored, "worker_id", "left_anti")
                .join(own.select("batch_id", "worker_id"), ["batch_id", "worker_id"], "left_anti")
                .join(owner, "worker_id", "left")
                .where(~F.coalesce(F.col("owner_batch") < F.col("batch_id"), F.lit(False)))
                .select("batch_id", F.col("worker_id").alias("ref")))
    foreign_key = (refs.join(ref_keys, ["batch_id", "ref"], "left_semi")
                   .select("table_name", "batch_id", "line_no", "upload_file",
                           F.lit("foreign_key").alias("rule")))
    return not_null.unionByName(primary_key).unionByName(foreign_key)


def append_uploads(payroll: Payroll, uploads: Uploads) -> AppendResult:
    return resolve_append(payroll.worker.select("worker_id"), uploads)


def upload_batch_diff(worker: DataFrame, result: AppendResult) -> DataFrame:
    """Per accepted batch, the workers stored before any load who gain bonus or
    title rows. Lines are summed per batch and worker before they meet the stored
    workers. Nothing is written."""
    ok = result.status.where("accepted").select("batch_id")
    u, zero = result.uploads, F.lit(0).cast("bigint")
    lines = (u.bonus.select("batch_id", F.col("worker_ref_id").alias("worker_id"), F.lit(1).alias("b"),
                            F.col("bonus_amount").alias("amount"), F.lit(0).alias("t"))
             .unionByName(u.title.select("batch_id", F.col("worker_ref_id").alias("worker_id"), F.lit(0).alias("b"),
                                         zero.alias("amount"), F.lit(1).alias("t"))))
    return (lines.join(ok, "batch_id", "left_semi").groupBy("batch_id", "worker_id")
            .agg(F.sum("b").alias("bonus_rows"), F.coalesce(F.sum("amount"), zero).alias("bonus_amount"),
                 F.sum("t").alias("title_rows"))
            .join(worker.select("worker_id").distinct(), "worker_id", "left_semi")
            .select("batch_id", "worker_id", "bonus_rows", "bonus_amount", "title_rows"))


def upload_violations(result: AppendResult) -> DataFrame:
    """Every upload line that breaks a rule under the ordered append."""
    return result.violations


def upload_batch_status(result: AppendResult) -> DataFrame:
    """Per batch: lines per file, skipped lines, lines per broken rule and
    whether the ordered append accepts it."""
    u = result.uploads
    lines = (u.lines().groupBy("batch_id")
             .agg(*[F.count(F.when(F.col("table_name") == t, 1)).alias(f"{t}_lines")
                    for t in ("worker", "bonus", "title")]))
    skipped = (u.raw_worker.where(F.col("worker_id").isNull() | (F.col("worker_id") == "")).select("batch_id")
               .unionByName(u.raw_bonus.where(F.col("worker_ref_id").isNull() | (F.col("worker_ref_id") == ""))
                            .select("batch_id"))
               .unionByName(u.raw_title.where(F.col("worker_ref_id").isNull() | (F.col("worker_ref_id") == ""))
                            .select("batch_id"))
               .groupBy("batch_id").agg(F.count(F.lit(1)).alias("skipped_lines")))
    broken = (result.violations.groupBy("batch_id")
              .agg(*[F.count(F.when(F.col("rule") == r, 1)).alias(f"{r}_lines") for r in RULES]))
    zero = F.lit(0).cast("bigint")
    counted = ["worker_lines", "bonus_lines", "title_lines", "skipped_lines",
               "not_null_lines", "primary_key_lines", "foreign_key_lines"]
    out = (u.batch_ids().join(lines, "batch_id", "left").join(skipped, "batch_id", "left")
           .join(broken, "batch_id", "left")
           .select("batch_id", *[F.coalesce(F.col(c), zero).alias(c) for c in counted]))
    return (out.withColumn("accepted", (F.col("not_null_lines") + F.col("primary_key_lines")
                                        + F.col("foreign_key_lines")) == 0))


def appended_payroll(payroll: Payroll, result: AppendResult) -> Payroll:
    """The worker, bonus and title tables after appending the accepted
    batches: stored rows unchanged, accepted lines added, repeats kept."""
    ok = result.status.where("accepted").select("batch_id")
    u = result.uploads
    return Payroll(
        payroll.worker.unionByName(u.worker.join(ok, "batch_id", "left_semi").select(*payroll.worker.columns)),
        payroll.bonus.unionByName(u.bonus.join(ok, "batch_id", "left_semi").select(*payroll.bonus.columns)),
        payroll.title.unionByName(u.title.join(ok, "batch_id", "left_semi").select(*payroll.title.columns)),
    )


def rejected_batch_lines(result: AppendResult) -> DataFrame:
    """The quarantine: every line of a rejected batch with the rules it broke,
    listed in rule order and joined by ','; '' for a line rejected only with
    its batch."""
    rejected = result.status.where(~F.col("accepted")).select("batch_id")
    lines = result.uploads.lines().join(rejected, "batch_id", "left_semi")
    flags = (result.violations.join(rejected, "batch_id", "left_semi")
             .groupBy("table_name", "batch_id", "line_no")
             .agg(*[F.max(F.col("rule") == r).alias(r) for r in RULES]))
    joined = lines.join(flags, ["table_name", "batch_id", "line_no"], "left")
    rules = F.concat_ws(",", *[F.when(F.col(r), F.lit(r)) for r in RULES])
    return (joined.select("table_name", "batch_id", "line_no", rules.alias("rules")))


# ---------------------------------------------------------------------------
# Replace-style load
# ---------------------------------------------------------------------------

def replacement_faults(uploads: Uploads) -> DataFrame:
    """Ids of batches that cannot replace the tables: with an invalid line, a
    repeated worker id, or a bonus or title id that is no worker of the batch."""
    own = uploads.worker.where("valid").groupBy("batch_id", "worker_id").agg(F.count(F.lit(1)).alias("copies"))
    orphans = (uploads.child_refs().select("batch_id", F.col("ref").alias("worker_id")).distinct()
               .join(own, ["batch_id", "worker_id"], "left_anti").select("batch_id"))
    return (uploads.lines().where(~F.col("valid")).select("batch_id")
            .unionByName(own.where(F.col("copies") > 1).select("batch_id"))
            .unionByName(orphans))


def replacement_batches(uploads: Uploads, newest: int) -> list[int]:
    """The ``newest`` latest batches that are valid as full replacements, in order."""
    valid = uploads.batch_ids().join(replacement_faults(uploads), "batch_id", "left_anti")
    return sorted(r["batch_id"] for r in valid.orderBy(F.desc("batch_id")).limit(newest).collect())


def replace_source_batch(uploads: Uploads) -> int | None:
    """The batch whose content the tables end with when all batches are tried in
    turn; ``None`` when no batch is valid."""
    return max(replacement_batches(uploads, 1), default=None)


def batch_content(payroll: Payroll, uploads: Uploads, batch_id: int) -> Payroll:
    """The three tables as one batch's cleaned lines make them."""
    lines = {"worker": uploads.worker, "bonus": uploads.bonus, "title": uploads.title}
    return Payroll(*(lines[name].where(F.col("batch_id") == batch_id).select(*stored.columns)
                     for name, stored in payroll.tables().items()))
