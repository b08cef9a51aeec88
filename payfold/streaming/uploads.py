"""Ingesting upload batches continuously with the ordered append rules.

The three upload files of a batch arrive together and batches arrive in
ascending ``batch_id``. The three file streams are brought to one line shape
and unioned, so one micro-batch holds whole batches. Each micro-batch

1. stages its raw lines (an epoch folder),
2. judges its batches in order against the stored workers plus the workers of
   batches accepted in earlier micro-batches, with ``resolve_append``, and
3. writes the accepted lines of each table and the quarantine (rejected lines
   with their rules) to epoch folders.

Earlier epochs are read strictly below the current one, so a micro-batch
replayed after a failure sees exactly what it saw the first time and rewrites
the same folders: no batch is lost or appended twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payfold.model import UPLOAD_FIELDS, Payroll, upload_schema
from payfold.plans import uploads
from payfold.streaming.sinks import epoch_folder, read_epochs, run_available, write_epoch

_SLOTS = [f"field_{i}" for i in range(1, 7)]


def read_upload_stream(spark: SparkSession, source_dirs: dict[str, str]) -> DataFrame:
    """The three upload streams as one stream of ``(table_name, batch_id,
    line_no, upload_file, field_1..field_6)`` lines."""
    parts = []
    for table, source in source_dirs.items():
        stream = spark.readStream.schema(upload_schema(table)).parquet(source)
        fields = list(UPLOAD_FIELDS[table])
        slots = [F.col(fields[i]) if i < len(fields) else F.lit(None).cast("string") for i in range(6)]
        parts.append(stream.select(F.lit(table).alias("table_name"), "batch_id", "line_no", "upload_file",
                                   *[s.alias(n) for s, n in zip(slots, _SLOTS)]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _raw(lines: DataFrame, table: str) -> DataFrame:
    fields = UPLOAD_FIELDS[table]
    return lines.where(F.col("table_name") == table).select(
        "batch_id", "upload_file", "line_no", *[F.col(_SLOTS[i]).alias(f) for i, f in enumerate(fields)])


class UploadIngest:
    """``foreachBatch`` handler appending accepted upload batches."""

    def __init__(self, stored: Payroll, state_dir: str):
        self.stored = stored
        self.staged_dir = f"{state_dir}/staged"
        self.accepted_dirs = {t: f"{state_dir}/accepted/{t}" for t in UPLOAD_FIELDS}
        self.quarantine_dir = f"{state_dir}/quarantine"

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        write_epoch(batch, self.staged_dir, epoch)
        lines = spark.read.parquet(epoch_folder(self.staged_dir, epoch))
        arrived = uploads.Uploads.from_raw(_raw(lines, "worker"), _raw(lines, "bonus"), _raw(lines, "title"))
        known = self.stored.worker.select("worker_id")
        earlier = read_epochs(spark, self.accepted_dirs["worker"], before=epoch)
        if earlier is not None:
            known = known.unionByName(earlier.select("worker_id"))
        result = uploads.resolve_append(known, arrived)
        ok = result.status.where("accepted").select("batch_id")
        lines = result.uploads
        for table, cleaned in (("worker", lines.worker), ("bonus", lines.bonus), ("title", lines.title)):
            columns = self.stored.tables()[table].columns
            write_epoch(cleaned.join(ok, "batch_id", "left_semi").select("batch_id", *columns),
                        self.accepted_dirs[table], epoch)
        write_epoch(uploads.rejected_batch_lines(result), self.quarantine_dir, epoch)

    def tables(self, spark: SparkSession) -> Payroll:
        """Stored rows plus every accepted line committed so far."""
        def grown(table: str) -> DataFrame:
            stored = self.stored.tables()[table]
            added = read_epochs(spark, self.accepted_dirs[table])
            return stored if added is None else stored.unionByName(added.select(*stored.columns))
        return Payroll(grown("worker"), grown("bonus"), grown("title"))

    def quarantine(self, spark: SparkSession) -> DataFrame | None:
        written = read_epochs(spark, self.quarantine_dir)
        return None if written is None else written.drop("epoch")


def run_upload_ingest(upload_stream: DataFrame, ingest: UploadIngest, checkpoint: str) -> None:
    run_available(upload_stream.writeStream.foreachBatch(ingest), checkpoint)


def row_counts(payroll: Payroll) -> DataFrame:
    parts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
             for name, df in payroll.tables().items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
