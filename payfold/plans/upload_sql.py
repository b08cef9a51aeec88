"""Reference SQL (DuckDB dialect) for the upload cleaning and the
order-independent checks, over views named after the upload tables."""

from __future__ import annotations


def _clean(field: str) -> str:
    return f"trim({field}, '\" ')"


def _long(field: str) -> str:
    c = _clean(field)
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"


def _datetime(field: str) -> str:
    c = _clean(field)
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
            f"THEN try_strptime(CASE WHEN length({c}) = 10 THEN {c} || ' 00:00:00' ELSE {c} END, "
            f"'%Y-%m-%d %H:%M:%S') END")


def _text(field: str) -> str:
    return f"COALESCE({_clean(field)}, '')"


_KEEP = "{key} IS NOT NULL AND {key} <> ''"

CLEAN_WORKER = f"""
    SELECT batch_id, line_no, upload_file, {_long('worker_id')} AS worker_id, {_text('first_name')} AS first_name,
           {_text('last_name')} AS last_name, {_long('salary')} AS salary,
           {_datetime('joining_date')} AS joining_date, {_text('department')} AS department
    FROM worker_upload WHERE {_KEEP.format(key='worker_id')}"""

CLEAN_BONUS = f"""
    SELECT batch_id, line_no, upload_file, {_long('worker_ref_id')} AS worker_ref_id,
           {_long('bonus_amount')} AS bonus_amount, {_datetime('bonus_date')} AS bonus_date
    FROM bonus_upload WHERE {_KEEP.format(key='worker_ref_id')}"""

CLEAN_TITLE = f"""
    SELECT batch_id, line_no, upload_file, {_long('worker_ref_id')} AS worker_ref_id,
           {_text('worker_title')} AS worker_title, {_datetime('affected_from')} AS affected_from
    FROM title_upload WHERE {_KEEP.format(key='worker_ref_id')}"""

_CTES = f"""
    WITH cw AS (SELECT *, worker_id IS NOT NULL AND salary IS NOT NULL AND joining_date IS NOT NULL AS valid
                FROM ({CLEAN_WORKER})),
         cb AS (SELECT *, worker_ref_id IS NOT NULL AND bonus_amount IS NOT NULL AND bonus_date IS NOT NULL
                          AS valid FROM ({CLEAN_BONUS})),
         ct AS (SELECT *, worker_ref_id IS NOT NULL AND affected_from IS NOT NULL AS valid FROM ({CLEAN_TITLE}))
"""

UPLOAD_SQL: dict[str, str] = {
    "clean_worker_upload": _CTES + """
        SELECT batch_id, line_no, worker_id, first_name, last_name, salary, joining_date, department, valid
        FROM cw""",
    "clean_bonus_upload": _CTES + """
        SELECT batch_id, line_no, worker_ref_id, bonus_amount, bonus_date, valid FROM cb""",
    "clean_title_upload": _CTES + """
        SELECT batch_id, line_no, worker_ref_id, worker_title, affected_from, valid FROM ct""",
    "check_not_null": _CTES + """
        SELECT 'worker' AS table_name, batch_id, line_no, 'worker_id' AS column_name FROM cw WHERE worker_id IS NULL
        UNION ALL SELECT 'worker', batch_id, line_no, 'salary' FROM cw WHERE salary IS NULL
        UNION ALL SELECT 'worker', batch_id, line_no, 'joining_date' FROM cw WHERE joining_date IS NULL
        UNION ALL SELECT 'bonus', batch_id, line_no, 'worker_ref_id' FROM cb WHERE worker_ref_id IS NULL
        UNION ALL SELECT 'bonus', batch_id, line_no, 'bonus_amount' FROM cb WHERE bonus_amount IS NULL
        UNION ALL SELECT 'bonus', batch_id, line_no, 'bonus_date' FROM cb WHERE bonus_date IS NULL
        UNION ALL SELECT 'title', batch_id, line_no, 'worker_ref_id' FROM ct WHERE worker_ref_id IS NULL
        UNION ALL SELECT 'title', batch_id, line_no, 'affected_from' FROM ct WHERE affected_from IS NULL""",
    "check_primary_key": _CTES + """
        SELECT worker_id, CAST(count(*) AS BIGINT) AS occurrences FROM (
            SELECT worker_id FROM worker UNION ALL SELECT worker_id FROM cw WHERE valid)
        GROUP BY worker_id HAVING count(*) > 1""",
    "check_foreign_key": _CTES + """
        , known AS (SELECT worker_id FROM worker UNION SELECT worker_id FROM cw WHERE valid)
        SELECT 'bonus' AS table_name, batch_id, line_no, worker_ref_id FROM cb
        WHERE valid AND worker_ref_id NOT IN (SELECT worker_id FROM known)
        UNION ALL
        SELECT 'title', batch_id, line_no, worker_ref_id FROM ct
        WHERE valid AND worker_ref_id NOT IN (SELECT worker_id FROM known)""",
    "load_replace": _CTES + """
        , batches AS (SELECT batch_id FROM worker_upload UNION SELECT batch_id FROM bonus_upload
                      UNION SELECT batch_id FROM title_upload),
          bad AS (SELECT batch_id FROM cw WHERE NOT valid UNION SELECT batch_id FROM cb WHERE NOT valid
                  UNION SELECT batch_id FROM ct WHERE NOT valid
                  UNION SELECT batch_id FROM cw WHERE valid GROUP BY batch_id, worker_id HAVING count(*) > 1
                  UNION SELECT r.batch_id FROM (SELECT batch_id, worker_ref_id FROM cb WHERE valid
                                                UNION SELECT batch_id, worker_ref_id FROM ct WHERE valid) r
                        WHERE NOT EXISTS (SELECT 1 FROM cw WHERE cw.valid AND cw.batch_id = r.batch_id
                                          AND cw.worker_id = r.worker_ref_id)),
          src AS (SELECT max(batch_id) AS b FROM batches WHERE batch_id NOT IN (SELECT batch_id FROM bad))
        SELECT 'worker' AS table_name,
               CAST(CASE WHEN (SELECT b FROM src) IS NULL THEN (SELECT count(*) FROM worker)
                    ELSE (SELECT count(*) FROM cw WHERE batch_id = (SELECT b FROM src)) END AS BIGINT) AS row_count,
               (SELECT b FROM src) AS source_batch_id
        UNION ALL
        SELECT 'bonus',
               CAST(CASE WHEN (SELECT b FROM src) IS NULL THEN (SELECT count(*) FROM bonus)
                    ELSE (SELECT count(*) FROM cb WHERE batch_id = (SELECT b FROM src)) END AS BIGINT),
               (SELECT b FROM src)
        UNION ALL
        SELECT 'title',
               CAST(CASE WHEN (SELECT b FROM src) IS NULL THEN (SELECT count(*) FROM title)
                    ELSE (SELECT count(*) FROM ct WHERE batch_id = (SELECT b FROM src)) END AS BIGINT),
               (SELECT b FROM src)""",
}
