"""Expected-result SQL (DuckDB dialect) for the constraint checks and the two load policies.

The statements are generated from the declared table specs, one branch per
table, column or reference, and joined with UNION ALL.
"""

from tagwise.operators.constraints import INT32_COLUMNS
from tagwise.sources.tables import LOAD_LEVELS, RAW_TABLES, SITE_TABLES, SPECS, site_schema

_CHECK_TABLES = RAW_TABLES + ["pro_list"]
_LOAD_TABLES = RAW_TABLES[:8] + ["email_question"] + RAW_TABLES[8:]
_EMAIL_QUESTION = "(SELECT id AS email_id, unnest(question_ids) AS question_id FROM email)"


def _q(c: str) -> str:
    return f'"{c}"'


def _key_text(name: str, alias: str = "") -> str:
    return "concat_ws('|', " + ", ".join(f"CAST({alias}{_q(k)} AS VARCHAR)" for k in SPECS[name].key) + ")"


def _strings(name: str) -> list[str]:
    spec = SPECS[name]
    return [f.name for f in spec.schema.fields
            if f.dataType.typeName() == "string" and f.name not in spec.long_text]


def _null_cond(name: str) -> str:
    return " OR ".join(f"{_q(c)} IS NULL" for c in SPECS[name].required) or "FALSE"


def _long_cond(name: str) -> str:
    return " OR ".join(f"coalesce(length({_q(c)}) > 255, FALSE)" for c in _strings(name)) or "FALSE"


def _refs(name: str, within) -> list:
    return [(c, p, pc) for c, (p, pc) in SPECS[name].references.items() if p in within]


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {_q(c)} IS NULL) AS BIGINT) AS null_count FROM {t}"
    for t in _CHECK_TABLES for c in SPECS[t].required)

CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {_key_text(t)} AS key_value, CAST(count(*) AS BIGINT) AS occurrences "
    f"FROM {t} WHERE " + " AND ".join(f"{_q(k)} IS NOT NULL" for k in SPECS[t].key)
    + " GROUP BY ALL HAVING count(*) > 1"
    for t in RAW_TABLES)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}.{c}' AS foreign_key, CAST(v AS VARCHAR) AS missing_value, "
     f"CAST(count(*) AS BIGINT) AS child_rows FROM (SELECT {_q(c)} AS v FROM {t}) x "
     f"WHERE v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} WHERE {p}.{_q(pc)} = x.v) GROUP BY v"
     for t in RAW_TABLES for c, p, pc in _refs(t, RAW_TABLES)]
    + ["SELECT 'email.question_ids', v, CAST(count(*) AS BIGINT) FROM "
       "(SELECT unnest(question_ids) AS v FROM email) x WHERE v IS NOT NULL AND NOT EXISTS "
       "(SELECT 1 FROM question q WHERE q.id = x.v) GROUP BY v"])


def _coerce_branches():
    out = []
    for t in _CHECK_TABLES:
        spec = SPECS[t]
        for f in spec.schema.fields:
            c, kind = _q(f.name), f.dataType.typeName()
            if kind == "string":
                if f.name in spec.long_text:
                    continue
                bad, length = f"length({c}) > 255", f"max(length({c})) FILTER (WHERE length({c}) > 255)"
            elif kind == "byte":
                bad, length = f"{c} NOT IN (0, 1)", "NULL"
            elif kind == "integer" or (kind == "long" and (t, f.name) in INT32_COLUMNS):
                bad, length = f"({c} < -2147483648 OR {c} > 2147483647)", "NULL"
            elif kind == "timestamp_ntz":
                bad = (f"({c} < TIMESTAMP '1000-01-01 00:00:00' OR "
                       f"{c} > TIMESTAMP '9999-12-31 23:59:59.999999')")
                length = "NULL"
            else:
                continue
            out.append(f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
                       f"CAST(count(*) FILTER (WHERE {bad}) AS BIGINT) AS violations, "
                       f"CAST({length} AS INTEGER) AS max_length FROM {t} HAVING count(*) FILTER (WHERE {bad}) > 0")
    return out


COERCE_TYPES_SQL = "\nUNION ALL\n".join(_coerce_branches())


def _source(t: str) -> str:
    return _EMAIL_QUESTION if t == "email_question" else t


def _load_branch(t: str) -> str:
    keys = ", ".join(_q(k) for k in SPECS[t].key)
    orphan = " OR ".join(
        f"({_q(c)} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {_source(p)} par WHERE par.{_q(pc)} = x.{_q(c)}))"
        for c, p, pc in _refs(t, _LOAD_TABLES)) or "FALSE"
    return (f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, "
            f"CAST(count(*) FILTER (WHERE {_null_cond(t)} OR {_long_cond(t)} OR _n > 1 OR {orphan}) AS BIGINT)"
            f" AS rows_failing FROM (SELECT *, count(*) OVER (PARTITION BY {keys}) AS _n FROM {_source(t)}) x")


LOAD_TABLES_SQL = (
    "WITH status AS (\n" + "\nUNION ALL\n".join(_load_branch(t) for t in _LOAD_TABLES) + ")\n"
    "SELECT table_name, rows_read, rows_failing, "
    "(SELECT sum(rows_failing) FROM status) = 0 AS written FROM status")


def _quarantine_ctes(tables: list[str], source) -> tuple[str, list[str]]:
    ctes, fails = [], []
    for level in LOAD_LEVELS:
        for t in [t for t in level if t in tables]:
            src = source(t)
            keys = [_q(k) for k in SPECS[t].key]
            key_list = ", ".join(keys)
            ctes.append(f"d_{t} AS (SELECT DISTINCT * FROM {src})")
            ctes.append(f"dup_{t} AS (SELECT {key_list} FROM d_{t} WHERE "
                        + " AND ".join(f"{k} IS NOT NULL" for k in keys)
                        + f" GROUP BY ALL HAVING count(*) > 1)")
            dup = f"({key_list}) IN (SELECT ({key_list}) FROM dup_{t})" if len(keys) > 1 else \
                f"{keys[0]} IN (SELECT {keys[0]} FROM dup_{t})"
            orphan = " OR ".join(
                f"({_q(c)} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_{p} par WHERE par.{_q(pc)} = x.{_q(c)}))"
                for c, p, pc in _refs(t, tables)) or "FALSE"
            ctes.append(f"r_{t} AS (SELECT *, ({_null_cond(t)}) AS _null, ({_long_cond(t)}) AS _long, "
                        f"coalesce({dup}, FALSE) AS _dup, ({orphan}) AS _orphan FROM d_{t} x)")
            ctes.append(f"clean_{t} AS (SELECT * FROM r_{t} WHERE NOT (_null OR _long OR _dup OR _orphan))")
            for flag, reason in (("_null", "null_required"), ("_long", "too_long"),
                                 ("_dup", "duplicate_key"), ("_orphan", "missing_parent")):
                fails.append(f"SELECT '{t}' AS table_name, {_key_text(t)} AS row_key, "
                             f"'{reason}' AS reason FROM r_{t} WHERE {flag}")
    return ",\n".join(ctes), fails


def _quarantine_source(t: str) -> str:
    return ("(SELECT DISTINCT id AS email_id, unnest(question_ids) AS question_id "
            "FROM (SELECT DISTINCT * FROM email))" if t == "email_question" else t)


_QCTES, _QFAILS = _quarantine_ctes(_LOAD_TABLES, _quarantine_source)
QUARANTINE_BAD_ROWS_SQL = f"WITH {_QCTES}\nSELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(_QFAILS) + ")"


def _export_source(t: str) -> str:
    """The lines of a table's CSV export, with empty and None fields as NULL."""
    if t == "comment":
        columns = ", ".join(f"CAST(NULL AS {kind}) AS {_q(c)}" for c, kind in (
            ("question_id", "VARCHAR"), ("comment_order", "INTEGER"), ("comment_date", "TIMESTAMP"), ("body", "INTEGER")))
        return f"(SELECT {columns} WHERE FALSE)"
    columns = ", ".join(f"nullif(nullif({_q(f.name)}, ''), 'None') AS {_q(f.name)}" if f.dataType.typeName() == "string"
                        else _q(f.name) for f in site_schema(t))
    source = "(SELECT id AS email_id, unnest(question_ids) AS question_id FROM email)" if t == "email_question" else t
    return f"(SELECT {columns} FROM {source})"


def _export_counts(t: str) -> str:
    texts = [f"coalesce(length({_q(f.name)}), 0)" for f in site_schema(t) if f.dataType.typeName() == "string"]
    return (f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {_export_source(t)}) AS rows_read, "
            f"(SELECT count(*) FROM {_export_source(t)}) - (SELECT count(*) FROM d_{t}) AS repeats, "
            f"(SELECT count(*) FROM d_{t}) - (SELECT count(*) FROM clean_{t}) AS rows_set_aside, "
            f"(SELECT count(*) FROM clean_{t}) AS rows_loaded, "
            f"CAST((SELECT coalesce(sum({' + '.join(texts) or '0'}), 0) FROM clean_{t}) AS BIGINT) AS characters")


LOAD_CSV_EXPORTS_SQL = (f"WITH {_quarantine_ctes(SITE_TABLES, _export_source)[0]}\n"
                        + "\nUNION ALL\n".join(map(_export_counts, SITE_TABLES)))
