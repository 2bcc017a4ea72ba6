"""Jobs over headerless CSV amount lines (``ledger_csv``): parsing, cells and timers.

A valid line is ``id,type,amount,timestamp``: decimal digits that fit 64
bits, any non-empty text, an optional '-' and digits that fit 32 bits, and
exactly ``yyyy-MM-dd HH:mm:ss`` (a real calendar time, read as UTC). Rows
sharing ``(file, line_no)`` are copies of one line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.functions.codec import int32_to_bytes, utf8_bytes
from tideflow.functions.records import DIGITS_TEXT, INTEGER_TEXT, typed_integer
from tideflow.operators.cells import CellTable, cell_versions, current_cells, lookup
from tideflow.operators.dips import find_dips
from tideflow.operators.timers import delayed_emit
from tideflow.session import fresh_dir
from tideflow.sources.tables import read_table

FIELDS = "id STRING, type STRING, amount STRING, ts STRING"
CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "escape": '"',  # a quote inside quotes is written twice; a backslash is ordinary text
}
TIMESTAMP_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"
# Amount that is held back, and for how long, in the delayed-emit job.
HELD_AMOUNT = 200
HOLD_SECONDS = 3


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside double quotes not counting."""
    return F.size(F.split(F.regexp_replace(line, '"[^"]*"', "q"), ",", -1))


def utc_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as UTC whatever the session time zone; null if not a real time."""
    strict = F.coalesce(text.rlike(TIMESTAMP_TEXT), F.lit(False))
    return F.when(strict, F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every distinct line as ``file, line_no, valid, id, type, amount, ts, reason``."""
    return bind_fields(lines.dropDuplicates(["file", "line_no"]))


def bind_fields(lines: DataFrame, with_line: bool = False) -> DataFrame:
    """The lines of :func:`parse_lines`, copies included, so that it also works on a stream.

    ``with_line`` keeps the text as well.
    """
    text = ["line"] if with_line else []
    p = lines.select("file", "line_no", "line",
                        field_count(F.col("line")).alias("_n"),
                        F.from_csv("line", FIELDS, CSV_OPTIONS).alias("f"))
    id_ = typed_integer(F.col("f.id"), "bigint", DIGITS_TEXT)
    amount = typed_integer(F.col("f.amount"), "int", INTEGER_TEXT)
    ts = utc_timestamp(F.col("f.ts"))
    type_ = F.col("f.type")
    reason = (F.when(F.col("line") == "", F.lit("empty line"))
              .when(F.col("_n") != 4, F.concat(F.lit("expected 4 fields, found "), F.col("_n").cast("string")))
              .when(id_.isNull(), F.lit("id is not a non-negative 64-bit decimal integer"))
              .when(F.coalesce(type_, F.lit("")) == "", F.lit("empty type"))
              .when(amount.isNull(), F.lit("amount is not a 32-bit decimal integer"))
              .when(ts.isNull(), F.lit("timestamp is not a valid yyyy-MM-dd HH:mm:ss time")))
    parsed = p.select("file", "line_no", reason.alias("reason"), id_.alias("id"), type_.alias("type"),
                      amount.alias("amount"), ts.alias("ts"), *text)
    valid = F.col("reason").isNull()
    return parsed.select(
        "file", "line_no", valid.alias("valid"),
        *[F.when(valid, F.col(c)).alias(c) for c in ("id", "type", "amount", "ts")], "reason", *text)


def valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    return parse_lines(read_table(spark, folder, "ledger_csv")).where("valid").drop("valid", "reason")


ROWS_SCHEMA = "file STRING, line_no BIGINT, id BIGINT, type STRING, amount INT, ts TIMESTAMP"
QUARANTINE_SCHEMA = "file STRING, line_no BIGINT, line STRING, reason STRING"


def invalid_lines(lines: DataFrame) -> DataFrame:
    """``file, line_no, line, reason`` of every distinct invalid line that has a file and a number.

    They are picked out before copies are dropped, so that valid lines are not shuffled.
    """
    bad = bind_fields(lines, with_line=True).where(~F.col("valid")).dropna(subset=["file", "line_no"])
    return bad.select("file", "line_no", "line", "reason").dropDuplicates(["file", "line_no"])


def write_parsed(parsed: DataFrame, lines: DataFrame, output: str) -> None:
    """Valid rows to the typed table ``rows``; invalid lines, with their text, to ``quarantine``."""
    parsed.where("valid").select(*[c.split(" ")[0] for c in ROWS_SCHEMA.split(", ")]) \
        .write.mode("overwrite").parquet(f"{output}/rows")
    invalid_lines(lines).write.mode("overwrite").parquet(f"{output}/quarantine")


def ledger_csv_parse(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Lines bound to typed fields by position; valid rows go to a typed table and the
    others to a quarantine with file, line number and reason. Returns every line's verdict."""
    lines = read_table(spark, folder, "ledger_csv")
    parsed = parse_lines(lines)
    out = output or fresh_dir(spark, "ledger")
    write_parsed(parsed, lines, out)
    rows = spark.read.schema(ROWS_SCHEMA).parquet(f"{out}/rows")
    bad = spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{out}/quarantine")
    good = rows.select("file", "line_no", F.lit(True).alias("valid"), "id", "type", "amount", "ts",
                       F.lit(None).cast("string").alias("reason"))
    return good.unionByName(bad.select(
        "file", "line_no", F.lit(False).alias("valid"), F.lit(None).cast("bigint").alias("id"),
        F.lit(None).cast("string").alias("type"), F.lit(None).cast("int").alias("amount"),
        F.lit(None).cast("timestamp").alias("ts"), "reason"))


def ledger_cells(rows: DataFrame) -> DataFrame:
    """Two cell writes per row: ``type`` as UTF-8 and ``amount`` as a 4-byte int, versioned by ts."""
    row_key = utf8_bytes(F.col("id").cast("string"))
    version = F.unix_millis("ts")
    line = F.concat("file", F.lit("\n"), F.lpad(F.col("line_no").cast("string"), 19, "0"), F.lit(" "))
    typ = rows.select(row_key.alias("row_key"), F.lit("type").alias("qualifier"),
                      utf8_bytes("type").alias("value"), version.alias("version"), F.concat(line, F.lit("type")).alias("put_id"))
    amt = rows.select(row_key.alias("row_key"), F.lit("amount").alias("qualifier"),
                      int32_to_bytes("amount").alias("value"), version.alias("version"), F.concat(line, F.lit("amount")).alias("put_id"))
    return typ.unionByName(amt).withColumn("family", F.lit("cf_default"))


def ledger_cells_load(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Valid ledger rows loaded into a cell table as typed cells; newest version wins,
    ties going to the later line. Lines that do not parse are quarantined.

    A cell write is known by its file, line number and qualifier, written so that
    text order is line order. That breaks version ties and makes loads idempotent:
    the same lines stored again add nothing, and other files never clash with them.
    """

    base = work or fresh_dir(spark, "ledger-cells")
    lines = read_table(spark, folder, "ledger_csv")
    parsed = parse_lines(lines)
    write_parsed(parsed, lines, base)
    rows = spark.read.schema(ROWS_SCHEMA).parquet(f"{base}/rows")
    table = CellTable(spark, f"{base}/cells", id_type="STRING")
    table.create_if_absent()
    table.put(ledger_cells(rows), distinct=True)
    return table.current()


def ledger_delayed_emit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows passed through at their own time; amount-200 rows held 3 s, one slot per type."""
    rows = valid_rows(spark, folder)
    return delayed_emit(rows, key="type", held=F.col("amount") == HELD_AMOUNT,
                        delay_seconds=HOLD_SECONDS, tiebreak=["file", "line_no"]).select(
        "id", "type", "amount", "ts", "emit_ts", "held")


def amount_dip_recognize(spark: SparkSession, folder: str) -> DataFrame:
    """Per type, in event-time order, each fall of the amounts that is followed by a rise."""
    rows = valid_rows(spark, folder).select("type", "ts", "file", "line_no", "amount")
    return find_dips(rows, "type", ["ts", "file", "line_no"], "amount").select(
        "first.type", *[F.col(f"first.{c}").alias(f"start_{c}") for c in ("file", "line_no", "ts", "amount")],
        *[F.col(f"{row}.{c}").alias(f"{name}_{c}") for row, name in (("lowest", "low"), ("last", "end")) for c in ("ts", "amount")],
        "row_count")


def cell_table_load(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Cell puts written into a cell table (created if absent); the current view is returned."""
    table = CellTable(spark, path or fresh_dir(spark, "cells"))
    table.create_if_absent()
    puts = read_table(spark, folder, "cell_puts")
    table.put(puts)
    return table.current()


def cell_history(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Every version kept in the cell table after loading the cell puts, with the current one marked."""
    table = CellTable(spark, path or fresh_dir(spark, "cells"))
    table.put(read_table(spark, folder, "cell_puts"))
    return cell_versions(table.writes())


def cell_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """``c1`` (int) and ``c2`` (text) of family ``cf_default`` for every row key that has either."""
    cells = current_cells(read_table(spark, folder, "cell_puts"))
    return lookup(cells, "cf_default", ["c1"], ["c2"])


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect).

CELL_TABLE_LOAD_SQL = """
SELECT row_key, family, qualifier, arg_max(value, [version, put_id]) AS value, max(version) AS version
FROM (SELECT DISTINCT * FROM cell_puts)
GROUP BY row_key, family, qualifier
"""

CELL_HISTORY_SQL = """
WITH w AS (SELECT DISTINCT * FROM cell_puts),
win AS (SELECT row_key, family, qualifier, max({'v': version, 'p': put_id}) AS m FROM w GROUP BY ALL)
SELECT w.row_key, w.family, w.qualifier, w.version, w.put_id, w.value,
       {'v': w.version, 'p': w.put_id} = win.m AS current
FROM w JOIN win USING (row_key, family, qualifier)
"""

CELL_LOOKUP_SQL = """
WITH cur AS (
  SELECT row_key, qualifier, arg_max(value, [version, put_id]) AS value
  FROM cell_puts WHERE family = 'cf_default' AND qualifier IN ('c1', 'c2')
  GROUP BY row_key, qualifier
)
SELECT row_key,
       max(CASE WHEN qualifier = 'c1' AND octet_length(value) = 4 THEN
         CAST(CASE WHEN ('0x' || hex(value))::BIGINT >= 2147483648 THEN ('0x' || hex(value))::BIGINT - 4294967296
                   ELSE ('0x' || hex(value))::BIGINT END AS INTEGER) END) AS c1,
       max(CASE WHEN qualifier = 'c2' THEN decode(value) END) AS c2
FROM cur GROUP BY row_key
"""

_PARSED = """
WITH d AS (SELECT DISTINCT file, line_no, line FROM ledger_csv),
s AS (
  SELECT file, line_no, line,
         len(string_split(regexp_replace(line, '"[^"]*"', 'q', 'g'), ',')) AS n,
         list_transform(string_split(line, ','),
                        lambda p: CASE WHEN regexp_full_match(p, '"[^"]*"') THEN substr(p, 2, length(p) - 2) ELSE p END) AS f
  FROM d
),
t AS (
  SELECT file, line_no, line, n, f[1] AS id_t, f[2] AS type_t, f[3] AS amount_t, f[4] AS ts_t,
         CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
         CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS amount,
         CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN timezone('UTC', try_strptime(f[4], '%Y-%m-%d %H:%M:%S')) END AS ts
  FROM s
),
r AS (
  SELECT file, line_no, id, type_t AS type, amount, ts,
         CASE WHEN line = '' THEN 'empty line'
              WHEN n <> 4 THEN 'expected 4 fields, found ' || n::VARCHAR
              WHEN id IS NULL THEN 'id is not a non-negative 64-bit decimal integer'
              WHEN coalesce(type_t, '') = '' THEN 'empty type'
              WHEN amount IS NULL THEN 'amount is not a 32-bit decimal integer'
              WHEN ts IS NULL THEN 'timestamp is not a valid yyyy-MM-dd HH:mm:ss time' END AS reason
  FROM t
),
v AS (SELECT file, line_no, id, type, amount, ts FROM r WHERE reason IS NULL)"""

LEDGER_CSV_PARSE_SQL = _PARSED + """
SELECT file, line_no, reason IS NULL AS valid,
       CASE WHEN reason IS NULL THEN id END AS id, CASE WHEN reason IS NULL THEN type END AS type,
       CASE WHEN reason IS NULL THEN amount END AS amount, CASE WHEN reason IS NULL THEN ts END AS ts, reason
FROM r
"""

LEDGER_DELAYED_EMIT_SQL = _PARSED + """,
held AS (SELECT * FROM v WHERE amount = 200),
dl AS (SELECT DISTINCT type, ts + INTERVAL 3 SECOND AS deadline FROM held),
pick AS (
  SELECT dl.type, dl.deadline,
         arg_max({'id': h.id, 'amount': h.amount, 'ts': h.ts}, {'ts': h.ts, 'f': h.file, 'l': h.line_no}) AS h
  FROM dl JOIN held h ON h.type = dl.type AND h.ts <= dl.deadline
  GROUP BY dl.type, dl.deadline
)
SELECT id, type, amount, ts, ts AS emit_ts, false AS held FROM v WHERE amount <> 200
UNION ALL
SELECT h.id, type, h.amount, h.ts, deadline, true FROM pick
"""

LEDGER_CELLS_LOAD_SQL = _PARSED + """,
c AS (
  SELECT encode(id::VARCHAR) AS row_key, 'type' AS qualifier, encode(type) AS value,
         epoch_ms(ts) AS version, file, line_no FROM v
  UNION ALL
  SELECT encode(id::VARCHAR), 'amount', unhex(lpad(hex(amount::BIGINT & 4294967295), 8, '0')),
         epoch_ms(ts), file, line_no FROM v
)
SELECT row_key, 'cf_default' AS family, qualifier,
       arg_max(value, {'v': version, 'f': file, 'l': line_no}) AS value, max(version) AS version
FROM c GROUP BY row_key, qualifier
"""
