"""Jobs over text: tokenizing lines, word counts, text files and dataset writes.

``text_lines`` rows come from files (``source`` starting with ``file:``) or a
line socket (``socket:``). Outputs that are written go to fresh folders under
the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.functions.codec import utf8_text
from tideflow.functions.tokens import split_tokens, whitespace_tokens, word_tokens
from tideflow.operators.wordcount import count_tokens, window_counts
from tideflow.session import fresh_dir
from tideflow.sources import datasets
from tideflow.sources.files import read_kv_text, read_numbered_lines, write_kv_text, write_text_per_source
from tideflow.sources.tables import read_table

LANDING = "file:/landing/inbox/"


def file_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines").where(F.col("source").startswith("file:"))


def socket_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines").where(F.col("source").startswith("socket:"))


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each line split three ways: white space, ASCII word runs, and word runs with a leading empty token."""
    lines = read_table(spark, folder, "text_lines")
    return lines.select("line_id",
                        whitespace_tokens("line").alias("ws_tokens"),
                        word_tokens("line").alias("word_tokens"),
                        split_tokens("line").alias("split_tokens"))


def dataset_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """ASCII word tokens of the file lines, counted."""
    return count_tokens(file_lines(spark, folder), word_tokens("line"))


def file_word_count(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """White-space tokens of the file lines, written as sorted ``word<TAB>count`` text and read back."""
    out = output or fresh_dir(spark, "file-word-count")
    write_kv_text(count_tokens(file_lines(spark, folder), whitespace_tokens("line")), "word", "count", out)
    return read_kv_text(spark, out, "word", "count")


def current_files(files: DataFrame, prefix: str = LANDING) -> DataFrame:
    """The current content of a folder: per path its latest version, direct children only,
    names starting with '.' or '_' skipped."""
    name = F.substring_index("path", "/", -1)
    direct = (F.col("path").startswith(prefix)
              & ~F.substring(F.col("path"), len(prefix) + 1, 1 << 30).contains("/"))
    visible = ~(name.startswith(".") | name.startswith("_"))
    latest = files.where(direct & visible).groupBy("path").agg(
        F.max_by("content", "modificationTime").alias("content"))
    return latest


def inbox_word_count(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """White-space tokens of the files now in the landing folder, written as ``word<TAB>count``."""
    files = current_files(read_table(spark, folder, "inbox_files"))
    counts = count_tokens(files, whitespace_tokens(utf8_text("content")))
    out = output or fresh_dir(spark, "inbox-word-count")
    write_kv_text(counts, "word", "count", out)
    return read_kv_text(spark, out, "word", "count")


def window_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Split tokens of the socket lines, counted in 5-second tumbling windows of arrival time."""
    return window_counts(socket_lines(spark, folder), "arrived", split_tokens("line"), "5 seconds")


def text_file_scan(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """File sources written as one text file each, then read back as numbered lines."""
    out = output or fresh_dir(spark, "text-files")
    write_text_per_source(file_lines(spark, folder), "source", "line_no", "line", out)
    back = read_numbered_lines(spark, out, partition_col="source")
    return back.select("source", "line_no", "line")


def dataset_overwrite(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replace a dataset holding other rows with all lines, then read it back."""
    path = target or fresh_dir(spark, "dataset-overwrite")
    lines = read_table(spark, folder, "text_lines")
    earlier = lines.select((-F.col("line_id") - 1).alias("line_id"), F.upper("line").alias("line"))
    datasets.create(earlier, path)
    datasets.replace(lines.select("line_id", "line"), path)
    return datasets.read(spark, path, "line_id BIGINT, line STRING")


def dataset_append(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the file lines, append the socket lines, read both back with their write batch."""
    path = target or fresh_dir(spark, "dataset-append")
    datasets.create(file_lines(spark, folder).select("line_id", "line", F.lit(1).alias("batch")), path)
    datasets.append(socket_lines(spark, folder).select("line_id", "line", F.lit(2).alias("batch")), path)
    return datasets.read(spark, path, "line_id BIGINT, line STRING, batch INT")


def dataset_exclusive_create(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Create a dataset only if absent: a second create and a read of a missing path both fail.

    Returns one row per step: ``step, ok, error, rows`` (rows read back where a
    read succeeded).
    """
    path = target or fresh_dir(spark, "dataset-create")
    lines = read_table(spark, folder, "text_lines").select("line_id", "line")
    steps = []
    datasets.create(lines, path)
    first = datasets.read(spark, path, "line_id BIGINT, line STRING").count()
    steps.append(("create", True, None, first))
    try:
        datasets.create(lines, path)
        steps.append(("create_again", True, None, None))
    except Exception as exc:
        steps.append(("create_again", False, datasets.error_class(exc), None))
    after = datasets.read(spark, path, "line_id BIGINT, line STRING").count()
    steps.append(("read_after_refused_create", True, None, after))
    try:
        datasets.read(spark, path + "-missing", "line_id BIGINT, line STRING").count()
        steps.append(("read_missing", True, None, None))
    except Exception as exc:
        steps.append(("read_missing", False, datasets.error_class(exc), None))
    return spark.createDataFrame(steps, "step STRING, ok BOOLEAN, error STRING, rows BIGINT")


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) over ``text_lines`` and ``inbox_files``.

_WS = "regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')"
_WORD = "regexp_extract_all(line, '[A-Za-z0-9_]+')"
_SPLIT = (f"CASE WHEN line = '' OR regexp_matches(line, '^[^A-Za-z0-9_][\\s\\S]*[A-Za-z0-9_]') "
          f"THEN list_prepend('', {_WORD}) ELSE {_WORD} END")

LINE_TOKENS_SQL = f"""
SELECT line_id, {_WS} AS ws_tokens, {_WORD} AS word_tokens, {_SPLIT} AS split_tokens
FROM text_lines
"""

DATASET_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({_WORD}) AS word FROM text_lines WHERE starts_with(source, 'file:'))
GROUP BY word
"""

FILE_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({_WS}) AS word FROM text_lines WHERE starts_with(source, 'file:'))
GROUP BY word
"""

WINDOW_WORD_COUNT_SQL = f"""
SELECT to_timestamp(floor(epoch_us(arrived) / 5000000) * 5) AS window_start,
       to_timestamp(floor(epoch_us(arrived) / 5000000) * 5 + 5) AS window_end,
       word, count(*) AS count
FROM (SELECT arrived, unnest({_SPLIT}) AS word FROM text_lines WHERE starts_with(source, 'socket:'))
GROUP BY ALL
"""

TEXT_FILE_SCAN_SQL = """
SELECT source, line_no, regexp_replace(line, '\\r$', '') AS line
FROM text_lines WHERE starts_with(source, 'file:')
"""

DATASET_OVERWRITE_SQL = "SELECT line_id, line FROM text_lines"

DATASET_APPEND_SQL = """
SELECT line_id, line, CASE WHEN starts_with(source, 'file:') THEN 1 ELSE 2 END AS batch
FROM text_lines WHERE starts_with(source, 'file:') OR starts_with(source, 'socket:')
"""

DATASET_EXCLUSIVE_CREATE_SQL = """
SELECT 'create' AS step, true AS ok, CAST(NULL AS VARCHAR) AS error, count(*) AS rows FROM text_lines
UNION ALL
SELECT 'create_again', false, 'PATH_ALREADY_EXISTS', CAST(NULL AS BIGINT)
UNION ALL
SELECT 'read_after_refused_create', true, CAST(NULL AS VARCHAR), count(*) FROM text_lines
UNION ALL
SELECT 'read_missing', false, 'PATH_NOT_FOUND', CAST(NULL AS BIGINT)
"""
