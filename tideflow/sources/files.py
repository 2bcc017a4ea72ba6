"""Text files: sorted ``key<TAB>value`` output, one file per source, numbered lines.

Lines are split on LF only; a CR right before the LF is removed, so CR LF also
ends a line while a lone CR inside a line is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.operators.sequence import sequence_ranks


def write_kv_text(df: DataFrame, key: str, value: str, path: str, partitions: int | None = None) -> None:
    """Write ``key<TAB>value`` lines, replacing ``path``; every file is sorted by key.

    The global sort range-partitions by key, so output files hold consecutive
    key ranges and concatenating them in name order gives one sorted listing.
    """
    lines = df.select(F.col(key), F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("value"))
    if partitions:
        lines = lines.repartitionByRange(partitions, key).sortWithinPartitions(key)
    else:
        lines = lines.orderBy(key)
    lines.select("value").write.mode("overwrite").option("lineSep", "\n").text(path)


def read_kv_text(spark: SparkSession, path: str, key: str, value: str, value_type: str = "bigint") -> DataFrame:
    """Read ``key<TAB>value`` lines back; the value follows the last tab."""
    raw = spark.read.option("lineSep", "\n").text(path)
    cut = F.length("value") - F.locate("\t", F.reverse(F.col("value"))) + 1
    return raw.select(
        F.substring(F.col("value"), F.lit(1), cut - 1).alias(key),
        F.substring(F.col("value"), cut + 1, F.lit(1 << 30)).cast(value_type).alias(value))


def write_text_per_source(df: DataFrame, source: str, line_no: str, line: str, path: str) -> None:
    """One text file per ``source`` value, holding its lines in ``line_no`` order, each ended by LF.

    Sources become partition folders; all rows of a source go to one writer
    task, which is what writing a single file takes.
    """
    (df.select(F.col(source).alias("source"), F.col(line_no).alias("_n"), F.col(line).alias("value"))
       .repartition("source")
       .sortWithinPartitions("source", "_n")
       .select("source", "value")
       .write.mode("overwrite").option("lineSep", "\n").partitionBy("source").text(path))


def read_numbered_lines(spark: SparkSession, path: str, partition_col: str | None = None) -> DataFrame:
    """Read text files under ``path`` as ``file, [partition_col], line_no, line``.

    Line numbers are 1-based within each file. Rows are numbered within each
    file split (a bounded block of the file) and earlier splits' line counts
    are carried in, so a very large file is still numbered by many tasks.
    """
    schema = "value STRING" + (f", {partition_col} STRING" if partition_col else "")
    if partition_col and not _has_partitions(spark, path, partition_col):
        cols = f"file STRING, {partition_col} STRING, line_no INT, line STRING"
        return spark.createDataFrame([], cols)
    reader = spark.read.schema(schema).option("lineSep", "\n").text(path)
    raw = (reader
           .withColumn("file", F.input_file_name())
           .withColumn("_block", F.input_file_block_start())
           .withColumn("_row", F.monotonically_increasing_id()))
    stripped = F.regexp_replace("value", "\r\\z", "")
    ranked = sequence_ranks(raw, ["file"], "_row", chunk_col="_block", rank_col="line_no")
    cols = ["file"] + ([partition_col] if partition_col else [])
    return ranked.select(*cols, F.col("line_no").cast("int").alias("line_no"), stripped.alias("line"))


def _has_partitions(spark: SparkSession, path: str, column: str) -> bool:
    """Whether ``path`` holds any ``column=value`` partition folder (a listing, no data read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return any(st.isDirectory() and st.getPath().getName().startswith(f"{column}=")
               for st in fs.listStatus(hpath))
