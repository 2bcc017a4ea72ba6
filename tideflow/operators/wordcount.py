"""Word counts: per token overall, per token in tumbling windows, and as messages.

Counting is ``explode`` then ``groupBy(word).count()``: Spark aggregates
partially before the shuffle (a map-side combine), so a very frequent word
costs one partial row per task, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_tokens(df: DataFrame, tokens: Column) -> DataFrame:
    """``word, count`` over all rows of ``df``."""
    words = df.select(F.explode(tokens).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def window_counts(df: DataFrame, time_col: str, tokens: Column, length: str = "5 seconds",
                  watermark: str | None = None) -> DataFrame:
    """``window_start, window_end, word, count`` in tumbling windows aligned to the epoch.

    Works on batch and streaming frames. On a stream, pass ``watermark`` and
    use append mode so that each window is emitted once, when it closes.
    """
    src = df.withWatermark(time_col, watermark) if watermark is not None else df
    words = src.select(F.col(time_col), F.explode(tokens).alias("word"))
    counts = words.groupBy(F.window(time_col, length).alias("w"), "word").agg(
        F.count(F.lit(1)).alias("count"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "word", "count")


def count_messages(counts: DataFrame, word: str = "word", cnt: str = "cnt") -> DataFrame:
    """Add ``message = word + ': ' + count``."""
    return counts.withColumn("message", F.concat(F.col(word), F.lit(": "), F.col(cnt).cast("string")))
