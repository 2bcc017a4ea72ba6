"""Streaming sources by format and options, brought to the columns a job expects.

A broker topic, a line socket and folders of files differ in what they give. A source names
Spark's format and options and says, as SQL expressions, where a column comes from when it does not
have its own name. Every streamed job takes such sources in place of a folder of tables::

    lines = StreamSource("socket", {"host": "logs", "port": "9999", "includeTimestamp": "true"},
                         {"line": "value", "arrived": "timestamp", "source": "'socket:logs'"})
    line_stream_ingest(spark, {"text_lines": lines})

    topic = StreamSource("kafka", {"kafka.bootstrap.servers": "b:9092", "subscribe": "lines", "startingOffsets": "earliest"})
    running_word_count(spark, {"topic_records": topic})
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

OWN_LAYOUT = ("kafka", "rate", "socket", "text")  # formats that set their columns themselves


@dataclass(frozen=True)
class StreamSource:
    """A format with its options, and the expression of each column that the source names otherwise.

    ``fields`` declares what the files hold where that is not the table's own schema.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)
    fields: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """The stream with the columns of ``schema``; one that the source lacks is null."""
        reader = spark.readStream.format(self.format).options(**self.options)
        given = (reader if self.format in OWN_LAYOUT else reader.schema(self.fields or schema)).load()
        return given.select(*[self._column(given, f.name, f.dataType) for f in StructType.fromDDL(schema)])

    def _column(self, given: DataFrame, name: str, kind) -> F.Column:
        source = F.expr(self.columns[name]) if name in self.columns else F.col(name) if name in given.columns else F.lit(None)
        return source.cast(kind).alias(name)
