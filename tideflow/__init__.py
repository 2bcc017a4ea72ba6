"""tideflow: event-sequence pattern matching, changelogs, timers, word counts and
data movement between files, topic records and cell tables, written as Spark
DataFrame jobs."""

__version__ = "0.1.0"
