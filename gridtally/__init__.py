"""Smart-meter data jobs on Apache Spark: merge feeds, enrich readings, maintain aggregates."""

__version__ = "0.1.0"
