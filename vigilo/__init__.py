"""vigilo: anomaly detection for many metric time series at once, on Spark.

Metric points live in one long table (time, batch, name, value). The library
builds lag and calendar features per metric, fits one isolation forest per
metric in parallel, scores new points, smooths the scores, gates alerts and
renders report tables, in batch jobs or with Structured Streaming.

Subpackages:

- ``sources``   reading and writing the metric, score, model and outbox tables
- ``functions`` column expressions shared by the operators
- ``operators`` DataFrame -> DataFrame building blocks
- ``plans``     whole jobs that read tables and return results
- ``streaming`` Structured Streaming versions of ingest, scoring and alerting
"""

__all__ = ["config", "schemas", "session"]
