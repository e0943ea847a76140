"""revlens: batch and streaming analytics over business-review data on Apache Spark.

The library is a set of DataFrame -> DataFrame operators (``revlens.operators``), typed
sources and sinks (``revlens.sources``), column expressions (``revlens.functions``), the
report jobs and named queries built from them (``revlens.plans``) and Structured
Streaming jobs (``revlens.streaming``). Every operator is a lazy Spark plan built from
Spark's own expressions, so Catalyst prunes columns, pushes filters into the Parquet
scan and picks join strategies at run time.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
