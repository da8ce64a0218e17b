"""quayside: retail order warehousing and sensor telemetry analytics on Apache Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``), column
functions (``functions``), readers and writers (``sources``, ``sinks``), composed batch
jobs (``plans``), Structured Streaming jobs (``streaming``) and ready-to-run jobs that
read the raw tables from a folder (``jobs``).
"""

__version__ = "0.1.0"
