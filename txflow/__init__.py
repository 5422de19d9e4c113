"""txflow: Spark-native jobs for a bank transaction streaming platform.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code serves batch reads of a log table and
Structured Streaming reads of a live topic wherever Spark allows it.

Packages:

* ``txflow.sources``   - log, table and file readers and writers
* ``txflow.functions`` - column-level helpers (JSON payloads, money, time, text)
* ``txflow.operators`` - the data work: parsing, statistics, windows, change
  capture, data contracts, metrics, joins, sketches and models
* ``txflow.streaming`` - long-running Structured Streaming jobs
* ``txflow.plans``     - named queries over a folder of tables
"""

__all__ = ["session"]
