"""keyfold: keyed record-stream analytics on Spark.

The library turns raw topic dumps of string keys and values into typed tables and
keyed aggregates: text normalisation and rule-based moderation with dead-letter
routing, weather readings and per-station averages, taxed order totals, click
counts, and conversion between update streams and latest-value tables.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark
column expressions, so the same code runs on batch tables and on Structured
Streaming sources.  Sub-packages:

``functions``  column expressions (number syntax, text rules, sums)
``sources``    feed readers, sinks, keyed update tables, run folders
``operators``  parsing, filtering, routing and aggregation operators
``plans``      batch jobs over whole feeds
``streaming``  Structured Streaming jobs with checkpoints and idempotent sinks
"""

__version__ = "0.1.0"
