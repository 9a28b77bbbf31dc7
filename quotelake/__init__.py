"""Stock-quote analytics on Spark.

The package turns the raw inputs of a quote-crawling system (landed quote
pages, landed snapshot files and two message topics) into typed ticks, daily
reports and intraday signals, in batch and on Structured Streaming.

Layout:

* ``functions`` - column expressions: token parsing, exact rounding, clocks.
* ``sources``   - readers and decoders for snapshot lines, quote pages and
  topic records (Kafka-shaped frames).
* ``operators`` - DataFrame -> DataFrame building blocks (daily statistics,
  de-duplication, turnover, runs, sliding windows, leaderboards).
* ``streaming`` - stateful stream jobs built on the same operators.
* ``plans``     - the end-to-end jobs, each a function of (spark, root) that
  reads the tables it needs from a folder of Parquet tables.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
