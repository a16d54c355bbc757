"""Distributed analytics for player game logs on Apache Spark.

The package turns raw, scraped game-log tables (one row per player per game,
stat cells as text) into leaderboards, per-game rates, season and career
aggregates, distribution tables, data-quality audits, clusters, models and
streaming views. Every operator takes and returns Spark DataFrames, so the
work stays on the cluster.

Layout:

* ``functions`` -- column expressions: parsing stat text into numbers,
  normalising names and college text.
* ``sources``   -- declared schemas and table readers (Parquet and CSV).
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- named jobs taking ``(spark, root, ...)`` that read the
  tables under ``root`` and compose operators.
* ``streaming`` -- Structured Streaming and restartable incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
