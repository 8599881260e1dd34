"""footfall: distinct-visitor analytics over web access logs, built on Spark.

The package turns daily request logs into hourly, daily and monthly rollups of
mergeable distinct-count sketches per company, plus an hourly byte series, and
answers ranking and trend questions over any time range from those rollups.

Layout:

- ``functions``: column expressions (time buckets, keys, lenient numbers,
  register sketches, size-checked broadcast).
- ``sources``: readers and writers (raw logs, watchlist, name lookup, web
  requests, the rollup store).
- ``operators``: DataFrame-to-DataFrame steps (validation, bucketing, rollups,
  rankings, audits, web answers).
- ``plans``: whole jobs and named reports over a folder of tables.
- ``streaming``: the same rollups maintained by Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
