"""snaprank: forecast snapshots to time series and rankings on Apache Spark.

Raw JSON forecast responses for a set of locations are kept in append-only
logs (one per feed). The library expands them into typed daily and hourly
series, ranks the locations on those series, audits the logs, and maintains
derived tables. Every job is a DataFrame plan: Spark reads, shuffles and
writes the data; Python only describes the plan.

Layout:
  feeds        feed descriptions (endpoint, block, metrics, horizon, zone)
  sources/     declared schemas, table readers, ingest, log storage
  functions/   column-level helpers (payload parsing, geo, time zones)
  operators/   reusable DataFrame operators (newest run, ranking, spatial)
  plans/       the jobs, each a function of (spark, data_root)
  streaming/   Structured Streaming jobs over arriving raw files
"""

__version__ = "0.1.0"
