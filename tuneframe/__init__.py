"""tuneframe: music-catalog, listening-history and access-log analytics on Spark.

Subpackages:
  functions  column expressions (lenient parsing, name keys, rounding)
  sources    readers and writers for the service's inputs and outputs
  operators  DataFrame → DataFrame jobs (catalog ETL and analytics, artists,
             listening, logs, graphs, models)
  plans      end-to-end jobs taking a session and the folder of raw tables
  streaming  Structured Streaming versions of the ingest and report jobs
"""
