"""touchline: football match analytics on Spark.

Turns recorded five-a-side match data (player tracking, on-ball events,
decision snapshots, logged model scores and stored networks) into cleaned
tables, tactical measurements, model training and scoring, and live
scoreboards and alerts on Structured Streaming.

Layout:
  functions/  column expressions (hashes, formulas, the strategy rules)
  sources/    table schemas, readers, cleaning and idempotent sinks
  operators/  DataFrame -> DataFrame building blocks
  plans/      jobs of (spark, data_dir) that read the tables and compose operators
  streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
