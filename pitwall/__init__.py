"""pitwall: incremental motor-racing analytics on Apache Spark.

Raw weekly drops of eight racing feeds are folded into cleaned (silver)
tables by upsert, then into presentation (gold) tables: race results,
season standings and a scored table of top-ten finishes, plus reports and
analytics over laps, pit stops, qualifying and careers.

Subpackages:
  sources    feed declarations, readers for drops and tables, SQL catalog
  functions  column expressions shared by the jobs
  operators  reusable DataFrame operators (dedupe, upsert, as-of join, ...)
  plans      the batch jobs and reports, as DataFrame -> DataFrame functions
  streaming  file-stream ingestion with checkpoints
"""

__version__ = "0.1.0"
