"""Runnable queries and jobs.

Every function here takes a SparkSession and the folder holding the stored
tables (``<folder>/<table>.parquet``), wires the readers, operators and sinks
together and returns the result as a DataFrame.  Jobs that write also take
the folder they write to, or use a fresh run folder under the cluster's
shared ``spark.checkpoint.dir``.
"""
