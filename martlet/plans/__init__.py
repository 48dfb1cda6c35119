"""End-to-end jobs and reports over a folder of input tables.

Every function here takes ``(spark, tables_dir, ...)``, reads the tables it
needs from ``tables_dir`` and returns a DataFrame; keyword arguments carry
the business parameters (dates, time zone, thresholds) with the production
defaults. Jobs that write tables take an output folder and default to a new
folder below the session's ``spark.checkpoint.dir`` (or, without one, below
``spark.sql.warehouse.dir``).
"""
