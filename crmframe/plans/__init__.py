"""Ready-to-run jobs over a folder of landed tables.

Each job is a function ``job(spark, root)`` that reads the tables it
needs from ``root`` (``<root>/<table>.parquet``) and returns a lazy
DataFrame. Where a job's result can be stated in plain SQL, the SQL sits
beside it as a constant so tests can compare the two.
"""
