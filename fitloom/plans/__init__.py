"""End-to-end jobs over the source tables, grouped by subject.

Each job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write tables also take
`output_dir`; if it is omitted, the tables are written to scratch space under `spark.checkpoint.dir`.
"""
