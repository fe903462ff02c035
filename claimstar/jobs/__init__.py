"""Jobs that run on a folder of Parquet tables, using the project defaults for slicers, thresholds and cut-off dates.

Every job is a function `(spark, folder)` that returns a DataFrame. Jobs that write tables also take `output`, the
warehouse folder: rerun with the same `output` to resume or refresh, or omit it to create a new warehouse in the
cluster's shared folder. The input folder is never modified.

Each module has a companion `<module>_sql` with DuckDB reference queries, which the tests use to verify the results.
"""
