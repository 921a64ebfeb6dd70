"""Named queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

The directory is either an extract with one ``NAME.parquet`` per table or a refreshed warehouse. Queries that persist
tables also take ``output``, the root path for those tables. Pass the same path to resume from the previous run, or
omit it to create a new one in the cluster's shared directory.

Each module has a ``<module>_sql`` counterpart with an independent DuckDB SQL reference implementation, and the tests
compare their results.
"""
