"""Predefined jobs that run on the input tables.

Each job takes a SparkSession and the input data directory, and returns its result. Jobs that also
write tables, models or submissions accept `out_dir`; see `foldspar.sources.workspace`. For results
that can be expressed in SQL, `sql/{job}.sql` contains the equivalent DuckDB query.
"""
