"""Prebuilt jobs for a laboratory database that is exported as one Parquet file per table.

Every job takes ``(spark, data_dir)``, returns a DataFrame and treats ``data_dir`` as read-only.
Jobs that maintain tables also accept a target ``mirror``. If it is omitted, they do a trial run
against a new mirror under the shared folder.

Each ``*_SQL`` constant is a DuckDB reference query for the preceding job, written against views
named after the exported tables. The tests compare each job's output with its reference query.
"""
