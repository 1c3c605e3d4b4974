"""End-to-end jobs over a folder of tables.

Every job is a function ``job(spark, tables_dir, ...)`` that reads the tables
it needs from ``tables_dir`` and returns its result as a DataFrame. Jobs that
must persist something write under the session's shared folder (see
``tabwise.sources.tables.work_dir``).
"""
