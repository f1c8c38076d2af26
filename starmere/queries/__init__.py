"""Entry points for every job and report. Each takes `(spark, data_dir)`, where `data_dir` is a snapshot folder.

Reports read the snapshot directly. Jobs that write run in their own sandbox lake and return the data
they wrote, so the snapshot is never modified. Where the result can be expressed in SQL, the query is
followed by an equivalent DuckDB statement named after it, and the tests compare the two.
"""
