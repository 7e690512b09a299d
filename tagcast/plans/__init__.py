"""End-to-end jobs over a folder of input tables.

Every job takes ``(spark, folder)`` - the folder holding the input Parquet
tables - and returns a DataFrame.  Jobs that write (pair files, models,
quarantine tables, stream sinks) take an optional output folder and default
to a fresh folder under the session's checkpoint directory.
"""
