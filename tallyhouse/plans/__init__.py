"""Predefined jobs. Each takes a session and a folder of input tables, and returns a DataFrame.

The input folder holds each table as ``<name>.parquet`` and is never modified. A job that writes
takes an ``output`` folder, which should be new; by default it writes to a scratch folder that lasts
until the application ends. Jobs that modify the stored star schema work on a copy of it.

The ``sql`` folder has DuckDB reference queries for most jobs; the tests compare their results.
"""
