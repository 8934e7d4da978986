"""Runnable jobs: each takes a SparkSession and the folder of landed feed tables.

The folder holds one Parquet table per feed (``circuits.parquet`` …
``qualifying.parquet``), every drop side by side with its ``file_date``.
Each job returns a DataFrame; jobs that maintain tables write them under
the session's work folder and return what they wrote, read back.
"""
