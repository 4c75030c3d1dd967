"""Runnable reports and jobs: each takes (spark, base) and returns a DataFrame.

``base`` is a folder holding the landed tables as ``<name>.parquet``.
"""
