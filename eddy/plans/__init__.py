"""Whole queries over a folder of stored tables.

Each function takes a Spark session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame; nothing is collected.
"""
