"""The analyses: functions from DataFrames to a DataFrame.

Each module also holds reference SQL (``*_SQL`` constants) stating what a query
returns over tables registered as views under their own names.
"""
