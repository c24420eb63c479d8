"""Operators that turn a corpus of texts into training data, each a function from
DataFrames to a DataFrame: cleaning, near-duplicate search, formatting, tokenising,
packing and sharding.  ``jobs`` holds entry points taking ``(spark, data_dir)``."""
