"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and sharding.

Each operator is a module that takes and returns DataFrames. ``jobs`` applies them to the tables in a data directory.
"""
