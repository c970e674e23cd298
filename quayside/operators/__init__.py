"""Generic DataFrame transformations that work on any table.

All operators assume the data may be heavily skewed: rows are pre-aggregated before a shuffle, and
no group has to fit in a single task's memory.
"""
