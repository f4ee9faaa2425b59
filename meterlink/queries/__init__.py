"""Predefined queries over a folder of input tables, each a function of ``(spark, folder)``.

Queries never modify the input folder. Those that write tables use a new scratch warehouse, with a
fixed clock and run ID for reproducible results.
"""
