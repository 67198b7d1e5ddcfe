"""Spark-native processing of marine monitoring data.

The library turns provider files and the normalized monitoring tables into analysis-ready
observation views, summaries, regional inventory reports and published Parquet datasets.
Every operation is a DataFrame transformation that Spark plans and distributes.
"""

__version__ = "0.1.0"
