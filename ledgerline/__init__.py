"""Spark-native data cleaning, analytics and feature preparation.

The package is organised by role:

- ``functions``: column expressions (text cleaning, parsing, dates).
- ``sources``: readers and writers for tables, files, catalog objects and fitted models.
- ``operators``: reusable DataFrame transformations (relational steps, ordered series,
  validation, masking, profiling, statistics, feature estimators, regression, text, HTML).
- ``plans``: end-to-end jobs per domain, each a function of ``(spark, root)`` where ``root``
  is the folder holding the input tables as ``<name>.parquet``.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
