"""Predict and explain company failure with Spark.

``functions`` builds scalar SQL expressions, ``sources`` reads and writes tables,
``operators`` and ``modeling`` transform DataFrames, ``plans`` and ``streaming`` define the
batch and streaming jobs, and ``queries`` runs all of these against one folder of tables.
"""

__version__ = "0.1.0"
