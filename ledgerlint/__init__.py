"""ledgerlint: data-quality validation and reconciliation for order feeds on Spark.

Every operator is a function from DataFrames to DataFrames built from Spark's
own SQL functions, so Catalyst plans it and executors run it where the data is.
"""

__version__ = "0.1.0"
