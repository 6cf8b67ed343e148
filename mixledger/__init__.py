"""Daily playlist ELT and genre analytics on Apache Spark.

Raw API responses are converted to JSON documents, flattened into CSV extracts and merged into
eight stored tables, which feed the reports, data quality checks and analytics.
"""

__version__ = "0.1.0"
