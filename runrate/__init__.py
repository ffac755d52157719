"""Subscription revenue analytics on Apache Spark.

Builds a star schema with MRR and ARR marts from billing extracts and a data vault from a change feed,
then runs quality checks and revenue reports on both. See the README for the list of jobs.
"""

__version__ = "0.1.0"
