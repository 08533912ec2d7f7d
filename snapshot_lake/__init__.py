"""Daily snapshot lake for a brewery directory, built on Spark.

Bronze holds landed JSON pages, Silver the cleaned one-row-per-id snapshot of
each day, Gold the per-place counts.  Every operator is a DataFrame function so
Catalyst plans the whole chain; jobs compose them and write partitioned tables.
"""

__version__ = "0.1.0"
