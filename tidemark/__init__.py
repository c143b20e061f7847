"""tidemark: loading reporting tables with Spark.

The library maps raw tables onto declared schemas, appends only new or changed rows by content
fingerprint, flattens parent and child tables, splits one table by value into several fully
refreshed targets, and lands exported files in bulk. Every step is a DataFrame transformation or
a Spark write, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
