"""Short-text analytics on Spark: post statistics, trending hashtags over
tumbling and sliding windows (tables and streams), geo clustering with
k-means, and a hashed-term linear sentiment classifier.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, ``pyspark.ml`` estimators and Structured Streaming; nothing
collects rows to the driver except model parameters and scalar metrics.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
