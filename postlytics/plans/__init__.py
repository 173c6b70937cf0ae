"""End-to-end jobs.  Each public function takes ``(spark, base)`` where
``base`` is the folder holding the input tables (``posts.parquet``,
``geo_lines.parquet``, ``review_lines.parquet``) and returns a DataFrame."""
