"""The geo job: parse raw geo lines, fit four location clusters, report
centers, sizes and cost, and list every message with its cluster; plus
per-cluster breakdowns of spam flags, text statistics and hashtags."""

from __future__ import annotations

from collections.abc import Iterable
from math import gcd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions import hashtag_tags, n_words, tokens, utf16_len
from postlytics.operators import clustering
from postlytics.operators.windows import top_k, truncated_mean
from postlytics.session import configure, run_folder, table_path
from postlytics.sources import geo
from postlytics.sources.lines import scan_text_lines

K = 4
MAX_ITER = 20
SEED = 13


def geo_lines(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(base, "geo_lines")).select("line_id", "value")


def load_geo_posts(spark: SparkSession, base: str) -> DataFrame:
    return geo.load_geo_posts(geo_lines(spark, base))


def geo_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return geo.geo_quarantine(geo_lines(spark, base))


def geo_feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    return load_geo_posts(spark, base).select(
        "line_id", F.array(F.col("lon"), F.col("lat")).alias("features")
    )


def geo_messages(spark: SparkSession, base: str) -> DataFrame:
    return load_geo_posts(spark, base).select("line_id", "text")


def fitted_centers(
    spark: SparkSession, base: str, k: int = K, max_iter: int = MAX_ITER, seed: int = SEED
) -> list[clustering.Center]:
    """Centers of a k-means model fitted on the current lines of ``base``."""
    return clustering.fit_centers(load_geo_posts(spark, base), k, max_iter, seed)


def clustered(spark: SparkSession, base: str) -> DataFrame:
    """Valid geo lines with their ``cluster``."""
    return clustering.assign(load_geo_posts(spark, base), fitted_centers(spark, base))


def kmeans_centers(spark: SparkSession, base: str) -> DataFrame:
    return clustering.centers_frame(spark, fitted_centers(spark, base))


def kmeans_cost(spark: SparkSession, base: str) -> DataFrame:
    return clustering.wssse(load_geo_posts(spark, base), fitted_centers(spark, base))


def kmeans_assign(spark: SparkSession, base: str) -> DataFrame:
    return clustered(spark, base).select("line_id", "cluster")


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Write the message report sorted by cluster, text, line id; read it back in order."""
    order = ["cluster", "text", "line_id"]
    report.orderBy(*order).write.parquet(path)
    return report.sparkSession.read.parquet(path).orderBy(*order)


def cluster_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    report = clustered(spark, base).select("cluster", "line_id", "text")
    return write_report(report, f"{out or run_folder(spark, 'cluster_report')}/report")


def geo_cluster_run(spark: SparkSession, base: str, out: str | None = None, k: int = K, max_iter: int = MAX_ITER) -> DataFrame:
    """The whole geo job; writes quarantine, centers, cost and report to the folder ``out`` (default: a new run folder).

    Returns one row per cluster: center, number of points and the cluster's
    share of the cost.
    """
    out = out or run_folder(spark, "geo_cluster_run")
    lines = geo_lines(spark, base)
    parsed = geo.parse_geo_lines(lines).persist()
    try:
        parsed.where(F.col("reason").isNotNull()).select("line_id", "value", "reason").write.parquet(
            f"{out}/quarantine"
        )
        points = parsed.where(F.col("reason").isNull()).select(
            *[f.name for f in geo.GEO_SCHEMA.fields]
        )
        centers = clustering.fit_centers(points, k, max_iter, SEED)
        clustering.centers_frame(spark, centers).write.parquet(f"{out}/centers")
        clustering.wssse(points, centers).write.parquet(f"{out}/cost")
        assigned = clustering.assign(points, centers)
        write_report(assigned.select("cluster", "line_id", "text"), f"{out}/report")
        d = clustering.min_squared_distance(centers, F.col("lon"), F.col("lat"))
        per_cluster = assigned.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("n_points"), F.sum(d).alias("wssse")
        )
        per_cluster.write.parquet(f"{out}/clusters")
    finally:
        parsed.unpersist()
    centers_df = spark.read.parquet(f"{out}/centers")
    return (
        spark.read.parquet(f"{out}/clusters")
        .join(centers_df, "cluster")
        .select(
            "cluster",
            F.col("lon").alias("center_lon"),
            F.col("lat").alias("center_lat"),
            "n_points",
            "wssse",
        )
    )


def cluster_text_files(
    spark: SparkSession, paths: str | list[str], out: str | None = None, k: int = K, max_iter: int = MAX_ITER
) -> DataFrame:
    """The geo job on plain text files: ``cluster, lon, lat, text`` of every valid line, by cluster.

    Quarantine, centers, cost and report are written to the folder ``out`` (default: a new run folder).
    """
    configure(spark)
    out = out or run_folder(spark, "geo_text_files")
    parsed = geo.parse_geo_lines(scan_text_lines(spark, paths)).persist()
    try:
        parsed.where("reason is not null").select("value", "reason").write.parquet(f"{out}/quarantine")
        points = parsed.where("reason is null")
        centers = clustering.fit_centers(points, k, max_iter, SEED)
        clustering.centers_frame(spark, centers).write.parquet(f"{out}/centers")
        clustering.wssse(points, centers).write.parquet(f"{out}/cost")
        report = clustering.assign(points, centers).select("cluster", "lon", "lat", "text")
        report.orderBy("cluster").write.parquet(f"{out}/report")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out}/report").orderBy("cluster")


def geo_cluster_choice(
    spark: SparkSession, base: str, out: str | None = None, counts: Iterable[int] = range(2, 11), max_iter: int = MAX_ITER
) -> DataFrame:
    """How many clusters fit the points: centers, cost and silhouette of one model for each number in ``counts``.

    The centers of every model are written to ``centers`` in the folder ``out`` (default: a new run folder).
    Without valid lines there are no models.
    """
    out = out or run_folder(spark, "geo_cluster_choice")
    points = load_geo_posts(spark, base).select("lon", "lat").persist()
    try:
        models = {} if points.isEmpty() else clustering.fit_each(points, counts, max_iter, seed=SEED)
        judged = clustering.judge(points, models) if models else {}
    finally:
        points.unpersist()
    centers = [(k, i, *center) for k, model in models.items() for i, center in enumerate(model)]
    spark.createDataFrame(centers, "k int, cluster int, lon double, lat double").coalesce(1).write.parquet(f"{out}/centers")
    rows = [(k, [c[0] for c in model], [c[1] for c in model], *judged[k]) for k, model in models.items()]
    return spark.createDataFrame(rows, "k int, lons array<double>, lats array<double>, wssse double, silhouette double")


def cluster_spam_share(spark: SparkSession, base: str) -> DataFrame:
    c = clustered(spark, base)
    agg = c.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count("spam").alias("n_flagged"),
        F.sum(F.when(F.col("spam") == 1, 1).otherwise(0)).cast("bigint").alias("n_spam"),
    )
    return agg.withColumn(
        "spam_share",
        F.when(F.col("n_flagged") > 0, F.col("n_spam") / F.col("n_flagged")),
    )


def cluster_text_stats(spark: SparkSession, base: str) -> DataFrame:
    c = clustered(spark, base)
    agg = c.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum(utf16_len(F.col("text"))).alias("sum_chars"),
        F.sum(n_words(F.col("text"))).alias("sum_words"),
    )
    return agg.select(
        "cluster",
        "n_posts",
        truncated_mean("sum_chars", "n_posts").alias("avg_chars"),
        truncated_mean("sum_words", "n_posts").alias("avg_words"),
    )


def cluster_top_hashtags(spark: SparkSession, base: str) -> DataFrame:
    c = clustered(spark, base)
    tags = c.select("cluster", F.explode(hashtag_tags(tokens(F.col("text")))).alias("tag"))
    counts = tags.groupBy("cluster", "tag").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, ["cluster"]).select(
        "cluster", F.col("rank").cast("int"), "tag", "n"
    )


def trending_by_group(messages: DataFrame, keys: list[str], k: int = 5, length_ms: int = 1_800_000, slide_ms: int = 600_000) -> DataFrame:
    """The ``k`` most frequent tags of each group (``keys``) in each sliding window.

    ``messages`` has the keys, ``text`` and ``ts_ms``, milliseconds since 1970.  Times stay whole
    numbers, because some lines carry times beyond what a timestamp holds.  Tags are counted in panes
    first, and only the pane totals are copied into their windows.
    """
    pane_ms = gcd(length_ms, slide_ms)
    timed = messages.where(F.col("ts_ms").isNotNull())
    pane = (F.col("ts_ms") - F.pmod("ts_ms", F.lit(pane_ms))).alias("pane")
    tags = timed.select(*keys, pane, F.explode(hashtag_tags(tokens(F.col("text")))).alias("tag"))
    panes = tags.groupBy(*keys, "pane", "tag").agg(F.count(F.lit(1)).alias("n"))
    back = F.explode(F.sequence(F.lit(0), F.lit(length_ms - pane_ms), F.lit(pane_ms))).alias("back")
    starts = panes.select(*keys, "tag", "n", "pane", back).withColumn("window_start_ms", F.col("pane") - F.col("back"))
    inside = starts.where(F.pmod("window_start_ms", F.lit(slide_ms)) == 0)
    counts = inside.groupBy(*keys, "window_start_ms", "tag").agg(F.sum("n").alias("n"))
    ranked = top_k(counts, [*keys, "window_start_ms"], k)
    return ranked.select(*keys, "window_start_ms", F.col("rank").cast("int"), "tag", "n")


def geo_window_trending(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """What trends where: the ranking of each location cluster, with every line's cluster written beside it."""
    out = out or run_folder(spark, "geo_window_trending")
    clustered(spark, base).select("line_id", "cluster", "ts_ms", "text").write.parquet(f"{out}/clusters")
    trending_by_group(spark.read.parquet(f"{out}/clusters"), ["cluster"]).write.parquet(f"{out}/trending")
    return spark.read.parquet(f"{out}/trending")
