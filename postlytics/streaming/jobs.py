"""Streaming jobs.

* ``start_stamping``: raw posts, from any streaming source -> rows stamped with
  their delivery watermark.
* ``start_first_copies``: stamped rows -> each post once, as its first-arriving copy.
  All jobs below follow this one.
* ``start_window_job``: posts -> per-window (or per-batch) results,
  appended once per completed window.  Late (post, window) pairs are dropped
  by the stamps, and the aggregate runs in append mode so a window is written only when it is
  complete.  Rows without text still flow into the plan, so that they move the
  event-time watermark: a null-text filter would be pushed below the
  watermark into the scan.  They are excluded inside the aggregates instead.
* ``start_rising_tags``: posts -> tags that gained most against the window before.
* ``start_post_measures`` / ``start_post_scores``: posts -> results per post.
* ``start_geo_assign``: geo lines -> nearest fixed center, with quarantine.
* ``start_trigger_preview``: first rows of every arrival second.
* ``start_ingest``: land the raw feed exactly once (file sink + checkpoint).

Jobs write through ``foreachBatch`` to ``<out>/batch_id=<id>`` folders with
overwrite, so a re-run micro-batch replaces its own output instead of
duplicating it; ``read_results`` reads all batch folders back as one table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlytics.functions import hashtag_tags, tokens, utf16_len
from postlytics.operators import clustering
from postlytics.operators import sentiment as svm
from postlytics.operators.windows import top_k, truncated_mean
from postlytics.sources import geo
from postlytics.sources.posts import POSTS_SCHEMA
from postlytics.streaming.copies import batches_of_posts, first_copies_stream, write_first_copies
from postlytics.streaming.stamp import WATERMARK_DELAY_S, stamp_batch, stamped_stream

GEO_LINES_SCHEMA = "line_id bigint, value string"
LIVE_TRIGGER = {"processingTime": "1 second"}
REPLAY_TRIGGER = {"availableNow": True}


def post_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The post feed as a stream of parquet files (any folder depth), with the declared schema.

    Files are taken in modification-time order; ``max_files_per_trigger``
    bounds the size of a micro-batch when catching up on a backlog.
    """
    reader = spark.readStream.schema(POSTS_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, sink: Callable | None = None,
           mode: str = "append", path: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or LIVE_TRIGGER))
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").start(path)


def batch_writer(out: str, finish: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink writing ``finish(batch)`` to ``out/batch_id=<id>``, replacing it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


def read_results(spark: SparkSession, out: str, schema: str | None = None) -> DataFrame:
    """All batch folders of a job's output as one table."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(out)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a bounded (available-now) run; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


# ---- delivery watermarks -----------------------------------------------------


def start_stamping(
    posts: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    delay_s: int = WATERMARK_DELAY_S,
    order: Column | None = None,
) -> StreamingQuery:
    """Stamp any stream of posts with at least ``post_id``, ``ts`` and ``text``.

    Without ``arrival_ts``, the rows of a micro-batch arrive together, when it starts.  ``order``
    is the sort key of deliveries, if the feed has one of its own.
    """
    if "arrival_ts" not in posts.columns:
        posts = posts.withColumn("arrival_ts", F.current_timestamp())
    for field in POSTS_SCHEMA.fields:
        if field.name not in posts.columns:
            posts = posts.withColumn(field.name, F.lit(None).cast(field.dataType))
    return _start(posts, checkpoint, trigger, lambda b, i: stamp_batch(b, i, out, delay_s, order))


def start_first_copies(spark: SparkSession, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each post of the stamped rows under ``root`` once, beside them."""
    seen = batches_of_posts(stamped_stream(spark, root))
    return _start(seen, checkpoint, trigger, lambda b, i: write_first_copies(b, i, root), mode="update")


# ---- windowed results -----------------------------------------------------------


def window_pairs(
    posts: DataFrame,
    length_s: int,
    slide_s: int,
    weights: list[float] | None = None,
    delay_s: int = WATERMARK_DELAY_S,
) -> DataFrame:
    """One row per (post, window) that the post counts in, with its measures.

    Measures (and the sentiment score) are computed before the window expansion
    copies the row into each of its windows.
    """
    text = F.col("text")
    toks = tokens(text)
    measures: list[Column] = [
        F.col("ts"),
        F.col("wm_prev"),
        utf16_len(text).alias("n_chars"),
        F.when(text.isNotNull(), F.size(toks)).alias("n_words"),
        hashtag_tags(toks).alias("tags"),
    ]
    if weights is not None:
        measures.append(F.when(text.isNotNull(), svm.predict(svm.text_margin(text, weights))).alias("prediction"))
    measured = posts.select(*measures).withWatermark("ts", f"{delay_s} seconds")
    if slide_s == length_s:
        window = F.window("ts", f"{length_s} seconds")
    else:
        window = F.window("ts", f"{length_s} seconds", f"{slide_s} seconds")
    pairs = measured.select(window.alias("window"), *[c for c in measured.columns if c != "ts"])
    on_time = F.col("wm_prev").isNull() | (F.col("window.end") > F.col("wm_prev"))
    return pairs.where(on_time)


def _bounds(prefix: str) -> list[Column]:
    return [F.col("window.start").alias(f"{prefix}_start"), F.col("window.end").alias(f"{prefix}_end")]


def window_stats_stream(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("window").agg(
        F.count("n_chars").alias("n_posts"),
        F.sum("n_chars").alias("sum_chars"),
        F.sum("n_words").alias("sum_words"),
    )


def finish_stats(prefix: str) -> Callable[[DataFrame], DataFrame]:
    def finish(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("n_posts") > 0).select(
            *_bounds(prefix),
            "n_posts",
            truncated_mean("sum_chars", "n_posts").alias("avg_chars"),
            truncated_mean("sum_words", "n_posts").alias("avg_words"),
        )

    return finish


def tag_counts_stream(pairs: DataFrame) -> DataFrame:
    tags = pairs.select("window", F.explode_outer("tags").alias("tag"))
    return tags.groupBy("window", "tag").agg(F.count(F.lit(1)).alias("n"))


def finish_tag_counts(prefix: str) -> Callable[[DataFrame], DataFrame]:
    def finish(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("tag").isNotNull()).select(*_bounds(prefix), "tag", "n")

    return finish


def finish_trending(prefix: str, k: int = 10, with_end: bool = True) -> Callable[[DataFrame], DataFrame]:
    """Rank the tags of each completed window; all of a window's rows arrive in one batch."""

    def finish(batch: DataFrame) -> DataFrame:
        counts = batch.where(F.col("tag").isNotNull())
        w = Window.partitionBy("window").orderBy(F.desc("n"), F.asc("tag"))
        ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        bounds = _bounds(prefix) if with_end else _bounds(prefix)[:1]
        return ranked.select(*bounds, F.col("rank").cast("int"), "tag", "n")

    return finish


def with_top_tags(stats: DataFrame, trending: DataFrame) -> DataFrame:
    """The windowed report with each window's ranked tags as ``top_tags`` and their counts as ``top_counts``."""
    ranked = trending.groupBy("window_start").agg(F.array_sort(F.collect_list(F.struct("rank", "tag", "n"))).alias("top"))
    joined = stats.join(ranked, "window_start", "left")
    tags = F.coalesce("top.tag", F.array().cast("array<string>")).alias("top_tags")
    return joined.select(*stats.columns, tags, F.coalesce("top.n", F.array().cast("array<bigint>")).alias("top_counts"))


def sentiment_stream(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("window").agg(
        F.count("prediction").alias("n_posts"),
        F.sum("prediction").cast("bigint").alias("n_positive"),
    )


def finish_sentiment(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("n_posts") > 0).select(
        *_bounds("window"),
        "n_posts",
        "n_positive",
        (F.col("n_positive") / F.col("n_posts")).alias("share_positive"),
    )


WINDOW_KINDS = {
    "stats": (window_stats_stream, finish_stats),
    "tags": (tag_counts_stream, finish_tag_counts),
    "trending": (tag_counts_stream, finish_trending),
}


def start_window_job(
    spark: SparkSession,
    root: str,
    out: str,
    checkpoint: str,
    kind: str,
    length_s: int = 300,
    slide_s: int = 30,
    prefix: str = "window",
    weights: list[float] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start a windowed job of ``kind`` (stats, tags, trending, sentiment) over the first copies under ``root``."""
    pairs = window_pairs(first_copies_stream(spark, root), length_s, slide_s, weights)
    if kind == "sentiment":
        agg, finish = sentiment_stream(pairs), finish_sentiment
    else:
        build, make_finish = WINDOW_KINDS[kind]
        agg, finish = build(pairs), make_finish(prefix)
    return _start(agg, checkpoint, trigger, batch_writer(out, finish))


# ---- tags on the rise -------------------------------------------------------------

TAG_COUNTS = "window_start timestamp, window_end timestamp, tag string, n bigint"


def rising_tags(counts: DataFrame, before: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tags of each window in ``counts`` that gained most against the window that ends where it starts."""
    earlier = before.select(F.col("window_end").alias("window_start"), "tag", F.col("n").alias("n_before"))
    gains = counts.join(earlier, ["window_start", "tag"], "left").withColumn("n_before", F.coalesce("n_before", F.lit(0).cast("long")))
    gained = gains.withColumn("gain", F.col("n") - F.col("n_before")).where("gain > 0")
    return top_k(gained, ["window_start"], k, by="gain").select("window_start", "window_end", F.col("rank").cast("int"), "tag", "n", "n_before")


def start_rising_tags(spark: SparkSession, root: str, out: str, checkpoint: str, length_s: int = 300, slide_s: int = 30,
                      k: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Rank the tags of every complete window by their gain; results are in ``<out>/rising``.

    The counts that later windows are compared with, those of one window length at most, are
    carried from micro-batch to micro-batch in a table of their own.
    """
    tags = tag_counts_stream(window_pairs(first_copies_stream(spark, root), length_s, slide_s))

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        counts = finish_tag_counts("window")(batch).persist()
        try:
            known = counts
            if batch_id:
                known = counts.unionByName(session.read.schema(TAG_COUNTS).parquet(f"{out}/carried/batch_id={batch_id - 1}"))
            rising_tags(counts, known, k).write.mode("overwrite").parquet(f"{out}/rising/batch_id={batch_id}")
            newest = known.agg(F.max("window_start")).first()[0]
            known.where(F.col("window_end") > F.lit(newest)).write.mode("overwrite").parquet(f"{out}/carried/batch_id={batch_id}")
        finally:
            counts.unpersist()

    return _start(tags, checkpoint, trigger, write)


# ---- running scores of tags --------------------------------------------------------

TAG_SCORES = "tag string, as_of timestamp, score double"


def add_tag_scores(posts: DataFrame, before: DataFrame, half_life_s: int = 300) -> DataFrame:
    """``before`` (``tag, as_of, score``) brought up to date with new posts alone.

    A use of a tag weighs 1 at first and loses half its weight every ``half_life_s`` seconds.  Old scores only
    have to fade to the new ``as_of``, the greatest ``ts`` of all posts counted so far.
    """
    counted = posts.where("post_id is not null and text is not null and ts is not null").select("ts", hashtag_tags(tokens(F.col("text"))).alias("tags"))
    as_of = counted.select(F.max("ts").alias("ts")).unionByName(before.select(F.max("as_of").alias("ts"))).agg(F.max("ts").alias("now"))

    def weight(ts: str) -> Column:
        return F.pow(F.lit(2.0), (F.unix_micros(ts) - F.unix_micros("now")) / F.lit(half_life_s * 1e6))

    # The time joined to every row is a single one.
    new = counted.crossJoin(F.broadcast(as_of)).select("now", F.explode("tags").alias("tag"), weight("ts").alias("score"))
    old = before.crossJoin(F.broadcast(as_of)).select("now", "tag", (F.col("score") * weight("as_of")).alias("score"))
    return new.unionByName(old).groupBy("tag", F.col("now").alias("as_of")).agg(F.sum("score").alias("score"))


def start_tag_scores(spark: SparkSession, root: str, out: str, checkpoint: str, half_life_s: int = 300,
                     trigger: dict | None = None) -> StreamingQuery:
    """Keep a score for each tag; every micro-batch writes a new table, see ``latest_tag_scores``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = session.read.schema(TAG_SCORES).parquet(f"{out}/batch_id={batch_id - 1}") if batch_id else session.createDataFrame([], TAG_SCORES)
        add_tag_scores(batch, before, half_life_s).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return _start(first_copies_stream(spark, root), checkpoint, trigger, write)


def latest_tag_scores(spark: SparkSession, out: str) -> DataFrame:
    """The scores after the last micro-batch."""
    tables = spark.read.schema(f"{TAG_SCORES}, batch_id long").parquet(out)
    last = tables.agg(F.max("batch_id")).first()[0]
    return tables.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


# ---- per-post results -----------------------------------------------------------


def _posts(spark: SparkSession, root: str) -> DataFrame:
    """First copies other than markers, which have no post id."""
    return first_copies_stream(spark, root).where(F.col("post_id").isNotNull())


def post_measure_columns(text: Column) -> list[Column]:
    toks = tokens(text)
    return [
        utf16_len(text).alias("n_chars"),
        F.when(text.isNotNull(), F.size(toks)).cast("int").alias("n_words"),
        hashtag_tags(toks).alias("hashtags"),
    ]


def start_post_measures(spark: SparkSession, root: str, out: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    measures = _posts(spark, root).select("post_id", *post_measure_columns(F.col("text")))
    return _start(measures, checkpoint, trigger, path=out)


def start_post_scores(spark: SparkSession, root: str, out: str, checkpoint: str,
                      weights: list[float], trigger: dict | None = None) -> StreamingQuery:
    posts = _posts(spark, root).where(F.col("text").isNotNull())
    score = svm.text_margin(F.col("text"), weights)
    scored = posts.select("post_id", score.alias("score")).withColumn(
        "prediction", svm.predict(F.col("score"))
    )
    return _start(scored, checkpoint, trigger, path=out)


def start_ingest(posts: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land every delivered row of a stream unchanged; the file sink's log makes it exactly once."""
    return _start(posts, checkpoint, trigger, path=out)


# ---- geo lines ------------------------------------------------------------------


def geo_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Geo lines as a stream of parquet files."""
    reader = spark.readStream.schema(GEO_LINES_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_geo_assign(lines: DataFrame, out: str, checkpoint: str, centers: list[clustering.Center],
                     trigger: dict | None = None) -> StreamingQuery:
    """Assign any stream of geo lines (``value``, maybe ``line_id``) to fixed centers; malformed lines go to a quarantine."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = geo.parse_geo_lines(batch).persist()
        try:
            valid = parsed.where(F.col("reason").isNull())
            clustering.assign(valid, centers).select("line_id", "cluster", "text").write.mode(
                "overwrite"
            ).parquet(f"{out}/assigned/batch_id={batch_id}")
            parsed.where(F.col("reason").isNotNull()).select("line_id", "value", "reason").write.mode(
                "overwrite"
            ).parquet(f"{out}/quarantine/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    return _start(lines, checkpoint, trigger, write)


# ---- trigger preview --------------------------------------------------------------


def first_of_seconds(batch: DataFrame, k: int = 10) -> DataFrame:
    """First ``k`` delivered rows of every arrival second, by ts (nulls last), post id, arrival."""
    trig = F.date_trunc("second", F.col("arrival_ts")).alias("trigger_start")
    w = Window.partitionBy("trigger_start").orderBy(
        F.asc_nulls_last("ts"), F.asc("post_id"), F.asc("arrival_ts")
    )
    return batch.select(trig, "*").withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def preview_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "trigger_start", F.col("rank").cast("int"), "post_id", "text", *post_measure_columns(F.col("text"))
    )


def start_trigger_preview(posts: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write the preview of every arrival second once, when a later second has begun.

    A second may span micro-batches: the first rows of the newest one are
    carried over, under the batch's id, to the next batch.
    """
    kept = [f.name for f in POSTS_SCHEMA.fields]
    second = F.date_trunc("second", F.col("arrival_ts"))

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch_id:
            carried = session.read.schema(POSTS_SCHEMA).parquet(f"{out}/carried/batch_id={batch_id - 1}")
            batch = batch.select(kept).unionByName(carried)
        first = first_of_seconds(batch).persist()
        try:
            newest = first.agg(F.max("trigger_start")).first()[0]
            done = first.where(F.col("trigger_start") < F.lit(newest))
            preview_columns(done).write.mode("overwrite").parquet(f"{out}/preview/batch_id={batch_id}")
            first.where(second == F.lit(newest)).select(kept).write.mode("overwrite").parquet(f"{out}/carried/batch_id={batch_id}")
        finally:
            first.unpersist()

    return _start(posts, checkpoint, trigger, write)
