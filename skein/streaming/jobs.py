"""Streaming jobs over landing folders.

Every job takes a landing folder and a progress (checkpoint) folder, runs
with the ``availableNow`` trigger (consume what has landed, then stop) and
can be rerun at any time: the file source skips files it has already
committed, so a restart neither loses nor repeats input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skein.operators import budgets as B, listening as L, messages as M
from skein.operators.common import DEFAULT_BROADCAST_BYTES, estimated_bytes
from skein.operators.windows import assign_windows, listens_per_window
from skein.functions.text import words
from skein.session import use_utc
from skein.sinks.versions import now_at

#: State store used by the stateful jobs: RocksDB keeps large state off-heap.
STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def landed(
    spark: SparkSession,
    landing: str,
    schema: StructType | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Streaming read of a landing folder.

    With ``archive``, files are moved there once a later run finds them loaded.

    ``fmt="text"`` reads raw lines (``value``) and adds ``file_name`` from
    the file path; other formats need the ``schema`` of the landed files.
    A file counts as new whatever its modification time, so backfills and
    copies that keep their times are loaded too.
    """
    use_utc(spark)
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    if fmt == "text":
        return reader.text(landing).select("value", F.col("_metadata.file_path").alias("file_name"))
    return reader.schema(schema).format(fmt).load(landing)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# --- incremental loads ------------------------------------------------------------------


def ingest_new_files(
    stream: DataFrame, parse: Callable[[DataFrame], DataFrame], columns: list[str], output: str, checkpoint: str
) -> None:
    """Load newly landed files into ``output``, each of their lines once.

    ``parse`` adds a ``reason`` column (NULL when accepted); ``columns`` are the
    accepted columns to keep.  Accepted rows and refused lines lie in folders of
    their own but are committed together, so a file is read once.  Read them with
    :func:`loaded_rows` and :func:`refused_lines`.
    """
    refused = F.col("reason").isNotNull()
    lines = [F.when(refused, F.col(c)).alias(c) for c in stream.columns if c not in columns]
    outcome = F.when(refused, "refused").otherwise("loaded").alias("outcome")
    rows = parse(stream).select(*columns, *lines, "reason", outcome)
    _run(rows.writeStream.format("parquet").option("path", output).partitionBy("outcome"), checkpoint)


def loaded_rows(spark: SparkSession, output: str, columns: list[str]) -> DataFrame:
    """The rows accepted by :func:`ingest_new_files`."""
    return spark.read.parquet(output).where("outcome = 'loaded'").select(*columns)


def refused_lines(spark: SparkSession, output: str) -> DataFrame:
    """The lines refused by :func:`ingest_new_files`, with the reason."""
    rows = spark.read.parquet(output).where("outcome = 'refused'")
    return rows.select(*[c for c in ("line_id", "file_name", "value", "reason") if c in rows.columns])


#: Parser and fields of each kind of landed lines; ``line_id`` and ``file_name`` are kept beside them.
LANDED_KINDS = {
    "listens": (L.parse_listens, L.LISTEN_FIELDS),
    "users": (L.parse_users, L.USER_FIELDS),
    "plays": (L.parse_plays, L.PLAY_FIELDS),
}


def ingest_stream(stream: DataFrame, kind: str, output: str, checkpoint: str) -> None:
    """Incremental load of ``listens``, ``users`` or ``plays``."""
    parse, fields = LANDED_KINDS[kind]
    keep = [c for c in ["line_id", "file_name"] if c in stream.columns]
    ingest_new_files(stream, parse, keep + fields, output, checkpoint)


# --- running aggregates -------------------------------------------------------------------


#: Batches after which a changelog starts anew with all current values.
BATCHES_PER_EPOCH = 20


#: Parts of the state where keys are few: every batch saves each part, however little it holds.
FEW_PARTS = 8


def running_counts(aggregate: DataFrame, keys: list[str], changelog: str, checkpoint: str, parts: int | None = None) -> None:
    """Maintain a streaming aggregate, one row for each of ``keys``, as a changelog table.

    Each micro-batch writes the rows whose value changed (update mode) to
    ``<changelog>/epoch=<e>/batch_id=<n>``, replacing that folder, so a batch replayed
    after a restart overwrites its own output.  The first batch of an epoch holds the
    current value of every key, so earlier epochs are never read again; those begun by
    this process are removed, but for the last.  State and progress live in
    ``checkpoint``.  Read the current values with :func:`current_counts`.  The state
    is divided into ``parts``, or as many as the session shuffles into; the first run decides.
    """
    spark = aggregate.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)

    def write(batch: DataFrame, batch_id: int) -> None:
        epoch, place = divmod(batch_id, BATCHES_PER_EPOCH)
        folder = f"{changelog}/epoch={epoch}"
        if epoch and not place:
            batch = _latest(_epoch(spark, changelog, epoch - 1).unionByName(batch.withColumn("batch_id", F.lit(batch_id))), keys)
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
        if not place:
            now_at(spark, changelog, folder, keep=2)

    usual = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(parts or usual))
        _run(aggregate.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def _epoch(spark: SparkSession, changelog: str, epoch: int) -> DataFrame:
    return spark.read.parquet(f"{changelog}/epoch={epoch}")


def _latest(log: DataFrame, keys: list[str]) -> DataFrame:
    latest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return log.withColumn("_n", F.row_number().over(latest)).where("_n = 1").drop("_n", "batch_id")


def current_counts(spark: SparkSession, changelog: str, keys: list[str]) -> DataFrame:
    """Latest value of every key in a changelog written by :func:`running_counts`."""
    begun = spark._jvm.org.apache.hadoop.fs.Path(f"{changelog}/epoch=*/batch_id=*/_SUCCESS")
    found = [str(f.getPath()).split("/")[-3:-1] for f in begun.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(begun)]
    written = {tuple(int(part.split("=")[1]) for part in names) for names in found}
    epoch = max(e for e, batch_id in written if batch_id == e * BATCHES_PER_EPOCH)
    return _latest(_epoch(spark, changelog, epoch), keys)


def listens_per_window_stream(stream: DataFrame, changelog: str, checkpoint: str, size: str = "10 minutes") -> None:
    """Per-user window counts of accepted listens, kept for every window:
    no watermark, so a line is never dropped for landing late."""
    listens = L.accepted(L.parse_listens(stream), L.LISTEN_FIELDS)
    running_counts(listens_per_window(listens, size), ["window_start", "user_id"], changelog, checkpoint)


def word_count_stream(stream: DataFrame, changelog: str, checkpoint: str) -> None:
    """Running occurrences per word."""
    counts = stream.select(F.explode(words("value")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    running_counts(counts, ["word"], changelog, checkpoint)


def message_type_stream(stream: DataFrame, changelog: str, checkpoint: str) -> None:
    """Running lines per message type."""
    counts = M.classify_messages(stream).groupBy("record_type").agg(F.count(F.lit(1)).alias("messages"))
    running_counts(counts, ["record_type"], changelog, checkpoint, FEW_PARTS)


def tweet_language_stream(stream: DataFrame, changelog: str, checkpoint: str) -> None:
    """Running well-formed tweets per language per UTC hour of tweet time."""
    tweets = M.tweets(stream)
    hour = F.date_trunc("hour", F.timestamp_seconds("timestamp"))
    counts = tweets.groupBy(hour.alias("hour"), "lang").agg(F.count(F.lit(1)).alias("tweets"))
    running_counts(counts, ["hour", "lang"], changelog, checkpoint, FEW_PARTS)


# --- feed capture ----------------------------------------------------------------------------


def archive_hourly(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    time_col: str = "arrival",
    columns: list[str] | None = None,
    fmt: str = "text",
) -> None:
    """Store every line under ``hour=<yyyyMMddHH0000>`` of its own UTC ``time_col``.

    The text format stores the raw lines only; other formats can keep more
    ``columns`` (such as a line id) beside them.
    """
    hour = F.date_format(F.date_trunc("hour", F.col(time_col)), "yyyyMMddHH0000")
    cols = columns or ["value"]
    out = stream.select(*cols, hour.alias("hour"))
    _run(out.writeStream.format(fmt).option("path", output).partitionBy("hour"), checkpoint)


def capture_keywords(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    terms: list[str] | None = None,
    n: int = 0,
    columns: list[str] | None = None,
    fmt: str = "text",
) -> None:
    """Archive feed lines mentioning a keyword by arrival hour, optionally only
    the first ``n`` in arrival order (ties by line id).

    With ``n`` set, each micro-batch keeps as many of its earliest kept lines
    as the quota still allows, counting what earlier batches committed, and
    writes them to its own ``batch_id`` folder below the hour, so a replay
    overwrites itself.  The stream stops before the first batch that could add
    nothing, so later files are not read; a restart with a greater ``n`` goes on
    from there.  Landing files must be consumed in arrival order (one file per
    trigger) for "first" to hold.
    """
    kept = M.track_keywords(stream, terms)
    hour = F.date_format(F.date_trunc("hour", F.col("arrival")), "yyyyMMddHH0000")
    cols = columns or ["value"]
    if not n:
        out = kept.select(*cols, hour.alias("hour"))
        _run(out.writeStream.format(fmt).option("path", output).partitionBy("hour"), checkpoint)
        return

    spark, full = stream.sparkSession, []

    def captured(before: int | None = None) -> int:
        try:
            rows = spark.read.format(fmt).load(output)
        except AnalysisException as err:
            if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return 0
        return (rows if before is None else rows.where(F.col("batch_id") < before)).count()

    def write(batch: DataFrame, batch_id: int) -> None:
        remaining = n - captured(batch_id)
        if remaining <= 0:
            full.append(batch_id)
            raise RuntimeError("the quota of captured lines is used up")
        first = M.first_records(batch, remaining, ["arrival", "line_id"])
        rows = first.select(*cols, hour.alias("hour"), F.lit(batch_id).alias("batch_id"))
        own_parts = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        own_parts.format(fmt).partitionBy("hour", "batch_id").save(output)

    if captured() >= n:
        return
    try:
        _run(kept.writeStream.foreachBatch(write), checkpoint)
    except StreamingQueryException:
        if not full:
            raise


# --- figures of closed windows ------------------------------------------------------------

FIGURES = "window string, window_start timestamp, window_end timestamp, listens long, listeners long"


def close_windows(stream: DataFrame, rows: str, figures: str, checkpoint: str, size: str = "1 day", delay: str = "7 days", close_all: bool = False) -> None:
    """Publish the listens and listeners of each window of ``ts`` once, when it closes ``delay`` after its end.

    ``stream`` has landed listening-log lines.  A listen is late if it landed when
    its window had closed, whenever the job runs.  On-time and late listens are
    kept in folders of their own below ``rows``, by window.  A window has closed
    when a later landing time has been seen, or with ``close_all``.
    """
    spark = stream.sparkSession
    timed = assign_windows(L.accepted(L.parse_listens(stream), [*L.LISTEN_FIELDS, "landed_at"]), size)
    late = F.col("landed_at") >= F.col("window_end") + F.expr(f"INTERVAL {delay}")
    label = F.date_format("window_start", "yyyyMMdd'T'HHmmss")
    listens = timed.withColumn("outcome", F.when(late, "late").otherwise("on_time")).withColumn("window", label)
    _run(listens.writeStream.format("parquet").option("path", rows).partitionBy("outcome", "window"), checkpoint)

    stored = spark.read.schema(listens.schema).parquet(rows)
    on_time = stored.where("outcome = 'on_time'")
    if not close_all:
        seen = stored.agg(F.max("landed_at")).first()[0]
        on_time = on_time.where(F.col("window_end") + F.expr(f"INTERVAL {delay}") <= F.lit(seen))
    published = _published(spark, figures)
    if published is not None:
        on_time = on_time.join(F.broadcast(published.select("window").distinct()), "window", "left_anti")
    counts = on_time.groupBy("window", "window_start", "window_end").agg(F.count(F.lit(1)).alias("listens"), F.count_distinct("user_id").alias("listeners"))
    # A window's folder is replaced as a whole, so a run that was cut off can be repeated.
    counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("window").parquet(figures)


def _published(spark: SparkSession, figures: str) -> DataFrame | None:
    try:
        return spark.read.schema(FIGURES).parquet(figures)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def closed_window_report(spark: SparkSession, rows: str, figures: str) -> DataFrame:
    """The published figures beside the number of late listens of each window, also of windows that have only those."""
    listens = spark.read.schema("window_start timestamp, window_end timestamp, outcome string").parquet(rows)
    late = listens.where("outcome = 'late'").groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("late"))
    report = spark.read.schema(FIGURES).parquet(figures).drop("window").join(late, ["window_start", "window_end"], "full")
    return report.select("window_start", "window_end", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("listens", "listeners", "late")))


# --- budget alerts ---------------------------------------------------------------------------


def budget_stop_list(
    alerts: DataFrame,
    instances: DataFrame,
    output: str,
    checkpoint: str,
    max_broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES,
) -> None:
    """For each over-budget alert, one row per running instance of its project.

    Redelivered alerts are dropped by message id (kept in state), and the
    static instance table is broadcast when its measured size allows.
    """
    decoded = B.decode_budget_alerts(alerts)
    over = decoded.where(F.col("accepted") & (F.col("cost") > F.col("budget"))).dropDuplicates(["message_id"])
    running = instances.where(F.col("status") == B.RUNNING).select("project", "instance_id", "zone", "name")
    if max_broadcast_bytes is not None and estimated_bytes(running) <= max_broadcast_bytes:
        running = F.broadcast(running)
    rows = over.select("message_id", "project").join(running, "project").select(
        "message_id", "project", "instance_id", "zone", "name"
    )
    _run(rows.writeStream.format("parquet").option("path", output), checkpoint)


def windowed_word_count_stream(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    size: str = "1 minute",
    delay: str = "10 minutes",
    ts: str = "ts",
) -> None:
    """Word counts per tumbling window of event time ``ts``, emitted once per
    window when the watermark (``delay`` behind the latest time seen) passes
    its end.  Rows for windows already closed are dropped; state stays
    bounded by the open windows.  Output is an append-only Parquet file sink.
    """
    spark = stream.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)
    counts = (
        stream.withWatermark(ts, delay)
        .select(ts, F.explode(words("value")).alias("word"))
        .groupBy(F.window(ts, size).alias("w"), "word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "occurrences")
    )
    _run(counts.writeStream.outputMode("append").format("parquet").option("path", output), checkpoint)
