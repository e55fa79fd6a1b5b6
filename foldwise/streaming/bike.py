"""Streaming rental readings: latest reading per station-hour, and daily totals with a
48-hour lateness allowance.

Both jobs read the rental table as a file stream and write each micro-batch through
``foreachBatch`` into a sink folder partitioned by batch id. A replayed batch (after a
stop or a lost executor) overwrites its own partition, so together with the stream's
checkpoint the sink is exactly-once. Readers resolve the sink by key: for every key the
row with the greatest ``recorded_at`` wins, which is an upsert by key and does not
depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.plans.bike import KEYS, latest_readings, parse_local_time
from foldwise.session import new_work_dir
from foldwise.sources.tables import table_path

LATE_HOURS = 48


def _batch_writer(sink: str, transform):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch)
        out.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    return write


def run_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, transform, files_per_trigger: int | None = None) -> None:
    """Process every file now in ``source`` (resuming from ``checkpoint``) and stop.

    ``source`` is a folder of part files or a single file. ``files_per_trigger`` bounds a micro-batch.
    """
    table = spark.read.parquet(source)
    reader = spark.readStream.schema(table.schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    folder, name = source.rstrip("/").rsplit("/", 1)
    if [file.rsplit("/", 1)[-1] for file in table.inputFiles()] == [name]:
        # A file stream watches a folder, so a single file is its folder and a name filter.
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(source)
    query = (stream.writeStream.foreachBatch(_batch_writer(sink, transform))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _latest_in_batch(batch: DataFrame) -> DataFrame:
    return latest_readings(batch)


def resolve_latest(spark: SparkSession, sink: str) -> DataFrame:
    """Upsert-by-key view of the sink: the latest reading per key, copies summed over batches."""
    parts = spark.read.parquet(sink)
    cols = [c for c in parts.columns if c not in KEYS + ["copies", "batch_id"]]
    g = parts.groupBy(*KEYS).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("recorded_at")).alias("r"), F.sum("copies").alias("copies"))
    return g.select(*KEYS, *[F.col(f"r.{c}").alias(c) for c in cols], F.col("copies").cast("bigint"))


def latest_records_stream(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    run_stream(spark, source, sink, checkpoint, _latest_in_batch)
    return resolve_latest(spark, sink)


def bike_latest_records(spark: SparkSession, root: str) -> DataFrame:
    """The rental table read as a stream, kept as the most recently recorded row per station and hour."""
    work = new_work_dir(spark, "bike-latest")
    return latest_records_stream(spark, table_path(root, "bike_rentals"), f"{work}/sink", f"{work}/checkpoint")


def _daily_batch(batch: DataFrame) -> DataFrame:
    """Per batch: on-time readings reduced to the latest per key, and late-row counts per (station, day)."""
    ts = parse_local_time(F.col("datetime"))
    rows = batch.withColumn("__ts", ts).withColumn(
        "__late", F.col("recorded_at") > F.col("__ts") + F.expr(f"INTERVAL {LATE_HOURS} HOURS"))
    rows = rows.withColumn("day", F.to_date("__ts"))
    on_time = rows.where(~F.coalesce(F.col("__late"), F.lit(True)))
    latest = on_time.groupBy(*KEYS).agg(
        F.max_by(F.struct("station_id", "day", "count", "registered", "casual", "recorded_at"), F.col("recorded_at")).alias("r"))
    kept = latest.select(*KEYS, F.lit("reading").alias("kind"), F.col("r.day").alias("day"), F.col("r.count").alias("count"),
                         F.col("r.registered").alias("registered"), F.col("r.casual").alias("casual"),
                         F.col("r.recorded_at").alias("recorded_at"), F.lit(0).cast("bigint").alias("late_rows"))
    late = rows.where(F.coalesce(F.col("__late"), F.lit(False))).groupBy("station_id", "day").agg(
        F.count(F.lit(1)).alias("late_rows"))
    late = late.select(F.lit(None).cast("string").alias("datetime"), "station_id", F.lit("late").alias("kind"), "day",
                       F.lit(None).cast("int").alias("count"), F.lit(None).cast("int").alias("registered"),
                       F.lit(None).cast("int").alias("casual"), F.lit(None).cast("timestamp_ntz").alias("recorded_at"), "late_rows")
    return kept.unionByName(late)


def resolve_daily(spark: SparkSession, sink: str) -> DataFrame:
    """Daily totals from the sink: latest on-time reading per key, then sums per (station, day)."""
    parts = spark.read.parquet(sink)
    readings = parts.where(F.col("kind") == "reading").groupBy(*KEYS).agg(
        F.max_by(F.struct("day", "count", "registered", "casual"), F.col("recorded_at")).alias("r"))
    per_day = readings.groupBy("station_id", F.col("r.day").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("r.count").cast("bigint").alias("total_count"),
        F.sum("r.registered").cast("bigint").alias("total_registered"), F.sum("r.casual").cast("bigint").alias("total_casual"))
    late = parts.where(F.col("kind") == "late").groupBy("station_id", "day").agg(F.sum("late_rows").alias("late_rows"))
    out = per_day.join(late, ["station_id", "day"], "full")
    return out.select("station_id", "day", F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
                      "total_count", "total_registered", "total_casual",
                      F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"))


def daily_totals_stream(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    run_stream(spark, source, sink, checkpoint, _daily_batch)
    return resolve_daily(spark, sink)


def bike_daily_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streamed daily totals per station, counting readings that arrive within 48 hours of their hour."""
    work = new_work_dir(spark, "bike-daily")
    return daily_totals_stream(spark, table_path(root, "bike_rentals"), f"{work}/sink", f"{work}/checkpoint")
