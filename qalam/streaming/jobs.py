"""The streaming jobs: start functions that return a running query, and readers of their results.

Caption jobs read caption_pairs rows as they arrive (Parquet files landing in a
folder). Snapshot-following jobs (current captions, running keyword counts, running
mean lengths) keep the latest row of each pair as a table and retract superseded revisions.
Windowed jobs (keywords per day, volume per hour) drop rows that arrive more than
24 hours after their window closes, using the row's own arrival time, and emit each
window once the event-time watermark has passed it; the watermark trails the newest
writing time by more than the window plus the lateness limit, so a row that is not
late is never dropped by the engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from qalam.functions.text import utc_date
from qalam.operators.keywords import clean_keywords, top_words
from qalam.operators.lengths import caption_lengths
from qalam.operators.snapshot import complete_pairs
from qalam.sources.export import malformed_records, parse_records, valid_records
from qalam.sources.tables import CAPTION_PAIRS_SCHEMA
from qalam.sources.text import number_lines
from qalam.streaming.latest import follow_batch, latest_rows
from qalam.streaming.sinks import read_batches, write_batch

CAPTION_COLUMNS = CAPTION_PAIRS_SCHEMA.fieldNames()
DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000
LATENESS_US = DAY_US


def caption_stream(spark: SparkSession, folder: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """caption_pairs rows from the Parquet files of ``folder``."""
    reader = spark.readStream.schema(CAPTION_PAIRS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(df: DataFrame, each, checkpoint: str, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(each).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# current snapshot -------------------------------------------------------------------------

def start_current_captions(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the current row of every pair, batch by batch."""

    def each(batch: DataFrame, batch_id: int) -> None:
        follow_batch(batch, out, batch_id)

    return _start(stream.select(*CAPTION_COLUMNS), each, checkpoint, trigger)


def read_current_captions(spark: SparkSession, out: str) -> DataFrame:
    """The snapshot: per pair_id the highest revision that has arrived."""
    return latest_rows(spark, out, CAPTION_PAIRS_SCHEMA)


# running keyword frequencies --------------------------------------------------------------

KEYWORD_DELTAS = StructType([StructField("lang", StringType()), StructField("word", StringType()),
                             StructField("delta", LongType())])


def start_keywords(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write, per batch, the net change of every clean keyword's frequency (superseded captions retracted)."""

    def each(batch: DataFrame, batch_id: int) -> None:
        words = clean_keywords(follow_batch(batch, f"{out}/captions", batch_id), keep=("sign",))
        delta = words.groupBy("lang", "word").agg(F.sum("sign").cast("long").alias("delta"))
        write_batch(delta.filter(F.col("delta") != 0), f"{out}/deltas", batch_id)

    return _start(stream.select("pair_id", "revision", "caption_en", "caption_ar"), each, checkpoint, trigger)


def read_keywords(spark: SparkSession, out: str) -> DataFrame:
    """(lang, word, frequency) of every keyword currently used at least once."""
    deltas = read_batches(spark, f"{out}/deltas", KEYWORD_DELTAS)
    totals = deltas.groupBy("lang", "word").agg(F.sum("delta").cast("long").alias("frequency"))
    return totals.filter(F.col("frequency") >= 1)


# running mean lengths ---------------------------------------------------------------------

LENGTH_DELTAS = StructType([StructField("pairs", LongType()), StructField("en_words", LongType()),
                            StructField("ar_words", LongType())])


def start_mean_lengths(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write, per batch, the change in complete pairs and in their total word counts."""

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = complete_pairs(follow_batch(batch, f"{out}/lengths", batch_id), "en_length", "ar_length")
        delta = rows.agg(*(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name) for name, value in (
            ("pairs", F.col("sign")), ("en_words", F.col("sign") * F.col("en_length")),
            ("ar_words", F.col("sign") * F.col("ar_length")))))
        write_batch(delta, f"{out}/deltas", batch_id)

    # the counts are all that is kept of a caption
    lengths = [length.alias(name) for name, length in caption_lengths().items()]
    return _start(stream.select("pair_id", "revision", *lengths), each, checkpoint, trigger)


def read_mean_lengths(spark: SparkSession, out: str) -> DataFrame:
    """One row: complete pairs and their mean whitespace word counts (NULL without pairs)."""
    sums = read_batches(spark, f"{out}/deltas", LENGTH_DELTAS).agg(
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("pairs"),
        F.sum("en_words").alias("_en"), F.sum("ar_words").alias("_ar"))
    return sums.select("pairs", F.try_divide("_en", "pairs").cast("double").alias("avg_length_en"),
                       F.try_divide("_ar", "pairs").cast("double").alias("avg_length_ar"))


# windowed reports -------------------------------------------------------------------------

def _on_time(stream: DataFrame, watermark: str, window_us: int) -> DataFrame:
    """Distinct revisions that reached the store at most 24 hours after their window closed."""
    s = stream.withWatermark("created_at", watermark).dropDuplicates(["pair_id", "revision", "created_at"])
    created = F.unix_micros("created_at")
    window_end = (F.floor(created / F.lit(window_us)) + 1) * F.lit(window_us)
    return s.filter(F.unix_micros("ingested_at") <= window_end + F.lit(LATENESS_US))


DAY_TOP = StructType([StructField("day", DateType()), StructField("lang", StringType()),
                      StructField("rank", IntegerType()), StructField("word", StringType()),
                      StructField("frequency", LongType())])


def start_keywords_by_day(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                          k: int = 10, watermark: str = "50 hours") -> StreamingQuery:
    """Emit the top-k clean keywords of each UTC day of writing once the day is final."""
    kept = _on_time(stream, watermark, DAY_US)
    words = clean_keywords(kept, keep=("created_at",))
    counts = words.groupBy(F.window("created_at", "1 day"), "lang", "word").agg(
        F.count(F.lit(1)).alias("frequency"))

    def each(batch: DataFrame, batch_id: int) -> None:
        final = batch.select(utc_date(F.col("window.start")).alias("day"), "lang", "word", "frequency")
        top = top_words(final, ("day", "lang"), k=k)
        write_batch(top.select(*DAY_TOP.fieldNames()), out, batch_id)

    return _start(counts, each, checkpoint, trigger)


def read_keywords_by_day(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, DAY_TOP)


HOUR_VOLUME = StructType([StructField("window_start", TimestampType()), StructField("collection_id", IntegerType()),
                          StructField("revisions", LongType()), StructField("complete", LongType())])


def start_volume_by_hour(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                         watermark: str = "26 hours") -> StreamingQuery:
    """Emit revisions and complete pairs per collection and UTC hour of writing once the hour is final."""
    kept = _on_time(stream, watermark, HOUR_US)
    both = F.col("caption_en").isNotNull() & F.col("caption_ar").isNotNull()
    counts = kept.groupBy(F.window("created_at", "1 hour"), "collection_id").agg(
        F.count(F.lit(1)).alias("revisions"), F.count_if(both).alias("complete"))

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(F.col("window.start").alias("window_start"), "collection_id",
                                 "revisions", "complete"), out, batch_id)

    return _start(counts, each, checkpoint, trigger)


def read_volume_by_hour(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, HOUR_VOLUME)


SESSIONS = StructType([StructField("annotator_id", LongType()), StructField("session_start", TimestampType()),
                       StructField("session_end", TimestampType()), StructField("revisions", LongType())])


def start_annotator_sessions(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                             watermark: str = "25 hours") -> StreamingQuery:
    """Emit each annotator's work sessions, split at pauses of an hour, once no more rows can join them.

    Revisions that arrive more than a day after they were written are ignored.
    """
    s = stream.withWatermark("created_at", watermark).dropDuplicates(["pair_id", "revision", "created_at"])
    late = F.unix_micros("ingested_at") - F.unix_micros("created_at") > LATENESS_US
    just_less = "3599999999 microseconds"  # Spark joins rows that are exactly as far apart as the gap
    sessions = (s.where(F.col("annotator_id").isNotNull() & ~late)
                .groupBy(F.session_window("created_at", just_less).alias("session"), "annotator_id")
                .agg(F.max("created_at").alias("session_end"), F.count(F.lit(1)).alias("revisions")))

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("annotator_id", F.col("session.start").alias("session_start"), "session_end", "revisions"),
                    out, batch_id)

    return _start(sessions, each, checkpoint, trigger)


def read_annotator_sessions(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, SESSIONS)


# landing export files ---------------------------------------------------------------------

EXPORT_RECORDS = StructType([StructField("file_id", LongType()), StructField("line_no", IntegerType()),
                             StructField("pair_id", LongType()), StructField("image_id", LongType()),
                             StructField("caption_en", StringType()), StructField("caption_ar", StringType())])
QUARANTINE = StructType([StructField("file_id", LongType()), StructField("line_no", IntegerType()),
                         StructField("text", StringType()), StructField("reason", StringType())])


def export_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1,
                       max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Lines of CSV export files landing in ``folder``; each file is read once, whole, in one batch.

    ``max_bytes_per_trigger`` limits a batch by size instead of by files, so that many small
    files that have landed together don't take a batch each.
    """
    limit = ("maxBytesPerTrigger", max_bytes_per_trigger) if max_bytes_per_trigger else ("maxFilesPerTrigger", max_files_per_trigger)
    reader = spark.readStream.option("lineSep", "\n").option(*limit)
    return reader.text(folder).select("value", "_metadata")


def start_export_files(stream: DataFrame, records_out: str, quarantine_out: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Parse each batch of landed files; append good records and quarantine malformed ones."""

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_records(number_lines(batch)).persist()
        write_batch(valid_records(parsed), records_out, batch_id)
        write_batch(malformed_records(parsed), quarantine_out, batch_id)
        parsed.unpersist()

    return _start(stream, each, checkpoint, trigger)


def read_export_records(spark: SparkSession, records_out: str) -> DataFrame:
    return read_batches(spark, records_out, EXPORT_RECORDS)
