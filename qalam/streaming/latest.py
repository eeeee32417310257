"""Following the latest revision of every caption pair in a stream.

Each batch is reduced to its highest revision per pair and joined to the rows known
before it. Pairs whose revision went up are written with the row that they replace, so
running counts and sums can take the old row out and put the new one in. Lower or equal
revisions (late arrivals, re-delivered copies) change nothing, whatever the arrival order.

In the output folder, ``changes/batch=N`` holds what batch N changed, and after every
``FOLD_EVERY`` batches ``folded/through=N`` holds one row per pair, so that neither a batch
nor a reader goes back further. Only the latest folded table and later changes are in use;
what is older may be deleted. A batch that runs again sees the rows before it and replaces
its own output.

Both are cut into buckets by ``pair_id``, so that a small batch reads only the history of the
buckets that its pairs fall in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from qalam.operators.snapshot import current_captions
from qalam.streaming.sinks import batch_folder, read_batches

#: Batches after which the changes are folded into one row per pair.
FOLD_EVERY = 100
#: Parts of the history that can be read alone.
BUCKETS = 64


def _bucket() -> Column:
    return F.pmod(F.xxhash64("pair_id"), F.lit(BUCKETS)).cast("int")


def _write_buckets(rows: DataFrame, path: str) -> None:
    """Write rows with one file for each bucket, replacing those of an earlier attempt."""
    (rows.withColumn("bucket", _bucket()).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path))


def _history(spark: SparkSession, out: str, schema: StructType, before: int, buckets: list[int] | None = None) -> DataFrame:
    """Rows that hold the latest revision of every pair as of the batches below ``before``.

    With ``buckets``, only the files of these are read.
    """
    through = before // FOLD_EVERY * FOLD_EVERY - 1
    placed = StructType([*schema, StructField("bucket", IntegerType())])
    changes = read_batches(spark, f"{out}/changes", StructType([*placed, StructField("batch", LongType())]))
    rows = changes.where((F.col("batch") > through) & (F.col("batch") < before)).drop("batch")
    if through >= 0:
        rows = rows.unionByName(spark.read.schema(placed).parquet(f"{out}/folded/through={through}"))
    if buckets is not None:
        rows = rows.where(F.col("bucket").isin(buckets))
    return rows.drop("bucket")


def follow_batch(batch: DataFrame, out: str, batch_id: int) -> DataFrame:
    """Take a batch of rows with ``pair_id``, ``revision`` and values into the history in ``out``.

    Returns the rows that became current with ``sign`` 1 and those they replaced with -1.
    """
    spark, schema = batch.sparkSession, batch.schema
    if batch_id:
        buckets = [row[0] for row in batch.select(_bucket()).distinct().collect()]  # BUCKETS rows at most
        known = _history(spark, out, schema, batch_id, buckets)
    else:
        known = spark.createDataFrame([], schema)
    replaced = current_captions(known.join(batch.select("pair_id"), "pair_id", "left_semi"))
    replaced = replaced.select("pair_id", F.struct(*schema.names).alias("replaced"))
    changed = (current_captions(batch).join(replaced, "pair_id", "left")
               .where("replaced is null or revision > replaced.revision"))
    _write_buckets(changed, batch_folder(f"{out}/changes", batch_id))
    if (batch_id + 1) % FOLD_EVERY == 0:
        written = spark.read.schema(schema).parquet(batch_folder(f"{out}/changes", batch_id)).select(*schema.names)
        folded = current_captions(_history(spark, out, schema, batch_id).unionByName(written))
        _write_buckets(folded, f"{out}/folded/through={batch_id}")
    written = StructType([*schema, StructField("replaced", schema)])
    rows = spark.read.schema(written).parquet(batch_folder(f"{out}/changes", batch_id))
    now = F.struct(F.lit(1).alias("sign"), *schema.names)
    then = F.struct(F.lit(-1).alias("sign"), *(F.col(f"replaced.{name}").alias(name) for name in schema.names))
    return rows.select(F.inline(F.when(F.col("replaced").isNull(), F.array(now)).otherwise(F.array(now, then))))


def latest_rows(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """The latest revision of every pair that the finished batches brought."""
    batches = read_batches(spark, f"{out}/changes", StructType([StructField("batch", LongType())]))
    last = batches.agg(F.max("batch")).first()[0]
    if last is None:
        return spark.createDataFrame([], schema)
    # a folded table is complete once a later batch has begun
    through = last // FOLD_EVERY * FOLD_EVERY
    recent = read_batches(spark, f"{out}/changes", StructType([*schema, StructField("batch", LongType())]))
    recent = recent.where(F.col("batch") >= through).drop("batch")
    return current_captions(recent.unionByName(_history(spark, out, schema, through)))
