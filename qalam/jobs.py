"""Writers for the analyses that produce tables: snapshot, validation split, keyword CSV export, export records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.operators.snapshot import LANG_COLUMNS
from qalam.operators.topics import topic_words
from qalam.plans.exports import judge_partner_records, new_partner_pairs
from qalam.sources.csv import read_caption_sheet, read_csv_lossless, write_csv_lossless
from qalam.sources.export import malformed_records, parse_records, valid_records
from qalam.sources.tables import CAPTION_PAIRS, CAPTION_PAIRS_SCHEMA, table_path

KEYWORD_TABLE_SCHEMA = "word STRING, frequency BIGINT, rank INT"


def write_snapshot(current: DataFrame, path: str, files: int | None = None, mode: str = "errorifexists") -> None:
    """Write the current snapshot keyed by pair_id: hash-partitioned files, each sorted by pair_id.

    The content depends only on the input rows, so rerunning on the same input with
    ``mode="overwrite"`` leaves the table unchanged. By default an existing table is
    an error rather than replaced.
    """
    spread = current.repartition(files, "pair_id") if files else current.repartition("pair_id")
    spread.sortWithinPartitions("pair_id").write.mode(mode).parquet(path)


def write_validation(checked: DataFrame, clean_path: str, quarantine_path: str, mode: str = "errorifexists") -> None:
    """Split validated pairs: rows without a reason to ``clean_path``, the others with their reasons to quarantine."""
    checked = checked.persist()
    checked.filter(F.size("reasons") == 0).drop("reasons").write.mode(mode).parquet(clean_path)
    checked.filter(F.size("reasons") > 0).write.mode(mode).parquet(quarantine_path)
    checked.unpersist()


def import_caption_sheet(spark: SparkSession, csv_path: str, base_dir: str, mode: str = "errorifexists") -> None:
    """Load a caption table from CSV in the spreadsheet dialect into a folder that every analysis reads."""
    read_caption_sheet(spark, csv_path).write.mode(mode).parquet(table_path(base_dir, CAPTION_PAIRS))


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def export_keyword_tables(ranked: DataFrame, out_dir: str, overwrite: bool = False) -> dict[str, str]:
    """Write each language's ranked frequency table, sorted, as CSV with a header in ``out_dir/<lang>``.

    Fails when a target folder exists unless ``overwrite``. Returns lang -> folder.
    """
    folders = {lang: f"{out_dir.rstrip('/')}/{lang}" for lang, _ in LANG_COLUMNS}
    # an existing folder comes first, so that it fails the job before anything is written
    for lang, folder in sorted(folders.items(), key=lambda item: not _exists(ranked.sparkSession, item[1])):
        table = ranked.filter(F.col("lang") == lang).orderBy("rank").select("word", "frequency", "rank")
        write_csv_lossless(table, folder, "overwrite" if overwrite else "errorifexists")
    return folders


def read_keyword_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_csv_lossless(spark, folder, KEYWORD_TABLE_SCHEMA)


def write_export_records(lines: DataFrame, records_path: str, quarantine_path: str,
                         mode: str = "errorifexists") -> None:
    """Parse export lines; typed records to ``records_path``, malformed ones (file, first line, text) to quarantine."""
    parsed = parse_records(lines).persist()
    valid_records(parsed).write.mode(mode).parquet(records_path)
    malformed_records(parsed).write.mode(mode).parquet(quarantine_path)
    parsed.unpersist()


def load_partner_captions(spark: SparkSession, base_dir: str, quarantine_path: str, loaded_at: dt.datetime,
                          mode: str = "errorifexists") -> None:
    """Add the new complete pairs of the export files in ``base_dir`` to its caption store, as revision 1.

    All other records go to quarantine with the reason. Pairs that were loaded are in the store
    from then on, so another run on the same files adds nothing, and a run after one that
    broke off adds what was missing.
    """
    judged = judge_partner_records(spark, base_dir)
    known = {"revision": F.lit(1), "created_at": F.lit(loaded_at), "ingested_at": F.lit(loaded_at)}
    pairs = new_partner_pairs(spark, base_dir, judged).withColumns(known)
    rows = pairs.select(*((F.col(field.name) if field.name in pairs.columns else F.lit(None)).cast(field.dataType).alias(field.name)
                          for field in CAPTION_PAIRS_SCHEMA))
    judged.where("reason is not null").select("file_id", "line_no", "text", "reason").write.mode(mode).parquet(quarantine_path)
    if not rows.isEmpty():
        rows.write.mode("append").parquet(table_path(base_dir, CAPTION_PAIRS))


def write_topics(captions: DataFrame, topics_path: str, words_path: str, mode: str = "errorifexists") -> None:
    """Write the topic of every caption pair, and the ten heaviest words of each topic and language."""
    captions.select("pair_id", "topic").write.mode(mode).parquet(topics_path)
    topic_words(captions).write.mode(mode).parquet(words_path)
