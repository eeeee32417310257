"""CSV in and out: readers for caption tables in two dialects and a lossless CSV writer.

Spark's default CSV writer trims edge whitespace and its default reader turns an
empty field into NULL and breaks quoted line breaks, so a table of raw tokens
(which include the empty string, tabs, newlines and quotes) would not survive a
round trip. ``write_csv_lossless`` and ``read_csv_lossless`` quote every field,
escape quotes by doubling, keep edge whitespace and read quoted line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from qalam.operators.evaluate import evaluate_once
from qalam.sources.export import STANDARD_OPTIONS, assemble_records, na_to_null
from qalam.sources.tables import CAPTION_PAIRS_SCHEMA
from qalam.sources.text import read_text_lines

CAPTION_COLUMNS = ("caption_en", "caption_ar")

# NULL is written with a space inside, which no token split at spaces can hold, so the
# empty string keeps its own quoted form "" and reads back as the empty string.
LOSSLESS_WRITE = {"header": "true", "quoteAll": "true", "quote": '"', "escape": '"', "nullValue": "no value",
                  "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
LOSSLESS_READ = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": "no value",
                 "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_caption_csv(spark: SparkSession, path: str) -> DataFrame:
    """A caption table in CSV with a header: types inferred, caption columns nullable strings.

    Fails if the header lacks ``caption_en`` or ``caption_ar``. Other columns pass through. A table without ``pair_id`` gets one in file order
    and one without ``revision`` counts every row as revision 1.
    """
    df = spark.read.csv(path, header=True, inferSchema=True)
    _check_captions(df, path)
    return _with_keys(df.withColumns({column: F.col(column).cast("string") for column in CAPTION_COLUMNS}))


def _check_captions(df: DataFrame, path: str) -> None:
    missing = [column for column in CAPTION_COLUMNS if column not in df.columns]
    if missing:
        raise ValueError(f"{path}: the header has no column {' and no column '.join(missing)}")


def _with_keys(df: DataFrame) -> DataFrame:
    """``df`` with a ``pair_id`` in file order and revision 1, where it has none."""
    if "pair_id" not in df.columns:
        df = df.withColumn("pair_id", F.monotonically_increasing_id())
    if "revision" not in df.columns:
        df = df.withColumn("revision", F.lit(1))
    return df


def read_csv_standard(spark: SparkSession, path: str) -> DataFrame:
    """CSV files in the common spreadsheet dialect: doubled quotes, quoted line breaks, NA markers as NULL.

    Every column is read as text, exactly as written; a field equal to a missing-value
    marker (``NA``, ``N/A``, ``null``, empty and the rest of ``NA_MARKERS``) becomes NULL.
    The files are split between tasks, whatever their size. A record that doesn't have the
    header's number of fields, or whose quote never closes, fails the job with its place.
    """
    header = spark.read.options(header="true", quote='"', escape='"').csv(path).columns
    fields = [f"_f{i}" for i in range(len(header))]
    records = assemble_records(read_text_lines(spark, path))
    parsed = evaluate_once(records, ["line_no", "closed"], _p=F.from_csv(
        F.regexp_replace("text", r"\r\z", ""), ", ".join(f"{f} STRING" for f in [*fields, "_corrupt"]), STANDARD_OPTIONS))
    complaint = F.concat(F.lit(f"{path}: the record that begins at line "), F.col("line_no").cast("string"),
                         F.lit(f" cannot be read as {len(header)} fields"))
    readable = F.when(F.col("closed") & F.col("_p._corrupt").isNull(), True).otherwise(
        F.raise_error(complaint).cast("boolean"))
    return parsed.where(readable).select(
        *(na_to_null(F.col(f"_p.{f}")).alias(name.lstrip("\ufeff")) for f, name in zip(fields, header, strict=True)))


def read_caption_sheet(spark: SparkSession, path: str) -> DataFrame:
    """A caption table in the spreadsheet dialect, with the columns and types of ``caption_pairs``.

    Columns that the store doesn't have stay text. Timestamps without a zone are UTC.
    Fails if the header lacks ``caption_en`` or ``caption_ar``, or if a value doesn't fit its type.
    """
    df = read_csv_standard(spark, path)
    _check_captions(df, path)
    for field in CAPTION_PAIRS_SCHEMA:
        if field.name in df.columns:
            text = F.col(field.name)
            if field.dataType == TimestampType():
                text = F.when(text.rlike(r"(Z|[+-]\d\d:\d\d)$"), text).otherwise(F.concat(text, F.lit("Z")))
            df = df.withColumn(field.name, text.cast(field.dataType))
    return _with_keys(df)


def write_csv_lossless(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV with a header so that ``read_csv_lossless`` returns exactly the same rows.

    The default mode fails when ``path`` already exists; pass ``overwrite`` to replace it.
    """
    df.write.mode(mode).options(**LOSSLESS_WRITE).csv(path)


def read_csv_lossless(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).options(**LOSSLESS_READ).csv(path)
