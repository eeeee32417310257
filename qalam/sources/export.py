"""Parsing partner CSV export files delivered as a table of raw lines.

Each file is (file_id, line_no, value) rows; its lines joined by line feeds form one
CSV file whose line 1 is the header ``pair_id,image_id,caption_en,caption_ar``.
The parse runs as Spark jobs, never as one task per file:

1. A line starts a record when no quoted field is open before it. A quote opens a field
   only at the field's start; elsewhere in an unquoted field it is text. What a line does
   to an open quote follows from the line alone, so lines are range-sliced in file order,
   one very large file is spread over many tasks, and records are numbered in one pass.
2. The lines of one record (bounded by the record's own size) are grouped and
   joined by line feeds. Lines after a quote that never closes stay single rows.
3. ``from_csv`` splits each record into fields inside the JVM; a record whose field
   count is not four is flagged by the parser's corrupt-record column.

Two dialects are offered: the standard one (doubled-quote escaping, quoted line
breaks, missing-value markers as NULL) and Spark's default reader dialect
(backslash escape, one record per line, markers kept as text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qalam.operators.evaluate import evaluate_once
from qalam.operators.ordering import slice_in_order

HEADER = ("pair_id", "image_id", "caption_en", "caption_ar")

# Missing-value markers of the standard dialect: a field equal to one of these,
# after unquoting, is NULL (the default markers of the pandas CSV reader).
NA_MARKERS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
              "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

_FIELDS = ", ".join(f"_f{i} STRING" for i in range(len(HEADER)))
_SCHEMA = _FIELDS + ", _corrupt STRING"

# Standard dialect: doubled quotes escape a quote; every value is read as text.
STANDARD_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
                    "columnNameOfCorruptRecord": "_corrupt", "ignoreLeadingWhiteSpace": "false",
                    "ignoreTrailingWhiteSpace": "false"}

# Spark's default reader dialect: backslash escape, empty field as NULL, NA kept as text.
DEFAULT_OPTIONS = {"sep": ",", "quote": '"', "escape": "\\", "mode": "PERMISSIVE",
                   "columnNameOfCorruptRecord": "_corrupt"}

_INTEGER = r"^[+-]?[0-9]+$"

# Text inside quotes up to the closing quote or the line's end, and whole fields with their commas.
_QUOTED = r'(?:[^"]++|"")*+'
_FIELDS_BEFORE = rf'(?:(?:"{_QUOTED}"[^,]*+|[^",][^,]*+)?+,)*+'
# Lines after which a quoted field is open, entered outside quotes or inside.
_OPENS = rf'^{_FIELDS_BEFORE}"{_QUOTED}\z'
_STAYS_OPEN = rf'^{_QUOTED}(?:\z|"[^,]*+,{_FIELDS_BEFORE}"{_QUOTED}\z)'


def normalise_lines(lines: DataFrame) -> DataFrame:
    """Drop the carriage return before each line end and a byte-order mark opening a file."""
    value = F.regexp_replace("value", r"\r\z", "")
    value = F.when(F.col("line_no") == 1, F.regexp_replace(value, "^\ufeff", "")).otherwise(value)
    return evaluate_once(lines, ["file_id", "line_no"], value=value)


def _open_before(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Add ``_open_if_out`` and ``_open_if_in``: whether a quoted field is open before each row.

    They hold for a group that is entered outside and inside a quoted field. Each row says
    in ``_from_out`` and ``_from_in`` whether a field is open after it in the same two cases.
    If they are equal the row settles the matter; otherwise it passes it on or turns it round.
    """
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    turns = F.coalesce(F.sum((F.col("_from_out") & ~F.col("_from_in")).cast("long")).over(earlier), F.lit(0))
    rows = rows.withColumn("_turned", turns % 2 == 1)
    settled = F.when(F.col("_from_out") == F.col("_from_in"), F.col("_from_out") != F.col("_turned"))
    last = F.last(settled, ignorenulls=True).over(earlier)
    return rows.withColumns({"_settled": settled, "_open_if_out": F.coalesce(last, F.lit(False)) != F.col("_turned"),
                             "_open_if_in": F.coalesce(last, F.lit(True)) != F.col("_turned")})


def number_records(lines: DataFrame) -> DataFrame:
    """Add ``_record``, the running number of the CSV record each line belongs to, and ``closed``.

    ``closed`` is false for the lines of a record whose quote is still open where its file
    ends. Lines are range-sliced once; inside a slice the running record count is computed
    for entry outside and inside a quoted field, and a small table with one row per slice,
    in order, tells each slice which of them holds and the records before it.
    """
    marked = evaluate_once(lines, ["file_id", "line_no", "value"],
                           _from_out=F.col("value").rlike(_OPENS), _from_in=F.col("value").rlike(_STAYS_OPEN))
    sliced = _open_before(slice_in_order(marked, ["file_id"], [F.col("line_no").asc()]), ["file_id", "_slice"], "_seq")
    upto = Window.partitionBy("file_id", "_slice").orderBy("_seq").rowsBetween(Window.unboundedPreceding, 0)
    sliced = (sliced.withColumn("_starts_out", F.sum((~F.col("_open_if_out")).cast("long")).over(upto))
              .withColumn("_starts_in", F.sum((~F.col("_open_if_in")).cast("long")).over(upto)))

    def after_last(if_open: str, entered: str) -> Column:
        return F.max_by(F.when(F.col(if_open), F.col("_from_in")).otherwise(F.col("_from_out")), "_seq").alias(entered)

    slices = sliced.groupBy("file_id", "_slice").agg(
        after_last("_open_if_out", "_from_out"), after_last("_open_if_in", "_from_in"),
        F.max("_starts_out").alias("_n_out"), F.max("_starts_in").alias("_n_in"))
    slices = _open_before(slices, ["file_id"], "_slice").withColumn("_entered_open", F.col("_open_if_out"))
    slices = slices.withColumn("_n", F.when(F.col("_entered_open"), F.col("_n_in")).otherwise(F.col("_n_out")))
    in_order = Window.partitionBy("file_id").orderBy("_slice")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left_open = F.last(F.when(F.col("_entered_open"), F.col("_from_in")).otherwise(F.col("_from_out"))).over(whole)
    slices = slices.select(
        "file_id", "_slice", "_entered_open",
        F.coalesce(F.sum("_n").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_records_before"),
        F.when(left_open, F.sum("_n").over(whole)).alias("_unclosed"))
    starts = F.when(F.col("_entered_open"), F.col("_starts_in")).otherwise(F.col("_starts_out"))
    return (sliced.join(slices, ["file_id", "_slice"])
            .withColumn("_record", F.col("_records_before") + starts)
            .select("file_id", "line_no", "value", "_record", (~F.col("_record").eqNullSafe(F.col("_unclosed"))).alias("closed")))


def assemble_records(lines: DataFrame) -> DataFrame:
    """(file_id, line_no, text, closed): one row per CSV record, line_no being its first line.

    Blank lines outside quoted fields and the header record are not returned. After a quote
    that never closes every line is a row of its own, with ``closed`` false.
    """
    alone = F.when(~F.col("closed"), F.col("line_no")).alias("_alone")
    records = number_records(lines).groupBy("file_id", "_record", "closed", alone).agg(
        F.min("line_no").alias("line_no"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "value"))), lambda s: s["value"]),
                     "\n").alias("text"),
    )
    return records.filter((F.col("line_no") > 1) & (F.col("text") != "")).select("file_id", "line_no", "text", "closed")


def _split(text, options: dict) -> DataFrame:
    return F.from_csv(text, _SCHEMA, options)


def na_to_null(c: Column) -> Column:
    """NULL for a missing-value marker, any other text unchanged."""
    return F.when(~c.isin(*NA_MARKERS), c)


def parse_records(lines: DataFrame) -> DataFrame:
    """Every record with its fields in the standard dialect.

    Columns: file_id, line_no, text, pair_id, image_id, caption_en, caption_ar (text
    or NULL; missing fields are NULL), ``closed`` (no quote left open), ``fields_ok``
    (exactly four fields) and ``ids_ok`` (both ids decimal integers that fit in 64 bits).
    """
    records = assemble_records(normalise_lines(lines))
    parsed = evaluate_once(records, ["file_id", "line_no", "text", "closed"], _p=_split(F.col("text"), STANDARD_OPTIONS))
    fields = {name: na_to_null(F.col(f"_p._f{i}")) for i, name in enumerate(HEADER)}
    out = parsed.select("file_id", "line_no", "text", "closed", *[c.alias(n) for n, c in fields.items()],
                        (F.col("closed") & F.col("_p._corrupt").isNull()).alias("fields_ok"))
    ids_ok = F.lit(True)
    for name in ("pair_id", "image_id"):
        ids_ok = ids_ok & F.coalesce(F.col(name).rlike(_INTEGER) & F.col(name).try_cast("bigint").isNotNull(),
                                     F.lit(False))
    return out.withColumn("ids_ok", ids_ok)


def valid_records(parsed: DataFrame) -> DataFrame:
    """Records with four fields and integer ids, typed."""
    good = parsed.filter(F.col("fields_ok") & F.col("ids_ok"))
    return good.select("file_id", "line_no", F.col("pair_id").cast("bigint").alias("pair_id"),
                       F.col("image_id").cast("bigint").alias("image_id"), "caption_en", "caption_ar")


def fault() -> Column:
    """Why a parsed record is malformed; NULL for a good one."""
    return (F.when(~F.col("closed"), "unclosed_quote").when(~F.col("fields_ok"), "field_count")
            .when(~F.col("ids_ok"), "non_integer_id"))


def malformed_records(parsed: DataFrame) -> DataFrame:
    """Quarantine: (file_id, line_no, text, reason) of every record that is not returned."""
    return parsed.filter(~(F.col("fields_ok") & F.col("ids_ok"))).select(
        "file_id", "line_no", "text", fault().alias("reason"))


def parse_lines_default(lines: DataFrame) -> DataFrame:
    """Spark's default CSV reading of the files: every line but the header is a record on its own.

    Backslash escapes, an empty field is NULL, ``NA`` and other markers stay text, a
    quoted line break splits the record, and empty lines are skipped. Ids stay text,
    as inference over such lines yields.
    """
    lines = normalise_lines(lines).filter((F.col("line_no") > 1) & (F.col("value") != ""))
    parsed = evaluate_once(lines, ["file_id", "line_no"], _p=_split(F.col("value"), DEFAULT_OPTIONS))
    return parsed.select("file_id", "line_no", *[F.col(f"_p._f{i}").alias(n) for i, n in enumerate(HEADER)])
