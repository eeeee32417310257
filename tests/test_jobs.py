"""Table-writing jobs: lossless keyword CSV export, snapshot reruns, validation split, export files."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.errors import AnalysisException

from qalam import jobs
from qalam.plans import exports, lengths, quality
from qalam.plans.base import current
from qalam.plans.keywords import ranked_raw_keywords
from qalam.sources.csv import read_caption_csv, read_csv_lossless, write_csv_lossless
from qalam.sources.text import read_text_lines
from tests.helpers import rows_of, write_caption_pairs

# Invented captions with the awkward tokens a raw split produces: empty words, tabs,
# newlines, quotes, commas and edge spaces inside tokens.
ROWS = [
    (1, 'A  "quoted", word\tand\nnewline ', "كلب  و"),
    (2, " lead trail ", '"" ,,'),
    (3, "", " "),
    (4, None, "قطة"),
]


@pytest.fixture()
def out(scratch):
    return str(scratch / f"job-{uuid.uuid4().hex}")


def test_keyword_csv_round_trip_is_exact(spark, scratch, out):
    base = write_caption_pairs(spark, scratch / f"kw-{uuid.uuid4().hex}", ROWS)
    ranked = ranked_raw_keywords(current(spark, base, "caption_en", "caption_ar"))
    folders = jobs.export_keyword_tables(ranked, out)
    for lang, folder in folders.items():
        back = jobs.read_keyword_table(spark, folder)
        assert rows_of(back) == rows_of(ranked.filter(f"lang = '{lang}'").select("word", "frequency", "rank"))
    assert "" in {r["word"] for r in jobs.read_keyword_table(spark, folders["en"]).collect()}
    with pytest.raises(AnalysisException):
        jobs.export_keyword_tables(ranked, out)
    jobs.export_keyword_tables(ranked, out, overwrite=True)


def test_snapshot_rerun_leaves_table_unchanged(spark, data_dir, out):
    base = str(data_dir / "odd")
    jobs.write_snapshot(quality.current_captions(spark, base), out)
    first = rows_of(spark.read.parquet(out))
    with pytest.raises(AnalysisException):
        jobs.write_snapshot(quality.current_captions(spark, base), out)
    jobs.write_snapshot(quality.current_captions(spark, base), out, mode="overwrite")
    assert rows_of(spark.read.parquet(out)) == first
    assert len(first) == spark.read.parquet(f"{base}/caption_pairs.parquet").select("pair_id").distinct().count()


def test_validation_split(spark, data_dir, out):
    base = str(data_dir / "sf0.01")
    checked = quality.validation_reasons(current(spark, base, "caption_en", "caption_ar"))
    jobs.write_validation(checked, f"{out}/clean", f"{out}/quarantine")
    clean = spark.read.parquet(f"{out}/clean")
    bad = spark.read.parquet(f"{out}/quarantine")
    reasons = quality.caption_validation(spark, base)
    assert clean.count() + bad.count() == checked.count()
    assert bad.count() == reasons.select("pair_id").distinct().count()


def test_export_files_parse_like_the_lines_table(spark, data_dir, out):
    base = str(data_dir / "sf0.01")
    lines = spark.read.parquet(f"{base}/caption_export_lines.parquet")
    # lay the table out as one CSV file per file_id, lines joined by line feeds
    files = f"{out}/files"
    for fid in [r[0] for r in lines.select("file_id").distinct().collect()]:
        values = [r[0] for r in lines.filter(f"file_id = {fid}").orderBy("line_no").select("value").collect()]
        os.makedirs(f"{files}/file_id={fid}")
        with open(f"{files}/file_id={fid}/captions.csv", "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(values))
    read_back = read_text_lines(spark, files)
    # a file ending in a line feed has no empty last line for a text reader
    assert rows_of(read_back.filter("value <> ''")) == rows_of(lines.filter("value <> ''"))
    jobs.write_export_records(read_back, f"{out}/records", f"{out}/quarantine")
    assert rows_of(spark.read.parquet(f"{out}/records")) == rows_of(exports.export_csv_records(spark, base))
    # the export analyses also run straight on the files
    assert rows_of(exports.export_csv_records(spark, f"{files}/*/*.csv")) == rows_of(exports.export_csv_records(spark, base))
    assert rows_of(exports.mean_length_whitespace_export(spark, f"{files}/*/*.csv")) == rows_of(
        exports.mean_length_whitespace_export(spark, base))


def test_caption_csv_input(spark, scratch):
    path = str(scratch / f"captions-{uuid.uuid4().hex}.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("image,caption_en,caption_ar\n7,A dog,كلب\n8,,قطة\n9,The cat,\n")
    df = read_caption_csv(spark, path)
    assert dict(df.dtypes)["caption_en"] == "string" and df.count() == 3
    row = lengths.mean_length_space(spark, path).first()
    assert row["avg_length_en"] == 2.0


def test_line_numbers_across_many_splits_of_one_file(spark, scratch):
    # one made-up file of 20,000 lines read in many small splits
    folder = scratch / f"split-{uuid.uuid4().hex}" / "file_id=700"
    folder.mkdir(parents=True)
    lines = [f"line {i} " + "x" * (i % 37) for i in range(1, 20_001)]
    (folder / "lines.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = read_text_lines(spark, str(folder))
        assert got.rdd.getNumPartitions() > 10
        rows = sorted((r["line_no"], r["value"]) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert rows == [(i + 1, v) for i, v in enumerate(lines)]
    assert {r["file_id"] for r in got.select("file_id").distinct().collect()} == {700}


def test_keyword_csv_keeps_words_that_look_like_null_markers(spark, scratch):
    words = ["\\N", "", "null", '"', "\t", "a,b", "x\ny", None]
    table = spark.createDataFrame([(w,) for w in words], "word string")
    folder = str(scratch / "odd-words")
    write_csv_lossless(table, folder)
    found = [row["word"] for row in read_csv_lossless(spark, folder, "word string").collect()]
    assert sorted(found, key=repr) == sorted(words, key=repr)


def test_files_with_the_same_name_stay_apart(spark, scratch):
    header = "pair_id,image_id,caption_en,caption_ar\n"
    folder = scratch / "same-name"
    for place, first in (("mon", 1), ("tue", 4), ("file_id=8", 7)):  # made-up export files
        (folder / place).mkdir(parents=True)
        (folder / place / "17.csv").write_text(header + "".join(f'{first + i},5,"a\nb",c\n' for i in range(3)))
    records = exports.export_csv_records(spark, f"{folder}/*/*.csv").collect()
    assert sorted(row["pair_id"] for row in records) == list(range(1, 10))
    assert len({row["file_id"] for row in records}) == 3
    assert {row["pair_id"] for row in records if row["file_id"] == 8} == {7, 8, 9}


def test_parts_of_one_export_file(spark, scratch):
    folder = scratch / "parts" / "file_id=3"
    folder.mkdir(parents=True)
    (folder / "part-0.txt").write_text('pair_id,image_id,caption_en,caption_ar\n1,5,"a\n')
    (folder / "part-1.txt").write_text('b",c\n2,5,d,e\n')
    records = exports.export_csv_records(spark, f"{scratch}/parts/*/*").collect()
    assert sorted(map(tuple, records)) == [(3, 2, 1, 5, "a\nb", "c"), (3, 4, 2, 5, "d", "e")]


def test_spreadsheet_captions(spark, scratch, out):
    path = str(scratch / f"sheet-{uuid.uuid4().hex}.csv")
    with open(path, "w", encoding="utf-8", newline="") as file:  # made-up captions
        file.write('pair_id,caption_en,caption_ar,created_at\r\n1,"a ""big"", red\ncar",كلب,2024-01-01 10:00:00.000001\r\n'
                   '2,NA,قطة,\r\n3," one\r\ntwo","ا ب",2024-01-02 00:00:00\r\n')
    means = lengths.mean_length_whitespace(spark, path).first()
    assert (means["avg_length_en"], means["avg_length_ar"]) == (3.0, 1.5)
    jobs.import_caption_sheet(spark, path, out)
    rows = {r["pair_id"]: r for r in spark.read.parquet(f"{out}/caption_pairs.parquet").collect()}
    assert [rows[i]["caption_en"] for i in (1, 2, 3)] == ['a "big", red\ncar', None, " one\r\ntwo"]
    assert rows[1]["created_at"].microsecond == 1 and rows[2]["created_at"] is None


def test_spreadsheet_faults_are_told(spark, scratch):
    lacking, short = scratch / "lacking.csv", scratch / "short.csv"
    lacking.write_text("pair_id,caption_en\n1,a\n")
    short.write_text("caption_en,caption_ar\na,b\nc\n")
    for mean_length in (lengths.mean_length_whitespace, lengths.mean_length_space):
        with pytest.raises(ValueError, match="no column caption_ar"):
            mean_length(spark, str(lacking))
    with pytest.raises(Exception, match="line 3 cannot be read as 2 fields"):
        lengths.mean_length_whitespace(spark, str(short)).collect()


def test_keyword_export_writes_nothing_if_one_folder_exists(spark, out):
    ranked = spark.createDataFrame([("en", "a", 1, 1)], "lang string, word string, frequency bigint, rank int")
    os.makedirs(f"{out}/ar")
    with pytest.raises(AnalysisException):
        jobs.export_keyword_tables(ranked, out)
    assert os.listdir(out) == ["ar"]
