"""Loading partner captions into the store: what is loaded, what is quarantined, and reruns."""

from __future__ import annotations

import datetime as dt

import pytest

from qalam import jobs
from qalam.plans import exports
from tests.helpers import rows_of, write_caption_pairs

LOADED_AT = dt.datetime(2026, 1, 1)
# a made-up export file: (partner pair id, image, English, Arabic) and what becomes of the record
RECORDS = [
    ("70,501,a red dog,كلب احمر", None),
    ("71,501,old,قديم", "superseded"),
    ("72,999,a cat,قطة", "unknown_image"),
    ("73,501,a cat,NA", "missing_caption"),
    ("74,501,The DOG!,كلب", "in_store"),
    ("75,501,too few", "field_count"),
    ("x,501,a,b", "non_integer_id"),
    ('71,502,"new, here",جديد', None),
    ("76,502,first text,نص", None),
]


@pytest.fixture()
def base(spark, scratch, request):
    folder = write_caption_pairs(spark, scratch / request.node.name, [(1, "the dog", "كلب"), (9, "gone", "ذهب")])
    lines = ["pair_id,image_id,caption_en,caption_ar", *(text for text, _ in RECORDS)]
    spark.createDataFrame([(4, n, line) for n, line in enumerate(lines, 1)], "file_id long, line_no int, value string").write.parquet(
        f"{folder}/caption_export_lines.parquet")
    spark.createDataFrame([(501, 3), (502, 4)], "image_id long, collection_id int").write.parquet(f"{folder}/images.parquet")
    return folder


def test_new_pairs_get_the_next_ids(spark, base):
    assert rows_of(exports.partner_caption_load(spark, base)) == [
        (70, 10, 501, 3, "a red dog", "كلب احمر"), (71, 11, 502, 4, "new, here", "جديد"), (76, 12, 502, 4, "first text", "نص")]


def test_another_run_changes_nothing(spark, base, scratch):
    bad = str(scratch / "partner-quarantine")
    store = f"{base}/caption_pairs.parquet"
    jobs.load_partner_captions(spark, base, bad, LOADED_AT)
    reasons = {row["line_no"]: row["reason"] for row in spark.read.parquet(bad).collect()}
    assert reasons == {n: reason for n, (_, reason) in enumerate(RECORDS, 2) if reason}
    after = rows_of(spark.read.parquet(store))
    assert len(after) == 5 and {row[0] for row in after} == {1, 9, 10, 11, 12}
    jobs.load_partner_captions(spark, base, bad, LOADED_AT + dt.timedelta(days=1), mode="overwrite")
    assert rows_of(spark.read.parquet(store)) == after
    assert spark.read.parquet(bad).where("reason = 'in_store'").count() == 4


def test_whole_tables(spark, data_dir):
    source = str(data_dir / "sf0.01")
    judged = exports.judge_partner_records(spark, source)
    loaded = exports.new_partner_pairs(spark, source, judged).collect()
    records = exports.export_csv_records(spark, source).collect()
    last = {}
    for row in records:
        last[row["pair_id"]] = max(last.get(row["pair_id"], row), row, key=lambda r: (r["file_id"], r["line_no"]))
    images = {row["image_id"] for row in spark.read.parquet(f"{source}/images.parquet").collect()}
    known = {row["export_pair_id"] for row in exports.export_store_overlap(spark, source).collect()
             if (row["file_id"], row["line_no"]) == (last[row["export_pair_id"]]["file_id"], last[row["export_pair_id"]]["line_no"])}
    wanted = {i for i, row in last.items() if None not in (row["caption_en"], row["caption_ar"]) and row["image_id"] in images}
    assert {row["partner_pair_id"] for row in loaded} == wanted - known
    assert len({row["pair_id"] for row in loaded}) == len(loaded) > 0
