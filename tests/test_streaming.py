"""Streaming jobs over small landing folders: many batches, out-of-order revisions, stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from qalam.operators.keywords import clean_keywords, word_frequency
from qalam.operators.snapshot import current_captions
from qalam.plans import lengths, quality, streams
from qalam.sources.tables import CAPTION_PAIRS_SCHEMA
from qalam.streaming import jobs
from qalam.streaming.latest import _history, follow_batch
from tests.helpers import files_read, rows_of

T0 = dt.datetime(2024, 3, 1, 8, 0, 0)


def row(pid, rev, en, ar, created_h, arrived_h, collection=1):
    created = T0 + dt.timedelta(hours=created_h)
    return (pid, rev, 10 + pid, collection, None, en, ar, "human", created, T0 + dt.timedelta(hours=arrived_h))


# Arrival batches of invented captions. Pair 2 gets revision 2 before its late revision 1;
# pair 3 is re-delivered; pair 4 loses its Arabic caption in revision 3.
BATCHES = [
    [row(1, 1, "A dog runs in the park", "كلب يجري في الحديقة", 0, 0.1),
     row(2, 2, "The cat sleeps", "القطة تنام", 1, 1.2),
     row(3, 1, "Red car, red car!", "سيارة حمراء", 1, 1.3)],
    [row(2, 1, "The cat sleep", "قطة", 0.5, 2.0),
     row(3, 1, "Red car, red car!", "سيارة حمراء", 1, 1.3),
     row(4, 1, "Two birds", "طائران", 2, 2.5)],
    [row(4, 3, "Two birds  flying", None, 30, 30.1),
     row(1, 2, "A dog runs", "كلب يجري", 31, 31.5),
     row(5, 1, "Late arrival", "متأخر", 3, 80)],
]


def land(spark, folder, batches):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        path = f"{folder}-staging-{i}"
        spark.createDataFrame(rows, CAPTION_PAIRS_SCHEMA).coalesce(1).write.parquet(path)
        part = [f for f in os.listdir(path) if f.startswith("part-")][0]
        target = f"{folder}/batch-{i:03d}.parquet"
        os.replace(f"{path}/{part}", target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture()
def run(scratch):
    return str(scratch / f"stream-{uuid.uuid4().hex}")


def all_rows(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], CAPTION_PAIRS_SCHEMA)


def test_snapshot_keywords_and_means_follow_latest_revisions(spark, run):
    land(spark, f"{run}/landing", BATCHES)
    def stream():
        return jobs.caption_stream(spark, f"{run}/landing", max_files_per_trigger=1)

    jobs.start_current_captions(stream(), f"{run}/snap", f"{run}/c1").awaitTermination()
    jobs.start_keywords(stream(), f"{run}/kw", f"{run}/c2").awaitTermination()
    jobs.start_mean_lengths(stream(), f"{run}/len", f"{run}/c3").awaitTermination()
    expected = current_captions(all_rows(spark))
    assert rows_of(jobs.read_current_captions(spark, f"{run}/snap")) == rows_of(expected.select(*CAPTION_PAIRS_SCHEMA.fieldNames()))
    exact = word_frequency(clean_keywords(expected, keep=()))
    assert rows_of(jobs.read_keywords(spark, f"{run}/kw")) == rows_of(exact)
    means = jobs.read_mean_lengths(spark, f"{run}/len").first()
    assert means["pairs"] == 4
    # current complete pairs: "A dog runs", "The cat sleeps", "Red car, red car!", "Late arrival"
    assert means["avg_length_en"] == pytest.approx((3 + 3 + 4 + 2) / 4)


def test_restart_resumes_without_loss_or_double_counting(spark, run):
    landing = f"{run}/landing"
    land(spark, landing, BATCHES[:1])
    def stream():
        return jobs.caption_stream(spark, landing, max_files_per_trigger=1)

    jobs.start_keywords(stream(), f"{run}/kw", f"{run}/ck").awaitTermination()
    land(spark, f"{run}/more", BATCHES[1:])
    for name in sorted(os.listdir(f"{run}/more")):
        os.replace(f"{run}/more/{name}", f"{landing}/{name}")
    jobs.start_keywords(stream(), f"{run}/kw", f"{run}/ck").awaitTermination()
    exact = word_frequency(clean_keywords(current_captions(all_rows(spark)), keep=()))
    assert rows_of(jobs.read_keywords(spark, f"{run}/kw")) == rows_of(exact)


def test_windowed_volume_drops_late_rows(spark, run):
    far = dt.datetime(2999, 1, 1)
    marker = [(-1, 1, -1, -1, None, None, None, None, far, far)]
    land(spark, f"{run}/landing", BATCHES + [marker])
    stream = jobs.caption_stream(spark, f"{run}/landing", max_files_per_trigger=1)
    jobs.start_volume_by_hour(stream, f"{run}/out", f"{run}/ck").awaitTermination()
    got = {(r["window_start"], r["collection_id"]): (r["revisions"], r["complete"])
           for r in jobs.read_volume_by_hour(spark, f"{run}/out").collect()}
    def hour(h):
        return T0 + dt.timedelta(hours=h)

    # pair 5 (written at hour 3, arrived at hour 80) is late; pair 3's copy counts once
    assert got == {(hour(0), 1): (2, 2), (hour(1), 1): (2, 2), (hour(2), 1): (1, 1),
                   (hour(30), 1): (1, 0), (hour(31), 1): (1, 1)}


def test_streams_read_a_table_of_several_files(spark, data_dir, scratch):
    table = scratch / f"parts-{uuid.uuid4().hex}"
    spark.read.parquet(str(data_dir / "sf0.001" / "caption_pairs.parquet")).repartition(4).write.parquet(
        str(table / "caption_pairs.parquet"))
    streamed, batch = streams.current_captions_stream(spark, str(table)), quality.current_captions(spark, str(table))
    assert streamed.count() > 0 and rows_of(streamed) == rows_of(batch)
    means = streams.mean_length_stream(spark, str(table)).first()
    assert [means["avg_length_en"], means["avg_length_ar"]] == pytest.approx(
        list(lengths.mean_length_whitespace(spark, str(table)).first()))


def test_folded_history_gives_the_same_snapshot(spark, run, monkeypatch):
    monkeypatch.setattr("qalam.streaming.latest.FOLD_EVERY", 2)
    land(spark, f"{run}/landing", [*BATCHES, BATCHES[0], [row(2, 3, "The cat woke up", "استيقظت القطة", 90, 91)]])
    stream = jobs.caption_stream(spark, f"{run}/landing", max_files_per_trigger=1)
    jobs.start_current_captions(stream, f"{run}/snap", f"{run}/ck").awaitTermination()
    assert sorted(os.listdir(f"{run}/snap/folded")) == ["through=1", "through=3"]
    found = {r["pair_id"]: r["revision"] for r in jobs.read_current_captions(spark, f"{run}/snap").collect()}
    assert found == {1: 2, 2: 3, 3: 1, 4: 3, 5: 1}


def test_a_small_batch_reads_few_buckets(spark, run):
    schema = "pair_id long, revision int"
    follow_batch(spark.createDataFrame([(i, 1) for i in range(3000)], schema), run, 0)
    folder = f"{run}/changes"
    changed = follow_batch(spark.createDataFrame([(7, 2), (8, 1), (5000, 1)], schema), run, 1)
    assert rows_of(changed) == [(-1, 7, 1), (1, 5000, 1), (1, 7, 2)]
    one = _history(spark, run, changed.drop("sign").schema, 1, [3])
    assert 0 < one.count() < 100 and files_read(one) == 1 < len(spark.read.parquet(folder).inputFiles()) // 20


def test_keywords_by_day_emits_each_day_without_late_rows(spark, run):
    far = dt.datetime(2999, 1, 1)
    land(spark, f"{run}/landing", [*BATCHES, [(-1, 1, -1, -1, None, None, None, None, far, far)]])
    stream = jobs.caption_stream(spark, f"{run}/landing", max_files_per_trigger=1)
    jobs.start_keywords_by_day(stream, f"{run}/out", f"{run}/ck", k=2).awaitTermination()
    found = {(r["day"].day, r["lang"], r["rank"]): (r["word"], r["frequency"])
             for r in jobs.read_keywords_by_day(spark, f"{run}/out").collect()}
    # the first day has both revisions of pair 2, and one of the two deliveries of pair 3
    assert {key: value for key, value in found.items() if key[1] == "en"} == {
        (1, "en", 1): ("car", 2), (1, "en", 2): ("cat", 2), (2, "en", 1): ("birds", 1), (2, "en", 2): ("dog", 1)}


def test_sessions_agree_with_the_whole_table(spark, run):
    def revision(pair, minute, annotator=7, late=0):
        written = dt.datetime(2024, 5, 1) + dt.timedelta(minutes=minute)
        return (pair, 1, 1, 1, annotator, "a", "b", None, written, written + dt.timedelta(minutes=1 + late))

    far = dt.datetime(2999, 1, 1)
    batches = [
        [revision(1, 0), revision(2, 59), revision(3, 30, annotator=8), revision(4, 30, annotator=None)],
        [revision(5, 118), revision(2, 59), revision(6, 178)],  # exactly an hour later, so a new session
        [revision(7, 1425), revision(8, 1450), revision(9, 90, annotator=8, late=1440)],  # over midnight; a late one
        [revision(10, 5000), revision(11, 30, annotator=8, late=6000)],
        [(-1, 1, -1, -1, None, None, None, None, far, far)],
    ]
    for number in range(len(batches)):  # the job stops after each batch and resumes
        land(spark, f"{run}/landing/{number}", [batches[number]])
        stream = jobs.caption_stream(spark, f"{run}/landing/*", max_files_per_trigger=1)
        jobs.start_annotator_sessions(stream, f"{run}/out", f"{run}/ck").awaitTermination()
    found = rows_of(jobs.read_annotator_sessions(spark, f"{run}/out"))
    spark.createDataFrame([row for batch in batches for row in batch], CAPTION_PAIRS_SCHEMA).write.parquet(f"{run}/caption_pairs.parquet")
    assert found == rows_of(quality.annotator_sessions(spark, run))
    assert sorted((row[0], row[3]) for row in found) == [(7, 1), (7, 1), (7, 2), (7, 3), (8, 1)]


def land_export(run, name, ids):
    """A made-up export file with one malformed record."""
    os.makedirs(f"{run}/landing/{os.path.dirname(name)}", exist_ok=True)
    with open(f"{run}/landing/{name}", "w", encoding="utf-8") as file:
        file.write("pair_id,image_id,caption_en,caption_ar\n" + "".join(f'{i},1,"a\nb",c\n' for i in ids) + "x,1,a,b\n")


def process_exports(spark, run, files=1):
    stream = jobs.export_file_stream(spark, f"{run}/landing/*", max_files_per_trigger=files)
    jobs.start_export_files(stream, f"{run}/records", f"{run}/bad", f"{run}/ck").awaitTermination()
    return sorted((r["file_id"], r["pair_id"]) for r in jobs.read_export_records(spark, f"{run}/records").collect())


def test_export_files_are_read_once_across_restarts(spark, run):
    land_export(run, "file_id=7/part.txt", [1, 2])
    land_export(run, "file_id=8/part.txt", [3])
    assert process_exports(spark, run) == [(7, 1), (7, 2), (8, 3)]
    assert process_exports(spark, run) == [(7, 1), (7, 2), (8, 3)]
    land_export(run, "file_id=9/part.txt", [1])
    assert process_exports(spark, run) == [(7, 1), (7, 2), (8, 3), (9, 1)]


@pytest.mark.parametrize("files", [1, 8])
def test_export_files_with_the_same_name(spark, run, files):
    land_export(run, "mon/17.csv", [1, 2, 3])
    land_export(run, "tue/17.csv", [1, 2, 3])
    found = process_exports(spark, run, files)
    assert sorted(pair for _, pair in found) == [1, 1, 2, 2, 3, 3] and len(set(found)) == 6
    assert spark.read.parquet(f"{run}/bad").count() == 2


def test_many_small_export_files_share_a_batch(spark, run):
    for file in range(12):
        land_export(run, f"file_id={file}/part.txt", [file])
    stream = jobs.export_file_stream(spark, f"{run}/landing/*", max_bytes_per_trigger=1_000_000)
    jobs.start_export_files(stream, f"{run}/records", f"{run}/bad", f"{run}/ck").awaitTermination()
    assert jobs.read_export_records(spark, f"{run}/records").count() == 12
    assert len([name for name in os.listdir(f"{run}/records") if name.startswith("batch=")]) == 1
