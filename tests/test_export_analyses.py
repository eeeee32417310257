"""Values of the analyses of export files, compared with Python's own CSV reader."""

from __future__ import annotations

import csv
import io
import math
import re
from collections import Counter, defaultdict

import pytest

from qalam.functions.text import clean_text
from qalam.plans import exports, quality
from qalam.sources.export import HEADER, NA_MARKERS


@pytest.fixture(scope="module")
def base(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def files(spark, base):
    """Lines of each export file in order, without carriage returns and byte-order marks."""
    lines = defaultdict(list)
    for row in spark.read.parquet(f"{base}/caption_export_lines.parquet").orderBy("file_id", "line_no").collect():
        lines[row["file_id"]].append(row["value"].removesuffix("\r"))
    return {i: [values[0].removeprefix("\ufeff"), *values[1:]] for i, values in lines.items()}


@pytest.fixture(scope="module")
def records(files):
    """(English, Arabic) captions of all records, with the ids where these are integers; missing ones are None."""
    found = []
    for values in files.values():
        for row in list(csv.reader(io.StringIO("\n".join(values), newline="")))[1:]:
            fields = [None if field in NA_MARKERS else field for field in row]
            if fields:
                found.append(fields + [None] * (4 - len(fields)))
    return found


def mean(values):
    return pytest.approx(sum(values) / len(values))


def test_mean_lengths_of_the_standard_dialect(spark, base, records):
    both = [(en, ar) for _, _, en, ar in records if en is not None and ar is not None]
    row = exports.mean_length_whitespace_export(spark, base).first()
    assert row["avg_length_en"] == mean([len(en.split()) for en, _ in both])
    assert row["avg_length_ar"] == mean([len(ar.split()) for _, ar in both])


def test_default_dialect_takes_every_line_for_a_record(spark, base, files):
    rows = exports.export_csv_records_default(spark, base).collect()
    assert Counter(row["file_id"] for row in rows) == {i: sum(value != "" for value in values[1:]) for i, values in files.items()}
    plain = {(row["file_id"], row["line_no"]): row for row in rows}
    for i, values in files.items():
        for number, value in enumerate(values[1:], 2):
            if value and not set('"\\') & set(value) and value.count(",") == 3:
                assert [plain[i, number][name] for name in HEADER] == [field or None for field in value.split(",")]
    both = [row for row in rows if row["caption_en"] is not None and row["caption_ar"] is not None]
    means = exports.mean_length_space_csv_default(spark, base).first()
    assert means["avg_length_en"] == mean([len(row["caption_en"].split(" ")) for row in both])
    assert means["avg_length_ar"] == mean([len(row["caption_ar"].split(" ")) for row in both])


def test_overlap_with_the_store(spark, base):
    cleaned = defaultdict(list)
    for row in quality.clean_captions(spark, base).where("clean_en is not null and clean_ar is not null").collect():
        cleaned[row["clean_en"], row["clean_ar"]].append(row["pair_id"])
    parsed = exports.export_csv_records(spark, base)
    wanted = Counter()
    for row in parsed.withColumns({"en": clean_text("caption_en"), "ar": clean_text("caption_ar")}).collect():
        for pair_id in cleaned.get((row["en"], row["ar"]), []):
            wanted[row["file_id"], row["line_no"], row["pair_id"], pair_id] += 1
    assert Counter(map(tuple, exports.export_store_overlap(spark, base).collect())) == wanted


def test_weights_of_export_captions(spark, base):
    def terms(text):
        return re.findall(r"[^\W]{2,}", text.lower())

    complete = quality.complete_pairs(spark, base).collect()
    holding = Counter(term for row in complete for term in set(terms(row["caption_en"])))
    found = defaultdict(dict)
    for row in exports.export_tfidf_scores(spark, base).where("lang = 'en'").collect():
        found[row["file_id"], row["line_no"]][row["term"]] = row["weight"]
    checked = 0
    for row in exports.export_csv_records(spark, base).where("caption_en is not null").collect():
        if not row["caption_en"].isascii():
            continue  # Python's word characters differ there
        counts = {term: n for term, n in Counter(terms(row["caption_en"])).items() if term in holding}
        weights = {term: n * (math.log((len(complete) + 1) / (holding[term] + 1)) + 1) for term, n in counts.items()}
        length = math.sqrt(sum(weight ** 2 for weight in weights.values()))
        assert found[row["file_id"], row["line_no"]] == pytest.approx({term: weight / length for term, weight in weights.items()})
        checked += 1
    assert checked > 50
