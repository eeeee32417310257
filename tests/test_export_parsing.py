"""Parsing CSV export files delivered as raw lines, in both dialects."""

from __future__ import annotations

import csv
import io
import random

import duckdb

from qalam.plans import exports
from qalam.sources.export import NA_MARKERS, malformed_records, parse_lines_default, parse_records, valid_records

# A small export file, made up for the test: quoted commas, doubled quotes, markers,
# a quoted line break, a truncated record, a blank line and Windows line ends.
FILE = [
    "﻿pair_id,image_id,caption_en,caption_ar\r",
    '1,10,"x, y",p\r',
    '2,10,"say ""hi"", ok",q\r',
    "3,10,NA,r\r",
    "4,10,,s\r",
    '5,10,"",t\r',
    '6,10,"two\r',
    'lines",u\r',
    "7,10,truncated\r",
    "\r",
    "x8,10,bad id,v\r",
]


def lines_df(spark, files):
    rows = [(fid, i + 1, v) for fid, lines in files.items() for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, "file_id BIGINT, line_no INT, value STRING")


def test_standard_dialect(spark):
    parsed = parse_records(lines_df(spark, {1: FILE}))
    good = {r["line_no"]: (r["pair_id"], r["caption_en"], r["caption_ar"]) for r in valid_records(parsed).collect()}
    assert good == {
        2: (1, "x, y", "p"),
        3: (2, 'say "hi", ok', "q"),
        4: (3, None, "r"),
        5: (4, None, "s"),
        6: (5, None, "t"),
        7: (6, "two\nlines", "u"),
    }
    bad = {r["line_no"]: r["reason"] for r in malformed_records(parsed).collect()}
    assert bad == {9: "field_count", 11: "non_integer_id"}


def test_default_dialect(spark):
    rows = {r["line_no"]: r for r in parse_lines_default(lines_df(spark, {1: FILE})).collect()}
    assert rows[4]["caption_en"] == "NA"
    assert rows[5]["caption_en"] is None
    assert rows[7]["caption_en"] != "two\nlines" and 8 in rows
    assert 10 not in rows and 1 not in rows


def brute_force_records(lines: list[tuple[int, int, str]]) -> list[tuple]:
    files: dict[int, list[str]] = {}
    for fid, _, value in sorted(lines):
        files.setdefault(fid, []).append(value)
    out = []
    for fid, values in files.items():
        values = [v[:-1] if v.endswith("\r") else v for v in values]
        if values and values[0].startswith("﻿"):
            values[0] = values[0][1:]
        reader = csv.reader(io.StringIO("\n".join(values), newline=""), strict=False)
        previous = 0
        for i, rec in enumerate(reader):
            start, previous = previous + 1, reader.line_num
            if i == 0 or rec == []:
                continue
            fields = [None if f in NA_MARKERS else f for f in rec]
            if len(rec) == 4 and all(f is not None and f.lstrip("+-").isdigit() for f in fields[:2]):
                out.append((fid, start, int(fields[0]), int(fields[1]), fields[2], fields[3]))
    return sorted(out)


def test_matches_python_csv_on_export_tables(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        base = data_dir / folder
        lines = duckdb.sql(f"SELECT * FROM read_parquet('{base}/caption_export_lines.parquet')").fetchall()
        got = sorted(tuple(r) for r in exports.export_csv_records(spark, str(base)).collect())
        assert got == brute_force_records(lines)


def test_one_file_spread_over_many_slices(spark):
    # One large file in many range slices: record numbering must carry across slices.
    big = ["pair_id,image_id,caption_en,caption_ar"]
    for i in range(1, 400):
        big += [f'{i},{i},"line one\nline two",ar {i}'] if i % 7 == 0 else [f"{i},{i},en {i},ar {i}"]
    flat = "\n".join(big).split("\n")
    df = lines_df(spark, {5: flat, 6: flat[:50]}).repartition(16)
    got = sorted(tuple(r) for r in valid_records(parse_records(df)).collect())
    expected = brute_force_records([(5, i + 1, v) for i, v in enumerate(flat)] +
                                   [(6, i + 1, v) for i, v in enumerate(flat[:50])])
    assert got == expected


def test_standard_and_default_readers_on_files(spark, scratch):
    from qalam.sources.csv import read_caption_csv, read_csv_standard

    path = scratch / "dialects.csv"
    # a made-up file with quoted commas, doubled quotes, markers and a quoted line break
    path.write_text('id,caption_en,caption_ar\n1,"x, y",p\n2,"say ""hi"", ok",q\n3,NA,r\n4,,s\n5,"",t\n6,"two\nlines",u\n',
                    encoding="utf-8")
    std = {r["id"]: r["caption_en"] for r in read_csv_standard(spark, str(path)).collect()}
    assert std == {"1": "x, y", "2": 'say "hi", ok', "3": None, "4": None, "5": None, "6": "two\nlines"}
    default = read_caption_csv(spark, str(path)).collect()
    a = [r["caption_en"] for r in default]
    assert "NA" in a and "two\nlines" not in a and len(default) == 7


def test_random_multiline_files_over_many_slices(spark):
    rng = random.Random(11)
    files = {}
    for fid in (21, 22, 23):
        lines = ["pair_id,image_id,caption_en,caption_ar"]
        for i in range(1, 300):
            # made-up captions: some quoted with line breaks, doubled quotes or commas
            en = rng.choice(["plain", '"a, b"', '"line\none"', '"say ""x""\nand\nmore"', "", '""', "NA"])
            ar = rng.choice(["كلب", '"قطة\nسجادة"', "N/A"])
            lines += f"{i},{rng.randint(1, 9)},{en},{ar}".split("\n")
            if rng.random() < 0.05:
                lines.append("")
        files[fid] = lines
    df = lines_df(spark, files).repartition(24)
    got = sorted(tuple(r) for r in valid_records(parse_records(df)).collect())
    expected = brute_force_records([(fid, i + 1, v) for fid, ls in files.items() for i, v in enumerate(ls)])
    assert got == expected and len(expected) == 3 * 299


def test_stray_and_unclosed_quotes(spark):
    # made-up lines: quotes inside unquoted fields, some beside quoted fields with line breaks
    head = "pair_id,image_id,caption_en,caption_ar"
    rng = random.Random(5)
    stray = [head]
    for i in range(1, 300):
        en = rng.choice(['6" nail', 'a "b" c', '"x\ny"', '"say ""x"""', 'end"', "plain", '"a\n""\n"'])
        stray += f'{i},1,{en},{rng.choice(["ar", "5"" x", chr(34) + "p" + chr(10) + "q" + chr(34)])}'.split("\n")
    unclosed = [head, "1,1,a,b", '2,1,"c,d', "3,1,e,f", "4,1,g,h"]
    parsed = parse_records(lines_df(spark, {1: stray, 2: unclosed}).repartition(12)).cache()
    got = sorted(tuple(r) for r in valid_records(parsed).collect())
    assert got == brute_force_records([(1, i + 1, v) for i, v in enumerate(stray)]) + [(2, 2, 1, 1, "a", "b")]
    assert len(got) == 300
    bad = sorted(tuple(r) for r in malformed_records(parsed).collect())
    assert bad == [(2, n, unclosed[n - 1], "unclosed_quote") for n in (3, 4, 5)]
