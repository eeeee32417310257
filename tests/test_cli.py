"""The command line, run in-process against the test session."""

from __future__ import annotations

import shutil
import uuid

import pytest

from qalam.__main__ import main
from tests.helpers import rows_of


@pytest.fixture()
def out(scratch):
    return scratch / f"cli-{uuid.uuid4().hex}"


def test_run_and_snapshot(spark, data_dir, out):
    base = str(data_dir / "sf0.001")
    assert main(["run", "keywords_raw", "--input", base, "--output", str(out / "kw")]) == 0
    assert spark.read.parquet(str(out / "kw")).count() == 20
    assert main(["snapshot", "--input", base, "--output", str(out / "snap")]) == 0
    with pytest.raises(Exception):
        main(["snapshot", "--input", base, "--output", str(out / "snap")])
    assert main(["snapshot", "--input", base, "--output", str(out / "snap"), "--overwrite"]) == 0


def test_stream_and_result(spark, data_dir, out):
    landing = out / "landing"
    landing.mkdir(parents=True)
    shutil.copy(data_dir / "sf0.001" / "caption_pairs.parquet", landing / "batch-0.parquet")
    assert main(["stream", "mean-lengths", "--landing", str(landing), "--output", str(out / "len"),
                 "--checkpoint", str(out / "ck")]) == 0
    assert main(["stream-result", "mean-lengths", "--output", str(out / "len"), "--to", str(out / "table")]) == 0
    from qalam.plans import streams

    assert rows_of(spark.read.parquet(str(out / "table"))) == rows_of(
        streams.mean_length_stream(spark, str(data_dir / "sf0.001")))
