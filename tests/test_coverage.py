"""Coverage totals from stored summaries, compared with counting pairs."""

from __future__ import annotations

from collections import defaultdict

from qalam.operators import coverage
from qalam.plans import quality


def test_summaries_of_two_periods_give_the_totals_of_both(spark, data_dir, scratch):
    base = str(data_dir / "sf0.01")
    current = quality.current_captions(spark, base)
    early = current["created_at"] < "2025-03-10"
    for name, rows in (("early", current.where(early)), ("late", current.where(~early))):
        coverage.summarise(rows).write.parquet(f"{scratch}/coverage/{name}")
    stored = [spark.read.parquet(f"{scratch}/coverage/{name}") for name in ("early", "late")]
    totals = {tuple(row)[:3]: row for row in coverage.cube(coverage.merge_summaries(*stored)).collect()}

    groups = defaultdict(list)
    for row in current.collect():
        values = (row["collection_id"], row["translation"] or "unknown", row["created_at"].date().replace(day=1))
        for subset in range(8):
            groups[tuple(value if subset >> i & 1 else None for i, value in enumerate(values))].append(row)
    assert set(totals) == set(groups)
    for key, rows in groups.items():
        found = totals[key]
        assert found["pairs"] == len(rows)
        assert found["complete_pairs"] == sum(None not in (row["caption_en"], row["caption_ar"]) for row in rows)
        for name, column in (("images", "image_id"), ("annotators", "annotator_id")):
            exact = len({row[column] for row in rows} - {None})
            assert abs(found[name] - exact) <= max(1, 0.05 * exact)
    assert sorted(map(tuple, quality.coverage_cube(spark, base).collect()), key=repr) == sorted(map(tuple, totals.values()), key=repr)
