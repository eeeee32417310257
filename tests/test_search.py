"""Looking words up in the written search index."""

from __future__ import annotations

from qalam.operators.search import look_up, search, write_index
from qalam.plans.search import image_search_index
from tests.helpers import files_read, rows_of


def test_a_lookup_reads_few_files(spark, data_dir, scratch):
    index = image_search_index(spark, str(data_dir / "sf0.01"))
    folder = str(scratch / "image-index")
    write_index(index, "image_id", folder, bucket_entries=500)
    written = spark.read.parquet(f"{folder}/postings")
    assert rows_of(written.drop("bucket")) == rows_of(index)
    words = [row["word"] for row in index.where("lang = 'en'").select("word").distinct().orderBy("word").limit(20).collect()]
    for word in [*words, "no-such-word"]:
        found = look_up(spark, folder, "en", word)
        assert rows_of(found) == rows_of(index.where((index["lang"] == "en") & (index["word"] == word)))
        assert files_read(found) * 10 < len(written.inputFiles())


def test_search_adds_up_weights(spark, scratch):
    postings = spark.createDataFrame(
        [("en", "dog", 1, 1, 2.0), ("en", "dog", 2, 1, 1.0), ("en", "red", 2, 1, 1.5), ("ar", "كلب", 3, 1, 2.0)],
        "lang string, word string, image_id long, frequency long, weight double")
    folder = str(scratch / "small-index")
    write_index(postings, "image_id", folder)
    found = search(spark, folder, "image_id", {"en": ["dog", "red", "dog"], "ar": ["كلب"]}, k=2)
    assert [tuple(row) for row in found.collect()] == [(2, 2.5), (1, 2.0)]
