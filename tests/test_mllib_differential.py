"""The relational corpus TF-IDF agrees with Spark MLlib's pipeline on the same pinned vocabulary."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import IDF, CountVectorizerModel, StopWordsRemover, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from qalam.functions.stopwords import stop_list
from qalam.plans import tfidf
from qalam.plans.base import complete


@pytest.mark.parametrize("lang,column,stop", [("en", "caption_en", "EN_LONG"), ("ar", "caption_ar", "AR_BASE")])
def test_matrix_mean_matches_mllib(spark, data_dir, lang, column, stop):
    base = str(data_dir / "sf0.01")
    docs = complete(spark, base)
    vocab = [r["term"] for r in tfidf.tfidf_vocabulary(spark, base).filter(F.col("lang") == lang)
             .orderBy("term_index").collect()]
    tokens = Tokenizer(inputCol=column, outputCol="tokens").transform(docs)
    kept = StopWordsRemover(inputCol="tokens", outputCol="kept", stopWords=list(stop_list(stop)),
                            locale="en_US").transform(tokens)
    tf = CountVectorizerModel.from_vocabulary(vocab, inputCol="kept", outputCol="tf").transform(kept)
    weighted = IDF(inputCol="tf", outputCol="w").fit(tf).transform(tf)
    mllib = weighted.select(F.explode(vector_to_array("w")).alias("x")).agg(F.avg("x")).first()[0]
    ours = tfidf.lexical_sophistication(spark, base).first()[f"avg_tfidf_{lang}"]
    assert ours == pytest.approx(mllib, rel=1e-9)
