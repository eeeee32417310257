"""qalam: bilingual (English/Arabic) caption analytics on Spark.

Every job is a plain DataFrame transformation built from native Spark
expressions, so Catalyst can prune columns, push filters into the scan and
keep the text work inside whole-stage code generation.

Layout:

* ``qalam.functions``  Column -> Column helpers: cleaning, tokenizers, stop lists.
* ``qalam.sources``    table, CSV and text readers and the lossless CSV writer.
* ``qalam.operators``  DataFrame -> DataFrame building blocks (snapshot, ranking,
                       TF-IDF, similarity, sketches).
* ``qalam.plans``      the named analyses, each a function of (spark, base_dir).
* ``qalam.streaming``  Structured Streaming versions of the snapshot and reports.
"""

__version__ = "0.1.0"
