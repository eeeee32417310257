"""Topics of captions: how well they part the captions, and their words."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from qalam import jobs
from qalam.plans.topics import caption_topics, captions_with_topics
from tests.helpers import write_caption_pairs

SUBJECTS = [("dog park ball", "كلب حديقة كرة"), ("boat sea fish", "قارب بحر سمك"), ("snow hill ski", "ثلج تل تزلج"),
            ("cake plate tea", "كعكة صحن شاي")]


def test_pairs_lie_next_to_their_own_topic(spark, data_dir):
    rows = captions_with_topics(spark, str(data_dir / "sf0.01")).collect()
    assert {row["topic"] for row in rows} == set(range(1, 11))
    holding, n = Counter(word for row in rows for word in set(row["terms"])), len(rows)
    means, sizes, vectors = defaultdict(Counter), Counter(), []
    for row in rows:
        weights = {word: times * (math.log((n + 1) / (holding[word] + 1)) + 1) for word, times in Counter(row["terms"]).items()}
        length = math.sqrt(sum(weight * weight for weight in weights.values()))
        vectors.append({word: weight / length for word, weight in weights.items()})
        for topic in (row["topic"], "all"):
            means[topic].update(vectors[-1])
            sizes[topic] += 1
    means = {topic: {word: total / sizes[topic] for word, total in mean.items()} for topic, mean in means.items()}
    squares = {topic: sum(x * x for x in mean.values()) for topic, mean in means.items()}

    def distance(vector, topic):
        return 1 + squares[topic] - 2 * sum(x * means[topic].get(word, 0) for word, x in vector.items())

    own = [distance(vector, row["topic"]) for row, vector in zip(rows, vectors, strict=True)]
    nearest = [min(distance(vector, topic) for topic in range(1, 11)) for vector in vectors]
    assert sum(a <= b + 1e-9 for a, b in zip(own, nearest, strict=True)) >= 0.9 * n
    assert sum(own) <= 0.98 * sum(distance(vector, "all") for vector in vectors)


def test_heaviest_words(spark, scratch):
    # made-up captions of four subjects; every subject falls into topics of its own
    pairs = [(i, f"{SUBJECTS[i % 4][0]} {SUBJECTS[i % 4][0].split()[i % 3]}", SUBJECTS[i % 4][1]) for i in range(80)]
    base = write_caption_pairs(spark, scratch / "subjects", [*pairs, (100, "the", ""), (101, "dog", None)])
    topics, words = str(scratch / "topics"), str(scratch / "topic-words")
    jobs.write_topics(captions_with_topics(spark, base), topics, words)
    written = {row["pair_id"]: row["topic"] for row in spark.read.parquet(topics).collect()}
    assert sorted(written) == list(range(80)) and set(written.values()) <= set(range(1, 11))
    found = defaultdict(set)
    for row in spark.read.parquet(words).collect():
        found[row["topic"], row["lang"]].add(row["word"])
    for topic in set(written.values()):
        assert any(found[topic, "en"] <= set(en.split()) and found[topic, "ar"] == set(ar.split()) for en, ar in SUBJECTS)


def test_no_captions(spark, scratch):
    base = write_caption_pairs(spark, scratch / "wordless", [(1, "the", "")])
    assert caption_topics(spark, base).count() == 0
