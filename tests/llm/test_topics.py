"""Topics learned from words, and mixing by them, over texts made up for the test."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.jobs import mix
from ledgerlens.llm.topics import find_topics, fit_topics


@pytest.fixture(scope="module")
def collection(spark):
    """Two languages, each with a frequent and a rare topic; a topic's words make up a third of its texts."""
    draw = random.Random(1)
    rows = []
    for i in range(1200):
        lang, topic = ("en", "de")[i % 3 == 0], ("sea", "law")[i % 5 == 0]
        common = [f"{lang}{int(draw.paretovariate(0.8)) % 500}" for _ in range(80)]
        own = [f"{lang}{topic}{draw.randrange(60)}" for _ in range(40)]
        rows.append((i, " ".join(draw.sample(common + own, 120)), lang, topic))
    rows += [(2000, None, "en", "none"), (2001, "", None, "none"), (2002, "!!!", "en", "none"), (2003, "alone", None, "none"), (2003, "alone", None, "none")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, topic string").withColumn("source", F.lit(None).cast("string")).repartition(5).cache()


def test_texts_of_one_topic_stand_together(collection):
    found = find_topics(collection, fit_topics(collection)).collect()
    assert len(found) == collection.count()
    pairs = Counter((r.topic, r.document.topic) for r in found if r.document.doc_id < 2000)
    best = Counter()
    for (topic, _), n in pairs.items():
        best[topic] = max(best[topic], n)
    assert sum(best.values()) >= 0.97 * 1200
    assert {r.topic for r in found if r.document.doc_id in (2000, 2002)} == {"en 0"}
    assert all(r.topic.startswith(f"{r.document.lang or 'unknown'} ") for r in found)


def test_rare_topics_gain_and_no_row_is_lost(collection):
    mixed = mix(collection).cache()
    assert mixed.count() == collection.count()
    chance = {r.topic: r.p for r in mixed.groupBy("document.topic").agg(F.avg("probability").alias("p")).collect()}
    assert chance["law"] > 1.2 * chance["sea"] > 0
    share = mixed.agg(F.sum(F.col("probability") * F.col("tokens")) / F.sum("tokens")).first()[0]
    assert share == pytest.approx(0.5, abs=0.01)


def test_tables_without_words(collection):
    assert mix(collection.limit(0)).count() == 0
    assert mix(collection.where("doc_id in (2000, 2001, 2002)")).where("kept").count() == 0
