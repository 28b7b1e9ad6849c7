"""The corpus pipeline as a whole, over tables made up for the test."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    draw = random.Random(4)
    vocabulary = [f"word{i}" for i in range(3000)]

    def prose(n):
        return " ".join(draw.choices(vocabulary, k=n))

    item = prose(40)
    texts = {i: prose(80) for i in range(60)}
    texts |= {i: f"{prose(30)} you filthy idiot {prose(5)}" for i in range(60, 90)}
    texts |= {100: texts[3], 101: texts[3] + " end", 102: f"{prose(20)} {item}", 103: None, 104: ""}
    texts |= {i: f"{texts[i]} write to someone{i}@example.org" for i in range(10, 60)}
    rows = [(i, text, "en", "web" if i % 2 else None, len(text or ""), "clash", "clash", 0.5) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, masked_text string, topic string, probability double")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(60 <= i < 90)) for i in range(85)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = docs
    left = []
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == docs.columns
        left.append({r.doc_id: r.text for r in kept.collect()})
    toxic, near, clean, masked, mixed = left
    assert not toxic.keys() & set(range(60, 90)) and toxic.keys() >= set(range(60))
    assert toxic.keys() - near.keys() == {100, 101}
    assert near.keys() - clean.keys() == {102}
    assert masked.keys() == clean.keys() and not any("@example.org" in (text or "") for text in masked.values())
    assert mixed and mixed.keys() < masked.keys()
