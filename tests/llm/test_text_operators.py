"""Each operator on small tables built here, against plain Python or known results."""

import random

import numpy as np
import pytest

from ledgerlens.llm import personal_data
from ledgerlens.llm.boosting import chances, fit_trees
from ledgerlens.llm.components import components
from ledgerlens.llm.decontamination import find_benchmark_text
from ledgerlens.llm.embedding_dedup import near_vectors
from ledgerlens.llm.language_id import identify_language, learn_profiles, letter_runs
from ledgerlens.llm.license_scan import scan_licenses
from ledgerlens.llm.near_dedup import near_duplicates
from ledgerlens.llm.passage_dedup import remove_repeated_passages
from ledgerlens.llm.personal_data import find_personal_data, fit_proposals
from ledgerlens.llm.source_mixing import mix_sources
from ledgerlens.llm.toxicity import fit_toxicity, score_toxicity
from ledgerlens.llm.url_filter import judge_urls
from pyspark.sql import functions as F

ODD = [(900, None), (901, ""), (902, " \n"), (903, "!!!"), (904, "a " * 3000)]


def words(seed, n):
    draw = random.Random(seed)
    return [f"w{draw.randrange(10**6)}" for _ in range(n)]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)}


def test_repeated_passages_match_brute_force(documents):
    shared = words(0, 30)
    rows = [(i, " ".join(words(i, 25) + shared[: 15 + i] + words(-i, 5))) for i in range(1, 12)]
    rows += [(20, " ".join(shared + shared)), (21, " ".join(shared)), (21, " ".join(shared)), *ODD]
    seen, expected = {}, {}
    for key, text in sorted(set(rows), key=lambda x: x[0]):
        own = (text or "").split()
        gone = set()
        for i in range(len(own) - 19):
            if seen.setdefault(tuple(own[i : i + 20]), (key, i)) != (key, i):
                gone.update(range(i, i + 20))
        expected[key] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    got = remove_repeated_passages(documents(rows)).collect()
    assert len(got) == len(rows)
    assert {r.document: (r.n_words, r.n_removed, r.kept_text) for r in got} == expected


@pytest.mark.parametrize("slice_bytes", [1 << 20, 200])
def test_benchmark_text(documents, spark, slice_bytes):
    item, short = words(1, 20), ["tiny", "item"]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, "Tiny, ITEM!"), (2, "tiny item"), (3, None), (None, "lost id")], "item_id long, text string")
    rows = [(1, " ".join(words(2, 50) + item[3:17])), (2, " ".join(item[:12])), (3, "a tiny-item b"), (4, "found a lost id"), *ODD]
    got = {r.document.doc_id: r for r in find_benchmark_text(documents(rows), bench, slice_bytes=slice_bytes).collect()}
    assert (got[1].n_hit, got[1]["items"], got[1].contaminated) == (14, ["1"], True)
    assert got[2].n_hit == 0 and not got[2].contaminated
    assert (got[3].n_hit, got[3]["items"]) == (len(short), ["2"])
    assert (got[4].n_hit, got[4]["items"]) == (2, [])
    assert len(got) == len(rows) and not any(got[i].n_hit for i, _ in ODD)


def test_near_duplicates(documents):
    base = words(5, 300)
    edited = [*base[:100], "other", *base[101:]]
    half = base[:150] + words(6, 150)
    rows = [(i, " ".join(base)) for i in (5, 3, 9)] + [(4, " ".join(edited)), (7, " ".join(half)), (8, "two words"), (6, "Two words!"), *ODD]
    got = {r.doc_id: r.class_id for r in near_duplicates(documents(rows)).collect()}
    assert [got[i] for i in (3, 4, 5, 9)] == [3] * 4
    assert (got[7], got[6], got[8]) == (7, 6, 6)
    assert all(got[i] == i for i, _ in ODD)


def test_near_duplicates_of_one_text_that_differ_from_each_other(documents):
    base, draw = words(7, 300), random.Random(8)
    rows = [(0, " ".join(base))]
    for i in range(1, 1001):
        edited = list(base)
        for place in draw.sample(range(5, 295, 10), 6):
            edited[place] = f"new{i}x{place}"
        rows.append((i, " ".join(edited)))
    assert {r.class_id for r in near_duplicates(documents(rows)).collect()} == {0}


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(1)
    data = draw.normal(size=(60, 16))
    data[20:40] = data[:20] + draw.normal(scale=0.25, size=(20, 16))
    data[50] = data[3]
    rows = [(i, x.tolist()) for i, x in enumerate(data.astype(np.float32))]
    odd = [(90, None), (91, []), (92, [0.0] * 16), (93, [float("nan")] * 16), (94, [None] * 16)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    unit = np.array([x for _, x in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    np.fill_diagonal(links, False)
    low = np.arange(60)
    for _ in range(60):
        low = np.minimum(low, np.where(links, low[None, :], 99).min(axis=1))
    assert links.any()
    assert got == {i: (int(links[i].sum()), int(low[i])) for i in range(60)} | {i: (0, i) for i, _ in odd}


def test_languages(documents, spark):
    english, german = "the cat and the dog with this thing", "der hund und die katze mit nicht ein"
    rows = [(i, english if i % 2 else german) for i in range(20)]
    known = documents(rows).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "en").otherwise("de"))
    profiles = learn_profiles(known)
    got = {r.document.doc_id: r for r in identify_language(documents([(1, "the other thing"), (2, "nicht die katze"), (3, "12 !"), (4, "½ ² Ⅷ"), *ODD]), profiles).collect()}
    assert (got[1].lang_pred, got[2].lang_pred, got[3].lang_pred) == ("en", "de", "und")
    assert got[4].lang_pred == "und" and letter_runs("Ab½c d2e") == ["ab", "c", "d", "e"]
    assert all(0 <= r.score <= 1 for r in got.values()) and got[900].lang_pred == "und"
    assert {r.lang_pred for r in identify_language(documents(rows), {}).collect()} == {"und"}


def test_toxicity(documents, spark):
    # Labelled texts made up for this test.
    rows = [(i, " ".join(words(i, 20) + (["horrid"] if i % 4 == 0 else []))) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(5000, 1), (1, None)], "doc_id long, toxic int")
    model = fit_toxicity(documents(rows), labels)
    got = {r.document.doc_id: r for r in score_toxicity(documents([(1, "so Horrid"), (2, "so nice"), *ODD]), model).collect()}
    assert got[1].score > 0.5 > got[2].score and got[1].evidence[0].toxic == 1
    assert all(0 <= r.score < 0.5 for i, r in got.items() if i != 1)
    empty = fit_toxicity(documents(rows[:0]), labels)
    assert score_toxicity(documents(ODD), empty).count() == len(ODD)


def test_toxicity_beside_many_edited_copies(documents, spark):
    # Labelled texts made up for this test: one toxic text in 100 edited copies, and others with an insult.
    rows = [(i, " ".join(words(i, 20) + (["horrid"] if i % 4 == 0 else []))) for i in range(200)]
    rows += [(i, " ".join([*words(-1, 300), f"edit{i}"])) for i in range(200, 300)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0 or i >= 200)) for i, _ in rows], "doc_id long, toxic int")
    got = {r.document.doc_id: r.score for r in score_toxicity(documents([(1, "so Horrid"), (2, "so nice")]), fit_toxicity(documents(rows), labels)).collect()}
    assert got[1] > 0.5 > got[2]


def test_personal_data(documents):
    # Addresses and numbers made up for this test.
    text = "é me.x@mail.example.com, 10.0.0.1 or 300.1.1.1, 4111 1111 1111 1111, +1 (555) 010-9999"
    docs = documents([(1, text), (2, "@ 1.2 +1"), *ODD])
    got = {r.document.doc_id: r for r in find_personal_data(docs, fit_proposals(docs)).collect()}
    found = {(s.kind, text[s.start : s.end]) for s in got[1].spans if s.checked}
    assert found == {("email", "me.x@mail.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")}
    assert got[1].masked_text.startswith("é [EMAIL], [IP] or ") and got[900].masked_text is None and got[2].spans == []


def test_personal_data_learns_from_every_form_in_a_dense_corpus(documents):
    # Numbers made up for this test.
    rows = [(i, "card 4111 1111 1111 1111" if i % 2 else "part 1234567") for i in range(200)]
    assert fit_proposals(documents(rows)) is not None


def test_personal_data_learns_from_every_document(documents, monkeypatch):
    # Numbers made up for this test.
    learned = []
    monkeypatch.setattr(personal_data, "fit_trees", lambda features, truth, counts: learned.append(counts.sum()) or fit_trees(features, truth, counts))
    monkeypatch.setattr(personal_data, "chances", lambda trees, features: learned.append(len(features)) or chances(trees, features))
    rows = [(i, "card 4111 1111 1111 1111" if i % 2 else "part 1234567") for i in range(45_000)]
    assert fit_proposals(documents(rows)) is not None
    assert abs(learned[0] - 30_000) < 1_000 and learned[1] == 4


def test_long_keys_are_judged_whole():
    # A key made up for this test.
    key = "a" * 210 + "1" * 70
    ((kind, start, end, features, _),) = [x for x in personal_data.proposals(f"key={key}", []) if x[0] == "secret"]
    assert (kind, start, end, features[2]) == ("secret", 4, 284, 0.25)


def test_urls(spark):
    rules = spark.sql("SELECT * FROM VALUES ('com', '/', 'allow'), ('a.com', '/x/', 'block'), (NULL, '/', 'block') AS r(host, path, verdict)")
    urls = ["http://A.com/x/1?q", "http://w.a.com/x/", "http://a.com/y", "http://ba.com/x/", "http://a.com", "com/", None, "http://a.org/", "http://a.com/x/1?q"]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).collect()
    assert {r.document.page_id: (r.rule, r.verdict) for r in got} == dict(
        enumerate([("a.com/x/", "block")] * 2 + [("com/", "allow")] * 2 + [(None, "allow")] * 4 + [("a.com/x/", "block")])
    )


def test_licenses(documents):
    notice = "Permission is hereby granted, free of any charge, to a person obtaining a copy of this software and associated documentation files"
    rows = [(1, "The MIT License, or: mit license"), (2, notice), (3, "mit the license of the mit"), (4, "mit license"), (4, "mit license"), *ODD]
    got = [(r.document.doc_id, [(s.label, s.exact, s.start) for s in r.spans]) for r in scan_licenses(documents(rows)).collect()]
    assert len(got) == len(rows) and got.count((4, [("mit", True, 0)])) == 2
    assert dict(got)[1] == [("mit", True, 1), ("mit", True, 4)] and dict(got)[2] == [("mit", False, 0)] and dict(got)[3] == []


def test_licenses_by_later_clauses_and_short_lines(documents):
    kept = "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    rows = [(1, "Released under the BSD 3-Clause License"), (2, "Text: Licensed under CC BY 4.0."), (3, kept), (4, "Licensed under CC BY-SA 4.0"), (5, "General Public License 2.0")]
    got = {r.document.doc_id: {s.label for s in r.spans} for r in scan_licenses(documents(rows)).collect()}
    assert got == {1: {"bsd"}, 2: {"cc-by"}, 3: {"bsd"}, 4: {"cc-by-sa"}, 5: {"gpl"}}


def test_mixing_reaches_its_targets(documents, spark):
    docs = documents([(i, "x") for i in range(4000)] + ODD[:2])
    kinds = {"a": F.when(F.col("doc_id") % 4 == 0, "small").otherwise("large"), "b": F.when(F.col("doc_id") % 3 == 0, "p").otherwise("q")}
    goals = {"a": [("small", 0.5), ("large", 0.5), ("absent", 9.0)], "b": [("p", 0.4), ("q", 0.6)]}
    goals = {k: spark.createDataFrame(v, f"{k} string, target double") for k, v in goals.items()}
    mixed = mix_sources(docs, kinds, F.length("text"), share=0.4, targets=goals).cache()
    total = mixed.agg(F.sum("probability")).first()[0]
    assert total == pytest.approx(0.4 * 4000, rel=0.01)
    assert mixed.where("a = 'small'").agg(F.sum("probability")).first()[0] / total == pytest.approx(0.5, abs=0.01)
    assert mixed.where("b = 'p'").agg(F.sum("probability")).first()[0] / total == pytest.approx(0.4, abs=0.01)
    assert mixed.where("kept").count() == pytest.approx(1600, rel=0.1) and mixed.count() == 4002


def test_empty_tables(documents, spark):
    none = documents([])
    bench = spark.createDataFrame([], "item_id long, text string")
    assert remove_repeated_passages(none).count() == near_duplicates(none).count() == find_benchmark_text(none, bench).count() == 0
    assert find_benchmark_text(documents(ODD), bench).where("n_hit > 0").count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert scan_licenses(none).count() == mix_sources(none, {"a": F.col("score")}, F.length("text")).count() == 0
    assert find_personal_data(none, fit_proposals(none)).count() == identify_language(none, learn_profiles(none.withColumn("lang", F.lit("en")))).count() == 0
