"""The manifest, the resampling and the packing of a collection, each against a plain Python version.

All texts here are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import jobs
from ledgerlens.llm.manifest import build_manifest, digest, fold
from ledgerlens.llm.packing import Plan, find_patterns, load_encoder, pack_documents
from ledgerlens.llm.ranking import number_rows
from ledgerlens.llm.resampling import batch_features, resample_to_target

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, document string, place int, ids int"


@pytest.fixture(scope="module")
def collection(spark, tmp_path_factory):
    """A folder of tables with one large source, odd texts and columns whose names the operators use themselves."""
    draw = random.Random(5)
    words = ["Alpha", "beta", "GAMMA", "ärger", "d4", "été", "x", "line\nbreak", "tab\tstop", "-", "😀"]
    rows = []
    for i in range(2300):
        text = " ".join(draw.choices(words, k=draw.choice([0, 3, 19, 20, 21, 60]))) if i != 7 else " ".join(draw.choices(words, k=9000))
        source = "big" if i % 3 else draw.choice([None, "", "é", "small", "z"])
        rows.append((i * 7 % 2300, None if i % 50 == 0 else text, "en" if i % 4 else None, source, len(text), "x", i, None))
    folder = str(tmp_path_factory.mktemp("collection"))
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.repartition(5).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "Beta x x beta"), (2, None), (3, "gamma!")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs.collect()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def sha(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return sha("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def plain_tree(nodes):
    """Root and proofs (siblings left and right, level by level) by rebuilding every level."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for start in runs:
            run = nodes[start : start + 3]
            for k in range(len(run)):
                for leaf in below[start + k]:
                    proofs[leaf].append((run[:k], run[k + 1 :]))
        nodes, below = [sha(nodes[s : s + 3]) for s in runs], [sum(below[s : s + 3], []) for s in runs]
    return nodes[0], proofs


def test_proofs_match_a_plain_tree(spark, collection):
    folder, rows = collection
    got = {r.doc_id: r for r in jobs.prove_documents(spark, folder).collect()}
    assert len(got) == len(rows)
    by_source = {}
    for r in sorted(rows, key=lambda r: r.doc_id):
        by_source.setdefault(r.source, []).append(r)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf_of(r.doc_id, r.source, r.lang, r.n_chars, r.text) for r in by_source[s]]) for s in names]
    root, above = plain_tree([tree[0] for tree in trees])
    for name, (subroot, proofs), top in zip(names, trees, above, strict=True):
        for r, proof in zip(by_source[name], proofs, strict=True):
            changed = r.text is not None and zlib.crc32(str(r.doc_id).encode()) % 2 == 0 and "\n" in r.text
            siblings = [x for left, right in [*proof, *top] for x in [*left, *right]]
            found = got[r.doc_id]
            assert (found.subroot, found.root, found.proof_sha256) == (subroot, root, sha(siblings))
            assert found.verified == (not changed) == (found.folded_root == root)


def test_small_and_repeated_leaves(spark, nothing):
    rows = [(1, "a"), (1, "a"), (None, "b"), (2, None)]
    leaves = spark.createDataFrame(rows, "id long, tree string").withColumn("leaf", digest(F.col("id"), F.col("tree")))
    found = build_manifest(leaves, "tree", "leaf", ["id"]).select("*", fold(F.col("document.leaf"), F.col("proof")).alias("folded")).collect()
    assert len(found) == 4 and all(r.folded == r.root for r in found)
    assert {r.document.tree: len(r.proof) for r in found} == {None: 1, "a": 2, "b": 1}
    assert build_manifest(nothing, "source", "text", ["doc_id"]).count() == 0


def test_a_large_group_is_numbered_in_order(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v"), F.when(F.col("id") % 5 == 0, F.lit("b")).alias("g"))
    found = number_rows(rows.repartition(6), ["g"], [F.col("v").desc()]).collect()
    for group in (None, "b"):
        values = [r.v for r in sorted((r for r in found if r.g == group), key=lambda r: r.place)]
        assert values == sorted(values, reverse=True)
        assert {(r.place >= 0, r.total) for r in found if r.g == group} == {(True, len(values))}


def plain_features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_features_do_not_cross_documents(longest):
    texts = ["A b\0c", None, "", "one", "é A", "..", "tail of it all"]
    words, owner, bucket = batch_features([t and t.encode() for t in texts], longest, 10_000)
    for i, text in enumerate(texts):
        n, runs = plain_features(text, longest)
        assert words[i] == n
        assert sorted(bucket[owner == i]) == sorted(zlib.crc32(run.encode()) % 10_000 for run in runs)


def test_resampling_matches_a_plain_version(spark, collection, nothing):
    folder, rows = collection
    got = {r.doc_id: r for r in jobs.resample_documents(spark, folder).collect()}
    runs = {r.doc_id: [zlib.crc32(x.encode()) % 10_000 for x in plain_features(r.text, 1)[1]] for r in rows}
    target = [zlib.crc32(x) % 10_000 for x in (b"beta", b"x", b"x", b"beta", b"gamma")]
    everything = [x for own in runs.values() for x in own]
    n, m = np.bincount(everything, minlength=10_000), np.bincount(target, minlength=10_000)
    gain = [math.floor(1000 * math.log((m[i] + 1) * (len(everything) + 10_000) / ((n[i] + 1) * (len(target) + 10_000)))) for i in range(10_000)]
    scores = {}
    for key, own in runs.items():
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        scores[key] = sum(gain[x] for x in own) + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
    order = sorted((k for k in runs if len(runs[k]) >= 20), key=lambda k: (-scores[k], k))
    ranks = {k: i + 1 for i, k in enumerate(order[: len(order) // 10])}
    assert {k: (r.n_features, r.score, r["rank"]) for k, r in got.items()} == {k: (len(runs[k]), scores[k], ranks.get(k)) for k in runs}
    assert resample_to_target(nothing, nothing).count() == 0


def test_patterns_fill_sequences_and_use_no_piece_twice():
    demand = np.bincount(np.random.default_rng(3).integers(1, 65, 4000), minlength=65)
    used = np.zeros(65, int)
    for pattern, times in find_patterns(demand):
        assert sum(length * n for length, n in pattern.items()) == 64
        for length, n in pattern.items():
            used[length] += n * times
    assert (used <= demand).all() and used.sum() > 0.9 * demand.sum()
    assert find_patterns(np.zeros(65, int)) == []


@pytest.mark.parametrize("lengths", [[64] * 3, [40] * 100, [1], [63, 1, 33], list(range(1, 65))])
def test_every_token_gets_one_place(lengths):
    demand = np.bincount(lengths, minlength=65)
    plan, filled = Plan(demand, find_patterns(demand)), {}
    for length in set(lengths):
        for rank in range(demand[length]):
            parts = plan.places(length, rank)
            assert [p[0] for p in parts] == [sum(p[1] for p in parts[:i]) for i in range(len(parts))]
            assert sum(p[1] for p in parts) == length
            for _, n, sequence, offset in parts:
                filled.setdefault(sequence, []).extend(range(offset, offset + n))
    assert sorted(filled) == list(range(len(filled)))
    sizes = [len(places) for places in filled.values()]
    assert all(sorted(places) == list(range(len(places))) for places in filled.values())
    assert all(size & (size - 1) == 0 for size in sizes) and sizes.count(64) == sum(lengths) // 64


def test_packed_documents_come_back_whole(spark, collection, nothing):
    folder, rows = collection
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {}
    for piece in jobs.pack_into_sequences(spark, folder).orderBy("start").collect():
        found.setdefault(piece.doc_id, []).append(piece)
    for r in rows:
        ids, at = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for piece in found[r.doc_id]:
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    assert pack_documents(nothing, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).count() == 0


def test_both_tokenizer_libraries_agree():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encoder = load_encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    characters = [chr(c) for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    texts = [f"a{c}b {c} {c}{c}1{c}" for c in characters] + ["  \n\n x", "a <|endoftext|> b", " " * 60000 + "x", "a" * 5000, "\n " * 40000, "b" + "\t" * 60000 + "x  y", "it's we'LL"]
    for text in texts:
        assert encoder.encode(text) == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
