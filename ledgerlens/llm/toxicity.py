"""Score texts for toxicity by their nearest labelled examples.

Examples and documents are TF-IDF vectors over all words that tell toxic from
other examples; the many others would drown them. The examples lie in an inverted index whose postings are cut
into blocks with their largest weights: blocks are searched in the order of the
best cosine they could hold, until none can beat the neighbours found, so the
neighbours are exact. Their votes, weighted by cosine, are turned into a
probability that was calibrated on the examples themselves, each one scored
without itself.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.rows import map_texts
from ledgerlens.llm.words import folded_words

#: The most labelled documents that become examples.
MAX_EXAMPLES = 20_000
#: Examples that calibrate the votes, at most.
MAX_CALIBRATED = 2_000
NEIGHBOURS, BLOCK = 15, 64


def _vector(words: list[bytes], vocabulary: dict[bytes, int], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers and unit-length TF-IDF weights."""
    found = Counter(filter(vocabulary.__contains__, words))
    numbers = np.array([vocabulary[w] for w in found], np.int64)
    weights = (1 + np.log(np.array(list(found.values()), float))) * idf[numbers] if len(found) else np.empty(0)
    return numbers, weights / np.sqrt((weights**2).sum()) if len(found) else weights


def block_index(vectors: list[tuple[np.ndarray, np.ndarray]], words: int) -> dict:
    """Postings by word, cut into cells of one block of examples each.

    Only cells with postings are kept: their numbers (word times blocks plus
    block), where they start, their largest weights, and each word's first cell.
    """
    blocks = -(-len(vectors) // BLOCK)
    word = np.concatenate([v[0] for v in vectors]) if vectors else np.empty(0, np.int64)
    example = np.repeat(np.arange(len(vectors)), [len(v[0]) for v in vectors])
    weight = np.concatenate([v[1] for v in vectors]) if vectors else np.empty(0)
    order = np.lexsort((example, word))
    word, example, weight = word[order], example[order], weight[order]
    cells, starts = np.unique(word * blocks + example // BLOCK, return_index=True)
    largest = np.maximum.reduceat(weight, starts) if len(cells) else weight
    first = np.searchsorted(cells, np.arange(words + 1) * blocks)
    starts = np.append(starts, len(word))
    return {"example": example, "weight": weight, "cells": cells, "starts": starts, "largest": largest, "first": first, "blocks": blocks}


def nearest(index: dict, numbers: np.ndarray, weights: np.ndarray, k: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
    """The k examples with the largest cosines above 0, and the cosines."""
    best, cosines = np.empty(0, np.int64), np.empty(0)
    if not len(numbers) or not index["blocks"]:
        return best, cosines
    cells, starts, blocks = index["cells"], index["starts"], index["blocks"]
    bounds = np.zeros(blocks)
    for low, high, weight in zip(index["first"][numbers].tolist(), index["first"][numbers + 1].tolist(), weights.tolist(), strict=True):
        bounds[cells[low:high] % blocks] += weight * index["largest"][low:high]
    for block in np.argsort(-bounds, kind="stable").tolist():
        if bounds[block] <= (cosines[-1] if len(cosines) == k else 0):
            break
        found = np.zeros(BLOCK)
        wanted = numbers * blocks + block
        at = np.minimum(np.searchsorted(cells, wanted), len(cells) - 1)
        held = cells[at] == wanted
        for low, high, weight in zip(starts[at[held]].tolist(), starts[at[held] + 1].tolist(), weights[held].tolist(), strict=True):
            found[index["example"][low:high] - block * BLOCK] += weight * index["weight"][low:high]
        if block == without // BLOCK:
            found[without % BLOCK] = 0
        at = np.flatnonzero(found > 0)
        best, cosines = np.concatenate([best, at + block * BLOCK]), np.concatenate([cosines, found[at]])
        order = np.lexsort((best, -cosines))[:k]
        best, cosines = best[order], cosines[order]
    return best, cosines


def _rising(votes: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing step function that fits the truth best: votes and probabilities."""
    values, at = np.unique(votes, return_inverse=True)
    groups: list[list[float]] = []  # sum, count, last vote
    for value, total, count in zip(values, np.bincount(at, truth), np.bincount(at), strict=True):
        groups.append([total, count, value])
        while len(groups) > 1 and groups[-2][0] * groups[-1][1] >= groups[-1][0] * groups[-2][1]:
            total, count, value = groups.pop()
            groups[-1] = [groups[-1][0] + total, groups[-1][1] + count, value]
    return np.array([g[2] for g in groups]), np.array([g[0] / g[1] for g in groups])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic") -> dict:
    """Examples from labelled documents (0 or 1), as plain data for `score_toxicity`.

    At most `MAX_EXAMPLES` labels are used, chosen by a hash of the id. A word
    enters the vectors if its counts among toxic and other examples differ by
    more than chance would make any word differ; equal texts are one example,
    so that a much copied text does not make its words telling. Null labels and labels without
    a document are ignored; of repeated labels the larger counts.
    """
    chosen = labels.where(F.col(label).isNotNull()).groupBy(F.col(id).alias("id")).agg(F.max(label).cast("int").alias("label"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("id")).limit(MAX_EXAMPLES))  # at most MAX_EXAMPLES short rows
    examples = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(chosen, "id")
    examples = examples.groupBy(F.xxhash64("text")).agg(F.min_by(F.struct("id", "text", "label"), "id").alias("x")).select("x.*").checkpoint()
    total, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()

    def distinct(texts: list[bytes | None]) -> list[tuple]:
        return [([w.decode() for w in set(folded_words(x))],) for x in texts]

    words = map_texts(examples, distinct, "words array<string>", keep=["label"]).select("document.label", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).where("n > 1")

    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    n, t = F.col("n").cast("double"), F.col("toxic").cast("double")
    rate = toxic / total if total else 0.0
    surprise = 2 * (part(t, n * rate) + part(n - t, n * (1 - rate)))
    told = counts.select("word", "n", surprise.alias("surprise"))
    by_chance = 2 * math.log(max(2, counts.count()))
    top = told.where(F.col("surprise") > by_chance).orderBy(F.desc("surprise"), "word").toArrow().to_pylist() if 0 < toxic < total else []
    vocabulary = {x["word"].encode(): i for i, x in enumerate(top)}
    idf = np.array([math.log((total + 1) / (x["n"] + 1)) + 1 for x in top])

    def reduced(texts: list[bytes | None]) -> list[tuple]:
        return [([w.decode() for w in folded_words(x) if w in vocabulary],) for x in texts]

    # Only words of the vectors come to the driver, for a bounded number of examples.
    rows = map_texts(examples, reduced, "words array<string>", keep=["id", "label"]).select("document.*", "words").toArrow().to_pylist()
    vectors = [(_vector([w.encode() for w in x["words"]], vocabulary, idf), x["id"], x["label"]) for x in rows]
    empty = [y for v, _, y in vectors if not len(v[0])]
    vectors = sorted((x for x in vectors if len(x[0][0])), key=lambda x: (int(x[0][0][np.argmax(x[0][1])]), x[1]))
    index = block_index([v for v, _, _ in vectors], len(vocabulary))
    truth = np.array([y for _, _, y in vectors], float)
    model = {"vocabulary": vocabulary, "idf": idf, "index": index, "truth": truth, "ids": [i for _, i, _ in vectors]}
    model["alone"] = (sum(empty) + rate) / (len(empty) + 1)
    asked = range(0, len(vectors), max(1, -(-len(vectors) // MAX_CALIBRATED)))
    votes = [_vote(truth, *nearest(index, *vectors[i][0], NEIGHBOURS, i)) for i in asked]
    told = np.array([v is not None for v in votes], bool)
    model["votes"], model["chances"] = _rising(np.array([v for v in votes if v is not None], float), truth[list(asked)][told]) if told.any() else (np.array([0.0, 1.0]),) * 2
    return model


def _vote(truth: np.ndarray, best: np.ndarray, cosines: np.ndarray) -> float | None:
    return float(cosines @ truth[best] / cosines.sum()) if len(best) else None


def score_toxicity(docs: DataFrame, model: dict, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`document` (the columns of a row, or those in `keep`), `score` and `evidence` for every row.

    The score, from 0 to 1, is the chance that the text would be labelled
    toxic; `evidence` lists its nearest examples with cosine and label. Texts
    that share no telling word with any example (null and empty ones too) get
    the rate of such examples.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: list[bytes | None]) -> list[tuple]:
        model, found = shared.value, []
        for words in map(folded_words, texts):
            best, cosines = nearest(model["index"], *_vector(words, model["vocabulary"], model["idf"]), NEIGHBOURS)
            vote = _vote(model["truth"], best, cosines)
            chance = model["alone"] if vote is None else float(np.interp(vote, model["votes"], model["chances"]))
            evidence = [{"id": model["ids"][i], "cosine": c, "toxic": int(model["truth"][i])} for i, c in zip(best.tolist(), cosines.tolist(), strict=True)]
            found.append((chance, evidence))
        return found

    return map_texts(docs, score, "score double, evidence array<struct<id:long,cosine:double,toxic:int>>", text, keep)
