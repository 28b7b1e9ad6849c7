"""Language of a text by rank-order profiles of letter n-grams.

Each language's profile lists its most frequent runs of one to three letters by
rank. A document gets the same list, and the language whose profile has the
n-grams least out of place wins (Cavnar and Trenkle, 1994).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.rows import map_texts

#: Profile length, and the most documents of a language that its profile is learned from (about).
PROFILE_GRAMS, SAMPLE_DOCUMENTS = 300, 5000

_LETTERS = r"[^\W\d_]+"


def letter_runs(text: str) -> list[str]:
    """Runs of letters in lower case. Numerals such as `½` and `²` are no letters."""
    runs = re.findall(_LETTERS, text.lower())
    if runs and not "".join(runs).isalpha():  # the pattern lets such numerals pass
        runs = "".join(c if c.isalpha() else " " for c in " ".join(runs)).split()
    return runs


def gram_counts(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of one to three characters (21 bits each) of words with a blank at both ends, and their counts."""
    grams, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    for start in range(0, len(words), 100_000):  # a word is never cut, so parts add up to the whole
        part = f" {' '.join(words[start : start + 100_000])} ".encode("utf-32-le")
        c = np.frombuffer(part, "<u4").astype(np.uint64)
        letter = c != 32
        pairs = c[:-1] << np.uint64(21) | c[1:]
        triples = (pairs[:-1] << np.uint64(21) | c[2:])[letter[1:-1]]
        found, number = np.unique(np.concatenate([c[letter], pairs, triples]), return_counts=True)
        if len(grams):
            found, at = np.unique(np.concatenate([grams, found]), return_inverse=True)
            number = np.bincount(at, np.concatenate([counts, number])).astype(np.int64)
        grams, counts = found, number
    return grams, counts


def learn_profiles(docs: DataFrame, lang: str = "lang", id: str = "doc_id", text: str = "text") -> dict[str, list[int]]:
    """Each language's most frequent n-grams in order.

    Learned from about `SAMPLE_DOCUMENTS` documents of each language, chosen by
    a hash of the id. Rows without text or language teach nothing.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    # Only languages with many documents are thinned out. There are few of them, so no text is shuffled.
    large = known.groupBy("lang").count().where(F.col("count") > SAMPLE_DOCUMENTS)
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    thinned = draw * F.coalesce("count", F.lit(0)) < F.lit(1_000_000 * SAMPLE_DOCUMENTS)
    sample = known.join(F.broadcast(large), "lang", "left").where(thinned).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, dict[int, int]] = {}
        for batch in batches:
            for name, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total = totals.setdefault(name, {})
                for gram, n in zip(*(x.tolist() for x in gram_counts(letter_runs(words))), strict=True):
                    total[gram] = total.get(gram, 0) + n
        for name, total in totals.items():
            yield pa.RecordBatch.from_pydict(
                {"lang": [name] * len(total), "gram": pa.array(total, pa.int64()), "n": pa.array(total.values(), pa.int64())}
            )

    counts = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).where(F.col("place") <= PROFILE_GRAMS)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "place").toArrow().to_pylist():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`document` (the columns of a row, or those in `keep`), `lang_pred` and `score` for every row.

    The score, from 0 to 1, is the part of the second language's distance by
    which the first is closer. Texts that are null or have no letter are `und`
    with score 0, as is everything if no profile was learned. Of equally close
    languages the first in the alphabet wins.
    """
    names = sorted(profiles)
    grams = np.unique(np.array([g for name in names for g in profiles[name]], np.uint64))
    places = np.full((len(names), len(grams)), PROFILE_GRAMS, np.int64)
    for i, name in enumerate(names):
        places[i, np.searchsorted(grams, np.array(profiles[name], np.uint64))] = np.arange(len(profiles[name]))

    def one(data: bytes | None) -> tuple[str, float]:
        words = letter_runs(data.decode()) if data else []
        if not words or not names:
            return "und", 0.0
        own, counts = gram_counts(words)
        own = own[np.lexsort((own, -counts))[:PROFILE_GRAMS]]
        at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
        theirs = np.where(grams[at] == own, places[:, at], PROFILE_GRAMS)
        missing = theirs == PROFILE_GRAMS
        distances = np.where(missing, PROFILE_GRAMS, np.abs(theirs - np.arange(len(own)))).sum(axis=1)
        best = int(np.argmin(distances))
        next_best = min([int(d) for i, d in enumerate(distances) if i != best], default=PROFILE_GRAMS * len(own))
        return names[best], 1 - int(distances[best]) / next_best if next_best else 0.0

    return map_texts(docs, lambda texts: [one(x) for x in texts], "lang_pred string, score double", text, keep)
