"""Draw documents so that their words look like those of a target collection.

Runs of words are hashed into buckets. How much more frequent a bucket is in the
target than in the collection is its gain; a document's weight is the sum over
its runs. Noise of a Gumbel distribution turns the highest sums of weight and
noise into a sample without replacement in which likelier documents are more frequent.

Texts are handled a batch at a time: joined with a separator between them, one
regular expression finds the words of all, and the documents' offsets tell which
runs would cross from one document into the next.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.ranking import number_rows
from ledgerlens.llm.rows import map_texts

BUCKETS = 10_000

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Stands in no word, so that no word reaches from one text into the next.
_SEPARATOR = b"\0"


def batch_features(texts: list[bytes | None], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, and the text and the bucket of every run of 1 to `longest` words.

    A run's words are lower-cased (A-Z) and joined by one space; its bucket is the CRC-32 modulo `buckets`.
    """
    texts = [text or b"" for text in texts]
    starts = np.cumsum([0, *[len(text) + len(_SEPARATOR) for text in texts[:-1]]])
    found = [(match.start(), match[0]) for match in _WORD.finditer(_SEPARATOR.join(texts).translate(_LOWER))]
    places, words = zip(*found, strict=True) if found else ((), ())
    owner = np.searchsorted(starts, np.array(places, np.int64), side="right") - 1
    sums = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    owners, all_sums = [owner], [sums]
    spaced = [b" " + word for word in words] if longest > 1 else []
    for length in range(2, longest + 1):
        sums = np.fromiter(map(zlib.crc32, spaced[length - 1 :], sums.tolist()), np.int64, max(0, len(words) - length + 1))
        inside = owner[: len(sums)] == owner[length - 1 :]
        owners.append(owner[: len(sums)][inside])
        all_sums.append(sums[inside])
    return np.bincount(owner, minlength=len(texts)), np.concatenate(owners), np.concatenate(all_sums) % buckets


def count_buckets(docs: DataFrame, text: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                texts = batch.column(0).slice(start, 1000).cast(pa.binary()).to_pylist()
                total += np.bincount(batch_features(texts, longest, buckets)[2], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = docs.select(F.col(text)).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for row in found:
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold logarithm, rounded down, of each bucket's share in the target over that in the source (each count plus one)."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    ratios = ((t + 1.0) * all_source / ((s + 1.0) * all_target) for s, t in zip(source.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """A thousandfold draw of a Gumbel distribution, rounded down, fixed by `key` and `seed`."""
    word = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")).cast("binary"), 256), 1, 8)
    uniform = (F.conv(word, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def resample_to_target(
    docs: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
    share: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = BUCKETS,
    seed: int = 2024,
    keep: list[str] | None = None,
) -> DataFrame:
    """Draw `share` percent of the documents with `least_words` words or more, those like `target` with higher chances.

    Returns for every document: `document` (its columns, or those in `keep`),
    `n_features`, `weight`, `score` (weight and noise) and `rank` (from 1 for the
    highest score, ties to the smaller key; null if not drawn).

    Null and empty texts have no words, weigh 0 and are never drawn, as all
    documents with too few words. A null key gets no noise and the score of its
    weight. Repeated rows are drawn one by one. An empty target makes every
    bucket's gain follow from the collection alone; an empty table has no rows.
    """
    gains = bucket_gains(count_buckets(docs, text, longest, buckets), count_buckets(target, target_text, longest, buckets))

    def weigh(texts: list[bytes | None]) -> list[tuple]:
        words, owner, bucket = batch_features(texts, longest, buckets)
        # Floats hold these sums exactly: they stay far below 2 ** 53.
        weight = np.bincount(owner, gains[bucket], len(texts)).astype(np.int64)
        return list(zip(words.tolist(), np.bincount(owner, minlength=len(texts)).tolist(), weight.tolist(), strict=True))

    keep = docs.columns if keep is None else keep
    weighed = map_texts(docs, weigh, "n_words long, n_features long, weight long", text, list(dict.fromkeys([*keep, key])))
    own_key = F.col(f"document.`{key}`")
    scored = weighed.select(
        "document",
        (F.col("n_words") >= least_words).alias("eligible"),
        "n_features",
        "weight",
        (F.col("weight") + F.coalesce(gumbel_noise(own_key, seed), F.lit(0))).alias("score"),
    )
    placed = number_rows(scored, ["eligible"], [F.col("score").desc(), own_key.asc_nulls_last(), F.col("weight"), F.col("n_features")])
    drawn = F.col("eligible") & (F.col("place") < F.floor(share * F.col("total") / 100))
    document = F.struct(*[F.col(f"document.`{c}`") for c in keep]).alias("document")
    return placed.select(document, "n_features", "weight", "score", F.when(drawn, F.col("place") + 1).alias("rank"))
