"""Find passages of evaluation texts inside training documents.

The windows (runs of 13 words) of the evaluation texts form a hash set that is
broadcast; each document is scanned once, where it lies, so nothing of the
training text is shuffled. A hit counts only after its words were compared.

The broadcast is bounded: evaluation texts over `slice_bytes` are split by item
and scanned slice by slice; the hits of a document are then merged.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.rows import map_texts
from ledgerlens.llm.words import folded_words, row_hashes, window_hashes

SLICE_BYTES = 4 << 20


def window_index(items: list[tuple[str | None, str | None]], width: int) -> tuple[dict, dict]:
    """Numbers of the words of some items (id, text), and their windows by length: sorted hashes, words, owners."""
    vocabulary: dict[bytes, int] = {}
    found: dict[int, dict[tuple, set]] = {}
    for item, text in items:
        words = folded_words((text or "").encode())
        numbers = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words]
        length = min(width, len(numbers))
        for start in range(len(numbers) - length + 1 if length else 0):
            found.setdefault(length, {}).setdefault(tuple(numbers[start : start + length]), set()).add(item)
    lengths = {}
    for length, windows in found.items():
        tokens = np.array(list(windows), np.uint64)
        hashes, owners = row_hashes(tokens), [{i for i in items if i is not None} for items in windows.values()]
        order = np.argsort(hashes)
        lengths[length] = (hashes[order], tokens[order], [owners[k] for k in order])
    return vocabulary, lengths


def scan_words(words: list[bytes], vocabulary: dict, lengths: dict) -> tuple[np.ndarray, set]:
    """Which words stand in a window of an item, and the items."""
    get = vocabulary.get
    tokens = np.array([get(word, 0) for word in words], np.uint64)
    hit, items = np.zeros(len(words), bool), set()
    for length, (hashes, windows, owners) in lengths.items():
        if np.count_nonzero(tokens) < length:
            continue
        own = window_hashes(tokens, length)
        low = np.searchsorted(hashes, own)
        for start in np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == own):
            at = low[start]
            while at < len(hashes) and hashes[at] == own[start]:
                if np.array_equal(windows[at], tokens[start : start + length]):
                    hit[start : start + length] = True
                    items.update(owners[at])
                at += 1
    return hit, items


def _spans(hit: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).tolist()
    return [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    keep: list[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Documents with the words that also stand in evaluation items.

    Words are runs of letters and digits, A-Z in lower case. A window is
    `window` consecutive words of an item; a shorter item is one window.
    Returns for each document: `document` (its columns, or those in `keep`),
    `n_words`, `n_hit` (words inside any occurrence of a window), `items` (ids,
    as sorted strings, whose windows occur), `spans` (intervals of hit words,
    end exclusive) and `contaminated` (at least a twentieth of the words are
    hit).

    Null and empty texts have no words and are clean. Items without words never
    match; an item without an id hits words but is not listed; repeated items
    count once. Rows of `docs` are judged one by one, repeated ones too.
    """
    spark = docs.sparkSession
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length(item_text)), F.lit(0))).first()[0]
    slices = max(1, -(-size // slice_bytes))
    part = F.pmod(F.xxhash64(F.col(item_text)), F.lit(slices))
    result = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"
    if slices > 1:
        docs = docs.withColumn("_row", F.monotonically_increasing_id())

    def scanned(k: int) -> DataFrame:
        rows = benchmark.where(part == k).select(F.col(item_id).cast("string"), F.col(item_text)).toArrow().to_pylist()
        index = spark.sparkContext.broadcast(window_index([tuple(x.values()) for x in rows], window))

        def scan(texts: list[bytes | None]) -> list[tuple]:
            found = []
            for words in map(folded_words, texts):
                hit, items = scan_words(words, *index.value)
                found.append((len(words), _spans(hit), sorted(items)))
            return found

        kept = keep if keep is None or slices == 1 else [*keep, "_row"]
        return map_texts(docs, scan, result, text, kept)

    found = scanned(0)
    if slices > 1:
        for k in range(1, slices):
            more = scanned(k).where(F.size("spans") > 0)
            found = found.unionByName(more)
        found = found.groupBy(F.col("document._row").alias("_row")).agg(
            F.first("document").dropFields("_row").alias("document"),
            F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("spans")).alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
        places = F.flatten(F.transform("spans", lambda x: F.sequence(x.start, x.end - 1)))
        hit = F.size(F.array_distinct(places)).cast("long")
    else:
        hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x.end - x.start)
    return found.select("document", "n_words", hit.alias("n_hit"), "items", "spans").withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    )
