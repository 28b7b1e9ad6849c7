"""Near duplicates by order MinHash, verified by banded alignment.

A document is a sequence of shingles (five consecutive words), each labelled
with how often it came before. A sketch takes the labelled shingles with the
smallest hashes under one random order and keeps them in the order of the
text; two documents agree in it when they share those shingles in that order,
which follows edit similarity rather than plain overlap. Documents that agree
in any sketch are candidates. Candidates are aligned: the longest common
subsequence of their shingles within a band decides.

Equal texts are folded together first, so a text copied into a third of all
rows costs as much as one document from there on. Comparing all documents that
share a sketch would grow with the square of their number, so the first pass
compares them with one of them, another one for each sketch. The second pass
groups documents by two and by three sketches at once, which parts true copies
from texts that only share a common passage. They compare with several
documents, those first that have found copies already, and leave out those of
the same class.

What is then still apart gets an exact search. Two texts as similar as asked
must share one of their rarest shingles, so candidates that share one are
compared until each two of them are of one class or have been aligned. More and
more of them lead the comparisons, since most texts meet a copy early.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.rows import map_texts
from ledgerlens.llm.words import folded_words, mixed, window_hashes, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Documents that each group of the second pass is compared with.
LEADERS = 4
#: How many times more documents lead each further step of the exact search.
GROWTH = 16
#: Counters that all shingles share to tell common ones from rare ones. Their number sets the work, not the result.
COUNTERS = 1 << 20


def shingles(words: list[bytes], width: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the runs of `width` words (one run if there are fewer), each labelled with its occurrence."""
    if not words:
        return np.empty(0, np.uint64)
    found = window_hashes(word_hashes(words), min(width, len(words)))
    order = np.argsort(found, kind="stable")
    again = np.concatenate([[False], found[order][1:] == found[order][:-1]])
    if again.any():
        at = np.arange(len(found))
        count = np.empty(len(found), np.uint64)
        count[order] = at - np.maximum.accumulate(np.where(again, 0, at))
        found = mixed(found + count * np.uint64(0x9E3779B97F4A7C15))
    return found


def sketches(labelled: np.ndarray, number: int, taken: int) -> list[int]:
    """For each of `number` random orders: a hash of the `taken` smallest shingles in text order."""
    if not len(labelled):
        return []
    taken, result = min(taken, len(labelled)), []
    for seed in range(1, number + 1):
        ranks = mixed(labelled ^ np.uint64(seed * 0xD1B54A32D192ED03 & 0xFFFFFFFFFFFFFFFF))
        places = np.sort(np.argpartition(ranks, taken - 1)[:taken])
        result.append(xxhash.xxh3_64_intdigest(labelled[places].tobytes(), seed) - (1 << 63))
    return result


def aligned_similarity(a: np.ndarray, b: np.ndarray, threshold: float) -> float:
    """Shared shingles in common order over all shingles of both; 0 where it must be below `threshold`.

    Similar sequences have few unmatched shingles, which bounds how far a match
    can be off the diagonal; matches outside that band are left out. Labelled
    shingles are unique within a document, so the longest increasing run of
    matched places is the longest common subsequence.
    """
    total = len(a) + len(b)
    least = threshold * total / (1 + threshold)
    if min(len(a), len(b)) < least - 1e-9 or not total:
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= total - 2 * least + 1e-9
    i, j = i[near], j[near]
    if len(i) < least - 1e-9:
        return 0.0
    j = j[np.argsort(i)]
    if (np.diff(j) > 0).all():
        common = len(j)
    else:
        ends: list[int] = []
        for place in j.tolist():
            at = bisect_left(ends, place)
            ends[at : at + 1] = [place]
        common = len(ends)
    return common / (total - common)


def _proposed(texts: DataFrame, number: int, together: tuple[int, ...], leading: int) -> DataFrame:
    """Pairs (a, b) of each text (key, sketches, class, alone) with the leaders of its groups, unless of one class.

    A group agrees in so many neighbouring sketches as `together` lists. Its `leading` leaders are
    drawn by hash, from members that are not alone in their class if there are any.
    """
    groups = [F.xxhash64(F.lit(i), *[F.col("sketches")[(i + j) % number] for j in range(n)]) for n in together for i in range(number)]
    members = texts.select("key", "class", "alone", F.explode(F.array(*groups)).alias("group"))
    drawn = [F.min(F.struct("alone", F.xxhash64("key", "group", F.lit(i)).alias("rank"), "key", "class")) for i in range(leading)]
    groups = members.groupBy("group").agg(F.array_distinct(F.array(*drawn)).alias("leaders"), F.min("class").alias("low"), F.max("class").alias("high"))
    leaders = groups.where("low != high").select("group", F.explode("leaders").alias("leader"))
    compared = members.join(leaders, "group").where(F.col("class") != F.col("leader.class"))
    return compared.select(F.least("key", "leader.key").alias("a"), F.greatest("key", "leader.key").alias("b")).distinct()


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) whose shingles (`texts`: key, shingles) align."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(i).to_pylist() for i in (2, 3))
            good = [aligned_similarity(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4"), threshold) >= threshold for x, y in zip(a, b, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(good, pa.bool_()))

    left = texts.select(F.col("key").alias("a"), F.col("shingles").alias("of_a"))
    right = texts.select(F.col("key").alias("b"), F.col("shingles").alias("of_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b").mapInArrow(run, "a long, b long")


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of all texts fall on each counter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for packed in batch.column(0).to_pylist():
                np.add.at(total, np.frombuffer(packed, "<u4") % COUNTERS, 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    found = texts.select("shingles").mapInArrow(run, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    return counts


def _rarest(texts: DataFrame, share: float) -> DataFrame:
    """`key`, `size`, `place` and `shingle` for the rarest shingles of each text: `share` of them and one more.

    All texts order their shingles alike, by what the counters say of them and then by hash.
    """
    counts = texts.sparkSession.sparkContext.broadcast(_shingle_counts(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, packed in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                own = np.frombuffer(packed, "<u4")
                first = own[np.lexsort((own, counts.value[own % COUNTERS]))][: int(share * len(own) + 1e-9) + 1].astype(np.int64)
                columns = [np.full(len(first), key), np.full(len(first), len(own)), np.arange(len(first)), first]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key", "size", "place", "shingle"])

    return texts.select("key", "shingles").mapInArrow(run, "key long, size long, place long, shingle long")


def _all_linked(texts: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """`classes` (node, component) joined by every link among `texts` (key, shingles) that is still missing."""

    def named(rows: DataFrame) -> DataFrame:
        return rows.join(classes, F.col("key") == F.col("node"), "left").withColumn("class", F.coalesce("component", "key")).drop("node", "component")

    rare = _rarest(texts, 1 - threshold).checkpoint()
    # Texts that share one passage meet at each of its shingles. Of shingles with the same members (by two hashes of
    # the set) only the first in the common order counts: it is also the first that any two of them share.
    members = [F.bit_xor(F.xxhash64("key", F.lit(i))).alias(f"set_{i}") for i in range(2)]
    groups = named(rare).groupBy("shingle").agg(
        F.count("*").alias("members"), F.min("class").alias("low"), F.max("class").alias("high"), F.min_by("place", "key").alias("at"), *members
    )
    first = groups.where("low != high").groupBy("set_0", "set_1", "members").agg(F.min_by("shingle", "at").alias("shingle"))
    rank = F.pmod(F.xxhash64("key"), F.lit(1 << 40)) / (1 << 40) * F.col("members")
    apart = rare.join(first.select("shingle", "members"), "shingle").withColumn("rank", rank).checkpoint()
    largest = apart.agg(F.max("members")).first()[0] or 0
    low, high = 0, GROWTH
    while low < largest:
        members = named(apart)
        leaders = members.where((F.col("rank") >= low) & (F.col("rank") < high))
        leaders = leaders.select("shingle", *[F.col(c).alias(f"leading_{c}") for c in ("key", "size", "place", "class")])
        # If this is the first shingle that two texts share, they share no more than what follows in either.
        left = F.least(F.col("size") - F.col("place"), F.col("leading_size") - F.col("leading_place"))
        enough = left >= (F.col("size") + F.col("leading_size")) * (threshold / (1 + threshold)) - 1e-6
        met = members.join(leaders, "shingle").where((F.col("class") != F.col("leading_class")) & enough)
        pairs = met.select(F.least("key", "leading_key").alias("a"), F.greatest("key", "leading_key").alias("b")).distinct()
        links = _verified(pairs, texts, threshold).checkpoint()
        if not links.isEmpty():
            classes = components(classes.toDF("a", "b").union(links))
        low, high = high, high * GROWTH
    return classes


def near_duplicates(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    threshold: float = SIMILARITY,
    width: int = SHINGLE_WORDS,
    number: int = 16,
    taken: int = 3,
) -> DataFrame:
    """`id`, `class_id` (the smallest id of its class) and `kept` (id = class_id) for every row.

    A class is what links of similarity `threshold` or more connect: the share
    of five-word shingles that two documents have in common order. Texts with
    the same words, apart from case and punctuation, are always linked. Other
    links are sought among the texts that agree with any other one in a sketch,
    and all of those are found. A text that resembles a single other one by no
    more than the threshold agrees with it in none about once in 100,000 times.

    Documents without words (null, empty, punctuation only) stand alone, as do
    rows without an id, whose `class_id` is null and which are kept. Repeated
    rows of one id share its class. Ids are whole numbers.
    """

    def sketch(texts: list[bytes | None]) -> list[tuple]:
        rows = []
        for words in map(folded_words, texts):
            same = xxhash.xxh3_128_digest(b" ".join(words)) if words else None
            rows.append((same, sketches(shingles(words, width), number, taken)))
        return rows

    known = docs.select(F.col(id).cast("long").alias("key"), F.col(text).alias("text")).where("key is not null")
    sketched = map_texts(known, sketch, "same binary, sketches array<long>", keep=["key"])
    sketched = sketched.where("same is not null").select("document.key", "same", "sketches").checkpoint()
    texts = sketched.groupBy("same").agg(F.min("key").alias("key"), F.first("sketches").alias("sketches")).checkpoint()

    # Half of each hash is enough to align two texts: two of 1,000 shingles are confused in one of 8,000 texts.
    def sequence(texts: list[bytes | None]) -> list[tuple]:
        return [(shingles(folded_words(x), width).astype("<u4").tobytes(),) for x in texts]

    pairs = _proposed(texts.withColumns({"class": F.col("key"), "alone": F.lit(True)}), number, (1,), 1).checkpoint()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()  # the second pass finds no others
    sequences = map_texts(known.join(wanted, "key", "left_semi"), sequence, "shingles binary", keep=["key"])
    sequences = sequences.select("document.key", "shingles").groupBy("key").agg(F.first("shingles").alias("shingles")).checkpoint()
    links = _verified(pairs, sequences, threshold).checkpoint()
    classes = components(links)
    named = texts.join(wanted, "key", "left_semi").join(classes, F.col("key") == F.col("node"), "left")
    named = named.select("key", "sketches", F.coalesce("component", "key").alias("class"), F.isnull("node").alias("alone"))
    more = _verified(_proposed(named, number, (2, 3), LEADERS), sequences, threshold)
    classes = _all_linked(sequences, components(classes.toDF("a", "b").union(more)), threshold)

    whole = sketched.select("key", "same").join(texts.select("same", F.col("key").alias("first")), "same")
    whole = whole.join(classes, F.col("first") == F.col("node"), "left").groupBy("key").agg(F.min(F.coalesce("component", "first")).alias("_class"))
    result = docs.select(F.col(id), F.col(id).cast("long").alias("_key")).join(whole, F.col("_key") == F.col("key"), "left")
    class_id = F.coalesce("_class", "_key")
    return result.select(id, class_id.alias("class_id"), F.coalesce(class_id == F.col("_key"), F.lit(True)).alias("kept"))
