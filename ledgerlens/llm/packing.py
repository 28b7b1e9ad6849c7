"""Pack tokenized documents into training sequences of one length, with no padding but what the end needs.

Documents longer than a sequence are cut into full ones and a rest. Which lengths
fill a sequence exactly is a cutting-stock problem over the histogram of the
lengths, whose size does not depend on the number of documents: a linear program
says how often to use each pattern of lengths, and a knapsack over the program's
prices finds the next pattern worth adding. The documents of each length, ranked,
then take the places that the rounded patterns give to that length. Documents
left over are laid end to end and cut where a sequence is full.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlens.llm.ranking import number_as_stored
from ledgerlens.llm.rows import map_texts

SEQUENCE = 1024
#: Patterns that the linear program may try. More leave fewer documents to cut; none are lost by stopping.
PATTERNS = 1000

#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"


#: White space that the splitting pattern would track back through step by step, more of it than it can.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{50000,}")


class Encoder:
    """Token ids of texts by a file of byte-pair ranks; the end-of-text mark has the next free id."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self.one_piece = tiktoken.Encoding("one piece", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        ids, at = [], 0
        for space in _LONG_SPACE.finditer(text):
            # White space before a word is one piece, but for its last character, which goes with the word.
            end = space.end() - (space.end() < len(text))
            ids += self.words.encode(text[at : space.start()], allowed_special="all") + self.one_piece.encode_ordinary(text[space.start() : end])
            at = end
        return ids + self.words.encode(text[at:], allowed_special="all")


@cache
def load_encoder(path: str) -> Encoder:
    return Encoder(path)


def token_ids(docs: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`document` (its columns, or those in `keep`) and `ids`: its tokens as little-endian 32-bit integers, then id 0."""

    def encode(texts: list[bytes | None]) -> list[tuple]:
        encoder = load_encoder(vocabulary)
        found = (encoder.encode((text or b"").decode()) for text in texts)
        return [(np.array([*ids, 0], "<u4").tobytes(),) for ids in found]

    return map_texts(docs, encode, "ids binary", text, keep)


def find_patterns(demand: np.ndarray, most: int = PATTERNS) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces by length, which fill a sequence exactly) and how many sequences to make of each.

    `demand` counts the pieces of each length from 0 to the length of a sequence.
    Together the patterns use no piece twice.
    """
    capacity = len(demand) - 1
    full = [({capacity: 1}, int(demand[capacity]))] if demand[capacity] else []
    sizes = np.flatnonzero(demand[:capacity])
    sizes = sizes[sizes > 0]
    # Uneven fractions keep the steps of the program from going in circles.
    left = demand[sizes] + np.random.default_rng(0).random(len(sizes)) / 1000
    inverse, value = np.eye(len(sizes)), np.zeros(len(sizes))
    chosen: list[np.ndarray | None] = [None] * len(sizes)
    for _ in range(most if len(sizes) else 0):
        prices = value @ inverse
        if prices.min() < -1e-9:
            column, gain = np.eye(len(sizes))[prices.argmin()], 0.0
        else:
            column, gain = _cheapest_pattern(sizes, prices, capacity), 1.0
            if column is None:
                break
        change = inverse @ column
        grows = change > 1e-9
        steps = np.where(grows, left / np.where(grows, change, 1), np.inf)
        out = int(steps.argmin())
        left -= steps[out] * change
        left[out], value[out], chosen[out] = steps[out], gain, column if gain else None
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    rest, found = demand[sizes].copy(), []
    for i in np.argsort(-left, kind="stable"):
        if chosen[i] is not None:
            used = chosen[i] > 0
            times = int(min(np.ceil(left[i] - 1e-6), (rest[used] // chosen[i][used]).min()))
            if times > 0:
                rest -= times * chosen[i].astype(np.int64)
                found.append(({int(size): int(n) for size, n in zip(sizes[used], chosen[i][used], strict=True)}, times))
    return full + found


def _cheapest_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray | None:
    """The pieces of least total price that fill a sequence exactly, or None if they cost what a sequence is worth."""
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    cost, last = np.full(capacity + 1, np.inf), np.zeros(capacity + 1, np.int64)
    cost[0] = 0
    for filled in range(int(sizes[0]), capacity + 1):
        totals = cost[filled - sizes[: fitting[filled]]] + prices[: fitting[filled]]
        last[filled] = totals.argmin()
        cost[filled] = totals[last[filled]]
    if cost[capacity] > 1 - 1e-6:
        return None
    pattern, filled = np.zeros(len(sizes)), capacity
    while filled:
        pattern[last[filled]] += 1
        filled -= sizes[last[filled]]
    return pattern


class Plan:
    """Where the piece of a given length and rank goes."""

    def __init__(self, demand: np.ndarray, patterns: list[tuple[dict[int, int], int]]):
        self.capacity = len(demand) - 1
        slots: dict[int, list[tuple[int, int, int, int]]] = {}
        used = np.zeros(len(demand), np.int64)
        sequence = 0
        for pattern, times in patterns:
            offset = 0
            for length, n in pattern.items():
                slots.setdefault(length, []).append((used[length], sequence, offset, n))
                used[length] += n * times
                offset += n * length
            sequence += times
        self.slots = {length: np.array(rows) for length, rows in slots.items()}
        self.used, self.cut_sequence = used, sequence
        rest = (demand - used) * np.arange(len(demand))
        self.rest_start = np.cumsum(rest) - rest
        total = int(rest.sum())
        # The last tokens fill sequences of falling powers of two, which need no padding.
        self.ends = [total - total % self.capacity]
        for power in reversed(range(self.capacity.bit_length())):
            if (total % self.capacity) >> power & 1:
                self.ends.append(self.ends[-1] + (1 << power))

    def places(self, length: int, rank: int) -> list[tuple[int, int, int, int]]:
        """(start in the piece, length, sequence, offset) of each part; one part unless the piece is cut."""
        if rank < self.used[length]:
            rows = self.slots[length]
            first, sequence, offset, n = rows[np.searchsorted(rows[:, 0], rank, side="right") - 1].tolist()
            return [(0, length, sequence + (rank - first) // n, offset + (rank - first) % n * length)]
        at = start = int(self.rest_start[length] + (rank - self.used[length]) * length)
        parts = []
        while at < start + length:
            if at < self.ends[0]:
                number, begin = at // self.capacity, at - at % self.capacity
                end = begin + self.capacity
            else:
                k = int(np.searchsorted(self.ends, at, side="right"))
                number, begin, end = self.ends[0] // self.capacity + k - 1, self.ends[k - 1], self.ends[k]
            end = min(end, start + length)
            parts.append((at - start, end - at, self.cut_sequence + number, at - begin))
            at = end
        return parts


def pack_documents(
    docs: DataFrame, vocabulary: str, text: str = "text", sequence: int = SEQUENCE, patterns: int = PATTERNS, keep: list[str] | None = None
) -> DataFrame:
    """Pieces of documents with their places in sequences of `sequence` tokens (a power of two).

    `vocabulary` is a file of ranks that every executor can read. Returns for each
    piece: `document` (its columns, or those in `keep`), `start` (tokens of the
    document before it), `length`, `ids` (see `token_ids`), `doc_tokens`,
    `sequence_id` (from 0 without gaps) and `offset`. Every sequence is full,
    but for at most one of each smaller power of two.

    Null and empty texts are one piece with the end id alone. Repeated rows are
    packed one by one. An empty table has no pieces.
    """
    step = 4 * sequence
    whole = token_ids(docs, vocabulary, text, keep).withColumn("doc_tokens", (F.octet_length("ids") / 4).cast("long"))
    starts = F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(sequence).cast("long"))
    cut = whole.select("document", "doc_tokens", "ids", F.explode(starts).alias("start"))
    pieces = cut.select("document", "doc_tokens", "start", F.substring("ids", (4 * F.col("start") + 1).cast("int"), F.lit(step)).alias("ids"))
    ranked = number_as_stored(pieces.withColumn("length", (F.octet_length("ids") / 4).cast("int")), ["length"])
    demand = np.zeros(sequence + 1, np.int64)
    for row in ranked.groupBy("length").agg(F.count("*").alias("n")).collect():
        demand[row.length] = row.n
    plan = docs.sparkSession.sparkContext.broadcast(Plan(demand, find_patterns(demand, patterns)))
    added = T.StructType.fromDDL("start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    result = T.StructType([ranked.schema["document"], *added.fields])
    names, kinds = added.names, [to_arrow_schema(added).field(name).type for name in added.names]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, rows = [], []
            columns = [batch.column(name).to_pylist() for name in ("start", "length", "ids", "doc_tokens", "place")]
            for i, (start, length, ids, tokens, rank) in enumerate(zip(*columns, strict=True)):
                for begin, n, number, offset in plan.value.places(length, rank):
                    source.append(i)
                    rows.append((start + begin, n, ids[4 * begin : 4 * (begin + n)], tokens, number, offset))
            found = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("document").take(pa.array(source, pa.int64())), *found], ["document", *names])

    return ranked.mapInArrow(place, result)
