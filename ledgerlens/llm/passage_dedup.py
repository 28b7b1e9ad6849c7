"""Remove passages that repeat across a collection, keeping each first occurrence.

Every run of `window` words gets a Rabin-Karp hash. Spark groups the hashes of
the whole collection by bucket; within a bucket equal hashes stand side by
side, so all but the earliest place of each can be marked. Marked windows that
touch or overlap merge into the longest possible intervals, and the words in
them go.

Shuffling one row for each window would move many times the size of the text.
So each task first sorts its windows, settles repeats among its own texts (a
passage that stands in a third of all documents leaves each task once), and
sends the rest packed as about ten bytes a window. The places to remove travel
packed as well, to the share of the documents that they belong to.

Two different runs of words share a 64-bit hash about once in 10**19 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import plain_words, window_hashes, word_hashes

#: Windows that a task sorts at once.
CHUNK_WINDOWS = 1 << 20

_PLACES = "bucket int, counts binary, hashes binary, places binary, ids binary, starts binary, offsets binary"


def _low_bytes(values: np.ndarray, width: int) -> bytes:
    """The lowest `width` bytes of each number, one after the other."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def _from_low_bytes(data: bytes, width: int) -> np.ndarray:
    full = np.zeros((len(data) // width, 8), np.uint8)
    full[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return full.reshape(-1).view("<u8")


def _heads(bucket: int, bits: int) -> np.ndarray:
    """The values that the first 16 bits of a bucket's hashes can have."""
    if bits > 16:
        return np.array([bucket >> (bits - 16)], np.uint64)
    return np.arange(bucket << (16 - bits), (bucket + 1) << (16 - bits), dtype=np.uint64)


def _packed(pieces: list[tuple[int, int, np.ndarray]], bits: int) -> Iterator[dict]:
    """Rows for the shuffle from pieces of texts: (document id, first window, hashes)."""
    pieces.sort(key=lambda piece: piece[:2])
    ids = np.array([piece[0] for piece in pieces], np.int64)
    starts = np.array([piece[1] for piece in pieces], np.int64)
    offsets = np.cumsum([0, *(len(piece[2]) for piece in pieces[:-1])])
    hashes = np.concatenate([piece[2] for piece in pieces])
    order = np.argsort(hashes, kind="stable")  # equal hashes stay in the order of documents
    hashes = hashes[order]
    again = np.concatenate([[False], hashes[1:] == hashes[:-1]])
    if again.any():
        # A repeat at the same place of the same document comes from a repeated row, not from an earlier passage.
        first = order[np.maximum.accumulate(np.where(again, 0, np.arange(len(order))))]
        i, j = np.searchsorted(offsets, order, "right") - 1, np.searchsorted(offsets, first, "right") - 1
        later = again & ((ids[i] != ids[j]) | (starts[i] + order - offsets[i] != starts[j] + first - offsets[j]))
        yield from _marked(ids[i[later]], (starts[i] + order - offsets[i])[later], 1 << bits)
        hashes, order = hashes[~again], order[~again]
    if not len(hashes):
        return
    edges = np.searchsorted(hashes, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    for bucket, (low, high) in enumerate(zip(edges, [*edges[1:], len(hashes)], strict=True)):
        if low == high:
            continue
        heads, places = _heads(bucket, bits), order[low:high]
        counts = np.bincount((hashes[low:high] >> np.uint64(48)).astype(np.int64) - int(heads[0]), minlength=len(heads))
        used = np.unique(np.searchsorted(offsets, places, "right") - 1)
        yield {
            "bucket": bucket,
            "counts": counts.astype("<u4").tobytes(),
            "hashes": _low_bytes(hashes[low:high], 6),
            "places": _low_bytes(places, 3),
            "ids": ids[used].tobytes(),
            "starts": starts[used].tobytes(),
            "offsets": offsets[used].tobytes(),
        }


def _marked(ids: np.ndarray, places: np.ndarray, shares: int) -> Iterator[dict]:
    """Windows to remove, one row for each share of the documents."""
    share = ids % shares
    order = np.argsort(share, kind="stable")
    for one in np.unique(share).tolist():
        low, high = np.searchsorted(share[order], [one, one + 1])
        at = order[low:high]
        yield {"bucket": one, "ids": ids[at].tobytes(), "places": places[at].astype("<i4").tobytes()}


def _windows(docs: DataFrame, id: str, text: str, width: int, bits: int) -> DataFrame:
    """Packed windows by bucket; rows without hashes hold windows to remove, by share of the documents."""
    schema = pa.schema([("bucket", pa.int32()), *((name, pa.binary()) for name in ("counts", "hashes", "places", "ids", "starts", "offsets"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, held = [], 0
        for batch in batches:
            for key, data in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                tokens = word_hashes(plain_words(data.as_py()))
                for start in range(0, max(0, len(tokens) - width + 1), CHUNK_WINDOWS):
                    pieces.append((key, start, window_hashes(tokens[start : start + CHUNK_WINDOWS + width - 1], width)))
                    held += len(pieces[-1][2])
                    if held >= CHUNK_WINDOWS:
                        yield from tables(pieces)
                        pieces, held = [], 0
        if pieces:
            yield from tables(pieces)

    def tables(pieces: list) -> Iterator[pa.RecordBatch]:
        rows = list(_packed(pieces, bits))
        for start in range(0, len(rows), 1000):
            yield pa.RecordBatch.from_pylist(rows[start : start + 1000], schema=schema)

    known = docs.where(F.col(id).isNotNull() & F.col(text).isNotNull())
    return known.select(F.col(id).cast("long"), text).mapInArrow(run, _PLACES)


def _repeats(bits: int):
    """For one bucket: the places of every window that also starts earlier."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        bucket = key[0].as_py()
        heads = _heads(bucket, bits) << np.uint64(48)
        hashes, ids, places, marked = [], [], [], []
        for x in table.to_pylist():
            if x["hashes"] is None:
                marked.append({"share": bucket, "ids": x["ids"], "places": x["places"]})
                continue
            at = _from_low_bytes(x["places"], 3).astype(np.int64)
            offsets = np.frombuffer(x["offsets"], np.int64)
            i = np.searchsorted(offsets, at, "right") - 1
            hashes.append(np.repeat(heads, np.frombuffer(x["counts"], "<u4")) | _from_low_bytes(x["hashes"], 6))
            ids.append(np.frombuffer(x["ids"], np.int64)[i])
            places.append(at - offsets[i] + np.frombuffer(x["starts"], np.int64)[i])
        if hashes:
            hashes, ids, places = map(np.concatenate, (hashes, ids, places))
            order = np.argsort(hashes)
            same = hashes[order][1:] == hashes[order][:-1]
            order = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
            order = order[np.lexsort((places[order], ids[order], hashes[order]))]
            hashes, ids, places = hashes[order], ids[order], places[order]
            again = np.concatenate([[False], hashes[1:] == hashes[:-1]])[: len(hashes)]
            first = np.maximum.accumulate(np.where(again, 0, np.arange(len(hashes))))
            later = again & ((ids != ids[first]) | (places != places[first]))
            marked += [{"share": x.pop("bucket")} | x for x in _marked(ids[later], places[later], 1 << bits)]
        return pa.Table.from_pylist(marked, schema=pa.schema([("share", pa.int32()), ("ids", pa.binary()), ("places", pa.binary())]))

    return run


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, id: str = "doc_id", text: str = "text", buckets: int | None = None
) -> DataFrame:
    """The texts without words that stand in a run of `window` words which also starts earlier.

    Earlier means in a document with a smaller id, or further ahead in the
    same one; all runs are judged on the input. Returns one row for each input
    row: `document` (the id), `n_words`, `n_removed`, `removed` (intervals of
    word positions, end exclusive) and `kept_text` (the words left, joined by
    one space).

    Null texts have no words. Texts shorter than a window, rows without an id
    and repeated rows of one document lose nothing to each other. The id must
    be a whole number that names one text.
    """
    spark = docs.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = max(1, (buckets - 1).bit_length())
    marks = _windows(docs, id, text, window, bits).groupBy("bucket").applyInArrow(_repeats(bits), "share int, ids binary, places binary")

    key = F.col(id).cast("long")
    share = F.pmod(F.coalesce(key, F.xxhash64(text)), F.lit(1 << bits)).cast("int")
    shared = docs.select(share.alias("share"), F.col(id).alias("document"), key.alias("key"), F.col(text).alias("text"))
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.string()]

    def cut(texts: pa.Table, marks: pa.Table) -> pa.Table:
        ids = np.frombuffer(b"".join(marks.column("ids").to_pylist()), np.int64)
        places = np.frombuffer(b"".join(marks.column("places").to_pylist()), "<i4")
        order = np.argsort(ids, kind="stable")
        ids, places = ids[order], places[order]
        found = []
        for one, data in zip(texts.column("key").to_pylist(), texts.column("text").cast(pa.binary()), strict=True):
            low, high = (0, 0) if one is None else np.searchsorted(ids, [one, one + 1])
            found.append(_cut(plain_words(data.as_py()), places[low:high], window))
        columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)]
        return pa.table([texts.column("document"), *columns], ["document", "n_words", "n_removed", "removed", "kept_text"])

    return (
        shared.groupBy("share")
        .cogroup(marks.groupBy("share"))
        .applyInArrow(
            cut,
            f"document {docs.schema[id].dataType.simpleString()}, n_words long, n_removed long, "
            "removed array<struct<start:int,end:int>>, kept_text string",
        )
    )


def _cut(words: list[bytes], places: np.ndarray, width: int) -> tuple:
    """(words, words removed, removed intervals, text kept)."""
    if not len(places):
        return len(words), 0, [], b" ".join(words).decode()
    starts = np.unique(places)
    breaks = np.flatnonzero(np.diff(starts) > width)  # between windows that neither touch nor overlap
    lows = starts[np.concatenate([[0], breaks + 1])]
    highs = starts[np.concatenate([breaks, [len(starts) - 1]])] + width
    kept, end = [], 0
    for low, high in zip(lows.tolist(), highs.tolist(), strict=True):
        kept += words[end:low]
        end = high
    kept += words[end:]
    spans = [{"start": low, "end": high} for low, high in zip(lows.tolist(), highs.tolist(), strict=True)]
    return len(words), len(words) - len(kept), spans, b" ".join(kept).decode()
