"""Topics of texts, learned from the words that occur together.

Within each language, texts are set apart by which words they use more often
than the language does (correspondence analysis). The few directions along which
texts differ most are the axes; a text's topic is the end of the axis to which it
leans most. Words are hashed to a fixed number of buckets, so the model's size
follows neither the vocabulary nor the number of texts, and all texts teach.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.words import folded_words, word_hashes

#: Word buckets, axes of a language (each has two topics) and random directions that the axes are found with.
BUCKETS, AXES, PROBES = 4096, 3, 10
#: The languages with the most documents have a model each; all others share one.
LANGUAGES = 100

#: A language's share of words in each bucket and its axes (buckets x AXES).
Model = dict[str, tuple[np.ndarray, np.ndarray]]


def bucket_counts(texts: list[bytes | None]) -> np.ndarray:
    """How many words of each text fall in each bucket (texts x buckets)."""
    counts = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(counts, texts, strict=True):
        row += np.bincount((word_hashes(folded_words(text)) % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
    return counts


def leanings(counts: np.ndarray, share: np.ndarray) -> np.ndarray:
    """How far each text's use of words is from the language's, with length 1; texts without words have length 0."""
    expected = counts.sum(axis=1, keepdims=True) * share
    apart = (counts - expected) / np.sqrt(share + 1 / BUCKETS)
    return apart / np.maximum(np.linalg.norm(apart, axis=1, keepdims=True), 1e-9)


def _sums(rows: DataFrame, measure: Callable[[str, np.ndarray], np.ndarray]) -> dict[str, np.ndarray]:
    """For each language, the sum of what `measure` says of the word counts of its texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                for name in pc.unique(part.column(0)).to_pylist():
                    texts = part.column(1).filter(pc.equal(part.column(0), name)).cast(pa.binary()).to_pylist()
                    totals[name] = totals.get(name, 0) + measure(name, bucket_counts(texts)).astype(np.float64).ravel()
        for name, total in totals.items():
            yield pa.RecordBatch.from_pydict({"language": [name] * len(total), "place": pa.array(np.arange(len(total))), "value": pa.array(total)})

    parts = rows.mapInArrow(run, "language string, place long, value double")
    found = parts.groupBy("language", "place").agg(F.sum("value").alias("value")).toArrow().sort_by([("language", "ascending"), ("place", "ascending")])
    names, values = np.array(found["language"].to_pylist()), found["value"].to_numpy()
    return {str(name): values[names == name] for name in np.unique(names)}


def _axes(seen: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """The main directions of a symmetric matrix, of which only its product with `probes` is known (Nyström)."""
    values, vectors = np.linalg.eigh(probes.T @ seen)
    useful = values > 1e-9 * max(values.max(), 1e-9)
    left = np.linalg.svd(seen @ vectors[:, useful] / np.sqrt(values[useful]), full_matrices=False)[0][:, :AXES]
    return left * np.sign(left[np.abs(left).argmax(axis=0), np.arange(left.shape[1])])


def fit_topics(docs: DataFrame, lang: str = "lang", text: str = "text") -> Model:
    """Learn the topics of each language from all texts, in two passes over them.

    Null languages count as one. A table without words gives an empty model.
    """
    language = F.coalesce(F.col(lang), F.lit(""))
    largest = docs.groupBy(language.alias("l")).count().orderBy(F.desc("count"), "l").limit(LANGUAGES)
    names = [row.l for row in largest.collect()]
    rows = docs.where(F.col(text).isNotNull()).select(F.when(language.isin(names), language).otherwise("*").alias("language"), F.col(text).alias("text"))
    words = _sums(rows, lambda name, counts: counts.sum(axis=0))
    shares = {name: total / total.sum() for name, total in words.items() if total.sum()}
    probes = np.random.default_rng(0).standard_normal((BUCKETS, PROBES))

    def probe(name: str, counts: np.ndarray) -> np.ndarray:
        apart = leanings(counts, shares[name]) if name in shares else np.zeros_like(counts)
        return apart.T @ (apart @ probes)

    seen = _sums(rows, probe) if shares else {}
    return {name: (share, _axes(seen[name].reshape(BUCKETS, PROBES), probes)) for name, share in shares.items()}


def find_topics(docs: DataFrame, model: Model, lang: str = "lang", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`document` (the columns of a row, or those in `keep`), its `topic` and `n_words` for every row.

    Topics are named by language and number, such as `en 3`. Texts that are null
    or have no word have the topic 0 of their language, as has everything if the
    model is empty. A null language is `unknown`.
    """
    keep = docs.columns if keep is None else keep
    quoted = [F.col(f"`{c}`") for c in dict.fromkeys([*keep, lang, text])]
    document = T.StructField("document", docs.select(*quoted[: len(keep)]).schema)
    fields = T.StructType([document, *T.StructType.fromDDL("language string, number int, n_words long")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                read = part.column(0)
                own_language = pc.struct_field(read, lang)
                languages = np.array([x or "" for x in own_language.to_pylist()], object)
                counts = bucket_counts(pc.struct_field(read, text).cast(pa.binary()).to_pylist())
                n_words, numbers = counts.sum(axis=1, dtype=np.float64).astype(np.int64), np.zeros(len(counts), np.int32)
                for name in set(languages):
                    share, axes = model.get(name) or model.get("*") or (None, np.empty((0, 0)))
                    if axes.size:
                        own = np.flatnonzero((languages == name) & (n_words > 0))
                        leaning = leanings(counts[own], share) @ axes
                        axis = np.abs(leaning).argmax(axis=1)
                        numbers[own] = 1 + 2 * axis + (leaning[np.arange(len(own)), axis] < 0)
                kept = pa.StructArray.from_arrays([pc.struct_field(read, name) for name in keep], names=keep)
                yield pa.RecordBatch.from_arrays([kept, own_language, pa.array(numbers), pa.array(n_words)], fields.names)

    found = docs.select(F.struct(*quoted).alias("document")).mapInArrow(run, fields)
    topic = F.concat_ws(" ", F.coalesce("language", F.lit("unknown")), F.col("number").cast("string"))
    return found.select("document", topic.alias("topic"), "n_words")
