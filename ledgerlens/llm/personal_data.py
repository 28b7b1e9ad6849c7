"""Find and mask personal data in texts.

Addresses and numbers that pass the checks of their format are always found.
Beyond them, generous patterns propose more spans (access keys, numbers in
other notations), which may overlap. Boosted trees judge each proposal by its
form and by what stands before it, and a threshold calibrated to a precision of
`PRECISION` decides; of overlapping spans the likelier stays.

There is no labelled personal data to learn from, so the corpus labels itself:
numbers that pass a format check and keys assigned to a telling name are
positive, other proposals negative. Each proposal is learned with and without its
context, so that the form alone can convince too.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.boosting import chances, fit_trees
from ledgerlens.llm.rows import map_texts

KINDS = ("email", "ip", "card", "phone", "secret", "number")
#: The precision asked of the trees.
PRECISION = 0.95

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r"[0-9A-Za-z_-](?<![0-9A-Za-z_-]{2})[0-9A-Za-z_-]{15,}+")
_NUMBER = re.compile(r"[0-9](?<![0-9][0-9])(?:[ ()./-]{0,2}[0-9]){6,}+")
_NAMED = re.compile(r"(?:token|key|secret|passw\w*|pwd|auth|bearer)\W{0,5}$", re.IGNORECASE)


def _luhn(digits: str) -> bool:
    pairs = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (pairs + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def checked_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of addresses and numbers that pass their format's check, by kind and place."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append(("email", start, end))
        at = text.find("@", max(end, at + 1))
    if not re.search("[0-9]", text):
        return found
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if 13 <= m.end() - m.start() <= 37 and 13 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def proposals(text: str, checked: list[tuple[str, int, int]]) -> list[tuple[str, int, int, list[float], bool]]:
    """(kind, start, end, features, label) of everything that might be a key or a number."""
    found = []
    for kind, pattern in (("secret", _SECRET), ("number", _NUMBER)):
        for m in pattern.finditer(text):
            span = m[0]
            digits = _digits(span)
            if not digits or (kind == "secret" and not any(c.isalpha() for c in span)):
                continue
            before = text[max(0, m.start() - 16) : m.start()]
            named = bool(_NAMED.search(before))
            overlap = any(start < m.end() and m.start() < end for _, start, end in checked)
            features = [
                kind == "secret",
                m.end() - m.start(),
                len(digits) / len(span),
                len(set(span)) / len(span),
                sum(c.isalpha() for c in span) / len(span),
                sum(not c.isalnum() for c in span),
                len(digits) if len(digits) < 30 else 30,
                13 <= len(digits) <= 19 and _luhn(digits),
                named,
                before[-1:] in "\"'=:+",
            ]
            found.append((kind, *m.span(), [float(x) for x in features], named if kind == "secret" else overlap))
    return found


def _on_grid(features: list[float]) -> list[float]:
    """The features in steps, of which there are so few that equal rows of a whole corpus can be counted."""
    secret, length, digits, different, letters, signs, *rest = features
    return [secret, min(length, 64.0), *[round(16 * x) / 16 for x in (digits, different, letters)], min(signs, 8.0), *rest]


def fit_proposals(docs: DataFrame, id: str = "doc_id", text: str = "text") -> dict | None:
    """Trees and thresholds by kind, from all proposals in the documents; None if there is nothing to tell apart.

    Proposals whose features are equal in steps are counted by Spark. The steps are
    fixed, so the number of different rows does not grow with a corpus for long.
    """

    def propose(texts: list[bytes | None]) -> list[tuple]:
        found = []
        for value in ((x or b"").decode() for x in texts):
            found.append(([[*_on_grid(features), float(label)] for *_, features, label in proposals(value, checked_spans(value))],))
        return found

    own = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    rows = map_texts(own, propose, "found array<array<double>>", keep=["id"]).select("document.id", F.posexplode("found").alias("place", "row"))
    # Dealt by where they stand, so that equal rows do not all learn or all calibrate.
    learns = F.pmod(F.xxhash64("id", "place"), F.lit(3)) != 0
    counted = rows.groupBy("row", learns.alias("learns")).agg(F.count("*").alias("n")).toArrow()
    if not counted.num_rows:
        return None
    rows = np.array(counted["row"].to_pylist(), float)
    order = np.lexsort([*rows.T, counted["learns"].to_numpy()])  # however Spark ordered them
    rows, learn, counts = rows[order], np.array(counted["learns"].to_pylist(), bool)[order], np.array(counted["n"].to_pylist(), float)[order]
    if len(set(rows[learn, -1])) < 2:
        return None
    # Each row once with its context and once without.
    features, truth, learn, counts = np.tile(rows[:, :-1], (2, 1)), np.tile(rows[:, -1], 2), np.tile(learn, 2), np.tile(counts, 2) / 2
    features[len(rows) :, -2:] = 0
    trees = fit_trees(features[learn], truth[learn], counts[learn])
    scores, thresholds = chances(trees, features[~learn]), {}
    for kind, is_secret in (("secret", 1), ("number", 0)):
        own = features[~learn, 0] == is_secret
        order = np.argsort(-scores[own])
        score, n = scores[own][order], counts[~learn][own][order]
        right = np.cumsum(n * truth[~learn][own][order]) / np.cumsum(n)
        # Equal scores pass or fail together.
        good = np.flatnonzero((right >= PRECISION) & (np.diff(score, append=-1) != 0))
        thresholds[kind] = float(score[good[-1]]) if len(good) else 2.0
    return {"trees": trees, "thresholds": thresholds}


def find_personal_data(docs: DataFrame, model: dict | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`document` (the columns of a row, or those in `keep`), `spans` and `masked_text` for every row.

    A span has `kind`, `start`, `end` (characters, end exclusive), `checked`
    (it passed the check of its format) and `score`, in the order of `KINDS`
    and then of places. In the masked text each span is its kind in square
    brackets; overlapping spans are masked as one. Null texts have no spans and
    stay null. Without a model only checked spans are found.
    """

    def find(texts: list[bytes | None]) -> list[tuple]:
        values = [None if x is None else x.decode() for x in texts]
        checked = [checked_spans(x or "") for x in values]
        more: list[list] = [[] for _ in values]
        if model:
            asked = [(i, x) for i, value in enumerate(values) for x in proposals(value or "", checked[i])]
            scores = chances(model["trees"], np.array([x[3] for _, x in asked])) if asked else []
            for score, (i, (kind, start, end, *_)) in sorted(zip(scores, asked, strict=True), key=lambda x: -x[0]):
                if score >= model["thresholds"][kind] and all(b <= start or end <= a for _, a, b, *_ in [*checked[i], *more[i]]):
                    more[i].append((kind, start, end, float(score)))
        found = []
        for value, sure, likely in zip(values, checked, more, strict=True):
            spans = [{"kind": k, "start": a, "end": b, "checked": True, "score": 1.0} for k, a, b in sure]
            spans += [{"kind": k, "start": a, "end": b, "checked": False, "score": s} for k, a, b, s in likely]
            spans.sort(key=lambda x: (KINDS.index(x["kind"]), x["start"]))
            found.append((spans, masked(value, spans)))
        return found

    return map_texts(docs, find, "spans array<struct<kind:string,start:long,end:long,checked:boolean,score:double>>, masked_text string", text, keep)


def masked(text: str | None, spans: list[dict]) -> str | None:
    """The text with each span replaced by its kind in square brackets."""
    if not text or not spans:
        return text
    parts, end = [], 0
    for span in sorted(spans, key=lambda x: (x["start"], -x["end"])):
        if span["start"] >= end:
            parts += [text[end : span["start"]], f"[{span['kind'].upper()}]"]
        end = max(end, span["end"])
    return "".join(parts) + text[end:]


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start.cast("string"), x.end.cast("string"))), ",")
