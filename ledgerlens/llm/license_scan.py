"""Find license phrases and notices by diagonal voting.

Every run of a few words of every document is hashed and joined with the places
where the same run stands in the known texts. A copy of a text puts all its
runs at one offset (document place minus text place), the diagonal; a word
added or lost moves the rest to a neighbouring one. So hits are counted by
diagonal, close diagonals are merged, and a span stands if enough of the known
text's runs voted for it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.rows import map_texts
from ledgerlens.llm.words import folded_words, window_hashes, word_hashes

#: Phrases that name a license wherever they stand, word for word.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Openings of license notices, found even if some words differ.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "apache": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
}

#: Further clauses of license notices and usual short lines, each found by itself.
CLAUSES = [
    ("mit", "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    ("mit", "Released under the MIT License"),
    ("apache", "http://www.apache.org/licenses/LICENSE-2.0"),
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied"),
    ("gpl", "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("gpl", "You should have received a copy of the GNU General Public License along with this program"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"),
    ("bsd", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"),
    ("bsd", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd", "BSD 3-Clause License"),
    ("bsd", "BSD 2-Clause License"),
    ("mpl", "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/"),
    ("mpl", "Mozilla Public License 2"),
    ("mpl", "Mozilla Public License, Version"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
]

#: Words in a run, for phrases and for notices.
PHRASE_RUN, NOTICE_RUN = 2, 4
#: The part of a notice's runs that must be found, and how far apart diagonals of one copy can be.
NOTICE_SHARE, DIAGONAL_GAP = 0.5, 3

_EVERY_DOCUMENT = 0  # ends each list of hashes, so that documents without a hit pass the join


def _hashes(tokens: np.ndarray, run: int) -> np.ndarray:
    return window_hashes(tokens, run).view(np.int64)


def _known_runs() -> list[tuple]:
    """(hash, text number, label, exact, runs in the text, place of the run in it)"""
    known = [(_EVERY_DOCUMENT, -1, None, False, 1, 0)]
    texts = [(text, label, True) for text, label in PHRASES.items()] + [(text, label, False) for label, text in [*NOTICES.items(), *CLAUSES]]
    for number, (text, label, exact) in enumerate(texts):
        hashes = _hashes(word_hashes(folded_words(text.encode())), PHRASE_RUN if exact else NOTICE_RUN).tolist()
        known += [(h, number, label, exact, len(hashes), place) for place, h in enumerate(hashes)]
    return known


def scan_licenses(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`document` (the columns of a row, or those in `keep`), `n_words`, `spans` and `score` for every row.

    Words are runs of letters and digits, A-Z in lower case. A span has
    `label`, `exact` (a phrase of `PHRASES`, word for word), `start`, `end`
    (word places) and `share` (the part of the known text found there). The
    score is the largest share. Null texts and texts without words have no
    spans and score 0; repeated rows are judged one by one.
    """

    def runs(texts: list[bytes | None]) -> list[tuple]:
        found = []
        for words in map(folded_words, texts):
            tokens = word_hashes(words)
            phrase, notice = _hashes(tokens, PHRASE_RUN), _hashes(tokens, NOTICE_RUN)
            found.append((len(words), np.concatenate([phrase, notice, [_EVERY_DOCUMENT]]).astype(np.int64)))
        return found

    scanned = map_texts(docs, runs, "n_words long, hashes array<long>", text, keep)
    scanned = scanned.withColumn("row", F.monotonically_increasing_id())
    known = docs.sparkSession.createDataFrame(_known_runs(), "hash long, number int, label string, exact boolean, runs int, place int")
    # The known texts are constants of this module, a few hundred runs.
    hits = scanned.select("row", "document", "n_words", F.posexplode("hashes").alias("at", "hash")).join(F.broadcast(known), "hash")
    at = F.when(F.col("exact"), F.col("at")).otherwise(F.col("at") - F.greatest(F.col("n_words") - PHRASE_RUN + 1, F.lit(0)))
    votes = hits.groupBy("row", "document", "n_words", "number", "label", "exact", "runs", (at - F.col("place")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.min(at).alias("first"), F.max(at).alias("last")
    )

    along = Window.partitionBy("row", "number").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("exact"), 0).otherwise(DIAGONAL_GAP)
    merged = votes.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("copy", F.sum("new").over(along))
    merged = merged.groupBy("row", "document", "n_words", "number", "label", "exact", "runs", "copy").agg(
        F.least(F.sum("votes") / F.col("runs"), F.lit(1.0)).alias("share"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    enough = F.col("label").isNotNull() & (F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(NOTICE_SHARE))
    end = F.col("last") + F.when(F.col("exact"), PHRASE_RUN).otherwise(NOTICE_RUN)
    span = F.struct(F.col("first").cast("long").alias("start"), end.cast("long").alias("end"), "label", "exact", "share")
    spans = merged.groupBy("row", "document", "n_words").agg(F.sort_array(F.collect_list(F.when(enough, span))).alias("spans"))
    return spans.select("document", "n_words", "spans", F.coalesce(F.array_max("spans.share"), F.lit(0.0)).alias("score"))
