"""Run a function over the texts of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def map_texts(
    docs: DataFrame,
    function: Callable[[list[bytes | None]], list[tuple]],
    result: str,
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """One output row for each input row: its columns, and what `function` says of its text.

    `function` gets the UTF-8 texts of a batch (null texts as None) and gives
    one tuple each, in the order of the DDL schema `result`. The input's
    columns (or those in `keep`) come back in the struct `document`, so they
    cannot clash with the new ones.
    """
    keep = docs.columns if keep is None else keep
    fields = T.StructType([T.StructField("document", docs.select(*keep).schema), *T.StructType.fromDDL(result).fields])
    new = to_arrow_schema(T.StructType(fields[1:]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                document = part.column(0)
                texts = pc.struct_field(document, text).cast(pa.binary()).to_pylist()
                found = function(texts)
                columns = [pa.array([row[i] for row in found], kind.type) for i, kind in enumerate(new)]
                kept = [pc.struct_field(document, name) for name in keep]
                yield pa.RecordBatch.from_arrays([pa.StructArray.from_arrays(kept, names=keep), *columns], ["document", *new.names])

    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in dict.fromkeys([*keep, text])]).alias("document"))
    return packed.mapInArrow(run, fields)
