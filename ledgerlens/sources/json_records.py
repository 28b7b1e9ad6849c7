"""Records of JSON texts with all their fields, however deep.

A text is walked once, on the executors, and gives one row per leaf: a string,
a number, a boolean, a null, or an object or array without members. The leaf's
JSON Pointer (RFC 6901) says where it stands in its record, so records with any
mix of fields share one table and can be put together again from its rows.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Functions of this module run inside Python workers; send them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF_FIELDS = "record_no bigint, pointer string, kind string, text_value string, number_value double, reason string"
#: Rows handed on at once, so that a large text does not fill a worker's memory a second time.
BATCH_ROWS = 20_000


def parse_json(text: str | None, integer: Callable[[str], object] = float) -> object:
    """A JSON value, whole numbers read by `integer`; of a key given twice the last counts. Raises ValueError for anything else."""

    def refuse(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    if text is None:
        raise ValueError("no text")
    return json.loads(text, parse_int=integer, parse_constant=refuse)


def records_of(value: object) -> Iterator[dict]:
    """Objects of an array; one record per index of an object of arrays of one length; else the object itself."""
    if isinstance(value, list):
        yield from (element for element in value if isinstance(element, dict))
    elif isinstance(value, dict):
        columns = list(value.values())
        if columns and all(isinstance(column, list) for column in columns) and len({len(column) for column in columns}) == 1:
            for members in zip(*columns, strict=True):
                yield dict(zip(value, members, strict=True))
        else:
            yield value


def leaves(record: object) -> Iterator[tuple[str, str, str | None, float | None]]:
    """(pointer, kind, text, number) of every leaf, in the order of the text."""
    waiting = [("", record)]
    while waiting:
        pointer, value = waiting.pop()
        if isinstance(value, dict) and value:
            inside = [(f"{pointer}/{_valid(key).replace('~', '~0').replace('/', '~1')}", member) for key, member in value.items()]
            waiting.extend(reversed(inside))
        elif isinstance(value, list) and value:
            waiting.extend((f"{pointer}/{i}", value[i]) for i in reversed(range(len(value))))
        elif isinstance(value, str):
            yield pointer, "string", _valid(value), None
        elif isinstance(value, bool):
            yield pointer, "boolean", str(value).lower(), None
        elif isinstance(value, float):
            yield pointer, "number", None, value
        else:
            yield pointer, "null" if value is None else "object" if isinstance(value, dict) else "array", None, None


def _valid(text: str) -> str:
    """Half of a surrogate pair, which escapes can write but no encoding can, becomes U+FFFD."""
    return text if text.isascii() else text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def walk_records(texts: DataFrame, keep: list[str], text: str = "body") -> DataFrame:
    """All leaves of all records: the columns `keep`, `record_no` (from 1 in each text), `pointer`, `kind`, `text_value`, `number_value`.

    A text that is null, no valid JSON or nested too deeply to be read gives one
    row instead, with nothing but its `reason`. JSON without an object gives none.
    """
    kept = texts.select(*keep).schema
    added = to_arrow_schema(T.StructType.fromDDL(LEAF_FIELDS))

    def rows(body: str | None) -> Iterator[tuple]:
        try:
            value = parse_json(body)
        except RecursionError:
            yield None, None, None, None, None, "nested_too_deeply"
        except ValueError:
            yield None, None, None, None, None, "invalid_json"
        else:
            for number, record in enumerate(records_of(value), start=1):
                for leaf in leaves(record):
                    yield number, *leaf, None

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.select(range(len(kept)))
            source, found = [], []

            def pack() -> pa.RecordBatch:
                columns = [pa.array([row[i] for row in found], field.type) for i, field in enumerate(added)]
                return pa.RecordBatch.from_arrays([*own.take(pa.array(source, pa.int64())).columns, *columns], [*keep, *added.names])

            for i, body in enumerate(batch.column(len(kept))):
                for row in rows(body.as_py()):
                    source.append(i)
                    found.append(row)
                    if len(found) == BATCH_ROWS:
                        yield pack()
                        source, found = [], []
            if found:
                yield pack()

    return texts.select(*keep, F.col(text).alias("_text")).mapInArrow(walk, T.StructType([*kept.fields, *T.StructType.fromDDL(LEAF_FIELDS).fields]))
