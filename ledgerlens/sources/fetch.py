"""Call web addresses for a table of requests, in parallel on the executors.

A GET carries its params in the query string, any other method sends `data` as a
JSON body. Every answer is kept in a file of its own as soon as it is there. A
task that Spark runs again, because an executor was lost, finds the answers of
its first run and doesn't send those requests twice.
"""

from __future__ import annotations

import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources import workbooks

# Functions of this module run inside Python workers; send them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: (method, url, headers, body, seconds to wait) -> (status, content). Raises OSError when there is no answer.
Transport = Callable[[str, str, dict[str, str], bytes | None, float], tuple[int, bytes]]

RESPONSE_SCHEMA = "request_id bigint, url string, status_code int, content binary, error string"


def call_url(method: str, url: str, headers: dict[str, str], body: bytes | None, timeout: float) -> tuple[int, bytes]:
    request = urllib.request.Request(url, data=body, headers=headers, method=method)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as answer:
            return answer.status or 200, answer.read()
    except urllib.error.HTTPError as error:
        return error.code, error.read()


def prepare(method: str | None, url: str, headers: dict | None, params: dict | None, data: str | None) -> tuple[str, str, dict, bytes | None]:
    """What to send: method, full address, headers and body."""
    method, headers = (method or "GET").upper(), dict(headers or {})
    if method == "GET":
        given = {name: value for name, value in (params or {}).items() if value is not None}
        separator = "&" if urllib.parse.urlsplit(url).query else "?"
        return method, url + separator + urllib.parse.urlencode(given) if given else url, headers, None
    if not any(name.lower() == "content-type" for name in headers):
        headers["Content-Type"] = "application/json"
    return method, url, headers, ("{}" if data is None else data).encode()


def _may_repeat(method: str, status: int | None) -> bool:
    """Whether a request that got this answer (None: no answer) can be sent again without being carried out twice."""
    return status in (429, 503) or (method == "GET" and (status is None or status >= 500))


def _send(transport: Transport, request: tuple, attempts: int, pause: float, timeout: float) -> tuple[int | None, bytes | None, str | None]:
    for attempt in range(1, attempts + 1):
        try:
            status, content = transport(*request, timeout)
            error = None if status == 200 else f"HTTP {status}"
        except (OSError, ValueError) as problem:
            status, content, error = None, None, f"{type(problem).__name__}: {problem}"
        if error is None or attempt == attempts or not _may_repeat(request[0], status):
            break
        time.sleep(pause * 2 ** (attempt - 1))
    return status, content, error


def fetch_requests(
    requests: DataFrame, answers: str, transport: Transport = call_url, attempts: int = 3, pause: float = 1.0, timeout: float = 30.0
) -> DataFrame:
    """Call every request (request_id, url; if there: method, headers, params, data) and return its answer.

    `answers` is a folder that all executors share; each `request_id`, which must
    be unique, has one file there, and a request with a file isn't sent. Requests
    that failed in a way that allows it are repeated up to `attempts` times, after
    pauses that double. `error` is null for status 200 only; `status_code` is null
    when no answer came.
    """
    kinds = {"method": "string", "headers": "map<string,string>", "params": "map<string,string>", "data": "string"}
    given = [(F.col(c) if c in requests.columns else F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()]
    names = ["request_id", "url", "status_code", "content", "error"]
    types = [pa.int64(), pa.string(), pa.int32(), pa.binary(), pa.string()]

    def answer(row: dict) -> tuple[int | None, bytes | None, str | None]:
        path = f"{answers}/{row['request_id']}"
        kept = workbooks.read_bytes(path)
        if kept is not None:
            head, _, content = kept.partition(b"\n")
            status, has_content, error = json.loads(head)
            return status, content if has_content else None, error
        headers, params = (dict(row[c]) if row[c] is not None else None for c in ("headers", "params"))
        status, content, error = _send(transport, prepare(row["method"], row["url"], headers, params, row["data"]), attempts, pause, timeout)
        workbooks.write_bytes(path, json.dumps([status, content is not None, error]).encode() + b"\n" + (content or b""))
        return status, content, error

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                found = (row["request_id"], row["url"], *answer(row))
                yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(found, types, strict=True)], names)

    return requests.select(F.col("request_id").cast("bigint"), "url", *given).mapInArrow(run, RESPONSE_SCHEMA)
