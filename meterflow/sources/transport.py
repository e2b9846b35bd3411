"""Request tables to response tables, and envelopes to the receiving platform.

HTTP runs on the executors inside ``mapInArrow``: each task sends the
requests of its partition and returns one response row per request, so a
table of requests becomes a table of responses that can be landed as Parquet
before anything branches off it (a retried task then never forks results).
The transport is injected: ``HttpTransport`` talks to real endpoints, while
``FolderTransport`` answers from files, for replays and tests.  Credentials
come from a callable evaluated on the executors, never from a column.
"""

from __future__ import annotations

import hashlib
import http.client
import json
import os
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow import config


#: A broken connection, a cut-off answer or an undecodable body fails its own row only.
FAILURES = (OSError, http.client.HTTPException, ValueError)


class HttpTransport:
    """Plain HTTPS GET and POST with a timeout."""

    def __init__(self, timeout_s: float = 30.0):
        self.timeout_s = timeout_s

    def send(self, method: str, url: str, headers: dict[str, str], body: str | None = None):
        data = None if body is None else body.encode("utf-8")
        req = urllib.request.Request(url, data=data, headers=headers, method=method)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


def request_key(url: str) -> str:
    return hashlib.sha256(url.encode("utf-8")).hexdigest()


class FolderTransport:
    """Answers GETs from ``<root>/<sha256 of url>.json`` and records POSTs there."""

    def __init__(self, root: str):
        self.root = root

    def send(self, method: str, url: str, headers: dict[str, str], body: str | None = None):
        path = os.path.join(self.root, request_key(url) + ".json")
        if method == "POST":
            key = headers.get("Idempotency-Key", request_key(url + (body or "")))
            os.makedirs(os.path.join(self.root, "posted"), exist_ok=True)
            with open(os.path.join(self.root, "posted", request_key(key) + ".json"), "w") as fh:
                fh.write(body or "")
            return 202, ""
        if not os.path.exists(path):
            return 404, None
        with open(path) as fh:
            stored = json.load(fh)
        return stored["status"], stored["body"]


def station_url(base: str) -> Column:
    """GET URL of a station consumption request row."""
    q = F.concat(
        F.lit("?stationIds="), F.url_encode("station_ids"), F.lit("&startDate="), F.url_encode("start_date"),
        F.lit("&endDate="), F.url_encode("end_date"), F.lit("&resolution="), F.url_encode("resolution"),
    )
    return F.concat(F.lit(base), q)


def sensor_url(base: str) -> Column:
    """GET URL of a sensor message request row."""
    return F.concat(
        F.lit(base.rstrip("/") + "/"), F.url_encode("stream_id"), F.lit("?limit="),
        F.col("row_limit").cast("string"), F.lit("&timeRange="), F.url_encode("time_range"),
    )


def request_urls(requests: DataFrame, station_base: str, sensor_base: str) -> DataFrame:
    """Adds ``url`` to request-window rows of either connector."""
    url = F.when(F.col("connector") == config.STATION_CONSUMPTION, station_url(station_base)).otherwise(
        sensor_url(sensor_base)
    )
    return requests.withColumn("url", url)


RESPONSE_FIELDS = [("status", pa.int32()), ("body", pa.string()), ("error", pa.string())]


def request_table_fetch(requests: DataFrame, transport_factory: Callable[[], object],
                        token_for: Callable[[str, str], str | None], partitions: int | None = None) -> DataFrame:
    """One GET per request row; adds ``status``, ``body`` and ``error``.

    ``token_for(connector, service_account)`` gives the credential; station
    requests send it as a bearer token and sensor requests as ``X-API-Key``.
    A missing credential or a non-2xx status fails that row only.
    """
    if partitions:
        requests = requests.repartition(partitions)
    in_schema = requests.schema
    out_schema = pa.schema(
        [pa.field(f.name, _arrow_type(f.dataType)) for f in in_schema.fields]
        + [pa.field(n, t) for n, t in RESPONSE_FIELDS]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transport = transport_factory()
        for batch in batches:
            rows = batch.to_pylist()
            status, body, error = [], [], []
            for r in rows:
                token = token_for(r["connector"], r["service_account"])
                if not token:
                    status.append(None), body.append(None), error.append("missing_credential")
                    continue
                headers = ({"Authorization": f"Bearer {token}"} if r["connector"] == config.STATION_CONSUMPTION
                           else {"X-API-Key": token})
                headers["Accept"] = "application/json"
                try:
                    code, text = transport.send("GET", r["url"], headers)
                except FAILURES as err:
                    status.append(None), body.append(None), error.append(f"transport: {err}")
                    continue
                status.append(code), body.append(text)
                error.append(None if 200 <= code < 300 else "http_status")
            cols = {n: batch.column(n) for n in batch.schema.names}
            cols.update({"status": pa.array(status, pa.int32()), "body": pa.array(body, pa.string()),
                         "error": pa.array(error, pa.string())})
            yield pa.RecordBatch.from_pydict(cols, schema=out_schema)

    ddl = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in in_schema.fields]
                    + ["status int", "body string", "error string"])
    return requests.mapInArrow(run, ddl)


def _arrow_type(t):
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(t)


def deliver_payloads(payloads: DataFrame, url: str, transport_factory: Callable[[], object],
                     token_for: Callable[[str], str | None]) -> DataFrame:
    """POST each envelope (``json``) under its declarant's token; one report row each.

    Delivery is at least once: a retried task resends its envelopes, each
    with an ``Idempotency-Key`` of its run key and run time so that the
    receiver can drop repeats.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transport = transport_factory()
        for batch in batches:
            keys, status, error = [], [], []
            for r in batch.to_pylist():
                key = f"{r['run_key']}@{r['run_at']}"
                token = token_for(r["declarant_id"])
                keys.append(key)
                if not token:
                    status.append(None), error.append("missing_credential")
                    continue
                try:
                    code, _ = transport.send("POST", url, {
                        "Authorization": f"Bearer {token}", "Content-Type": "application/json",
                        "Idempotency-Key": key}, r["json"])
                except FAILURES as err:
                    status.append(None), error.append(f"transport: {err}")
                    continue
                status.append(code), error.append(None if 200 <= code < 300 else "http_status")
            yield pa.RecordBatch.from_pydict({
                "delivery_key": pa.array(keys, pa.string()), "status": pa.array(status, pa.int32()),
                "error": pa.array(error, pa.string())})

    cols = payloads.select("run_key", F.col("run_at").cast("string").alias("run_at"), "declarant_id", "json")
    return cols.mapInArrow(run, "delivery_key string, status int, error string")
