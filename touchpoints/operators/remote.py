"""Scoring request batches through an external HTTP service.

Bodies are sent from the executors with ``mapInPandas``: the frame is spread
over ``concurrency`` partitions, so at most that many requests are in flight,
and each task sends its batches one by one. A failed request (a non-200
status, an error, a timeout) becomes a row with its reason and never stops the
job. The endpoint, its key and headers live only in the transport object; they
never enter a column, a log or the archive.

Sending is a side effect, so the responses are written once and read back (see
``score_and_store``): a second action never resends. A task that Spark repeats does
send its requests again, but only the answers of the attempt that ends well
are stored, so each request counts once. ``HttpTransport`` names every request in an
``Idempotency-Key`` header, by which a service can recognise repeats.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame

from touchpoints.sources.store import TableStore

RESPONSE_SCHEMA = "batch_id int, status_code int, body string, error string"

# (batch_id, body, **other columns of the batch row)
#   -> (status_code or None, response text or None, error text or None)
Transport = Callable[..., tuple]


@dataclass
class HttpTransport:
    """POST a JSON body to ``url`` with optional query parameters and headers.

    ``run`` tells the requests of this transport from those of other runs.
    """

    url: str
    params: dict = field(default_factory=dict)
    headers: dict = field(default_factory=dict)
    timeout: float = 60.0
    run: str = field(default_factory=lambda: uuid.uuid4().hex)

    def __call__(self, batch_id: int, body: str, **_: object) -> tuple:
        query = urllib.parse.urlencode(self.params)
        target = f"{self.url}?{query}" if query else self.url
        req = urllib.request.Request(
            target,
            data=body.encode("utf-8"),
            headers={"Content-Type": "application/json", "Idempotency-Key": f"{self.run}-{batch_id}", **self.headers},
            method="POST",
        )
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", "replace"), str(exc)
        except Exception as exc:  # transport failures become rows, not job failures
            return None, None, f"{type(exc).__name__}: {exc}"


def _sender(transport: Transport):
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            extra = [c for c in pdf.columns if c not in ("batch_id", "body")]
            for fields in pdf.to_dict("records"):
                batch_id = int(fields["batch_id"])
                try:
                    status, text, error = transport(
                        batch_id, fields["body"], **{c: fields[c] for c in extra}
                    )
                except Exception as exc:
                    status, text, error = None, None, f"{type(exc).__name__}: {exc}"
                out.append((batch_id, status, text, error))
            yield pd.DataFrame(out, columns=["batch_id", "status_code", "body", "error"]).astype(
                {"status_code": "Int32"}
            )

    return send


def send_batches(bodies: DataFrame, transport: Transport, concurrency: int = 4) -> DataFrame:
    """``(batch_id, status_code, body, error)``: one response row per request body.

    Columns of ``bodies`` besides ``batch_id`` and ``body`` (per-request
    parameters, say) reach the transport as keyword arguments.
    """
    return bodies.repartition(concurrency, "batch_id").mapInPandas(
        _sender(transport), RESPONSE_SCHEMA
    )


def score_and_store(
    store: TableStore, name: str, bodies: DataFrame, transport: Transport, concurrency: int = 4
) -> DataFrame:
    """Send every body once, store the responses, and return them read back.

    The stored frame has the recorded-response shape (``response_id`` =
    ``request_no`` = ``batch_id``), so the response parsers apply unchanged.
    """
    responses = send_batches(bodies, transport, concurrency)
    store.replace(name, responses)
    stored = store.read(name)
    return stored.selectExpr(
        "CAST(batch_id AS BIGINT) AS response_id",
        "batch_id AS request_no",
        "status_code",
        "body",
        "error",
        "current_timestamp() AS received_at",
    )

