"""Price histories from a fund-price web service: fetching with retries, and flattening the stored answers.

Fetching runs inside tasks (``mapInPandas`` over the requested codes): each partition opens one transport and
requests its codes one after another, so the number of partitions caps the load put on the service. Every
answer is kept as it came, with its status and attempt count, so that parsing can be rerun without requesting
again. Parsing is all built-in Spark: ``explode`` of the answer's price list and lenient number parsing.
"""

from __future__ import annotations

import http.client
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmart.functions.numeric import lenient_double
from fundmart.functions.text import strip_ws
from fundmart.shipping import ship_with_tasks

ship_with_tasks(__name__)

# Request timeouts per attempt, in seconds: the n-th attempt waits longer than the one before.
TIMEOUTS = (20, 30, 40)

# Shape of one stored answer.
PAYLOAD_DDL = (
    "struct<meta: struct<fund_house: string, scheme_type: string, scheme_category: string, scheme_code: bigint, "
    "scheme_name: string>, data: array<struct<date: string, nav: string>>, status: string>"
)

FETCH_DDL = f"scheme_code string, fetched_at timestamp, fetch_status string, attempts int, payload {PAYLOAD_DDL}"


class HttpTransport:
    """GET ``url_template.format(code=...)`` and return ``(http_status, body_text)``; network errors raise."""

    def __init__(self, url_template: str):
        self.url_template = url_template

    def __call__(self, request: dict, timeout: float) -> tuple[int, str]:
        url = self.url_template.format(code=str(request["code"]).strip())
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as exc:
            return exc.code, ""


def _payload(body: str) -> dict | None:
    doc = json.loads(body)
    if not isinstance(doc, dict):
        raise ValueError("answer is not a JSON object")
    data = doc.get("data") or []
    meta = doc.get("meta")
    if isinstance(meta, dict):
        code = meta.get("scheme_code")
        meta = {
            "fund_house": meta.get("fund_house"),
            "scheme_type": meta.get("scheme_type"),
            "scheme_category": meta.get("scheme_category"),
            "scheme_code": int(code) if code not in (None, "") else None,
            "scheme_name": meta.get("scheme_name"),
        }
    else:
        meta = None
    rows = [{"date": str(d.get("date")), "nav": None if d.get("nav") is None else str(d.get("nav"))} for d in data]
    return {"meta": meta, "data": rows, "status": doc.get("status")}


def fetch_one(
    request: dict,
    transport: Callable[[dict, float], tuple[int, str]],
    retries: int = 3,
    delay: float = 5.0,
    sleep: Callable[[float], None] = time.sleep,
) -> tuple[str, int, dict | None]:
    """Request one code: ``(status, attempts, payload)`` with status ok, empty or failed.

    Transport errors, non-200 answers and unreadable JSON are retried after ``delay`` seconds, up to
    ``retries`` attempts; an answer with an empty price list is final.
    """
    for attempt in range(1, retries + 1):
        timeout = TIMEOUTS[min(attempt, len(TIMEOUTS)) - 1]
        try:
            status, body = transport(request, timeout)
            if status == 200:
                payload = _payload(body)
                return ("ok" if payload["data"] else "empty"), attempt, payload
        except (OSError, http.client.HTTPException, ValueError, TypeError, AttributeError):
            pass
        if attempt < retries:
            sleep(delay)
    return "failed", retries, None


def fetch_payloads(
    keys: DataFrame,
    code: str,
    transport_factory: Callable[[], Callable[[dict, float], tuple[int, str]]],
    retries: int = 3,
    delay: float = 5.0,
    partitions: int | None = None,
) -> DataFrame:
    """One row per requested code: ``(scheme_code, fetched_at, fetch_status, attempts, payload)``.

    ``keys`` holds the codes in column ``code`` (other columns are handed to the transport with each request).
    ``transport_factory`` builds one transport per partition; ``partitions`` caps concurrent requests.
    """
    columns = keys.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                request = {**rec, "code": rec[code]}
                status, attempts, payload = fetch_one(request, transport, retries, delay)
                out.append(
                    {
                        "scheme_code": str(rec[code]),
                        "fetched_at": pd.Timestamp.now(tz="UTC").tz_localize(None),
                        "fetch_status": status,
                        "attempts": attempts,
                        "payload": payload,
                    }
                )
            yield pd.DataFrame(out, columns=["scheme_code", "fetched_at", "fetch_status", "attempts", "payload"])

    spread = keys.select(*columns)
    if partitions:
        spread = spread.repartition(partitions)
    return spread.mapInPandas(run, FETCH_DDL)


def requested_code(c: str = "scheme_code") -> F.Column:
    """The requested code text, trimmed and read as an integer (null when it is not one)."""
    return strip_ws(c).try_cast("bigint")


def parse_nav_payloads(fetches: DataFrame) -> DataFrame:
    """One row per reported day of every successful answer: ``(fetch_id, fetched_at, scheme_code, scheme_name,
    date, nav)``. The date text stays as sent; prices that are not numbers (such as N.A.) become null; the name
    is trimmed, empty when the answer has none."""
    ok = fetches.where((F.col("fetch_status") == "ok") & F.col("payload").isNotNull())
    rows = ok.select(
        "fetch_id",
        "fetched_at",
        requested_code().alias("scheme_code"),
        F.coalesce(strip_ws(F.col("payload.meta.scheme_name")), F.lit("")).alias("scheme_name"),
        F.explode("payload.data").alias("_d"),
    )
    return rows.select(
        "fetch_id",
        "fetched_at",
        "scheme_code",
        "scheme_name",
        F.col("_d.date").alias("date"),
        lenient_double(F.col("_d.nav")).alias("nav"),
    )


def fetch_run_summary(fetches: DataFrame) -> DataFrame:
    """Per outcome: requests, attempts made, distinct schemes asked for and price points received."""
    return fetches.groupBy("fetch_status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("attempts"), F.lit(0)).cast("long").alias("total_attempts"),
        F.count_distinct(strip_ws("scheme_code")).alias("schemes"),
        F.coalesce(
            F.sum(F.when(F.col("payload.data").isNotNull(), F.size("payload.data")).otherwise(0)), F.lit(0)
        ).cast("long").alias("price_points"),
    )
