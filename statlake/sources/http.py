"""Fetching statistical tables from the remote values API.

Request URLs are built from the table catalog, one per table and territorial
level, and fetched on the executors with ``mapInPandas``: the URL list is
spread over partitions so many requests run in parallel, and nothing but the
responses' metadata and bodies leaves the tasks.  Every request has a
time limit, and is repeated after a pause when that passes or the server is busy or failing;
what still fails becomes a row with a NULL or error status and a message, so
one bad endpoint never stops the others.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.sources.tables import read_input

BASE_URL_CONF = "statlake.api.baseUrl"
DEFAULT_BASE_URL = "https://stats.example.org/values"
TIMEOUT_CONF = "statlake.api.timeoutSeconds"
DEFAULT_TIMEOUT = 30.0
# Tries per request, and the pause before the second one; it doubles each time.
ATTEMPTS, PAUSE_SECONDS = 3, 1.0
MOST_TASKS = 10_000

RESPONSE_SCHEMA = ("fetch_id long, url string, table_code string, requested_at timestamp, http_status int, body string, "
                   "elapsed_ms int, error string, attempts int")

# Answers a request within a time limit (see ``fetch_urls``).
Answer = Callable[[dict, float], tuple[int | None, str | None]]


def request_urls(catalog: DataFrame, base_url: str) -> DataFrame:
    """One request per catalog table and published level: all territories, variables and periods."""
    base = base_url.rstrip("/")
    return catalog.select(
        "table_code", F.explode(F.array_distinct("levels")).alias("level"),
        F.array_join(F.array_distinct("variable_codes"), ",").alias("variables"),
    ).select("table_code", F.concat_ws(
        "", F.lit(base + "/t/"), F.col("table_code"), F.lit("/n"), F.col("level"), F.lit("/all/v/"),
        F.col("variables"), F.lit("/p/all")).alias("url"))


def http_answer(request: dict, timeout: float) -> tuple[int | None, str | None]:
    """Status and body of the answer to ``request["url"]``; both None if none came in time."""
    try:
        with urllib.request.urlopen(request["url"], timeout=timeout) as response:
            return response.status or 200, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read().decode("utf-8", errors="replace")
    except (TimeoutError, urllib.error.URLError) as exc:
        if isinstance(exc, TimeoutError) or isinstance(exc.reason, TimeoutError):
            return None, None
        raise


def ask_patiently(request: dict, answer: Answer = http_answer, timeout: float = DEFAULT_TIMEOUT,
                  attempts: int = ATTEMPTS, pause: float = PAUSE_SECONDS) -> dict:
    """The response to a request, which is repeated after a timeout, a 429 or a 5xx up to ``attempts`` times in all."""
    for attempt in range(1, attempts + 1):
        started = time.monotonic()
        row = {"requested_at": datetime.now(timezone.utc).replace(tzinfo=None), "http_status": None, "body": None,
               "elapsed_ms": None, "error": None, "attempts": attempt}
        try:
            row["http_status"], row["body"] = answer(request | {"attempt": attempt}, timeout)
        except Exception as exc:
            row["error"] = f"{type(exc).__name__}: {exc}"
            return row
        status = row["http_status"]
        if status is not None:
            row["elapsed_ms"] = int((time.monotonic() - started) * 1000)
            if status != 429 and not 500 <= status <= 599:
                return row
        if attempt < attempts:
            time.sleep(pause * 2 ** (attempt - 1))
    return row


def fetch_urls(urls: DataFrame, timeout: float = DEFAULT_TIMEOUT, partitions: int | None = None,
               answer: Answer = http_answer, attempts: int = ATTEMPTS, pause: float = PAUSE_SECONDS) -> DataFrame:
    """Fetch every (table_code, url) row on the executors; one response row per URL.

    Each URL is a task of its own (up to MOST_TASKS; ``partitions`` sets another
    number), so a lost task repeats few requests.  Responses are handed on as they
    arrive, and a task holds one body at a time.  Requests are sent whenever the
    result is computed; write it before using it twice (see ``landing.land_from_api``).

    ``answer`` is the source: it takes a request and a time limit and returns a
    status and a body, both None after a timeout.  The request is a dictionary of
    the row's columns and the number of the ``attempt``.  A response has the
    row's ``fetch_id``, or a random one if there is none.
    """

    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request in batch.to_dict("records"):
                named = {"fetch_id": request.get("fetch_id", uuid.uuid4().int >> 65), "url": request["url"],
                         "table_code": request["table_code"]}
                row = pd.DataFrame([named | ask_patiently(request, answer, timeout, attempts, pause)])
                yield row.astype({"http_status": "Int32", "elapsed_ms": "Int32"})

    tasks = partitions or min(max(urls.count(), 1), MOST_TASKS)
    return urls.repartition(tasks).mapInPandas(fetch_batches, RESPONSE_SCHEMA)


def api_source_fetch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every catalog table from the values API named by ``statlake.api.baseUrl``."""
    base = spark.conf.get(BASE_URL_CONF, DEFAULT_BASE_URL)
    timeout = float(spark.conf.get(TIMEOUT_CONF, str(DEFAULT_TIMEOUT)))
    urls = request_urls(read_input(spark, data_dir, "stat_tables"), base)
    return fetch_urls(urls, timeout, spark.sparkContext.defaultParallelism)
