"""Fetching forecast payloads over HTTP inside Spark tasks.

``http_fetch`` turns a DataFrame of requests (any columns plus
``request_url``) into the same rows plus ``payload_json`` (the response
body as UTF-8 text, whatever the HTTP status) and ``responded`` (False when
no response arrived: connection refused, DNS failure, timeout). Each URL is
fetched once, with a fixed timeout and no retry.

However many tasks run, a host gets a bounded number of requests at once: its
requests are dealt to a few lanes, all of a lane go to one task, and a task
keeps a few connections. With a rate, each lane also spaces out its requests.
"""

from __future__ import annotations

import http.client
import threading
import time
import urllib.error
import urllib.request
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMEOUT_SECONDS = 15
CONNECTIONS_PER_TASK = 8
URLS_PER_TASK = 200
REQUESTS_PER_HOST = 64


def fetch_once(url: str | None, timeout: float = TIMEOUT_SECONDS) -> str | None:
    """The body of one GET as text, or None when no response arrived or there is no address."""
    if not isinstance(url, str):
        return None
    try:
        try:
            resp = urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.HTTPError as err:
            resp = err  # an error status is still a response: keep its body
        with resp:
            return resp.read().decode("utf-8", errors="replace")
    except (OSError, http.client.HTTPException):
        # No connection, a timeout, or a response that breaks off.
        return None


class Pace:
    """Lets threads pass one by one, at least ``interval`` seconds apart."""

    def __init__(self, interval: float):
        self.interval, self.next, self.lock = interval, 0.0, threading.Lock()

    def wait(self) -> None:
        with self.lock:
            start = max(time.monotonic(), self.next)
            self.next = start + self.interval
        time.sleep(max(0.0, start - time.monotonic()))


def fetch_batches(timeout: float, connections: int, address: str, interval: float = 0.0):
    """The work of one task: ``connections`` requests at once, begun ``interval`` seconds apart."""
    def fetch(batches):
        pace = Pace(interval)

        def paced(url):
            pace.wait()
            return fetch_once(url, timeout)

        with ThreadPoolExecutor(max_workers=connections) as pool:
            for batch in batches:
                for start in range(0, len(batch), URLS_PER_TASK):  # bodies are long, so few at a time
                    out = batch.iloc[start:start + URLS_PER_TASK].copy()
                    out["payload_json"] = pd.Series(list(pool.map(paced, out[address])), index=out.index, dtype=object)
                    out["responded"] = out["payload_json"].notna()
                    yield out
    return fetch


def in_lanes(requests: DataFrame, tasks: int, lanes: int, address: str = "request_url") -> DataFrame:
    """``requests`` over ``tasks`` partitions, those to one host in at most ``lanes`` of them.

    Addresses without a host (``data:``, or no address) go anywhere.
    """
    host = F.lower(F.regexp_extract(address, "^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    spread = F.xxhash64("request_url")
    lane = F.when(host != "", F.xxhash64(host, F.pmod(spread, F.lit(lanes)))).otherwise(spread)
    return requests.repartition(tasks, lane)


def http_fetch(requests: DataFrame, timeout: float = TIMEOUT_SECONDS,
               connections: int = CONNECTIONS_PER_TASK, urls_per_task: int = URLS_PER_TASK,
               address: str = "request_url", per_host: int = REQUESTS_PER_HOST,
               per_second: float | None = None) -> DataFrame:
    """``requests`` with ``payload_json`` and ``responded``.

    No host gets more than ``per_host`` requests at once, nor more than
    ``per_second`` each second if that is given.

    ``address`` names the column to fetch from, if a mirror or a recorded
    answer (a ``data:`` address) stands in for the request's own URL.
    """
    schema = T.StructType(requests.schema.fields + [T.StructField("payload_json", T.StringType()),
                                                    T.StructField("responded", T.BooleanType())])
    n = requests.count()
    tasks = max(1, -(-n // urls_per_task))
    connections = min(connections, per_host)
    lanes = per_host // connections
    interval = lanes / per_second if per_second else 0.0
    return in_lanes(requests, tasks, lanes, address).mapInPandas(
        fetch_batches(timeout, connections, address, interval), schema)
