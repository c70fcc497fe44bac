"""Fetching one record per key from a remote service, with a timeout, bounded retries with
exponential backoff and per-key failure isolation.

The requests are a DataFrame; each task sends its share from inside ``mapInPandas`` (Arrow batches),
``max_concurrent`` at a time, so concurrency is ``partitions x max_concurrent`` across the
cluster. Spark may rerun a task, so requests are at-least-once and the service call must be
idempotent. The result is stored, so later actions repeat no requests.
"""

from __future__ import annotations

import asyncio
import sys
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import Future

import pandas as pd
from pyspark.sql import DataFrame

from tessera.session import fresh_dir
from tessera.sources.files import write_and_reopen

FETCH_SCHEMA = "key long, ok boolean, attempts int, reason string, payload string"


class FetchError(Exception):
    """A failed attempt. ``retry`` tells whether another attempt may succeed; ``timeout`` marks
    timeouts, which are retried at once instead of after a backoff."""

    def __init__(self, reason: str, retry: bool = True, timeout: bool = False):
        super().__init__(reason)
        self.reason = reason
        self.retry = retry
        self.timeout = timeout


Fetcher = Callable[[dict, int, float], str]


def _started(fetch: Fetcher, *args) -> Future:
    """``fetch(*args)`` in a thread of its own, which nobody has to wait for."""
    answer: Future = Future()
    answer.set_running_or_notify_cancel()

    def run() -> None:
        try:
            answer.set_result(fetch(*args))
        except Exception as err:
            answer.set_exception(err)

    threading.Thread(target=run, daemon=True).start()
    return answer


async def _one(request: dict, fetch: Fetcher, slots: asyncio.Semaphore, attempts: int, timeout_s: float,
               backoff_s: float) -> tuple[bool, int, str | None, str | None]:
    """``ok, attempts, reason, payload`` of one request; a crash of one never fails the others."""
    for attempt in range(1, attempts + 1):
        pause = backoff_s * 2 ** (attempt - 1)
        try:
            async with slots:
                answer = asyncio.wrap_future(_started(fetch, request, attempt, timeout_s))
                return True, attempt, None, await asyncio.wait_for(answer, timeout_s)
        except FetchError as err:
            reason = err.reason
            if not err.retry:
                break
            pause = 0 if err.timeout else pause
        except TimeoutError:
            reason, pause = f"timeout after {timeout_s:g}s", 0
        except Exception as err:
            reason = f"{type(err).__name__}: {err}"
        if attempt < attempts:
            await asyncio.sleep(pause)
    return False, attempt, reason, None


async def _all(requests: list[dict], fetch: Fetcher, max_concurrent: int, *limits) -> list[tuple]:
    slots = asyncio.Semaphore(max_concurrent)
    return await asyncio.gather(*[_one(r, fetch, slots, *limits) for r in requests])


def fetch_with_retry(requests: DataFrame, key_col: str, fetch: Fetcher, *, attempts: int = 3,
                     timeout_s: float = 3.0, backoff_s: float = 1.0, max_concurrent: int = 10,
                     partitions: int | None = None) -> DataFrame:
    """One output row per request row: ``key, ok, attempts, reason, payload``.

    ``fetch(request_row_as_dict, attempt, timeout_s)`` returns the payload text or raises
    :class:`FetchError` (it must be importable on executors or picklable by value). An attempt that
    has not answered after ``timeout_s`` counts as timed out, even if the client ignores the timeout;
    its thread is left behind, as a thread can't be killed. Backoff waits ``backoff_s``, then twice
    that, while other requests use the slot.
    """
    # ship this module's code with the task so Python workers need no import path for it
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    if partitions:
        requests = requests.repartition(partitions)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            results = asyncio.run(_all(pdf.to_dict("records"), fetch, max_concurrent, attempts, timeout_s, backoff_s))
            yield pd.DataFrame({
                "key": pdf[key_col].astype("int64"),
                "ok": [r[0] for r in results],
                "attempts": pd.Series([r[1] for r in results], index=pdf.index, dtype="int32"),
                "reason": [r[2] for r in results],
                "payload": [r[3] for r in results],
            })

    return write_and_reopen(requests.mapInPandas(run, FETCH_SCHEMA), fresh_dir(requests.sparkSession, "fetched"))
