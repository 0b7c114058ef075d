"""Calling an outside service from the executors at a pace that it accepts, and again when it falters."""

import random
import sys
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle

# Tasks carry this module's code, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Fetch = Callable[[str], tuple[int | None, str | None]]

REPLIES_SCHEMA = pa.schema(
    {
        "lookup_text": pa.string(),
        "replied": pa.bool_(),
        "http_status": pa.int32(),
        "reply_body": pa.string(),
        "error": pa.string(),
    }
)
# No response, and the HTTP statuses that may pass: timeout, too many requests and server errors.
_RETRYABLE_STATUSES = {None, 408, 429, *range(500, 600)}


@dataclass(frozen=True)
class CallPolicy:
    """A text gets up to ``attempts`` calls. The wait between them starts at ``first_wait`` seconds and doubles.

    ``calls_per_second`` limits all tasks together, repeated calls included.
    """

    attempts: int = 3
    first_wait: float = 0.25
    longest_wait: float = 30.0
    calls_per_second: float | None = None

    def __post_init__(self) -> None:
        if self.attempts < 1 or (
            self.calls_per_second is not None and self.calls_per_second <= 0
        ):
            raise ValueError(
                "a policy must allow at least one attempt, at a positive rate"
            )

    def wait_after(self, failures: int) -> float:
        """Half of the wait is random, so that calls which failed together do not come back together."""
        return min(
            self.first_wait * 2 ** (failures - 1), self.longest_wait
        ) * random.uniform(0.5, 1)


class TokenBucket:
    """Lets threads take ``rate`` tokens a second between them, and at most ``burst`` at once after a pause."""

    def __init__(self, rate: float, burst: float = 1.0):
        self._rate = rate
        self._burst = burst
        self._lock = threading.Lock()
        self._tokens = burst
        self._counted_at = time.monotonic()

    def take(self) -> None:
        """Wait for a token. It is booked before the wait, so that waiting threads are served in turn."""
        with self._lock:
            now = time.monotonic()
            self._tokens = (
                min(self._tokens + (now - self._counted_at) * self._rate, self._burst)
                - 1
            )
            self._counted_at, debt = now, -self._tokens
        if debt > 0:
            time.sleep(debt / self._rate)


@dataclass(frozen=True)
class ServiceCaller:
    """What each of ``tasks`` tasks does with its share of the texts."""

    fetch: Fetch
    policy: CallPolicy
    tasks: int
    open_calls: int

    def replies(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rate = self.policy.calls_per_second
        bucket = TokenBucket(rate / self.tasks) if rate else None
        with ThreadPoolExecutor(self.open_calls) as pool:
            for batch in batches:
                replies = pool.map(
                    lambda text: self._ask(text, bucket),
                    batch["lookup_text"].to_pylist(),
                )
                yield pa.RecordBatch.from_pylist(list(replies), REPLIES_SCHEMA)

    def _ask(self, text: str, bucket: TokenBucket | None) -> dict:
        """The first reply that a further call would not change, or else the last failure."""
        for failures in range(self.policy.attempts):
            if failures:
                time.sleep(self.policy.wait_after(failures))
            if bucket:
                bucket.take()
            try:
                (status, body), error = self.fetch(text), None
            except Exception as failure:
                status, body, error = None, None, f"{type(failure).__name__}: {failure}"
            if status not in _RETRYABLE_STATUSES:
                break
        return {
            "lookup_text": text,
            "replied": True,
            "http_status": status,
            "reply_body": body,
            "error": error,
        }
