"""Fetch web pages in parallel tasks under a global rate limit."""

import sys
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Response = tuple[int | None, str | None]

USER_AGENT = "tallyhouse-crawler/0.1"

_RESPONSE_SCHEMA = (
    "url string, status_code int, html_content string, fetched_at timestamp_ntz"
)
_RESPONSE_TYPES = (pa.string(), pa.int32(), pa.string(), pa.timestamp("us"))
_PAGES_PER_BATCH = 100
# RFC 3986 reserved characters, plus the percent sign so that existing escapes are not double-encoded.
_URL_SAFE = ":/?#[]@!$&'()*+,;=%"


def http_get(url: str, timeout: float = 30.0) -> Response:
    """Send a GET request and return the status code and body. Both are ``None`` if no response is received."""
    if not url.startswith(("http://", "https://")):
        return None, None
    try:
        with urlopen(
            Request(quote(url, _URL_SAFE), headers={"User-Agent": USER_AGENT}),
            timeout=timeout,
        ) as response:
            return response.status, _decode(
                response.read(), response.headers.get_content_charset("utf-8")
            )
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException, ValueError):
        return None, None


def _decode(body: bytes, charset: str) -> str:
    try:
        return body.decode(charset, "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


@dataclass(frozen=True)
class WebClient:
    """Rate-limited client that runs ``get`` in ``workers`` tasks, splitting ``requests_per_minute`` evenly."""

    get: Callable[[str], Response] = http_get
    workers: int = 8
    requests_per_minute: float = 60

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Fetch each ``url`` without retries, returning ``status_code``, ``html_content`` and ``fetched_at`` (UTC).

        Every action on the result sends the requests again, so materialize it before use.
        """
        return (
            urls.select("url")
            .repartition(self.workers, "url")
            .mapInArrow(self._fetch_partition, _RESPONSE_SCHEMA)
        )

    def _fetch_partition(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        interval_seconds = 60 * self.workers / self.requests_per_minute
        # Delay the first request too, so that the rate limit also holds across consecutive jobs.
        next_request_at = time.monotonic() + interval_seconds
        for batch in batches:
            for start in range(0, len(batch), _PAGES_PER_BATCH):
                results = []
                for url in batch["url"][start : start + _PAGES_PER_BATCH].to_pylist():
                    time.sleep(max(next_request_at - time.monotonic(), 0))
                    next_request_at = time.monotonic() + interval_seconds
                    results.append(
                        (url, *self.get(url), datetime.now(UTC).replace(tzinfo=None))
                    )
                columns = [
                    pa.array(values, arrow_type)
                    for values, arrow_type in zip(zip(*results), _RESPONSE_TYPES)
                ]
                yield pa.record_batch(
                    columns, ["url", "status_code", "html_content", "fetched_at"]
                )
