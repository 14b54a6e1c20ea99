"""HTTP client and retry policy for the market data service. Runs in the executor tasks of ``sources.remote``."""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from http.client import HTTPException
from urllib import error, parse, request

# Takes a request row and an attempt number, and returns the HTTP status and body. A None status means no response.
Transport = Callable[[Mapping, int], tuple[int | None, str | None]]

# The service's IDs for the four datasets.
DATASET_IDS = {
    "spot": "EC6945",
    "offer": "b1189f",
    "generation": "E17D25",
    "plants": "670221",
}


@dataclass(frozen=True)
class HttpTransport:
    """POSTs an empty filter list to ``url``, with the dataset and any date range in the query string."""

    url: str
    timeout_seconds: float = 180

    def prepare(self, request_row: Mapping) -> request.Request:
        query = {"datasetId": DATASET_IDS[request_row["dataset"]]}
        if request_row["start_date"]:
            query |= {
                "startDate": request_row["start_date"],
                "endDate": request_row["end_date"],
            }
        return request.Request(
            f"{self.url}?{parse.urlencode(query)}",
            b"[]",
            {"Content-Type": "application/json"},
        )

    def __call__(
        self, request_row: Mapping, attempt: int
    ) -> tuple[int | None, str | None]:
        try:
            with request.urlopen(
                self.prepare(request_row), timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode()
        except error.HTTPError as exc:
            return exc.code, None
        except (OSError, HTTPException, UnicodeDecodeError):
            return None, None


@dataclass(frozen=True)
class Retries:
    attempts: int = 3
    pause_seconds: float = 3

    def replies(
        self, transport: Transport, request_row: Mapping, blank_is_empty: bool
    ) -> Iterator[tuple[int, int | None, str | None]]:
        """Yield ``(attempt, status, body)`` for each attempt, stopping after the first valid reply."""
        for attempt in range(1, self.attempts + 1):
            if attempt > 1:
                time.sleep(self.pause_seconds)
            status, body = transport(request_row, attempt)
            yield attempt, status, body
            if (
                status is not None
                and status < 400
                and _is_valid_payload(body, blank_is_empty)
            ):
                return


def _is_valid_payload(body: str | None, blank_is_empty: bool) -> bool:
    if not body or body.isspace():
        return blank_is_empty
    try:
        # ``int`` raises on NaN and Infinity, which are not valid JSON.
        records = json.loads(body, parse_constant=int)
    except (ValueError, RecursionError):
        return False
    return isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )
