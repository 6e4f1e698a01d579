"""HTTP clients for the weather service and the dashboard. Requires ``requests``."""

import time
from datetime import timedelta

from swelter.sinks.dashboard import MIN_RETRY_DELAY, Request
from swelter.sources.weather_service import Page

PAGE_COUNT_HEADER = "X-Total-Pages"


class HttpWeatherService:
    def __init__(self, base_url: str, timeout_seconds: float = 30.0, session=None):
        self._base_url = base_url.rstrip("/")
        self._timeout_seconds = timeout_seconds
        self._session = session or _create_session()

    def get(self, path: str) -> tuple[int, str]:
        response = self._session.get(
            self._base_url + path, timeout=self._timeout_seconds
        )
        return response.status_code, _decode_response(response)

    def get_page(self, run_id: int, path: str, page_no: int) -> Page:
        """Fetch a page of the current catalog, regardless of ``run_id``.

        A successful response without a page count is treated as the last page.
        """
        query = f"?page={page_no}" if page_no > 1 else ""
        response = self._session.get(
            self._base_url + path + query, timeout=self._timeout_seconds
        )
        count_header = response.headers.get(PAGE_COUNT_HEADER, "")
        default_count = page_no if 200 <= response.status_code <= 299 else None
        return Page(
            response.status_code,
            _decode_response(response),
            int(count_header) if count_header.isdecimal() else default_count,
        )

    def close(self) -> None:
        self._session.close()


class HttpDashboard:
    """Dashboard client that posts requests when due and spaces retries by ``least_pause``."""

    def __init__(self, session=None, least_pause: timedelta = MIN_RETRY_DELAY):
        self._session = session or _create_session()
        self._least_pause_seconds = least_pause.total_seconds()
        self._not_before: dict[int, float] = {}

    def post(self, request: Request, timeout_seconds: float) -> int:
        send_at = max(
            request.due_unix_micros / 1e6,
            self._not_before.get(request.sequence_no, 0.0),
        )
        time.sleep(max(0.0, send_at - time.time()))
        self._not_before[request.sequence_no] = time.time() + self._least_pause_seconds
        # The idempotency key lets a gateway deduplicate requests when a lost task is retried.
        headers = {
            "Content-Type": "application/json",
            "Idempotency-Key": str(request.sequence_no),
        }
        response = self._session.post(
            request.url,
            data=request.body.encode(),
            headers=headers,
            timeout=timeout_seconds,
            allow_redirects=False,
        )
        if 200 <= response.status_code <= 299:
            del self._not_before[request.sequence_no]
        return response.status_code

    def close(self) -> None:
        self._session.close()


def _decode_response(response) -> str:
    return response.content.decode("utf-8-sig", errors="replace")


def _create_session():
    try:
        import requests
    except ImportError as error:
        raise ImportError("the HTTP clients need the requests package") from error
    return requests.Session()
