"""Calling a remote service from inside a task, politely and with retries."""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException

from shutterkeep.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# The status of a request that got no answer.
NO_RESPONSE_STATUS = 0
TIMEOUT_SECONDS = 60


@dataclass(frozen=True)
class Request:
    """An HTTP request. ``body`` opens the payload anew for every attempt."""

    method: str
    url: str
    headers: Mapping[str, str] = field(default_factory=dict)
    body: Callable[[], Iterable[bytes]] | None = None


@dataclass(frozen=True)
class Response:
    """An HTTP response."""

    status: int
    body: bytes = b""

    @property
    def ok(self) -> bool:
        return 200 <= self.status < 300

    @property
    def worth_retrying(self) -> bool:
        return (
            self.status in (NO_RESPONSE_STATUS, HTTPStatus.TOO_MANY_REQUESTS)
            or self.status >= 500
        )


def send_over_http(request: Request) -> Response:
    """The default transport. URLs come from data, so only HTTP and HTTPS are followed."""
    if not request.url.startswith(("http://", "https://")):
        return Response(HTTPStatus.BAD_REQUEST)
    headers = {name: value.encode() for name, value in request.headers.items()}
    try:
        body = request.body() if request.body else None
        prepared = urllib.request.Request(
            request.url, body, headers, method=request.method
        )
        with urllib.request.urlopen(prepared, timeout=TIMEOUT_SECONDS) as answer:
            return Response(answer.status, answer.read())
    except urllib.error.HTTPError as refusal:
        return Response(refusal.code)
    except (OSError, HTTPException, ValueError):
        return Response(NO_RESPONSE_STATUS)


@dataclass
class Client:
    """How to call a service. Every task works with its own copy.

    Attributes:
        transport: Sends one request. Replace it to add signing or a proxy.
        attempts: How often a request is tried while the service fails.
        retry_pause: Seconds to wait before trying again.
        interval: Seconds from the start of one call to the start of the next, retries included.
        busy_waits: How many answers of 503 are waited out without counting as attempts.
    """

    transport: Callable[[Request], Response] = send_over_http
    attempts: int = 5
    retry_pause: float = 60.0
    interval: float = 0.0
    busy_waits: int = 0
    _last_call: float | None = field(default=None, init=False, repr=False)

    def call(
        self, request: Request, is_sound: Callable[[bytes], bool] | None = None
    ) -> Response:
        """The first response that settles the request, or else the last.

        A successful response whose body fails ``is_sound`` is tried again too.
        """
        attempts = self.attempts
        busy_waits = self.busy_waits
        while True:
            response = self._send_in_turn(request)
            if response.status == HTTPStatus.SERVICE_UNAVAILABLE and busy_waits > 0:
                busy_waits -= 1
            else:
                attempts -= 1
            garbled = (
                response.ok and is_sound is not None and not is_sound(response.body)
            )
            if attempts <= 0 or not (response.worth_retrying or garbled):
                return response
            time.sleep(self.retry_pause)

    def _send_in_turn(self, request: Request) -> Response:
        if self.interval:
            # The first call waits too: an earlier task may just have used the same quota.
            waited = (
                0.0 if self._last_call is None else time.monotonic() - self._last_call
            )
            time.sleep(max(0.0, self.interval - waited))
            self._last_call = time.monotonic()
        return self.transport(request)
