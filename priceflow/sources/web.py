"""Talking to web sites and to a hosted language model from within tasks."""

import json
import os
import time
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from http.client import HTTPException
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode, urlsplit

TIMEOUT_SECONDS = 60


class Response(NamedTuple):
    """What one try brought. `text` is null if it failed, and `status` too if no answer came at all."""

    status: int | None
    text: str | None


def build_response(status: int | None, body: str | None) -> Response:
    """A try fails if no status came, or that of a client or server error. Otherwise a missing body is empty."""
    return Response(
        status, None if status is None or 400 <= status < 600 else body or ""
    )


# Makes one try for a request, which is given as a row's values by column name, and the number of the `attempt`.
Transport = Callable[[Mapping[str, Any]], Response]


@dataclass(frozen=True)
class RetryPolicy:
    """How often to try, with waits that double between two bounds, and how long to rest after a request."""

    tries: int = 3
    min_wait_seconds: float = 4
    max_wait_seconds: float = 10
    rest_seconds: float = 0

    def attempts(
        self,
        transport: Transport,
        request: Mapping[str, Any],
        is_sound: Callable[[str], bool] | None = None,
    ) -> Iterator[Response]:
        """The response of each try, up to the first that brings a text, and one that `is_sound` if that is given."""
        request = dict(request)
        for failures in range(self.tries):
            if failures:
                time.sleep(
                    min(
                        self.min_wait_seconds * 2 ** (failures - 1),
                        self.max_wait_seconds,
                    )
                )
            request["attempt"] = failures + 1
            response = transport(request)
            yield response
            if response.text is not None and (
                is_sound is None or is_sound(response.text)
            ):
                break
        if self.rest_seconds:
            time.sleep(self.rest_seconds)


NO_WAITS = RetryPolicy(min_wait_seconds=0, max_wait_seconds=0)


def send_request(
    url: str, headers: Mapping[str, str] | None = None, body: bytes | None = None
) -> Response:
    """GET the url, or POST `body` to it. Failures are returned, so that one bad site cannot end a job."""
    try:
        if urlsplit(url).scheme not in ("http", "https"):
            return Response(None, None)
        request = urllib.request.Request(
            url, body, {"User-Agent": "priceflow", **(headers or {})}
        )
        try:
            answer = urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS)
        except HTTPError as error:
            answer = error
        with answer:
            charset = (
                answer.headers.get_content_charset("utf-8")
                if answer.headers
                else "utf-8"
            )
            return build_response(
                answer.status, answer.read().decode(charset, "replace")
            )
    except (OSError, HTTPException, LookupError, ValueError):
        return Response(None, None)


def get_page(request: Mapping[str, Any]) -> Response:
    """The transport for requests with a `url`, and optionally a `method`, `request_headers` and `form_fields`."""

    def pairs(setting: str) -> list[tuple[str, str]]:
        fields = request.get(setting) or ()
        return [
            (field["name"], field["value"] or "")
            for field in fields
            if field and field["name"]
        ]

    form = (
        urlencode(pairs("form_fields")).encode()
        if request.get("method") == "POST"
        else None
    )
    return send_request(request["url"], dict(pairs("request_headers")), form)


@dataclass(frozen=True)
class ChatModel:
    """The transport for requests with a `prompt`, to a chat-completions endpoint.

    The key is read from the executors' environment, so that it never appears in a plan or a log.
    """

    endpoint: str
    model: str
    key_variable: str = "PRICEFLOW_MODEL_KEY"

    def __call__(self, request: Mapping[str, Any]) -> Response:
        question = {
            "model": self.model,
            "messages": [{"role": "user", "content": request["prompt"]}],
            "response_format": {"type": "json_object"},
            "temperature": 0,
        }
        headers = {
            "Content-Type": "application/json",
            "Authorization": f"Bearer {os.environ[self.key_variable]}",
        }
        status, text = send_request(
            self.endpoint, headers, json.dumps(question).encode()
        )
        try:
            return Response(
                status, json.loads(text)["choices"][0]["message"]["content"]
            )
        except (TypeError, ValueError, LookupError):
            return Response(status, None)
