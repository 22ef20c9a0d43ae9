"""Chat models: picklable callables that take messages and a temperature and return reply text."""

from __future__ import annotations

import hashlib
import json
import os
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import cloudpickle

ChatModel = Callable[[list[dict[str, str]], float], str]

# Pickle by value because models run on executors, which may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RETRYABLE_STATUS_CODES = (408, 429, 500, 502, 503, 504)


def get_model_name(model: ChatModel) -> str:
    """Return the name stored with replies: ``model.name``, else its function or class name."""
    return getattr(model, "name", None) or getattr(
        model, "__name__", type(model).__name__
    )


@dataclass(frozen=True)
class DryRunModel:
    """Stub model that returns the SHA-256 of the prompt, for dry runs without a real model.

    If ``max_prompt_length`` is set, longer prompts raise an error, which identifies the clients
    that would exceed a model's context window.
    """

    max_prompt_length: int | None = None
    name: str = "dry-run"

    def __call__(self, messages: list[dict[str, str]], temperature: float) -> str:
        prompt = messages[-1]["content"]
        if self.max_prompt_length is not None and len(prompt) > self.max_prompt_length:
            raise ValueError(
                f"prompt has {len(prompt)} characters, over {self.max_prompt_length}"
            )
        return hashlib.sha256(prompt.encode()).hexdigest()


def send_request(request: urllib.request.Request, timeout: float) -> bytes:
    """Perform an HTTP request and return the response body."""
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return response.read()


@dataclass(frozen=True)
class HostedModel:
    """Client for the model ``name`` served by the chat-completions endpoint at ``url``.

    The API key is read on the executor from the environment variable ``key_variable``, so it never
    appears in a plan, log or table. Rate-limit, server and connection errors are retried
    with exponential backoff.
    """

    url: str
    name: str
    key_variable: str | None = None
    timeout: float = 60.0
    attempts: int = 4
    first_pause: float = 1.0
    send: Callable[[urllib.request.Request, float], bytes] = send_request

    def __call__(self, messages: list[dict[str, str]], temperature: float) -> str:
        body = json.dumps(
            {"model": self.name, "messages": messages, "temperature": temperature}
        )
        request = urllib.request.Request(
            self.url, body.encode(), {"Content-Type": "application/json"}
        )
        if self.key_variable:
            api_key = os.environ[self.key_variable]
            request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        return json.loads(self._send_with_retries(request))["choices"][0]["message"][
            "content"
        ]

    def _send_with_retries(self, request: urllib.request.Request) -> bytes:
        for attempt in range(self.attempts - 1):
            try:
                return self.send(request, self.timeout)
            except OSError as error:
                if isinstance(error, urllib.error.HTTPError):
                    if error.code not in _RETRYABLE_STATUS_CODES:
                        raise
                time.sleep(self.first_pause * 2**attempt)
        return self.send(request, self.timeout)
