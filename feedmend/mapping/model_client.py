"""Client for calling a hosted language model from Spark tasks."""

import json
import os
import time
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa

from feedmend.session import register_module_by_value

register_module_by_value(__name__)

# Takes a prompt and returns the reply, or raises.
Model = Callable[[str], str]

API_KEY_ENV_VAR = "FEEDMEND_MODEL_KEY"


@dataclass(frozen=True)
class ChatCompletionsModel:
    """A model served by a chat-completions HTTP endpoint.

    The API key is read from the executor environment to keep it out of query plans and logs.
    """

    url: str
    name: str
    timeout_seconds: float = 60.0

    def __call__(self, prompt: str) -> str:
        payload = {
            "model": self.name,
            "temperature": 0,
            "messages": [{"role": "user", "content": prompt}],
        }
        request = urllib.request.Request(
            self.url, json.dumps(payload).encode(), {"Content-Type": "application/json"}
        )
        if api_key := os.environ.get(API_KEY_ENV_VAR):
            request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]


@dataclass(frozen=True)
class RetryPolicy:
    """Per-prompt attempt limit and capped exponential backoff. The delay doubles with each consecutive failure."""

    attempts: int = 3
    first_pause_seconds: float = 1.0
    longest_pause_seconds: float = 30.0


class _RetryingClient:
    def __init__(self, model: Model, patience: RetryPolicy):
        self._model = model
        self._patience = patience
        self._pause = 0.0

    def ask(self, prompt: str) -> tuple[str | None, str | None]:
        """Return ``(reply, None)`` on success, or ``(None, last_error)`` if every attempt fails."""
        last_error, policy = None, self._patience
        for _ in range(policy.attempts):
            time.sleep(self._pause)
            try:
                reply, self._pause = str(self._model(prompt)), 0.0
                return reply, None
            except Exception as error:
                last_error = f"{type(error).__name__}: {error}"
                self._pause = min(
                    2 * self._pause or policy.first_pause_seconds,
                    policy.longest_pause_seconds,
                )
        return None, last_error


def answer_prompts(
    batches: Iterator[pa.RecordBatch], model: Model, patience: RetryPolicy
) -> Iterator[pa.RecordBatch]:
    """Replace the ``prompt`` column with ``reply`` and ``problem``. Model errors never fail the Spark task."""
    client = _RetryingClient(model, patience)
    for batch in batches:
        results = [client.ask(prompt) for prompt in batch["prompt"].to_pylist()]
        replies, errors = (
            pa.array([result[i] for result in results], pa.string()) for i in (0, 1)
        )
        yield batch.drop_columns("prompt").append_column(
            "reply", replies
        ).append_column("problem", errors)
