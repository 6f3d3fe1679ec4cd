"""Generators turn prompts into answers. Like encoders, they are specifications that are loaded on the executors."""

from __future__ import annotations

import hashlib
import json
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

# Maps non-null prompts to one reply each.
GenerateFn = Callable[[Sequence[str]], Sequence[str]]


@dataclass(frozen=True)
class Generator:
    """Specification for loading and calling a text generation model.

    tasks: number of tasks that process the prompts, which controls model server load. By default Spark decides.
    shares_replies: deduplicate prompts before calling the model. This adds a shuffle, worthwhile for any real model.
    """

    load: Callable[[], GenerateFn]
    batch_size: int = 64
    tasks: int | None = None
    shares_replies: bool = False
    identity: uuid.UUID = field(
        default_factory=uuid.uuid4, init=False, compare=False, repr=False
    )


def digest_generator() -> Generator:
    """Create a stub generator that returns each prompt's MD5, to check whether two runs built identical prompts."""
    return Generator(
        lambda: lambda prompts: [
            hashlib.md5(prompt.encode()).hexdigest() for prompt in prompts
        ]
    )


def chat_generator(
    url: str,
    model: str,
    temperature: float = 0.1,
    tasks: int = 8,
    requests_per_task: int = 4,
    timeout_seconds: float = 120,
    attempts: int = 4,
) -> Generator:
    """A language model behind a ``/v1/chat/completions`` URL, the interface that local model servers offer.

    The low default temperature keeps answers close to the retrieved listings. A server that is busy or unreachable is
    tried again after growing pauses; any other refusal fails the job at once.
    """

    def request_completion(prompt: str) -> str:
        body = {
            "model": model,
            "temperature": temperature,
            "messages": [{"role": "user", "content": prompt}],
        }
        request = urllib.request.Request(
            url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]

    def request_with_retries(prompt: str) -> str:
        for attempt in range(attempts - 1):
            try:
                return request_completion(prompt)
            except OSError as error:
                if (
                    isinstance(error, urllib.error.HTTPError)
                    and error.code != 429
                    and error.code < 500
                ):
                    raise
                time.sleep(2**attempt)
        return request_completion(prompt)

    def generate(prompts: Sequence[str]) -> list[str]:
        with ThreadPoolExecutor(requests_per_task) as pool:
            return list(pool.map(request_with_retries, prompts))

    return Generator(lambda: generate, tasks=tasks, shares_replies=True)
