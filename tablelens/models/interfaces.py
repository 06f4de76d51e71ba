"""Interfaces that text models must implement.

Operators take a *loader*: a picklable zero-argument function, or a class, that returns the model.
It runs once per Python worker, so weights and connections are never serialized with a task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple, Protocol

import numpy as np
from pyspark import cloudpickle

type Loader[Model] = Callable[[], Model]


class AnswerSpan(NamedTuple):
    """An answer's ``[start, end)`` code point offsets within a chunk, with a score from 0 to 1."""

    start: int
    end: int
    score: float


@dataclass(frozen=True)
class SamplingParams:
    """Parameters for sampling the next token."""

    temperature: float = 0.7
    top_k: int = 50
    top_p: float = 0.95
    repetition_penalty: float = 1.2


class GenerationRequest(NamedTuple):
    """A request for up to ``max_new_tokens`` after ``prompt``, decoded greedily or sampled with ``seed``."""

    prompt: Sequence[int]
    max_new_tokens: int
    sampling: SamplingParams | None = None
    seed: int = 0


class TextEncoder(Protocol):
    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        """Return a matrix with one embedding per text."""


class Reader(Protocol):
    def __call__(
        self, questions: Sequence[str], chunks: Sequence[str]
    ) -> Sequence[AnswerSpan]:
        """Return the best answer span for each question within its chunk."""


class LanguageModel(Protocol):
    def __call__(
        self, requests: Sequence[GenerationRequest]
    ) -> Sequence[Sequence[int]]:
        """Return the generated token IDs for each request, excluding the prompt."""


class ChatModel(Protocol):
    def __call__(self, instructions: str, prompts: Sequence[str]) -> Sequence[str]:
        """Return one reply per prompt, using ``instructions`` as the system prompt for all of them."""


class PdfExtractor(Protocol):
    def __call__(self, content: bytes) -> Sequence[str | bytes]:
        """Return each page's text, or its content stream as bytes for ``extract_pdf_text``. Raise if unreadable."""


def cache_per_worker[Model](loader: Loader[Model]) -> Loader[Model]:
    """Wrap a loader so that all tasks in a Python worker share one model instance."""
    return partial(_load_cached_model, cloudpickle.dumps(loader))


@lru_cache(maxsize=4)
def _load_cached_model(pickled_loader: bytes) -> object:
    return cloudpickle.loads(pickled_loader)()
