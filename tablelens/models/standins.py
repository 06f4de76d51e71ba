"""Deterministic stub models for running and testing jobs without model weights.

They only satisfy the interfaces. Their output is not representative of a real language model.
"""

import math
import random
import re
import zlib
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from tablelens.models.interfaces import GenerationRequest, AnswerSpan
from tablelens.models.word_counts import tokenize_text

_SENTENCE = re.compile(r"[^.!?\s][^.!?\n]*[.!?]?")


class OverlapReader:
    """Selects the first sentence with the highest word overlap, scored by the fraction of question words matched."""

    def __call__(
        self, questions: Sequence[str], chunks: Sequence[str]
    ) -> list[AnswerSpan]:
        return [
            self._read(set(tokenize_text(question)), chunk)
            for question, chunk in zip(questions, chunks)
        ]

    @staticmethod
    def _read(question_words: set[str], chunk: str) -> AnswerSpan:
        spans = (
            AnswerSpan(
                *sentence.span(),
                len(question_words.intersection(tokenize_text(sentence[0])))
                / max(len(question_words), 1),
            )
            for sentence in _SENTENCE.finditer(chunk)
        )
        return max(
            spans, key=lambda span: span.score, default=AnswerSpan(0, len(chunk), 0.0)
        )


class OverlapChatModel:
    """Answers a context-and-question prompt with the sentence selected by ``OverlapReader``."""

    def __call__(self, instructions: str, prompts: Sequence[str]) -> list[str]:
        stripped = (
            prompt.removeprefix("Context: ").removesuffix(" Answer:")
            for prompt in prompts
        )
        contexts, _, questions = zip(
            *(prompt.rpartition(" Question: ") for prompt in stripped)
        )
        spans = OverlapReader()(questions, contexts)
        return [
            f"[stand-in] {context[span.start : span.end]}"
            for context, span in zip(contexts, spans)
        ]


class EchoLanguageModel:
    """Generates tokens from the prompt: greedy decoding copies from its midpoint, sampling draws by frequency."""

    STOP_CHANCE = 0.08

    def __call__(self, requests: Sequence[GenerationRequest]) -> list[list[int]]:
        return [
            self._sample(request) if request.sampling else self._copy(request)
            for request in requests
        ]

    @staticmethod
    def _copy(request: GenerationRequest) -> list[int]:
        start = len(request.prompt) // 2
        return list(request.prompt[start : start + request.max_new_tokens])

    def _sample(self, request: GenerationRequest) -> list[int]:
        sampling = request.sampling
        rng = random.Random(request.seed)
        logits = {
            token: 1 + math.log(count)
            for token, count in Counter(request.prompt).items()
        }
        generated: list[int] = []
        while (
            logits
            and len(generated) < request.max_new_tokens
            and (not generated or rng.random() > self.STOP_CHANCE)
        ):
            top_tokens = sorted(logits, key=logits.get, reverse=True)[: sampling.top_k]
            weights = (
                math.exp((logits[token] - logits[top_tokens[0]]) / sampling.temperature)
                for token in top_tokens
            )
            cum_weights = list(accumulate(weights))
            nucleus_size = (
                sum(
                    cum_weight < sampling.top_p * cum_weights[-1]
                    for cum_weight in cum_weights
                )
                + 1
            )
            token = rng.choices(
                top_tokens[:nucleus_size], cum_weights=cum_weights[:nucleus_size]
            )[0]
            if token not in generated:
                logits[token] /= sampling.repetition_penalty
            generated.append(token)
        return generated


class TemplateChatModel:
    """Echoes the answer quoted in a narration prompt, along with a checksum of the full prompt."""

    def __call__(self, instructions: str, prompts: Sequence[str]) -> list[str]:
        return [self._reply(prompt) for prompt in prompts]

    @staticmethod
    def _reply(prompt: str) -> str:
        answer = prompt.rpartition("\n Answer: '")[2].rpartition("'? \n")[0]
        return f"[stand-in {zlib.crc32(prompt.encode()):08x}] The data says: {answer}"
