"""Adapters that implement the model interfaces with common libraries. Each imports its library lazily.

Create a loader by binding the arguments, e.g. ``functools.partial(TransformersReader, "/models/qa")``.
"""

from collections.abc import Sequence
from dataclasses import asdict
from io import BytesIO

import numpy as np

from tablelens.models.interfaces import GenerationRequest, AnswerSpan
from tablelens.models.vocabulary import load_tokenizer


class OnnxSentenceEncoder:
    """A sentence encoder exported as ``model.onnx`` and ``tokenizer.json``: unit-length means of token vectors.

    A text longer than the model's ``window`` of tokens is encoded window by window, so all of it counts.
    """

    def __init__(self, folder: str, window: int = 256, batch_size: int = 32):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(f"{folder}/model.onnx", options)
        self._tokenizer = load_tokenizer(f"{folder}/tokenizer.json")
        self._tokenizer.enable_truncation(window)
        self._batch_size = batch_size

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        encodings = self._tokenizer.encode_batch(list(texts))
        windows = [
            (row, part.ids)
            for row, encoding in enumerate(encodings)
            for part in (encoding, *encoding.overflowing)
        ]
        # Sort windows by length to minimize padding within each batch.
        rows, ids = zip(*sorted(windows, key=lambda window: len(window[1])))
        starts = range(0, len(ids), self._batch_size)
        sums = np.concatenate(
            [
                self._token_sums(ids[start : start + self._batch_size])
                for start in starts
            ]
        )
        vectors = np.zeros((len(texts), sums.shape[1]))
        np.add.at(vectors, list(rows), sums)
        return vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
        )

    def _token_sums(self, windows: Sequence[list[int]]) -> np.ndarray:
        mask = (
            np.arange(max(1, len(windows[-1])))
            < np.array([len(ids) for ids in windows])[:, None]
        )
        padded = np.zeros(mask.shape, dtype=np.int64)
        padded[mask] = np.concatenate(windows)
        inputs = {
            "input_ids": padded,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(padded),
        }
        token_embeddings = self._session.run(
            None, {spec.name: inputs[spec.name] for spec in self._session.get_inputs()}
        )[0]
        return (token_embeddings * mask[:, :, None]).sum(axis=1)


class SentenceTransformersEncoder:
    def __init__(self, model: str):
        from sentence_transformers import SentenceTransformer

        self._model = SentenceTransformer(model)

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        return self._model.encode(list(texts))


class TransformersReader:
    def __init__(self, model: str):
        import transformers

        self._read = transformers.pipeline("question-answering", model)

    def __call__(
        self, questions: Sequence[str], chunks: Sequence[str]
    ) -> list[AnswerSpan]:
        results = self._read(
            question=list(questions), context=list(chunks), batch_size=len(chunks)
        )
        return [
            AnswerSpan(span["start"], span["end"], span["score"])
            for span in ([results] if isinstance(results, dict) else results)
        ]


class TransformersLanguageModel:
    """Processes one request at a time, so that sampled output depends only on that request's seed."""

    def __init__(self, model: str):
        from transformers import AutoModelForCausalLM

        self._model = AutoModelForCausalLM.from_pretrained(model)

    def __call__(self, requests: Sequence[GenerationRequest]) -> list[list[int]]:
        import torch

        continuations = []
        for prompt, max_new_tokens, sampling, seed in requests:
            torch.manual_seed(seed)
            settings = (
                {"do_sample": True, **asdict(sampling)}
                if sampling
                else {"do_sample": False}
            )
            [tokens] = self._model.generate(
                torch.tensor([prompt]), max_new_tokens=max_new_tokens, **settings
            ).tolist()
            continuations.append(tokens[len(prompt) :])
        return continuations


class HostedChatModel:
    """A model served by a chat completions API. The client library resolves credentials on each executor."""

    def __init__(self, model: str, **client_options):
        import openai

        self._model = model
        self._completions = openai.OpenAI(**client_options).chat.completions

    def __call__(self, instructions: str, prompts: Sequence[str]) -> list[str]:
        return [
            self._reply({"system": instructions, "user": prompt}) for prompt in prompts
        ]

    def _reply(self, text_by_role: dict[str, str]) -> str:
        messages = [
            {"role": role, "content": text} for role, text in text_by_role.items()
        ]
        [choice] = self._completions.create(
            model=self._model, messages=messages
        ).choices
        return choice.message.content


class PdfMinerExtractor:
    def __init__(self):
        from pdfminer import high_level

        self._extract = high_level.extract_text

    def __call__(self, content: bytes) -> list[str]:
        return self._extract(BytesIO(content)).split("\f")[:-1]
