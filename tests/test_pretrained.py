"""Tests for the model adapters, using a tiny ONNX model and mocks of the optional dependencies."""

import sys
from types import SimpleNamespace
from unittest.mock import MagicMock

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tablelens.models import pretrained
from tablelens.models.interfaces import GenerationRequest, SamplingParams, AnswerSpan
from tablelens.queries.retrieval import SENTENCE_MODEL_SETTING, embed_text_pretrained
from tests.compare import collect_rows
from tests.samples import EDGE_CASE_TABLES, write_tables
from tests.sessions import settings

VOCABULARY = {"?": 0, "red": 1, "fox": 2}
TOKEN_VECTORS = (
    np.random.default_rng(0).normal(size=(len(VOCABULARY), 384)).astype(np.float32)
)


def message(*fields):
    """Serialize ``(field number, integer or bytes)`` pairs as a protobuf message."""

    def encode_varint(number):
        return (
            bytes([number])
            if number < 128
            else bytes([number % 128 + 128]) + encode_varint(number // 128)
        )

    def encode_field(field_number, value):
        if isinstance(value, int):
            return encode_varint(8 * field_number) + encode_varint(value)
        return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value

    return b"".join(encode_field(*field) for field in fields)


@pytest.fixture
def sentence_model(tmp_path):
    """Write an ONNX model with a single embedding lookup node and its tokenizer, and return the directory."""
    float32, int64 = 1, 7

    def make_value_info(name, element_type):
        return message((1, name), (2, message((1, message((1, element_type))))))

    weights = message(
        (1, len(VOCABULARY)),
        (1, 384),
        (2, float32),
        (8, b"vectors"),
        (9, TOKEN_VECTORS.tobytes()),
    )
    gather_node = message(
        (1, b"vectors"), (1, b"input_ids"), (2, b"tokens"), (4, b"Gather")
    )
    graph = message(
        (1, gather_node),
        (2, b"tiny"),
        (5, weights),
        (11, make_value_info(b"input_ids", int64)),
        (12, make_value_info(b"tokens", float32)),
    )
    (tmp_path / "model.onnx").write_bytes(
        message((1, 8), (7, graph), (8, message((2, 13))))
    )
    tokenizer = Tokenizer(models.WordLevel(VOCABULARY, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    return str(tmp_path)


def normalize(vector):
    return vector / np.linalg.norm(vector)


def test_onnx_encoder_ignores_padding_and_does_not_truncate_long_texts(sentence_model):
    _, red, fox = TOKEN_VECTORS
    actual = pretrained.OnnxSentenceEncoder(sentence_model, window=4, batch_size=2)(
        ["red " * 9 + "fox", "fox", ""]
    )
    assert actual == pytest.approx(
        np.array([normalize(9 * red + fox), normalize(fox), 0 * fox]), abs=1e-6
    )


def test_query_uses_sentence_model_from_session_config(
    spark, data_dir, tmp_path, sentence_model
):
    with settings(spark, **{SENTENCE_MODEL_SETTING: sentence_model}):
        result = embed_text_pretrained(
            spark, write_tables(tmp_path, data_dir, EDGE_CASE_TABLES)
        )
    [(vector, encoder)] = collect_rows(
        result.filter("kind = 'question' AND source_id = 4"), "embedding", "encoder"
    )
    assert (
        vector == pytest.approx(normalize(TOKEN_VECTORS[2]), abs=1e-5)
        and encoder == sentence_model
    )


@pytest.fixture
def library(monkeypatch):
    mock_module = MagicMock()
    for name in (
        "transformers",
        "sentence_transformers",
        "torch",
        "openai",
        "pdfminer",
    ):
        monkeypatch.setitem(sys.modules, name, mock_module)
    return mock_module


def test_encoder_delegates_to_sentence_transformers(library):
    library.SentenceTransformer().encode = lambda texts: np.ones((len(texts), 3))
    assert pretrained.SentenceTransformersEncoder("model")(("a", "b")).shape == (2, 3)


def test_reader_handles_single_and_batched_pipeline_results(library):
    prediction = {"start": 1, "end": 2, "score": 0.5}
    library.pipeline().side_effect = [prediction, [prediction, prediction]]
    reader = pretrained.TransformersReader("model")
    assert (
        reader(["q"], ["abc"]) + reader(["q"] * 2, ["abc"] * 2)
        == [AnswerSpan(1, 2, 0.5)] * 3
    )


def test_language_model_is_seeded_and_returns_only_new_tokens(library):
    generate = library.AutoModelForCausalLM.from_pretrained().generate
    generate.return_value = np.array([[1, 2, 3]])
    assert pretrained.TransformersLanguageModel("model")(
        [GenerationRequest([1, 2], 7, SamplingParams(), seed=5)]
    ) == [[3]]
    library.manual_seed.assert_called_once_with(5)
    sampling_kwargs = {
        "temperature": 0.7,
        "top_k": 50,
        "top_p": 0.95,
        "repetition_penalty": 1.2,
    }
    assert generate.call_args.kwargs == {
        "max_new_tokens": 7,
        "do_sample": True,
        **sampling_kwargs,
    }


def test_hosted_model_sends_system_and_user_messages(library):
    create = library.OpenAI().chat.completions.create
    create().choices = [SimpleNamespace(message=SimpleNamespace(content="reply"))]
    assert pretrained.HostedChatModel("model")("be brief", ["hello"]) == ["reply"]
    assert [
        tuple(chat_message.values())
        for chat_message in create.call_args.kwargs["messages"]
    ] == [("system", "be brief"), ("user", "hello")]


def test_pdfminer_extractor_returns_text_per_page(library):
    library.high_level.extract_text.return_value = "one\n\f\f"
    assert pretrained.PdfMinerExtractor()(b"%PDF-") == ["one\n", ""]
