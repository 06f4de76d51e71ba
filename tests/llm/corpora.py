"""Synthetic texts and edge-case rows for testing the corpus operators."""

import random
import re

from tablelens.workspace import run_concurrently
from tests.compare import collect_records

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_text(seed, n_words):
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioughklmnprst", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def tokenize_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def document(doc_id, text, source="web"):
    return doc_id, text, "en", source, None if text is None else len(text)


def collect_concurrently(spark, **jobs):
    """Collect each job's records, keyed by job name. Query planning dominates small jobs, so they run concurrently."""
    return dict(
        zip(
            jobs,
            run_concurrently(
                spark, [lambda job=job: collect_records(job()) for job in jobs.values()]
            ),
        )
    )


EDGE_CASE_DOCUMENTS = [
    document(9001, None),
    document(9002, ""),
    document(9003, " \n\t\r\n"),
    document(9004, "Word"),
    document(9005, "ÄÖ 😀 a b\x0bC\x1c\r\nİ"),
    document(9006, generate_text("long", 40_000)),
    document(9007, generate_text("twice", 60)),
    document(9007, generate_text("twice", 60)),
    document(9008, generate_text("one id", 60)),
    document(9008, generate_text("two texts", 60)),
    document(None, generate_text("no id", 60)),
    (9009, generate_text("no source", 60), None, None, None),
]
