"""Text chunking, tokenization, ordered concatenation and prompt templates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_SIZE = 1000

# Prompt templates for answering a question from a single chunk, and for explaining a computed answer.
QA_PROMPT = "Context: %s Question: %s Answer:"
NARRATION_PROMPT = (
    " Context: '%s'\n Answer: '%s'? \n chat with the user about the answer:"
)


def split_into_chunks(text: Column, size: int = CHUNK_SIZE) -> Column:
    """Split text into consecutive chunks of ``size`` code points. The last may be shorter; empty text yields none.

    A regular expression scans the text in a single pass, whereas a substring per chunk would rescan from the start.
    """
    if size < 1:
        raise ValueError(f"a chunk must hold at least one character, not {size}")
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), 0)


def tokenize(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def concat_ordered(
    text: Column | str, order_by: Column | str, separator: str = ""
) -> Column:
    """Concatenate a group's non-null strings, sorted by ``order_by``. The group size must be bounded."""
    text, order_by = (
        F.col(value) if isinstance(value, str) else value for value in (text, order_by)
    )
    entries = F.sort_array(
        F.collect_list(F.struct(order_by.alias("position"), text.alias("text")))
    )
    return F.array_join(entries["text"], separator)


def qa_prompt(chunk: Column, question: Column) -> Column:
    return F.format_string(QA_PROMPT, chunk, question)


def narration_prompt(context: Column, answer: Column) -> Column:
    return F.format_string(NARRATION_PROMPT, context, answer)
