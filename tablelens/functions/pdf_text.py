"""Extract text from a PDF page's content stream using column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_BODY = r"(?:[^()\\]++|\\.)*+"
_KERNING = r"[-+.\d\s]*+"
# One or more literal strings separated by kerning adjustments, starting after the opening parenthesis.
_KERNED_STRINGS = rf"{_STRING_BODY}(?:\){_KERNING}\({_STRING_BODY})*+\)"
_SHOW_OPERATOR = rf"""\s*+(?:Tj|'|")|{_KERNING}\]\s*+TJ"""
# Strings without a text-showing operator are matched but not captured, so their contents aren't parsed as operators.
_TEXT_OPERAND_PATTERN = (
    rf"(?s)\\.|\((?:({_KERNED_STRINGS})(?:{_SHOW_OPERATOR})|{_KERNED_STRINGS})"
)
_STRING_TOKEN_PATTERN = rf"(?s)[^\\)]++|\)(?:{_KERNING}\()?|\\(?:[0-7]{{1,3}}|\r\n|.)"
# The only byte range in which WinAnsi differs from Latin-1.
_WIN_ANSI = bytes(range(0x80, 0xA0))


def extract_pdf_text(content_stream: Column) -> Column:
    """Extract the literal WinAnsi strings displayed by a binary content stream, each followed by a newline.

    Parentheses inside strings must be escaped. Kerned fragments are joined into one line. Null input returns null.
    """
    operands = F.array_join(
        F.regexp_extract_all(
            F.decode(content_stream, "ISO-8859-1"), F.lit(_TEXT_OPERAND_PATTERN), 1
        ),
        "",
    )
    text = F.array_join(
        F.transform(
            F.regexp_extract_all(operands, F.lit(_STRING_TOKEN_PATTERN), 0),
            _decode_token,
        ),
        "",
    )
    return F.translate(
        text, _WIN_ANSI.decode("latin-1"), _WIN_ANSI.decode("cp1252", errors="replace")
    )


def _decode_token(piece: Column) -> Column:
    """Decode one token: a string terminator, kerning adjustment, run of plain characters or escape sequence."""
    escaped = F.substr(piece, F.lit(2))
    return (
        F.when(piece == ")", "\n")
        .when(piece.startswith(")"), "")
        .when(~piece.startswith("\\"), piece)
        .when(escaped.isin("\n", "\r", "\r\n"), "")
        .when(escaped.rlike("[0-7]"), F.char(F.conv(escaped, 8, 10).cast("int")))
        .otherwise(F.translate(escaped, "nrtbf", "\n\r\t\b\f"))
    )
