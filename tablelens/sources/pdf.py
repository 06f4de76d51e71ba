"""Text extraction from PDF files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.pdf_text import extract_pdf_text
from tablelens.models.interfaces import Loader, PdfExtractor
from tablelens.models.simple_pdf import SimplePdfExtractor
from tablelens.operators.model_calls import call_model
from tablelens.sources.files import FileSource, coalesce_small_files

_EOF_MARKER = b"%%EOF"
_PAGES_SCHEMA = "pages array<struct<text string, drawing binary>>"


def scan_pdfs(
    spark: SparkSession,
    input_dir: str,
    extractor: Loader[PdfExtractor] = SimplePdfExtractor,
) -> DataFrame:
    """Return ``source_file`` and the ``extract_text`` columns for every ``.pdf`` under a directory."""
    files_df, _ = coalesce_small_files(pdf_files(spark, input_dir))
    return extract_text(files_df.select("source_file", "content"), extractor)


def pdf_files(spark: SparkSession, input_dir: str) -> DataFrame:
    return FileSource(spark, input_dir, "pdf").files(include_empty=True)


def extract_text(
    files_df: DataFrame, extractor: Loader[PdfExtractor] = SimplePdfExtractor
) -> DataFrame:
    """Replace ``content`` with ``readable``, ``pages``, ``text`` and ``error``. Each page ends with a form feed.

    Empty, truncated or otherwise unreadable files keep their rows and never fail the job.
    """
    extracted_df = call_model(
        files_df,
        extractor,
        _extract,
        ["content"],
        _PAGES_SCHEMA,
        ["content"],
        batch_size=1,
    )
    page_texts = F.transform(
        "pages",
        lambda page: F.concat(
            F.coalesce(page.text, extract_pdf_text(page.drawing)), F.lit("\f")
        ),
    )
    return extracted_df.select(
        *files_df.drop("content").columns,
        F.isnull("error").alias("readable"),
        F.array_size("pages").alias("pages"),
        F.array_join(page_texts, "").alias("text"),
        "error",
    )


def _extract(
    extractor: PdfExtractor, contents: list[bytes | None]
) -> list[tuple[list[dict]]]:
    [content] = contents
    if not content or not content.startswith(b"%PDF-"):
        raise ValueError("not a PDF file")
    _, marker, trailing_bytes = content.rpartition(_EOF_MARKER)
    # An object after the last EOF marker indicates a truncated incremental update.
    if not marker or b" obj" in trailing_bytes:
        raise ValueError("the file is cut off")
    pages = extractor(content)
    return [
        (
            [
                (
                    {"drawing": page}
                    if isinstance(page, bytes)
                    else {"text": str(page or "")}
                )
                for page in pages
            ],
        )
    ]
