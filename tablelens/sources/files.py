"""Read directories of uploaded files as rows of ``(source_file, uri, length, modified_at, content)``.

``source_file`` is the path relative to the root directory. Spark reads ``content`` only if the plan uses it,
and doesn't open files that are pruned by a filter on ``length`` or ``modified_at``.
"""

import posixpath
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators.joins import with_join_hint
from tablelens.sources.filesystem import FileSystem, list_input_files
from tablelens.sources.stored import StoredTable, filter_unprocessed_rows
from tablelens.workspace import materialize, new_scratch_path, ship_package

_SCAN_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
# By default, a file stream ignores files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"
# Only the path of an empty file is known. A far-future timestamp keeps age filters from dropping it.
_UNKNOWN_MODIFICATION_TIME = "9000-01-01"
# File extensions that Spark's text source decompresses automatically.
_COMPRESSED_EXTENSIONS = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
# A name containing "=" may be a partition directory, so Spark reads it even if it starts with an underscore.
_HIDDEN_PATH = re.compile(r"(^|/)(\.[^/]*|_[^/=]*)(/|$)")
_BYTES_PER_TASK = 32 << 20
_OPEN_COST_BYTES = 32 << 10


@dataclass(frozen=True)
class FileSource:
    """A single file at ``path``, or all files under it that end in ``.<extension>`` (case-insensitive).

    As elsewhere in Spark, names that start with ``_`` or ``.`` are hidden, which is useful for in-progress uploads.
    """

    spark: SparkSession
    path: str
    extension: str

    @property
    def is_compressed(self) -> bool:
        return self.path.lower().endswith(_COMPRESSED_EXTENSIONS) and FileSystem(
            self.spark, self.path
        ).is_file(self.path)

    def hidden_files(self) -> Iterator[str]:
        """Yield the relative paths of files that match the extension but are hidden or in a hidden subdirectory."""
        file_system = FileSystem(self.spark, self.path)
        name_glob = self._name_pattern()
        visible_glob = root = file_system.qualified(self.path).rstrip("/")
        # Directory globs for the current depth: one for fully visible paths, plus one per level at which
        # a name starting with "." or "_" first appears.
        hidden_globs: list[str] = []
        while hidden_globs or file_system.count(f"{visible_glob}/*"):
            for pattern in (
                f"{visible_glob}/[._]{name_glob}",
                *(f"{prefix}/{name_glob}" for prefix in hidden_globs),
            ):
                relative_paths = (
                    path.removeprefix(f"{root}/")
                    for path in file_system.glob_descending(pattern)
                )
                yield from filter(_HIDDEN_PATH.search, relative_paths)
            hidden_globs = list(
                filter(
                    file_system.count,
                    [
                        f"{visible_glob}/[._]*",
                        *(f"{prefix}/*" for prefix in hidden_globs),
                    ],
                )
            )
            visible_glob += "/[^._]*"

    def files(self, include_empty: bool = False) -> DataFrame:
        """Return a snapshot of the files. Spark's scan skips zero-byte files; ``include_empty`` adds them back."""
        scan = self.spark.read.load(self.path, "binaryFile", **self._options())
        return self._named(
            scan.union(_find_empty_files(scan)) if include_empty else scan
        )

    def empty_files(self) -> DataFrame:
        return self._named(
            _find_empty_files(
                self.spark.read.load(self.path, "binaryFile", **self._options())
            )
        )

    def blocks(self, files: DataFrame, lines: int) -> DataFrame:
        """Read ``files`` as ``(source_file, length, position, text)`` blocks of up to ``lines`` complete lines.

        Spark's text source splits the files and each task concatenates its own lines, so no text is shuffled. The
        source strips any byte-order mark, and every output line ends in LF. ``length`` is null for a compressed file.
        Block boundaries are non-deterministic across scans, so materialize the result before reusing it.
        """
        ship_package(self.spark)
        selected_files = materialize(list_file_metadata(files))
        metadata = F.col("_metadata")
        min_size, min_mtime = selected_files.agg(
            F.min("length"), F.unix_micros(F.min("modified_at"))
        ).first()
        scan = self.spark.read.load(
            self.path, "text", lineSep="\n", **self._options()
        ).filter(
            (metadata.file_size >= min_size)
            & (metadata.file_modification_time >= F.timestamp_micros(F.lit(min_mtime)))
        )
        line = F.concat("value", F.lit("\n")).cast("binary").alias("line")
        length = F.lit(None).cast("long") if self.is_compressed else F.col("length")
        return (
            scan.select(
                metadata.file_path.alias("uri"),
                metadata.file_block_start.alias("split"),
                line,
            )
            .mapInArrow(
                partial(_join_lines_into_blocks, lines),
                "uri string, split long, block long, text binary",
            )
            .withColumns(
                {
                    "uri": _to_hadoop_path(F.col("uri")),
                    "position": F.struct("split", "block"),
                }
            )
            .join(with_join_hint(selected_files), "uri")
            .select(
                "source_file",
                length.alias("length"),
                "position",
                F.col("text").cast("string"),
            )
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame of non-empty files as they arrive."""
        options = self._options() | build_stream_options(files_per_batch)
        return self._named(
            self.spark.readStream.load(self.path, "binaryFile", _SCAN_SCHEMA, **options)
        )

    def _options(self) -> dict[str, object]:
        if FileSystem(self.spark, self.path).is_file(self.path):
            return {}
        return {"recursiveFileLookup": True, "pathGlobFilter": self._name_pattern()}

    def _name_pattern(self) -> str:
        return "*." + "".join(
            f"[{letter.lower()}{letter.upper()}]" for letter in self.extension
        )

    def _named(self, scan: DataFrame) -> DataFrame:
        root = FileSystem(self.spark, self.path).qualified(self.path).rstrip("/") + "/"
        uri = F.col("path")
        relative_path = F.when(
            uri.startswith(root), F.substr(uri, F.lit(len(root) + 1))
        )
        return scan.select(
            relative_path.otherwise(F.substring_index(uri, "/", -1)).alias(
                "source_file"
            ),
            uri.alias("uri"),
            "length",
            F.col("modificationTime").alias("modified_at"),
            "content",
        )


def build_stream_options(files_per_batch: int | None) -> dict[str, object]:
    """Build file stream options that never drop late-arriving files."""
    return {"maxFileAge": _MAX_FILE_AGE} | (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )


def list_file_metadata(files: DataFrame) -> DataFrame:
    """Return the file metadata without ``content``. No files are opened, so one task per core is enough."""
    return files.drop("content").coalesce(
        files.sparkSession.sparkContext.defaultParallelism
    )


def coalesce_small_files(files: DataFrame) -> tuple[DataFrame, int]:
    """Coalesce the files into fewer partitions if they are all small; return them with the largest file size.

    Spark assumes a 4 MB open cost per file, which would create one task, and so one output file, for every
    32 small uploads. It also sorts files by size, so partitions are sized for the largest file.
    """
    file_count, max_file_size = (
        list_file_metadata(files)
        .agg(F.count("*"), F.zeroifnull(F.max("length")))
        .first()
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism,
        min(
            file_count,
            file_count * (max_file_size + _OPEN_COST_BYTES) // _BYTES_PER_TASK,
        ),
    )
    return files.coalesce(num_partitions), max_file_size


def claim_pending_batches(
    files: DataFrame, claims: StoredTable, done: StoredTable
) -> Iterator[tuple[str, DataFrame]]:
    """Claim new files as a batch, then yield each claimed batch that is not yet committed to ``done``.

    A batch's file list is recorded before processing starts, so a job that writes several tables
    under the batch name can be interrupted between writes and still process each file exactly once.
    """
    new_files = filter_unprocessed_rows(
        claims,
        list_file_metadata(files).select("source_file", "modified_at"),
        ["source_file"],
    )
    if not claims.exists():
        claims.append(new_files, "first")
        yield "first", files
        return
    if not new_files.isEmpty():
        claims.append(new_files)
    for claim in claims.batches():
        if not done.has(claim.name):
            yield claim.name, _select_claimed_files(files, claims.read_batch(claim))


def _select_claimed_files(files: DataFrame, claimed_files: DataFrame) -> DataFrame:
    """Select the claimed files by modification time alone if possible, since a join may shuffle their contents."""
    min_mtime = claimed_files.agg(F.unix_micros(F.min("modified_at"))).first()[0]
    candidates = files.filter(
        F.col("modified_at") >= F.timestamp_micros(F.lit(min_mtime).cast("long"))
    )
    unmatched_files = list_file_metadata(candidates).join(
        claimed_files, "source_file", "left_anti"
    )
    return (
        candidates
        if unmatched_files.isEmpty()
        else candidates.join(claimed_files, "source_file", "left_semi")
    )


def number_in_name(source_file: Column) -> Column:
    """Extract the trailing number from a file name, e.g. 17 from ``report_17.pdf``, or null if there is none."""
    return F.regexp_extract(source_file, r"((?:\A-)?\d+)\.[^./]*\z", 1).try_cast("long")


def unpack_files(files: DataFrame) -> str:
    """Write ``(source_file, content)`` rows as files from the executors to a new scratch directory; return its path."""
    spark = files.sparkSession
    ship_package(spark)
    output_dir = new_scratch_path(spark, "files")
    hadoop_fs = FileSystem(spark, output_dir)
    hadoop_fs.make_folder(output_dir)
    uri = hadoop_fs.qualified(output_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _get_arrow_file_system(uri)
        for batch in batches:
            for name, content in zip(*batch.to_pydict().values()):
                if {"", ".", ".."} & set(name.split("/")):
                    raise ValueError(f"not a path below the folder: {name!r}")
                file_system.create_dir(posixpath.dirname(f"{root}/{name}"))
                with file_system.open_output_stream(
                    f"{root}/{name}", compression=None
                ) as stream:
                    stream.write(content or b"")
            yield batch.select(["source_file"])

    files.select("source_file", F.col("content").cast("binary")).mapInArrow(
        write_files, "source_file string"
    ).count()
    return output_dir


def _find_empty_files(scan: DataFrame) -> DataFrame:
    """Return rows for the zero-byte files that the scan lists but skips."""
    listed_files = list_input_files(scan).select(
        _to_hadoop_path(F.col("uri")).alias("path")
    )
    empty_files = materialize(
        listed_files.join(list_file_metadata(scan), "path", "left_anti")
    )
    return empty_files.select(
        "path", F.to_timestamp(F.lit(_UNKNOWN_MODIFICATION_TIME)), F.lit(0), F.lit(b"")
    ).toDF(*scan.columns)


def _join_lines_into_blocks(
    lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive lines of an input split into blocks of up to ``lines`` lines, numbered in read order."""
    block_offset = 0
    for batch in filter(len, batches):
        uri, split, line = batch.columns
        is_boundary = pc.or_(
            pc.not_equal(uri[1:], uri[:-1]), pc.not_equal(split[1:], split[:-1])
        )
        starts = np.union1d(
            np.flatnonzero(is_boundary.to_numpy(zero_copy_only=False)) + 1,
            range(0, len(batch), lines),
        )
        text = pc.binary_join(
            pa.ListArray.from_arrays([*starts, len(batch)], line),
            pa.scalar(b"", line.type),
        )
        block_ids = block_offset + np.arange(len(starts))
        yield pa.record_batch(
            {
                "uri": uri.take(starts),
                "split": split.take(starts),
                "block": block_ids,
                "text": text,
            }
        )
        block_offset += len(starts)


def _to_hadoop_path(uri: Column) -> Column:
    """Convert a URI to the URL-decoded form that the file scan reports."""
    return F.regexp_replace(
        F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), "^([^:]+):///", "$1:/"
    )


def _get_arrow_file_system(hadoop_path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, authority, path = re.fullmatch(
        r"(?s)([^:]+):(?://([^/]*))?(.*)", hadoop_path
    ).groups("")
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )
