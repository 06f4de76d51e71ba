"""Small-file I/O and listing operations on the Hadoop file system that Spark resolves for a path."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system containing ``root``, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        context = spark.sparkContext
        self._path = getattr(context._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(context._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def glob_descending(self, pattern: str) -> Iterator[str]:
        """Iterate over matching paths in descending order, fetching each lazily from the JVM."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return (
            statuses[index].getPath().toString()
            for index in reversed(range(len(statuses)))
        )

    def count(self, pattern: str) -> int:
        """Count matching paths without fetching them from the JVM."""
        return len(self._fs.globStatus(self._path(pattern)) or [])

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def read_bytes(self, path: str) -> bytes:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_new(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every file Spark listed when planning the scan, without copying the paths to Python."""
    spark = df.sparkSession
    paths = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF("uri")
