"""Read input tables and transfer small, bounded tables between Spark and Python."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablelens.functions.columns import column
from tablelens.sources.filesystem import FileSystem
from tablelens.sources.stored import StoredTable

# A Parquet table below this size usually has too few row groups to be read in parallel.
SMALL_TABLE_BYTES = 32 << 20


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``StoredTable`` written by a job, falling back to plain Parquet."""
    stored_table = StoredTable(spark, path)
    return stored_table.read() if stored_table.exists() else spark.read.parquet(path)


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    ``spread`` repartitions a small table across all cores, for downstream work that costs more per row
    than a shuffle. Large tables are already read in parallel and are not repartitioned.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    if spread and FileSystem(spark, path).size(path) < SMALL_TABLE_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a local relation from a few Python rows, such as column names or model coefficients, without Spark tasks."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def pages(table: DataFrame, key: str, page_size: int) -> Iterator[list[Row]]:
    """Yield a control table's rows in pages of at most ``page_size``, using keyset pagination on the unique ``key``."""
    remaining_df = table
    while page := remaining_df.orderBy(column(key)).take(page_size):
        yield page
        if len(page) < page_size:
            return
        remaining_df = table.where(column(key) > page[-1][key])
