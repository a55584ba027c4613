"""Read tables from a data folder, where each is a Parquet file or folder named ``<name>.parquet``.

The three stored tables can also be read from a warehouse by passing its root as the data folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.sequences import with_global_row_number
from orderloom.schemas import EXPORTS, SCHEMAS, STORED_TABLES
from orderloom.sources.files import table_path
from orderloom.sources.warehouse import Warehouse


class MissingColumnsError(ValueError):
    """Raised when a feed is missing columns declared in its schema."""


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read ``tables`` with their declared schemas. Warehouse tables all come from the same version."""
    version = Warehouse(spark, data_dir).current()
    return [
        (
            version.read(table)
            if version.number and table in STORED_TABLES
            else _read_files(spark, data_dir, table)
        )
        for table in tables
    ]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_tables(spark, data_dir, table)[0]


def _read_files(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    path = table_path(data_dir, table)
    schema = SCHEMAS[table]
    # Missing Parquet columns are read as nulls, which in a feed would look like failed pages or erase stored values.
    if table not in STORED_TABLES:
        actual_columns = spark.read.parquet(path).columns
        if missing_columns := [
            name for name in schema.names if name not in actual_columns
        ]:
            raise MissingColumnsError(
                f"{path} lacks the columns {', '.join(missing_columns)}"
            )
    return spark.read.schema(schema).parquet(path)


def repartition_for_parsing(
    documents_df: DataFrame, id_column: str | None = None
) -> DataFrame:
    """Repartition raw pages or CSV files, if needed, so that parsing uses all cores.

    This text compresses so well that a few file splits hold enough work for many cores. Input with fewer partitions
    than cores is repartitioned by ``id_column``, which defaults to the first column. Other input is returned
    unchanged to avoid a shuffle.
    """
    parallelism = documents_df.sparkSession.sparkContext.defaultParallelism
    if documents_df.rdd.getNumPartitions() >= parallelism:
        return documents_df
    return documents_df.repartition(parallelism, id_column or documents_df.columns[0])


def read_documents(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return repartition_for_parsing(read_table(spark, data_dir, table))


def read_csv_folder(spark: SparkSession, folder: str, after_id: int = 0) -> DataFrame:
    """Read the ``.csv`` files in ``folder`` as an export feed, with IDs in file name order from ``after_id`` + 1."""
    files_df = spark.read.text(
        str(folder), wholetext=True, pathGlobFilter="*.csv"
    ).select(
        "_metadata.file_name",
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("csv_text"),
    )
    numbered_df = with_global_row_number(files_df, ["file_name"], "number")
    return numbered_df.withColumn("file_id", F.col("number") + after_id).select(
        SCHEMAS[EXPORTS].names
    )
