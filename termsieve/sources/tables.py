"""Parquet tables of a review warehouse: a directory with one ``<name>.parquet`` per table."""

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termsieve.sources.files import FileSystemClient

SCHEMAS = {
    "reviews": (
        "doc_id bigint, category string, review_text string, product_code string, posted_at timestamp_ntz"
    ),
    "review_lines": "line_id bigint, line string",
    "stopword_lines": "line_no bigint, line string",
    "review_feed": (
        "event_id bigint, doc_id bigint, category string, review_text string, "
        "changed_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "category_suggestions": "doc_id bigint, channel string, suggested string, suggested_at timestamp_ntz",
    "documents": "doc_id bigint, text string, lang string",
}

_SPLIT_BYTES = 128 * 2**20
_MANY_FILES = 256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 2**38
) -> DataFrame:
    """Read a table as a file stream, with about ``batch_bytes`` per micro-batch."""
    # The file stream source requires a directory or a glob, but a table may be a single file.
    glob = f"{data_dir}/{{{name}.parquet}}"
    # By default Spark skips files modified more than a week before the newest file.
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(glob)


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small or unsplittable files across all cores before expensive per-row work.

    An input that already has enough splits to saturate the cluster is not shuffled.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    fs = FileSystemClient(spark)
    paths = [unquote(uri) for uri in fs.first_uris(df, min(n_cores, _MANY_FILES))]
    if len(paths) == min(n_cores, _MANY_FILES):
        return df
    n_splits = sum(fs.count_splits(path, _SPLIT_BYTES) for path in paths)
    return df if n_splits >= n_cores else df.repartition(n_cores)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of model state or metrics, using Arrow so that Spark has size statistics for it."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in columns], struct_type.names),
        struct_type,
    )
