"""Reading the stored tables and writing stages that replace their previous contents."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of a price bar, in stored order.
BAR_COLUMNS = ["ticker", "datum", "high", "low", "open", "close", "volume", "adjclose", "formatted_date"]
# Stored bars also carry the time they were loaded.
STORED_BAR_COLUMNS = BAR_COLUMNS + ["ingested_at"]
# Price fields that must be finite and positive to be trusted.
PRICE_FIELDS = ["high", "low", "open", "close", "adjclose"]

BAR_SCHEMA_DDL = (
    "ticker string, datum bigint, high float, low float, open float, close float, "
    "volume bigint, adjclose float, formatted_date string"
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of a folder, read as Parquet (filters and projections reach the scan)."""
    return spark.read.parquet(table_path(tables_dir, name))


def replace_stage(df: DataFrame, path: str, sort_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as the newest version of the stage at ``path`` and return what is read back.

    Every version has a folder of its own, named by time, so readers of an earlier one are not
    disturbed and nothing stored is removed. Writing and reading back cuts the lineage, so a lost executor recomputes from the stored
    stage rather than from the raw input. ``sort_by`` clusters rows inside each file so that
    min/max statistics let later filters skip row groups.
    """
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    version = new_version(path)
    out.write.parquet(version)
    return df.sparkSession.read.parquet(version)


def new_version(path: str) -> str:
    """A new folder below ``path`` that sorts after all earlier ones."""
    return f"{path.rstrip('/')}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def append_batch(df: DataFrame, path: str) -> DataFrame:
    """Add rows to an append-only stage as one batch, and return the batch read back.

    A batch has a folder of its own and counts from the moment its writing is complete. If a job dies half way,
    readers never see the part that it wrote, and the next run adds the whole batch.
    """
    batch = new_version(path)
    df.write.parquet(batch)
    return df.sparkSession.read.schema(df.schema).parquet(batch)


def read_batches(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Rows of all complete batches of an append-only stage; no rows when there is none yet."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
    batches = [status.getPath().getParent().toString() for status in found]
    return spark.read.schema(schema_ddl).parquet(*batches) if batches else spark.createDataFrame([], schema_ddl)


def read_stage_or_empty(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Rows of an append-only stage, or no rows when nothing was appended yet."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm_path):
        return spark.read.schema(schema_ddl).parquet(path)
    return spark.range(0).select(F.from_json(F.lit(None).cast("string"), schema_ddl).alias("row")).select("row.*")
