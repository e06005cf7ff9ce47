"""Readers for the registry tables and the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import STAGING_COLUMNS

STAGING_TABLE = "study_records"
CHANGES_TABLE = "study_changes"
EXPORT_FILES_TABLE = "export_files"
CODE_DOMAINS_TABLE = "code_domains"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The staging table of raw export rows, columns in staging order."""
    df = read_table(spark, folder, STAGING_TABLE)
    cols = [c for c in STAGING_COLUMNS if c in df.columns]
    extra = [c for c in df.columns if c not in cols]
    return df.select(*cols, *extra)


def distinct_rows(staging: DataFrame) -> DataFrame:
    """Staging with exact repeated rows once.

    A whole-row copy shares its file and position, so deduplicating on
    (source_file_name, row_num) is equivalent and shuffles on two columns only.
    """
    return staging.dropDuplicates(["source_file_name", "row_num"])


def with_ingested_at(staging: DataFrame, ingested_at=None) -> DataFrame:
    """Add a load timestamp column when the staging rows do not carry one."""
    if "ingested_at" in staging.columns:
        return staging
    ts = F.lit(ingested_at).cast("timestamp_ntz") if ingested_at is not None else F.localtimestamp()
    return staging.withColumn("ingested_at", ts)
