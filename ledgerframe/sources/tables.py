"""Read the input tables with their declared schemas.

Reading with a declared schema (instead of the file footer) fixes column
types and lets Catalyst prune every column a job does not use straight out of
the Parquet scan. Because a declared column that is missing from the files
would silently read as null, the files' own schema is checked first (one
footer is read): every declared column must be present with the declared
type, or the read fails.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerframe import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet dataset per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def check_columns(found: T.StructType, declared: T.StructType, where: str) -> None:
    """Raise when a declared column is missing from ``found`` or has another type."""
    have = {f.name: f.dataType for f in found.fields}
    wrong = [f.name for f in declared.fields if have.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"{where}: columns missing or of another type: {', '.join(wrong)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    path = table_path(data_dir, name)
    declared = schemas.TABLES[name]
    check_columns(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)


def read_txn_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_log")


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_master")


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_master")


def read_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "occupancy")


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_feed_lines")
