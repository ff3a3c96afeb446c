"""Read a dataset directory, which holds a ``<table>.parquet`` file or directory per input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderdock.schemas import KEYS, TABLES
from orderdock.session import configure
from orderdock.sources.warehouse import Warehouse


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Configure the session and read an input table with its declared schema."""
    return (
        configure(spark)
        .read.schema(TABLES[table_name])
        .parquet(f"{data_dir}/{table_name}.parquet")
    )


def create_working_copy(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Copy the given tables into a temporary warehouse. The source dataset is never modified."""
    warehouse = Warehouse.temporary(spark)
    with warehouse.load() as load:
        for table_name in table_names:
            load.replace(
                table_name, read_table(spark, data_dir, table_name), KEYS[table_name]
            )
    return warehouse
