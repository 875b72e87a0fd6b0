"""Helpers that convert small Python values to Spark literals and DataFrames."""

import json
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def double_sql(number: float) -> str:
    """Format ``number`` as a SQL DOUBLE expression without losing precision."""
    return f"double('{float(number)!r}')"


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call. ``lit`` makes several calls per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from dicts, with nulls for missing keys. Reading it does not start a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )
