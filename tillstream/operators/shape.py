"""Helpers for creating DataFrames and conforming them to a schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType, NumericType, StructField, StructType

from tillstream.functions.values import coalesce_zero


def single_row_frame(spark: SparkSession, *constants: Column) -> DataFrame:
    """Return a single row of constant expressions, which Spark evaluates without starting a job."""
    return spark.sql("VALUES 0").select(*constants)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any plan."""
    return conform_to_schema(single_row_frame(spark).limit(0), schema)


def partition_count(df: DataFrame) -> int:
    """Return the partition count of a scan or checkpoint. Triggers jobs on more complex plans."""
    return df.rdd.getNumPartitions()


def conform_to_schema(
    df: DataFrame, schema: StructType, **defaults: object
) -> DataFrame:
    """Select exactly the fields of ``schema``.

    Columns that match by name and type are kept. Other fields get their default, or null.
    """
    available = {(field.name, field.dataType.simpleString()) for field in df.schema}

    def resolve_column(field: StructField) -> Column:
        if (field.name, field.dataType.simpleString()) in available:
            return col(field.name)
        return lit(defaults.get(field.name)).cast(field.dataType).alias(field.name)

    return df.select(*(resolve_column(field) for field in schema))


def fill_numeric_nulls(df: DataFrame, schema: StructType) -> DataFrame:
    """Replace nulls with 0 in the columns that ``schema`` declares numeric; leave others as is."""
    numeric_fields = [
        field for field in schema if isinstance(field.dataType, NumericType)
    ]
    return df.withColumns(
        {
            field.name: coalesce_zero(field.name).cast(field.dataType)
            for field in numeric_fields
            if field.name in df.columns
        }
    )


def cast_money_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Call this only after all exact arithmetic is done."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
