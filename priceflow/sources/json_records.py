"""Read and write tables as JSON Lines, for consumers that don't read Parquet."""

from pyspark.sql import DataFrame, SparkSession

from priceflow.tables import Table

# Spark's default format only has millisecond precision.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_json_records(df: DataFrame, path: str) -> None:
    """Write the DataFrame to a new directory as JSON Lines, including null fields."""
    df.write.options(timestampNTZFormat=_TIMESTAMP_FORMAT, ignoreNullFields=False).json(
        path
    )


def read_json_records(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read JSON Lines using the table's declared schema, failing on malformed records."""
    return (
        spark.read.schema(table.ddl)
        .options(timestampNTZFormat=_TIMESTAMP_FORMAT, mode="FAILFAST")
        .json(path)
    )
