"""Small synthetic corpora for the tests."""

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "variant body row score predicted lang_pred fingerprint kept keep_id anchor start length offset ids rank rate draw "
    "pos col host path rule verdict id vector hashes shard block digest original fold size weight held_out"
).split()

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri po de an"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write the tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return pa.table(connection.sql(statement))
