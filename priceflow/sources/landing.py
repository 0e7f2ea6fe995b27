"""Read scraper output from the landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.sources.store import PriceStore
from priceflow.tables import LANDED_PAGES, Table


def repartition_for_parsing(pages: DataFrame) -> DataFrame:
    """Repartition pages across all cores. Spark pushes later filters down, so only pages to be parsed are shuffled.

    Pages compress well but are slow to parse, and a day's pages may all be in one file of a large archive.
    """
    return pages.repartition(
        pages.sparkSession.sparkContext.defaultParallelism, F.col("page_id")
    )


def read_pages_for_parsing(store: PriceStore) -> DataFrame:
    return repartition_for_parsing(store.read(LANDED_PAGES))


def read_stream(store: PriceStore, table: Table, files_per_batch: int) -> DataFrame:
    """Stream a landing table, including both files in its landing directory and files inserted by jobs."""
    if not store.has(table):
        raise FileNotFoundError(f"Nothing has landed at {store.export_path(table)}")
    reader = store.spark.readStream.schema(table.ddl)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(store.arrival_pattern(table))
