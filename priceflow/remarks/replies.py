"""Parse and validate model replies, and compare them with product configs."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.functions.text import name_key
from priceflow.intake.matching import LISTING_KEY
from priceflow.operators.merge import last_per_key
from priceflow.views.lookups import with_config, with_input_currency, with_input_unit

ENTRY_COLUMNS = ("entry", "commodity", "weight", "price")
_REJECTED_ENTRIES = [("rejected", "", None, None)]


def _reject_non_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def parse_reply(text: str) -> list[tuple[str, str, str | None, str | None]]:
    """Parse a reply into entries, or a single rejected entry if it is not strict JSON matching the expected schema.

    Spark's JSON functions are too permissive here: they read numbers as strings and ignore trailing text.
    """
    try:
        reply = json.loads(
            text, parse_constant=_reject_non_json_constant, parse_int=float
        )
        raw_entries = [("default", "", reply["default"])]
        raw_entries += [
            ("commodity", name, units) for name, units in reply["commodities"].items()
        ]
        entries = [
            (entry_type, name, units["weight"], units["price"])
            for entry_type, name, units in raw_entries
        ]
        # Validate the values: join() raises on non-strings and encode() raises on malformed Unicode.
        "".join(value for entry in entries for value in entry).encode()
    except (AttributeError, KeyError, RecursionError, TypeError, ValueError):
        return _REJECTED_ENTRIES
    return entries


def is_valid_reply(text: str) -> bool:
    return parse_reply(text) != _REJECTED_ENTRIES


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries_type = pa.list_(pa.struct([(name, pa.string()) for name in ENTRY_COLUMNS]))
    for batch in batches:
        entries = [parse_reply(text) for text in batch["unit_reply"].to_pylist()]
        yield batch.append_column("entries", pa.array(entries, entries_type))


def with_entries(replies: DataFrame) -> DataFrame:
    """Parse `unit_reply` into an `entries` array: the default followed by the commodities, or one rejected entry."""
    fields = ", ".join(f"{name} string" for name in ENTRY_COLUMNS)
    schema_df = replies.withColumn(
        "entries", F.lit(None).cast(f"array<struct<{fields}>>")
    )
    return replies.mapInArrow(_parse_batches, schema_df.schema)


def flatten_replies(replies: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode replies into one row per entry, retaining `keep_cols`. `unit_reply` is null except on rejected rows."""
    parsed = with_entries(
        replies.filter(F.col("unit_reply").isNotNull()).select(*keep_cols, "unit_reply")
    )
    return parsed.select(*keep_cols, "unit_reply", F.inline("entries")).withColumn(
        "unit_reply", F.when(F.col("entry") == "rejected", F.col("unit_reply"))
    )


def compare_configs_to_remarks(
    pages: DataFrame,
    config_map: DataFrame,
    configs: DataFrame,
    units: DataFrame,
    currencies: DataFrame,
) -> DataFrame:
    """Compare configured and latest stated units and currencies for each product named in its site's remarks."""
    entries = (
        flatten_replies(pages, "page_id", "source_id", "fetched_at")
        .filter(F.col("entry") == "commodity")
        .withColumn("product_key", name_key("commodity"))
    )
    latest = last_per_key(
        entries, LISTING_KEY, ["fetched_at", "page_id", "commodity"]
    ).join(config_map, list(LISTING_KEY))

    def codes_match(stated_col: str, configured_col: str):
        return name_key(stated_col).eqNullSafe(name_key(configured_col))

    return with_input_currency(
        with_input_unit(with_config(latest, configs), units), currencies
    ).select(
        "product_config_id",
        "page_id",
        F.col("weight").alias("stated_unit"),
        F.col("price").alias("stated_currency"),
        "unit_code",
        "currency_code",
        codes_match("weight", "unit_code").alias("unit_agrees"),
        codes_match("price", "currency_code").alias("currency_agrees"),
    )
