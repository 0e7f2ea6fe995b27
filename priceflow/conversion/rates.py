"""Rates derived from the stored exchange rates."""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.functions.numbers import is_positive_finite
from priceflow.settings import DOLLAR


def usable(rates: DataFrame) -> DataFrame:
    """Filter to positive, finite rates, which are safe to multiply and divide by."""
    return rates.filter(is_positive_finite(F.col("average_rate")))


def alias_currencies(currencies: DataFrame, side: str) -> DataFrame:
    """Alias the currency columns as `<side>_currency_id` and `<side>_code` for one side of a pair."""
    return currencies.select("currency_id", "currency_code").toDF(
        f"{side}_currency_id", f"{side}_code"
    )


def with_currency_codes(rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Add `from_code` and `to_code`, dropping rates that reference an unknown currency."""
    return rates.join(alias_currencies(currencies, "from"), "from_currency_id").join(
        alias_currencies(currencies, "to"), "to_currency_id"
    )


def get_usd_rates(rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Return the valid rates whose base currency is USD."""
    usd_currency = alias_currencies(currencies, "from").filter(
        F.col("from_code") == DOLLAR
    )
    return usable(rates).join(usd_currency, "from_currency_id", "left_semi")


def cross_rates(rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Compute daily cross rates between currencies with a USD rate that day, alongside any stored rate.

    The result is a full rate matrix per day, so its size is bounded by the number of currencies.
    """
    stored_rates = with_currency_codes(rates, currencies)
    quote = F.struct(
        F.col("to_code").alias("code"), F.col("average_rate").alias("rate")
    )
    usd_identity_quote = F.struct(F.lit(DOLLAR).alias("code"), F.lit(1.0).alias("rate"))
    join_keys = ["rate_date", "from_code", "to_code"]
    return (
        usable(stored_rates)
        .filter((F.col("from_code") == DOLLAR) & (F.col("to_code") != DOLLAR))
        .groupBy("rate_date")
        .agg(F.array_append(F.collect_set(quote), usd_identity_quote).alias("quotes"))
        .select(
            "rate_date", "quotes", F.inline("quotes").alias("from_code", "from_rate")
        )
        .select("*", F.inline("quotes").alias("to_code", "to_rate"))
        .filter(F.col("from_code") != F.col("to_code"))
        .select(*join_keys, (F.col("to_rate") / F.col("from_rate")).alias("cross_rate"))
        .join(
            stored_rates.select(*join_keys, F.col("average_rate").alias("stored_rate")),
            join_keys,
            "left",
        )
    )


def _find_shortest_paths(
    start_id: int, quotes: list[dict]
) -> Iterator[tuple[list[int], float]]:
    """Run a breadth-first search over one day's quotes, visiting lower IDs first to break ties between paths."""
    graph: dict[int, dict[int, float]] = defaultdict(dict)
    for quote in quotes:
        from_id = quote["from_currency_id"]
        to_id = quote["to_currency_id"]
        rate = quote["average_rate"]
        graph[from_id][to_id] = rate
        graph[to_id].setdefault(from_id, 1 / rate)
    queue, visited = [([start_id], 1.0)], {start_id}
    for path, rate in queue:
        for to_id in sorted(graph[path[-1]].keys() - visited):
            visited.add(to_id)
            queue.append(([*path, to_id], rate * graph[path[-1]][to_id]))
            yield queue[-1]


def find_usd_rate_paths(rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Derive each reachable currency's daily USD rate from the shortest path through quoted pairs.

    Days are independent, and each day's graph has at most one edge per currency pair. Spark can therefore
    partition by date and search each graph in memory, avoiding one shuffle per hop of the longest path.
    """
    schema = pa.schema(
        [
            ("rate_date", pa.date32()),
            ("currency_path", pa.list_(pa.int64())),
            ("rate", pa.float64()),
        ]
    )

    def find_paths_in_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {"rate_date": record["rate_date"], "currency_path": path, "rate": rate}
                for record in batch.to_pylist()
                for path, rate in _find_shortest_paths(
                    record["dollar_id"], record["quotes"]
                )
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    usd_id = (
        currencies.filter(F.col("currency_code") == DOLLAR)
        .select(F.min("currency_id"))
        .scalar()
    )
    quote = F.struct("from_currency_id", "to_currency_id", "average_rate")
    return (
        usable(rates)
        .groupBy("rate_date")
        .agg(F.sort_array(F.collect_set(quote)).alias("quotes"))
        .withColumn("dollar_id", usd_id)
        .mapInArrow(
            find_paths_in_batches,
            "rate_date date, currency_path array<bigint>, rate double",
        )
        .select(
            "rate_date",
            F.element_at("currency_path", -1).alias("currency_id"),
            (F.size("currency_path") - 1).alias("hops"),
            "currency_path",
            "rate",
        )
    )


def monthly_summary(rates_with_codes: DataFrame) -> DataFrame:
    """Return the first, last, mean, minimum and maximum valid rate per currency pair and month."""
    return (
        usable(rates_with_codes)
        .groupBy(
            "from_code", "to_code", F.trunc("rate_date", "month").alias("rate_month")
        )
        .agg(
            F.count("*").alias("day_count"),
            F.min_by("average_rate", "rate_date").alias("first_rate"),
            F.max_by("average_rate", "rate_date").alias("last_rate"),
            F.avg("average_rate").alias("mean_rate"),
            F.min("average_rate").alias("low_rate"),
            F.max("average_rate").alias("high_rate"),
        )
    )
