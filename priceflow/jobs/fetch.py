"""Fetch the planned pages and write every response to the landing table."""

import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from itertools import chain, repeat
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from priceflow.operators.batches import split_batches
from priceflow.operators.chunks import MAX_CHUNKS, split_into_chunks
from priceflow.operators.joins import join_lookup
from priceflow.plans import requests
from priceflow.plans.sites import REQUEST_SETTINGS, with_site_settings
from priceflow.plans.windows import plan_extraction_windows
from priceflow.sources.scratch import temporary
from priceflow.sources.store import PriceStore
from priceflow.sources.web import (
    NO_WAITS,
    Response,
    RetryPolicy,
    Transport,
    build_response,
    get_page,
)
from priceflow.tables import LANDED_PAGES, SOURCES, STANDARD_PRICES

DEFAULT_RETRY_POLICY = RetryPolicy(rest_seconds=5)
REQUESTS_PER_CHUNK = 20_000

_REQUEST_COLUMNS = (
    "page_kind",
    "url",
    "source_id",
    "page_date",
    "from_code",
    "to_code",
)
_MAX_BUFFERED_PAGES = 200
_MAX_CONCURRENT_SITES = 32


def build_price_page_requests(
    price_requests: DataFrame, sites: DataFrame | None = None
) -> DataFrame:
    """Keep the `build_price_requests` rows that have a URL and add each site's method, headers and form fields."""
    return with_site_settings(
        price_requests.dropna(subset=["url"]), sites, *REQUEST_SETTINGS
    ).selectExpr(
        "'price' AS page_kind",
        "url",
        "source_id",
        "request_date AS page_date",
        "string(NULL) AS from_code",
        "string(NULL) AS to_code",
        "if(upper(method) = 'POST', 'POST', 'GET') AS method",
        "request_headers",
        "form_fields",
    )


def plan_requests(
    store: PriceStore,
    run_date: date,
    rate_site: str,
    only_missing: bool = False,
    sites: DataFrame | None = None,
) -> DataFrame:
    """Build the run's price and rate requests, plus one for the currency list on the rate site's search form.

    Sites revise recent pages, so pages that have already landed are requested again by default.
    """
    pages = store.read_or_empty(LANDED_PAGES)
    windows = plan_extraction_windows(
        store.read(SOURCES), store.read(STANDARD_PRICES), run_date, sites=sites
    )
    price_requests = requests.build_price_requests(windows)
    rate_requests = requests.build_rate_requests(store.spark, run_date)
    if only_missing:
        price_requests = requests.with_price_request_status(
            price_requests, pages
        ).where(F.col("status") != "landed")
        rate_requests = requests.with_rate_request_status(rate_requests, pages).where(
            F.col("status") != "landed"
        )
    rate_requests = rate_requests.withColumns(
        {
            "page_kind": F.lit("rate"),
            "page_date": F.col("window_start"),
            "url": requests.build_rate_url(F.lit(rate_site)),
        }
    )
    currency_request = store.spark.range(1, numPartitions=1).withColumns(
        {"page_kind": F.lit("currency"), "url": F.lit(rate_site)}
    )
    rate_site_requests = rate_requests.unionByName(
        currency_request, allowMissingColumns=True
    ).withColumn("method", F.lit("GET"))
    planned = build_price_page_requests(price_requests, sites).unionByName(
        rate_site_requests, allowMissingColumns=True
    )
    return planned.select(*_REQUEST_COLUMNS, *REQUEST_SETTINGS)


def fetch_pages(
    store: PriceStore,
    planned: DataFrame,
    transport: Transport = get_page,
    retry: RetryPolicy = DEFAULT_RETRY_POLICY,
    connections_per_site: int = 4,
    run: str | None = None,
    chunk_requests: int = REQUESTS_PER_CHUNK,
    max_chunks: int = MAX_CHUNKS,
) -> DataFrame:
    """Fetch the output of `plan_requests`, then store and return one row per `attempt`. Failed attempts have no HTML.

    Each site's requests are partitioned across at most `connections_per_site` tasks. A task fetches from multiple
    sites concurrently, one page at a time per site, so delays on one site do not block the others.

    Pages are written in chunks of about `chunk_requests` requests, or in `max_chunks` larger chunks. Restarting with
    the same `run` ID fetches only the requests that the run has not landed yet.
    """
    run = run or uuid.uuid4().hex

    def read_run_pages() -> DataFrame:
        return store.read_or_empty(LANDED_PAGES.traced).where(F.col("run") == run)

    schema = (
        read_run_pages()
        .select(
            *_REQUEST_COLUMNS, "fetched_at", "http_status", "html", "run", "attempt"
        )
        .schema
    )
    arrow_schema = to_arrow_schema(schema)

    def fetch_with_retries(request: dict) -> Iterator[dict]:
        for attempt, (status, html) in enumerate(
            retry.attempts(transport, request), start=1
        ):
            now = datetime.now(UTC).replace(tzinfo=None)
            yield request | {
                "fetched_at": now,
                "http_status": status,
                "html": html,
                "run": run,
                "attempt": attempt,
            }

    def fetch_sites(site_queue: Iterator[list[dict]]) -> list[dict]:
        return [
            response
            for site_requests in site_queue
            for request in site_requests
            for response in fetch_with_retries(request)
        ]

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(_MAX_CONCURRENT_SITES) as pool:
            for batch in split_batches(batches, _MAX_BUFFERED_PAGES):
                requests_by_site = defaultdict(list)
                for request in batch.to_pylist():
                    requests_by_site[request["site"]].append(request)
                # Threads pull sites from a shared iterator, which is much cheaper than submitting one future per site.
                queue_refs = repeat(
                    iter(list(requests_by_site.values())),
                    min(len(requests_by_site), _MAX_CONCURRENT_SITES),
                )
                responses = list(chain.from_iterable(pool.map(fetch_sites, queue_refs)))
                yield pa.RecordBatch.from_pylist(responses, arrow_schema)

    completed = read_run_pages().select(F.struct(*_REQUEST_COLUMNS).alias("request"))
    pending = planned.join(
        completed, F.struct(*_REQUEST_COLUMNS) == F.col("request"), "left_anti"
    )
    connection_bucket = F.pmod(F.xxhash64("url"), F.lit(connections_per_site))
    site = F.try_parse_url("url", F.lit("HOST"))
    for chunk in split_into_chunks(
        pending.withColumn("site", site), "url", chunk_requests, max_chunks
    ):
        partitioned = chunk.repartition(
            store.spark.sparkContext.defaultParallelism, "site", connection_bucket
        )
        with temporary(
            partitioned.sortWithinPartitions(F.hash("url")).mapInArrow(
                fetch_partition, schema
            )
        ) as responses:
            store.insert(
                LANDED_PAGES, responses, key=_REQUEST_COLUMNS, order=["attempt"]
            )
    return read_run_pages()


def _replay_response(request: Mapping[str, Any]) -> Response:
    responses_by_attempt = {
        entry["try_no"]: entry["answer"] for entry in request["recorded"] or ()
    }
    response = responses_by_attempt.get(request["attempt"], {})
    return build_response(response.get("http_status"), response.get("body"))


def replay_pages(
    store: PriceStore, planned: DataFrame, recordings: DataFrame, run: str | None = None
) -> DataFrame:
    """Run `fetch_pages` against a table with the `recorded_responses` schema instead of the network.

    If an attempt was recorded more than once, the latest response is used. Unrecorded attempts get no response.
    """
    recorded_responses = (
        recordings.where(F.col("try_no").between(1, NO_WAITS.tries))
        .groupBy("method", "url", "try_no")
        .agg(F.max_by(F.struct("http_status", "body"), "response_id").alias("answer"))
        .groupBy("method", "url")
        .agg(F.collect_list(F.struct("try_no", "answer")).alias("recorded"))
    )
    return fetch_pages(
        store,
        join_lookup(planned, recorded_responses, ["method", "url"]),
        _replay_response,
        NO_WAITS,
        run=run,
    )
