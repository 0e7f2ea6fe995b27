"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame

from priceflow.analytics.sketches import store_coverage_sketches
from priceflow.catalog import discover_queries, discover_tables
from priceflow.jobs import (
    backfill,
    daily,
    extract,
    feed,
    fetch,
    publish,
    rates,
    rebuild,
    scrape,
    sheet,
    warehouse,
)
from priceflow.learning import behaviour, forecast, labelling
from priceflow.pages.tables import PRICE_LAYOUT, TableLayout
from priceflow.remarks import extraction, stated_prices
from priceflow.session import build_session
from priceflow.settings import FIRST_PRICE_DATE
from priceflow.sources.json_records import write_json_records
from priceflow.sources.scratch import scratch_scope
from priceflow.sources.store import PriceStore
from priceflow.sources.web import ChatModel
from priceflow.streaming.prices import start_feed_load, start_page_load
from priceflow.streaming.quotes import start_current_prices, start_price_alerts
from priceflow.streaming.rates import start_rate_upsert
from priceflow.streaming.runner import TriggerConfig
from priceflow.streaming.scrapers import start_feed_health, start_scrape_runs
from priceflow.tables import (
    CONFIG_SHEET,
    PRICE_FEED,
    PRODUCT_CONFIGS,
    RECORDED_RESPONSES,
    SITE_SETTINGS,
)

STREAMS = {
    "feed-load": start_feed_load,
    "page-load": start_page_load,
    "rate-upsert": start_rate_upsert,
    "current-prices": start_current_prices,
    "price-alerts": start_price_alerts,
    "feed-health": start_feed_health,
    "scrape-runs": start_scrape_runs,
}


def _import_exports(store: PriceStore, exports: str) -> None:
    """Initialize the store from a directory of exports."""
    warehouse.import_exports(store, exports).show(truncate=False)


def _fetch(
    store: PriceStore,
    run_date: date,
    rate_site: str,
    only_missing: bool,
    sites: DataFrame | None,
    run: str | None,
) -> None:
    """Fetch the planned price and exchange rate pages."""
    fetch.fetch_pages(
        store,
        fetch.plan_requests(store, run_date, rate_site, only_missing, sites),
        run=run,
    )


def _scrape(store: PriceStore, run_date: date, recorded: bool, run: str | None) -> None:
    """Plan, fetch and load the price pages of all sites, using per-site settings."""
    fetcher = (
        partial(fetch.replay_pages, recordings=store.read(RECORDED_RESPONSES))
        if recorded
        else fetch.fetch_pages
    )
    scrape.scrape_sites(
        store, run_date, store.read_or_empty(SITE_SETTINGS), fetcher, run
    )


def _load_feed(store: PriceStore, corrections: bool) -> None:
    """Load the feed of scraped rows into the raw table."""
    (feed.apply_corrections if corrections else feed.load_feed)(
        store, store.read(PRICE_FEED)
    )


def _load_sheet(
    store: PriceStore, file: str | None, delimiter: str, replay: bool
) -> None:
    """Load the product spreadsheet."""
    (sheet.replay_backlog if replay else sheet.load_sheet)(
        store, file or store.read(CONFIG_SHEET), delimiter
    )


def _extract_remark_units(
    store: PriceStore, endpoint: str, model: str, callers: int
) -> None:
    """Use an LLM to extract units from all remarks that have no model response yet."""
    extraction.run_model_inference(
        store,
        extraction.build_pending_prompts(store),
        ChatModel(endpoint, model),
        callers=callers,
    )


def _stream(
    store: PriceStore,
    name: str,
    interval: str | None,
    files_per_batch: int,
    layout: TableLayout,
    sites: DataFrame | None,
) -> None:
    """Run a streaming query until all available data is processed, or indefinitely if an interval is given."""
    page_options = (
        {"layout": layout, "sites": sites} if STREAMS[name] is start_page_load else {}
    )
    STREAMS[name](
        store, TriggerConfig(files_per_batch, interval), **page_options
    ).awaitTermination()


def _compact(store: PriceStore, table: str) -> None:
    """Compact a table's changes into a single directory."""
    store.compact(discover_tables()[table])


def _show(store: PriceStore, table: str) -> None:
    """Show the first rows of a table, such as a log of rejected rows."""
    store.read(discover_tables()[table]).show(truncate=60)


def _export_configs(store: PriceStore, folder: str) -> None:
    """Export all product configs to a new directory as JSON records."""
    write_json_records(store.read(PRODUCT_CONFIGS), folder)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _forecast_next_quotes(store: PriceStore, output: str | None) -> None:
    """Forecast each series' next quote using the most recently trained model."""
    _write_or_show(forecast.next_quotes(store), output)


def _run_query(
    store: PriceStore,
    name: str,
    run_date: date,
    source_name: str | None,
    output: str | None,
) -> None:
    """Run a named query and show its first rows, or write the full result as Parquet."""
    query = discover_queries()[name]
    cli_args = {"run_date": run_date, "source_name": source_name}
    query_kwargs = {
        param: cli_args[param]
        for param in inspect.signature(query).parameters
        if cli_args.get(param)
    }
    _write_or_show(query(store.spark, store.root, **query_kwargs), output)


def _parse_layout(headers: str) -> TableLayout:
    product, category = headers.split(",")
    return TableLayout(PRICE_LAYOUT.page_kind, (product, category))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="priceflow",
        description="Collect, standardize and analyse commodity prices.",
    )
    parser.add_argument("store", help="the folder of the price store")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Callable) -> argparse.ArgumentParser:
        """Register a subcommand whose options are passed to `job` as keyword arguments."""
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        parameters = inspect.signature(job).parameters
        if "output" in parameters:
            subparser.add_argument(
                "--output", help="a new folder to write the result to as Parquet"
            )
        if "run_date" in parameters:
            subparser.add_argument(
                "--run-date", type=date.fromisoformat, default=datetime.now(UTC).date()
            )
        if "layout" in parameters:
            kwargs = {
                "type": _parse_layout,
                "default": PRICE_LAYOUT,
                "metavar": "PRODUCT,CATEGORY",
            }
            subparser.add_argument(
                "--headers",
                dest="layout",
                help="what price pages call these columns",
                **kwargs
            )
        if "sites" in parameters:
            subparser.add_argument(
                "--site-settings",
                dest="sites",
                action="store_true",
                help="follow site_settings",
            )
        if "run" in parameters:
            subparser.add_argument(
                "--run",
                metavar="NAME",
                help="a stopped run resumes when given the same name",
            )
        return subparser

    add_command("create", warehouse.create_tables)
    add_command("import", _import_exports).add_argument("exports")

    subparser = add_command("fetch", _fetch)
    subparser.add_argument(
        "--rate-site", required=True, help="the address of the rate history form"
    )
    subparser.add_argument(
        "--only-missing", action="store_true", help="skip the pages that have landed"
    )

    subparser = add_command("daily", daily.run_daily)
    subparser.add_argument("--mode", choices=daily.MODES, default="both")
    subparser.add_argument(
        "--source", dest="source_name", help="only the source with this name"
    )
    subparser.add_argument(
        "--since",
        type=date.fromisoformat,
        help="standardize only prices from this day on",
    )
    subparser.add_argument(
        "--first-date",
        type=date.fromisoformat,
        default=FIRST_PRICE_DATE,
        help="for new sources",
    )
    subparser.add_argument(
        "--full",
        action="store_true",
        help="standardize all raw prices, not only the new ones",
    )

    subparser = add_command("sheet", _load_sheet)
    subparser.add_argument(
        "--file", help="a delimited file to read instead of the landed sheet"
    )
    subparser.add_argument("--delimiter", default=",")
    subparser.add_argument(
        "--replay",
        action="store_true",
        help="also recover the prices that waited for new configs",
    )

    add_command("feed", _load_feed).add_argument(
        "--corrections", action="store_true", help="let the last arrival win"
    )
    add_command("scrape", _scrape).add_argument(
        "--recorded", action="store_true", help="replay recorded_responses"
    )
    add_command("backfill", backfill.backfill)
    add_command("other-dates", extract.backfill_other_dates)
    add_command("currencies", rates.load_currencies)
    add_command("rates", rates.load_rates)
    add_command("dedupe", warehouse.dedupe_standard_prices)
    add_command("rebuild", rebuild.rebuild_standard_prices)
    add_command("board", publish.publish_board)
    add_command("comparable", publish.publish_comparable_prices)
    add_command("coverage", store_coverage_sketches)
    add_command("replies", extraction.store_landed_replies)
    add_command("stated-prices", stated_prices.publish_stated_prices)
    add_command("export-configs", _export_configs).add_argument("folder")

    subparser = add_command("remarks", _extract_remark_units)
    subparser.add_argument(
        "--endpoint", required=True, help="the address of a chat-completions service"
    )
    subparser.add_argument("--model", required=True)
    subparser.add_argument(
        "--callers",
        type=int,
        default=extraction.MODEL_CONCURRENCY,
        help="how many calls to make at once",
    )

    add_command("forecast", forecast.backtest).add_argument(
        "first_test_date", type=date.fromisoformat
    )
    add_command("next-quotes", _forecast_next_quotes)
    add_command("sectors", labelling.classify_sectors)
    add_command("remark-units", labelling.classify_units)
    add_command("behaviour", behaviour.cluster_series)

    subparser = add_command("stream", _stream)
    subparser.add_argument("name", choices=STREAMS)
    subparser.add_argument(
        "--interval", help='how often to look for new files, such as "5 minutes"'
    )
    subparser.add_argument(
        "--files-per-batch", type=int, default=TriggerConfig.files_per_batch
    )

    table_kwargs = {
        "choices": discover_tables(),
        "metavar": "table",
        "help": "one of %(choices)s",
    }
    add_command("compact", _compact).add_argument("table", **table_kwargs)
    add_command("show", _show).add_argument("table", **table_kwargs)

    subparser = add_command("query", _run_query)
    subparser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of %(choices)s"
    )
    subparser.add_argument(
        "--source", dest="source_name", help="for the queries that show one source"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("priceflow").setLevel(logging.INFO)
    store = PriceStore(build_session(), args.pop("store"))
    if "sites" in args:
        args["sites"] = store.read(SITE_SETTINGS) if args["sites"] else None
    with scratch_scope(store.spark):
        args.pop("job")(store, **args)
