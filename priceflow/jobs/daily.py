"""The daily pipeline: extract prices, then standardize them."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from priceflow.jobs.extract import ExtractResult, extract_prices
from priceflow.jobs.loads import LoadResult, LoadCounts
from priceflow.jobs.standardize import standardize_prices
from priceflow.pages.tables import PRICE_LAYOUT, TableLayout
from priceflow.settings import FIRST_PRICE_DATE
from priceflow.sources.store import PriceStore

MODES = ("extract", "standardize", "both")


@dataclass(frozen=True)
class DailyRunResult:
    """The result of each stage, or None for a stage skipped by the run mode."""

    extraction: ExtractResult | None
    standardization: LoadResult | None

    @property
    def counts(self) -> dict[str, LoadCounts]:
        results = {
            "extract": self.extraction and self.extraction.load,
            "standardize": self.standardization,
        }
        return {stage: result.counts for stage, result in results.items() if result}


def run_daily(
    store: PriceStore,
    run_date: date,
    mode: str = "both",
    source_name: str | None = None,
    since: date | None = None,
    layout: TableLayout = PRICE_LAYOUT,
    first_date: date = FIRST_PRICE_DATE,
    sites: DataFrame | None = None,
    full: bool = False,
) -> DailyRunResult:
    """Run one or both stages of the pipeline from landed price pages to standardized prices.

    See `extract_prices` and `standardize_prices` for the options.

    The stages exchange data only through the raw table, and windows are planned from the standardized table. After
    an interruption between stages, a rerun plans the same windows, skips the prices already stored, and continues.
    """
    if mode not in MODES:
        raise ValueError(f"The mode must be one of {', '.join(MODES)}, not {mode!r}")
    extraction = standardization = None
    if mode != "standardize":
        extraction = extract_prices(
            store, run_date, source_name, layout, first_date, sites
        )
    if mode != "extract":
        standardization = standardize_prices(store, source_name, since, full)
    return DailyRunResult(extraction, standardization)
