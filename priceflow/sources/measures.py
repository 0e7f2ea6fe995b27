"""Aggregate metrics collected during a write, avoiding an extra pass over the data."""

from calendar import monthrange
from collections.abc import Callable, Mapping
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from priceflow.functions.dates import EMPTY_DATE_RANGE, DateRange

# Maps metric names to SQL aggregate expressions.
Metrics = Mapping[str, str]


def metrics_to_columns(metrics: Metrics) -> list[Column]:
    return [F.expr(f"{aggregate} AS {name}") for name, aggregate in metrics.items()]


def write_with_metrics(
    df: DataFrame, write: Callable[[DataFrame], object], metrics: Metrics
) -> dict[str, Any]:
    """Call `write` on the DataFrame and return the observed metric values.

    Metrics are collected in the write tasks. Spark counts one attempt per task, so retries don't skew them.
    """
    observation = Observation()
    write(df.observe(observation, *metrics_to_columns(metrics)))
    return observation.get


def build_date_span_metrics(start_col: str, end_col: str | None = None) -> Metrics:
    """Build metrics for the date span of a column or a start/end column pair. Parse them with `parse_date_span`."""
    return {
        "first_day": f"string(date(min({start_col})))",
        "last_day": f"string(date(max({end_col or start_col})))",
    }


def parse_date_span(metric_values: Mapping[str, Any]) -> DateRange:
    first = metric_values["first_day"]
    last = metric_values["last_day"]
    return (
        (date.fromisoformat(first), date.fromisoformat(last))
        if first
        else EMPTY_DATE_RANGE
    )


def build_month_metrics(date_col: str) -> Metrics:
    """Build metrics for a column's date span and distinct months. Parse them with `parse_month_spans`."""
    months = f"concat_ws(' ', cast(collect_set(trunc({date_col}, 'month')) AS array<string>))"
    return {**build_date_span_metrics(date_col), "months": months}


def parse_month_spans(metric_values: Mapping[str, Any]) -> list[DateRange]:
    """Return contiguous date ranges from the first date to the last, skipping months with no data."""
    first, last = parse_date_span(metric_values)
    spans: list[DateRange] = []
    for month in sorted(map(date.fromisoformat, metric_values["months"].split())):
        is_contiguous = spans and (month - spans[-1][1]).days == 1
        month_end = month.replace(day=monthrange(month.year, month.month)[1])
        spans.append(
            (
                spans.pop()[0] if is_contiguous else max(month, first),
                min(month_end, last),
            )
        )
    return spans or [EMPTY_DATE_RANGE]
