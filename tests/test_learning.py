"""Evaluate the trained models on held-out rows. Prices, names, remarks and replies are synthetic."""

import itertools
import json
import math
import random
import statistics
from datetime import date, timedelta

import numpy as np
import pytest

from priceflow.learning import behaviour, forecast, labelling, registry
from tests import market
from tests.support import collect_sorted_rows

FIRST_DAY = date(2025, 1, 1)
FIRST_TEST_DAY = date(2025, 5, 1)


def raw_prices(series: dict[int, list]) -> list[dict]:
    return [
        market.make_raw_price(
            config_id * 1000 + day,
            config_id,
            FIRST_DAY + timedelta(day),
            f"{price:.4f}",
        )
        for config_id, prices in series.items()
        for day, price in enumerate(prices)
    ]


def generate_random_walks() -> dict[int, list]:
    """Generate 150-day low-volatility random walks with occasional tenfold, zero or negative outliers."""
    rng = random.Random(1)
    return {
        config_id: [
            100 * math.exp(level) * rng.choices([1, 10, 0, -1], [200, 2, 1, 1])[0]
            for level in itertools.accumulate(rng.gauss(0, 0.01) for _ in range(150))
        ]
        for config_id in range(10, 50)
    }


def test_forecast_beats_naive_baseline_and_saved_model_handles_outlier(make_store):
    walks = generate_random_walks()
    store = make_store(
        raw_prices=raw_prices({**walks, 50: [100] * 6 + [1000], 51: [7]})
    )
    rows = collect_sorted_rows(
        forecast.backtest(store, FIRST_TEST_DAY),
        "actual_price",
        "naive_price",
        "forecast_price",
    )
    actual, naive, predicted = np.log(np.array(rows, float)).T
    (run,) = store.read(registry.MODEL_RUNS).collect()
    assert (
        run.test_rows
        == len(rows)
        == sum(price > 0 for prices in walks.values() for price in prices[120:])
    )
    assert run.model_score == pytest.approx(np.abs(predicted - actual).mean())
    assert run.baseline_score == pytest.approx(np.abs(naive - actual).mean())
    assert run.model_score < 0.8 * run.baseline_score
    next_quotes = collect_sorted_rows(
        forecast.next_quotes(store), "product_config_id", "last_price", "forecast_price"
    )
    assert next_quotes[40:] == [(50, 1000, pytest.approx(100, rel=0.05)), (51, 7, 7)]


def test_forecast_has_no_lookahead_leakage(make_store):
    walks = generate_random_walks()
    perturbed = {
        config_id: prices[:130] + [3 * price for price in prices[130:]]
        for config_id, prices in walks.items()
    }
    before, after = (
        collect_sorted_rows(
            forecast.backtest(make_store(raw_prices=raw_prices(series)), FIRST_TEST_DAY)
            .filter(f"price_date <= DATE '{FIRST_DAY + timedelta(130)}'")
            .drop("actual_price")
        )
        for series in (walks, perturbed)
    )
    assert before and before == after


def test_forecast_falls_back_to_last_quote_without_training_rows(make_store):
    forecasts_df = forecast.backtest(
        make_store(raw_prices=raw_prices({10: list(range(1, 13))})), FIRST_DAY
    )
    assert collect_sorted_rows(forecasts_df, "naive_price", "forecast_price") == [
        (10, 10),
        (11, 11),
    ]


def test_classifies_sectors_from_product_names(spark, make_store):
    rng = random.Random(2)
    sector_keywords = {
        "metals": ["ingot", "wire rod"],
        "grains": ["meal", "flour"],
        "fuels": ["diesel", "bunker blend"],
    }
    sectors = [rng.choice(list(sector_keywords)) for _ in range(300)]
    names = [
        f"{''.join(rng.choices('aeklmnorstu', k=7))} {rng.choice(sector_keywords[sector])}"
        for sector in sectors
    ]
    prices = [
        market.make_raw_price(
            ix * 10 + day, ix, FIRST_DAY + timedelta(day), 1, category, source=1
        )
        for ix, sector in enumerate(sectors)
        for day, category in enumerate(
            [sector, f" {sector.upper()}", "wrong", None, "", "", ""]
        )
    ]
    store = make_store(
        products=[
            market.product(*entry)
            for entry in enumerate([*names, "New INGOT", "new ingot", "", "?"])
        ],
        product_configs=[market.config(ix, 1, ix) for ix in range(300)],
        raw_prices=prices,
    )
    rows = collect_sorted_rows(labelling.classify_sectors(store))
    assert [row[1:3] for row in rows[:300]] == [
        (s, "train" if ix % 5 else "test") for ix, s in enumerate(sectors)
    ]
    assert [row[1:] for row in rows[300:302]] == [(None, "unlabelled", "metals")] * 2
    assert {predicted for *_, predicted in rows} == set(sector_keywords)
    (run,) = store.read(registry.MODEL_RUNS).collect()
    accuracy = statistics.mean(
        label == predicted for _, label, fold, predicted in rows if fold == "test"
    )
    assert (
        run.model_score == pytest.approx(accuracy)
        and accuracy > 0.95
        and run.baseline_score < 0.5
    )
    saved_model = registry.load_model(store, labelling.SECTOR_MODEL)
    assert (
        saved_model.transform(spark.createDataFrame([("Rye flour",)], ["text"]))
        .first()
        .predicted
        == "grains"
    )


def make_page_with_remarks(page_id, remarks, default_unit) -> dict:
    reply = json.dumps(
        {"default": {"weight": default_unit, "price": "USD"}, "commodities": {}}
    )
    return market.page(page_id, "price", None, remarks=remarks, unit_reply=reply)


def test_distinguishes_default_unit_from_other_units_in_remarks(make_store):
    rng = random.Random(3)
    unit_names = {
        "kg": "kilogram",
        "tonne": "metric ton",
        "bbl": "barrel",
        "lb": "pound",
    }
    pairs = [rng.sample(list(unit_names), 2) for _ in range(300)]
    pages = [
        make_page_with_remarks(
            ix,
            f"Prices are per {unit_names[default]}. Tin is quoted per {unit_names[other]}.",
            default.upper(),
        )
        for ix, (default, other) in enumerate(pairs)
    ]
    edge_cases = [
        make_page_with_remarks(*page)
        for page in [
            (300, "Prices are per barrel.", 5),
            (301, " ", "kg"),
            (302, None, "kg"),
        ]
    ]
    rows = collect_sorted_rows(
        labelling.classify_units(make_store(landed_pages=[*pages, *edge_cases]))
    )
    assert (
        statistics.mean(
            label == predicted for _, label, fold, predicted in rows if fold == "test"
        )
        > 0.95
    )
    assert rows[300:] == [(300, None, "unlabelled", "bbl")]


@pytest.mark.parametrize(
    ("page_id", "predicted"),
    [(1, "kg"), (5, None)],
    ids=["one-wordless-example", "none"],
)
def test_classifier_handles_minimal_or_empty_training_set(
    make_store, page_id, predicted
):
    store = make_store(
        landed_pages=[
            make_page_with_remarks(page_id, "?", "kg"),
            make_page_with_remarks(7, "per pound", " "),
        ]
    )
    assert (
        collect_sorted_rows(labelling.classify_units(store), "predicted")
        == [(predicted,)] * 2
    )


def test_max_examples_limits_labels_and_all_rows_get_predictions(spark, make_store):
    examples_df = spark.range(100).selectExpr(
        "id", "'name ' || id AS text", "'label ' || id AS label"
    )
    result_df = labelling.train_classifier(
        make_store(), "bounded", examples_df, "split(text, ' ')", max_examples=4
    )
    predicted = [label for (label,) in collect_sorted_rows(result_df, "predicted")]
    assert len(predicted) == 100 and len(set(predicted)) == 4


def test_loading_untrained_model_raises(make_store):
    with pytest.raises(LookupError):
        registry.load_model(make_store(), forecast.MODEL_NAME)


def test_series_with_similar_behaviour_share_a_cluster(make_store):
    rng = random.Random(4)
    profiles = [(0.95, 0.01), (0.6, 0.01), (0.0, 0.01), (0.0, 0.1)]
    series = {}
    for config_id in range(100, 180):
        flat_probability, step_size = profiles[config_id % 4]
        log_returns = (
            (
                0
                if rng.random() < flat_probability
                else rng.choice([step_size, -step_size])
            )
            for _ in range(150)
        )
        series[config_id] = [
            round(1000 * math.exp(level), 4)
            for level in itertools.accumulate(log_returns)
        ]
    store = make_store(raw_prices=raw_prices({**series, 10: [1] * 19 + [0, -1]}))
    rows = collect_sorted_rows(behaviour.cluster_series(store).drop("source_id"))
    assert [config_id for config_id, *_ in rows] == list(series)
    for config_id, flat_share, typical_move, _ in rows:
        log_returns = [
            abs(math.log(new / old))
            for old, new in itertools.pairwise(series[config_id])
        ]
        assert (flat_share, typical_move) == pytest.approx(
            (log_returns.count(0) / len(log_returns), statistics.median(log_returns))
        )
    assert len({(config_id % 4, cluster) for config_id, _, _, cluster in rows}) == 4
    assert (
        collect_sorted_rows(store.read(behaviour.BEHAVIOUR_CENTRES), "series_count")
        == [(20,)] * 4
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_identical_series_form_one_cluster(make_store, count):
    store = make_store(
        raw_prices=raw_prices({10 + ix: [5] * 20 for ix in range(count)})
    )
    assert (
        collect_sorted_rows(behaviour.cluster_series(store), "flat_share", "cluster_no")
        == [(1.0, 0)] * count
    )
