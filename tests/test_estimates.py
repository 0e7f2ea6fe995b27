"""Test analyses not expressible in SQL against brute-force results. Prices and misspelt names are synthetic."""

import itertools
import math
import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from priceflow.analytics import premiums, queries, sketches
from priceflow.quality.queries import product_name_clusters
from tests import brute_force, market, odd_market
from tests.market import ALPHA_COPPER, ALPHA_ZINC, BETA_COPPER
from tests.support import collect_sorted_rows, run_reference_sql

MONDAY = date(2024, 1, 1)


def least_squares_premiums(quotes: list[dict]) -> dict[int, tuple[int, float]]:
    """Return each source's quote count and premium factor, solving jointly for price levels and premiums."""
    markets = defaultdict(list)
    for quote in quotes:
        markets[quote["product_id"], quote["root_unit_id"], quote["price_date"]].append(
            quote
        )
    shared_markets = [group for group in markets.values() if len(group) > 1]
    observations = [
        (level, quote["source_id"], quote["quote"])
        for level, group in enumerate(shared_markets)
        for quote in group
    ]
    sources = sorted({source for _, source, _ in observations})
    design = np.zeros((len(observations), len(sources) + len(shared_markets)))
    for row, (level, source, _) in enumerate(observations):
        design[row, [sources.index(source), len(sources) + level]] = 1
    penalty = np.eye(len(sources), design.shape[1])
    targets = np.concatenate(
        [np.log([quote for _, _, quote in observations]), np.zeros(len(sources))]
    )
    solution = np.linalg.lstsq(np.vstack([design, penalty]), targets)[0]
    return {
        source: (int(design[:, ix].sum()), math.exp(solution[ix]))
        for ix, source in enumerate(sources)
    }


def make_chained_market() -> dict:
    """Build tables where adjacent sources share products, plus a five-source product and isolated listings."""
    rng = random.Random(1)
    listings = [(source, source + step) for source in range(1, 13) for step in (0, 1)]
    listings += [
        *((source, 50) for source in range(1, 6)),
        (20, 60),
        (21, 60),
        (30, 70),
    ]
    prices = [
        market.make_raw_price(
            ix * 100 + day,
            ix,
            MONDAY + timedelta(day),
            f"{source * rng.uniform(9, 11):.2f}",
            source=source,
        )
        for ix, (source, _) in enumerate(listings)
        for day in rng.sample(range(20), 15)
    ]
    configs = [
        market.config(ix, source, product)
        for ix, (source, product) in enumerate(listings)
    ]
    return {"product_configs": configs, "raw_prices": prices}


@pytest.mark.parametrize(
    "tables", [make_chained_market(), odd_market.TABLES], ids=["chained", "odd"]
)
def test_premiums_match_least_squares_solution(spark, make_store, tables):
    store_root = make_store(**tables).root
    quotes = run_reference_sql("source_quotes", store_root)
    expected = [
        (source, count, pytest.approx(factor, rel=1e-3))
        for source, (count, factor) in least_squares_premiums(
            quotes.to_pylist()
        ).items()
    ]
    assert (
        collect_sorted_rows(queries.source_premium_fit(spark, store_root)) == expected
    )


def test_solver_receives_one_row_per_source_and_month_when_sources_vary_daily(
    spark, monkeypatch
):
    rng = random.Random(4)
    days = [
        {"product_id": 1, "root_unit_id": 1, "price_date": MONDAY + timedelta(day)}
        for day in range(-31, 31)
    ]
    quotes = [
        day | {"source_id": source, "quote": source * rng.uniform(9, 11)}
        for day in days
        for source in rng.sample(range(1, 13), rng.randint(1, 8))
    ]
    row_counts, original_solve = [], premiums._solve

    def count_and_solve(system, df, tolerance):
        row_counts.append(df.count())
        return original_solve(system, df, tolerance)

    monkeypatch.setattr(premiums, "_solve", count_and_solve)
    assert collect_sorted_rows(
        premiums.estimate_source_premiums(spark.createDataFrame(quotes))
    ) == [
        (source, count, pytest.approx(factor, rel=1e-3))
        for source, (count, factor) in least_squares_premiums(quotes).items()
    ]
    assert row_counts == [12 * 2]


def test_comoving_products_have_highest_cosine_similarity(spark, make_store):
    rng = random.Random(2)
    num_weeks = 14
    product_by_config = {config_id: max(config_id, 29) for config_id in range(10, 70)}
    prices = []
    returns = defaultdict(lambda: defaultdict(list))
    for config_id, product in product_by_config.items():
        quoted_weeks = [
            week
            for week in range(5 if product == 40 else num_weeks)
            if rng.random() < 0.92
        ]
        closes = {
            week: 100 if product == 41 else rng.randint(80, 120)
            for week in quoted_weeks
        }
        for week, close in closes.items():
            for weekday, price in enumerate([rng.randint(1, 999), close, 0]):
                prices.append(
                    market.make_raw_price(
                        len(prices),
                        config_id,
                        MONDAY + timedelta(7 * week + 3 * weekday),
                        price,
                    )
                )
            if week - 1 in closes:
                returns[product][week].append(math.log(close / closes[week - 1]))
    vectors = {
        product: np.array([np.mean(by_week.get(week, 0)) for week in range(num_weeks)])
        for product, by_week in returns.items()
        if len(by_week) >= 8
    }
    unit_vectors = {
        product: vector / np.linalg.norm(vector)
        for product, vector in vectors.items()
        if vector.any()
    }
    configs = [
        market.config(config_id, config_id // 10, product)
        for config_id, product in product_by_config.items()
    ]
    result_df = queries.comoving_products(
        spark, make_store(product_configs=configs, raw_prices=prices).root
    )
    brute_force.assert_nearest_neighbours(
        collect_sorted_rows(result_df), unit_vectors, 5
    )


@pytest.mark.parametrize(
    "base", [Decimal(0), Decimal("99999999999990")], ids=["usual", "beyond-doubles"]
)
def test_quantiles_are_quoted_prices_within_rank_tolerance(spark, make_store, base):
    rng = random.Random(3)
    prices_by_config = {
        config_id: sorted(
            base + Decimal(rng.randint(1, 2000)) / 10_000 for _ in range(count)
        )
        for config_id, count in {
            ALPHA_COPPER: 5000,
            ALPHA_ZINC: 7,
            BETA_COPPER: 1,
        }.items()
    }
    invalid_rows = [(ALPHA_COPPER, 0), (ALPHA_ZINC, -1), (99, 5)]
    rows = [
        *invalid_rows,
        *(
            (config_id, price)
            for config_id, prices in prices_by_config.items()
            for price in prices
        ),
    ]
    raw_prices = [
        market.make_raw_price(ix, config, MONDAY + timedelta(ix), price)
        for ix, (config, price) in enumerate(rows)
    ]
    quantiles_df = queries.approx_price_quantiles(
        spark, make_store(raw_prices=raw_prices).root
    )
    actual = collect_sorted_rows(quantiles_df, "price_count", *sketches.QUANTILES)
    for (count, *estimates), prices in zip(
        actual, sorted(prices_by_config.values(), key=len), strict=True
    ):
        assert count == len(prices)
        for estimate, quantile in zip(estimates, sketches.QUANTILES.values()):
            ranks = (
                rank for rank, price in enumerate(prices, start=1) if price == estimate
            )
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )


def test_stored_sketches_estimate_coverage_for_any_months(make_store):
    rng = random.Random(4)
    observations = [
        (rng.randint(1, 3), rng.randint(1, 4), f"ore {rng.randrange(6000)}")
        for _ in range(20_000)
    ]
    feed = [
        market.make_feed_row(
            seq,
            rng.choice([name, f" {name.upper()}"]),
            "1",
            None,
            source,
            f"2025-0{month}-28 23:59:59",
        )
        for seq, (month, source, name) in enumerate(observations)
    ]
    store = make_store(
        price_feed=[
            *feed,
            market.make_feed_row(-1, None, "1", None),
            market.make_feed_row(-2, " ", "1", None),
        ]
    )
    sketches.store_coverage_sketches(store)
    sketches_df = store.read(sketches.COVERAGE_SKETCHES)

    def expected_coverage(*months):
        rows = [
            (source, name) for month, source, name in observations if month in months
        ]
        return (
            len(rows),
            pytest.approx(len({name for _, name in rows}), 0.03),
            pytest.approx(len(set(rows)), 0.03),
        )

    assert collect_sorted_rows(
        sketches.coverage(sketches_df.filter("feed_month > DATE '2025-01-01'"))
    ) == [expected_coverage(2, 3)]
    monthly = [(f"2025-0{month}", *expected_coverage(month)) for month in (1, 2, 3)]
    assert collect_sorted_rows(sketches.coverage_by_period(sketches_df)) == [
        *monthly,
        ("all", *expected_coverage(1, 2, 3)),
    ]


def test_name_clusters_link_typos_transitively(spark, make_store):
    rng = random.Random(5)
    names = ["".join(rng.choices("abcdÖ😀", k=rng.randint(4, 6))) for _ in range(200)]
    names += [f"Wire{' ' * spaces}-rod" for spaces in range(100)] + [
        "z" * length for length in range(10, 40)
    ]
    names += ["", " ", "-", "q", "x" * 300 + "ab", "x" * 300 + "ac", "x" * 300 + "de"]
    rng.shuffle(names)
    compact_names = ["".join(name.lower().replace("-", "").split()) for name in names]
    edges = [
        (left, right)
        for left, right in itertools.combinations(range(len(names)), 2)
        if abs(len(compact_names[left]) - len(compact_names[right])) <= 1
        and brute_force.edit_distance(compact_names[left], compact_names[right]) <= 1
    ]
    roots = list(brute_force.components(range(len(names)), edges).values())
    store = make_store(products=[market.product(*entry) for entry in enumerate(names)])
    expected = [
        (ix, root, names[root], roots.count(root)) for ix, root in enumerate(roots)
    ]
    assert collect_sorted_rows(product_name_clusters(spark, store.root)) == expected


@pytest.mark.parametrize(
    "query",
    [
        queries.source_premium_fit,
        queries.comoving_products,
        queries.approx_price_quantiles,
        product_name_clusters,
    ],
)
def test_empty_tables_return_no_rows(spark, make_store, query):
    assert query(spark, make_store(products=[]).root).isEmpty()
