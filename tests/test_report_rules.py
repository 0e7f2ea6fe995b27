"""Tests for list views, audits and intake reports against hand-computed results. Remarks and replies are synthetic."""

from datetime import datetime

from priceflow.intake import queries as intake
from priceflow.jobs import queries as jobs
from priceflow.pages import queries as pages
from priceflow.quality import queries as quality
from priceflow.remarks import queries as remarks
from priceflow.views import queries as views
from tests import market
from tests.market import (
    ALPHA,
    ALPHA_COPPER,
    ALPHA_POWER,
    ALPHA_ZINC,
    BETA,
    BETA_COPPER,
    COPPER,
    KG,
    PORT,
    ZINC,
    june,
)

MISSING_ID = 99


def test_cleaning_deduplicates_on_raw_values_not_cleaned_values(ask):
    feed = [
        market.make_feed_row(seq, " Zinc ", "2.675", "2025-06-01") for seq in (1, 1, 2)
    ]
    feed += [market.make_feed_row(3, None, None, None, category=None)] * 2 + [
        market.make_feed_row(4, " ", "", "")
    ]
    # These synthetic rows deliberately violate the feed's constraints: seq is null or shared by distinct rows.
    feed += [
        market.make_feed_row(seq, name, "ask", None)
        for seq in (5, None)
        for name in ("Tin", "TIN", "Tin")
    ]
    assert ask(intake.rule_based_cleaning, price_feed=feed) == [
        (1, "zinc", "Metals", "2025-06-01", 2.68, None),
        (2, "zinc", "Metals", "2025-06-01", 2.68, None),
        (3, None, None, None, None, None),
        (4, "", "Metals", "", None, ""),
        *[(seq, "tin", "Metals", None, None, "ask") for seq in (5, 5, None, None)],
    ]
    assert ask(intake.rule_based_cleaning) == []


def test_config_history_adds_version_when_value_changes(ask):
    sheet = [
        market.sheet_row(1, "Tin", uploaded_at="2025-06-01 09:00:00"),
        market.sheet_row(5, "TIN"),
    ]
    sheet += [
        market.sheet_row(row_number, " Tin", quantity=text)
        for row_number, text in {2: "1", 3: "1.0", 4: "2", 6: "?"}.items()
    ]
    columns = (
        "sheet_row",
        "product_name",
        "input_quantity",
        "version_no",
        "month(valid_from)",
        "month(valid_to)",
    )
    assert ask(intake.config_history, *columns, config_sheet=sheet) == [
        (1, "Tin", 1, 3, 6, None),
        (2, "Tin", 1, 1, 5, 5),
        (4, "Tin", 2, 2, 5, 6),
        (5, "TIN", 1, 1, 5, None),
    ]


def test_unknown_product_backlog_counts_deduplicated_rows_with_valid_dates(ask):
    feed = [
        *[market.make_feed_row(1, " TIN", "ask", "2025-06-03")] * 2,
        market.make_feed_row(2, "tin", "1", "2025-06-01"),
    ]
    feed += [
        market.make_feed_row(3, "tin", "1", "soon"),
        market.make_feed_row(4, " ", "1", "2025-06-01"),
    ]
    feed += [
        market.make_feed_row(5, "Zinc", "1", "2025-06-02", source=BETA),
        market.make_feed_row(6, "Zinc", "1", "2025-06-02"),
    ]
    columns = (
        "source_id",
        "product_key",
        "feed_rows",
        "day(first_date)",
        "day(last_date)",
        "in_catalogue",
    )
    backlog = ask(intake.unknown_product_backlog, *columns, price_feed=feed)
    assert backlog == [(ALPHA, "tin", 2, 1, 3, False), (BETA, "zinc", 1, 2, 2, True)]


def test_layout_drift_detects_header_case_changes_and_ignores_dates(ask):
    landed_pages = [
        market.make_price_page(day, f"2025-06-0{day}", ("Zinc", "1"))
        for day in range(1, 6)
    ]
    landed_pages[2]["html"], landed_pages[3]["html"] = (
        landed_pages[2]["html"].replace("Sectors", "SECTORS"),
        "<p>Closed",
    )
    landed_pages.append(landed_pages[2] | {"page_id": 6, "source_id": BETA})
    default_layout = "Commodity|Sectors|<date>"
    uppercase_layout = "Commodity|SECTORS|<date>"
    drift = ask(
        pages.page_layout_drift,
        "page_id",
        "previous_page_id",
        "old_layout",
        "new_layout",
        landed_pages=landed_pages,
    )
    assert drift == [
        (3, 2, default_layout, uppercase_layout),
        (5, 3, uppercase_layout, default_layout),
    ]


def test_config_check_uses_latest_reply_for_product(ask):
    default_units = ("kg", "GBP")
    earlier_timestamp = "2025-06-01 06:00:00"
    landed_pages = [
        market.make_price_page(
            1,
            "2025-06-02",
            unit_reply=market.reply(
                default_units, COPPER=(" Tonne", "EUR"), Tin=default_units
            ),
        ),
        market.make_price_page(
            2,
            "2025-06-01",
            unit_reply=market.reply(default_units, Copper=default_units),
            fetched_at=earlier_timestamp,
        ),
        market.make_price_page(3, "2025-06-03", unit_reply=market.reply(default_units)),
    ]
    result = ask(remarks.reply_config_check, landed_pages=landed_pages)
    assert result == [(ALPHA_COPPER, 1, " Tonne", "EUR", "tonne", "USD", True, False)]


def test_remarks_are_inserted_into_prompt_as_literal_text(ask):
    texts = ['\xa0{{schema}} $1 \\ "t"\n', " ", None]
    landed_pages = [
        market.page(page_id, "price", None, remarks=text)
        for page_id, text in enumerate(texts)
    ]
    prefix = 'Answer in JSON like {"default":{"weight":"","price":""},"commodities":{}} Input: '
    prompts = ask(remarks.remark_prompts, landed_pages=landed_pages)
    assert prompts == [(0, prefix + '"{{schema}} $1 \\ "t""'), (1, prefix + '""')]


def test_raw_price_read_filters_by_source_and_joins_unit_and_currency_codes(ask):
    tables = {
        "sources": [
            {"source_id": ALPHA, "source_name": "\tquorvath board"},
            {"source_id": BETA, "source_name": "B"},
        ],
        "product_configs": [
            market.config(11, ALPHA, COPPER, currency=MISSING_ID),
            market.config(21, BETA, COPPER),
        ],
        "raw_prices": june(11, "1.5") + june(12, 2) + june(21, 3),
    }
    columns = (
        "raw_data_id",
        "price_value",
        "expected_currency_code",
        "expected_unit_code",
    )
    assert ask(views.raw_price_read, *columns, **tables) == [(1100, 1.5, None, "tonne")]


def test_list_views_keep_orphaned_rows_and_omit_missing_references_from_labels(ask):
    tables = {
        "product_configs": [
            market.config(11, ALPHA, COPPER, location=PORT),
            market.config(12, *[MISSING_ID] * 4, "0.5"),
        ],
        "raw_prices": june(11, 1000) + june(MISSING_ID, "-0.0001"),
    }
    assert ask(
        views.config_list_view, "source_name", "currency_code", "label", **tables
    ) == [
        ("Alpha Board", "USD", "Copper - Port - tonne - 1.0000"),
        (None, None, "0.5000"),
    ]
    assert ask(
        views.raw_price_list_view, "source_name", "location_name", "label", **tables
    ) == [
        ("Alpha Board", "Port", "Copper - 2025-06-01 - 1000.0000"),
        (None, None, "2025-06-01 - -0.0001"),
    ]


def test_fetch_window_view_includes_empty_and_reversed_windows(ask):
    web_configs = [
        None,
        {},
        {"start_date": datetime(2025, 7, 1), "end_date": datetime(2025, 6, 1)},
    ]
    sources = [
        {"source_id": i, "source_name": f"S{i}", "web_config": web_config}
        for i, web_config in enumerate(web_configs)
    ]
    windows = ask(
        views.fetch_window_list_view,
        "source_name",
        "month(start_date)",
        "month(end_date)",
        sources=sources,
    )
    assert windows == [("S1", None, None), ("S2", 7, 6)]


def test_dimension_view_lists_each_lookup_table_with_its_detail_column(ask):
    units = [market.unit(KG, " kg") | {"description": "Kilogram"}]
    members = ask(
        views.dimension_list_view,
        "member_id",
        "dimension",
        "label",
        "detail",
        units=units,
    )
    assert len(members) == 10
    assert [member[1:] for member in members[:5]] == [
        ("currency", "USD", "Dollar"),
        ("location", "Port", "North"),
        ("product", "Copper", None),
        ("source", "Alpha Board", None),
        ("unit", " kg", "Kilogram"),
    ]


def test_key_audit_counts_null_case_and_whitespace_matches_only_as_loose_duplicates(
    ask,
):
    locations = [None, None, None, PORT, PORT]
    tables = {
        "products": [
            market.product(*entry) for entry in enumerate(["Tin", " TIN", "Lead"])
        ],
        "standard_prices": [
            market.make_standard_price(
                i, ALPHA, ZINC, "2025-06-01", 1, location_id=location_id
            )
            for i, location_id in enumerate(locations)
        ],
    }
    audit = {name: counts for name, *counts in ask(quality.unique_key_audit, **tables)}
    assert len(audit) == 9
    assert (audit["products"], audit["standard_prices"], audit["raw_prices"]) == (
        [3, 0, 1, 1],
        [5, 1, 2, 3],
        [0] * 4,
    )


def test_length_audit_counts_code_points_with_inclusive_limit(ask):
    names = [None, "\xa0", "😀" * 255, "x" * 255 + " "]
    feed = [
        market.make_feed_row(seq, name, "9" * 300, None)
        for seq, name in enumerate(names)
    ]
    audit = {
        f"{table}.{column}": counts
        for table, column, *counts in ask(
            quality.null_and_length_audit, price_feed=feed
        )
    }
    assert audit["price_feed.product"] == [4, 1, 1, 1, 256]
    assert audit["price_feed.price_value"] == [4, 0, 0, 0, 300]
    assert audit["price_feed.price_date"] == [4, 4, 0, 0, None]


def test_lineage_joins_only_on_raw_data_id(ask):
    raw_ids = [1101, 1102, 1102, None, MISSING_ID]
    standard_prices = [
        market.make_standard_price(
            i, ALPHA, COPPER, "2025-06-01", 1, raw_data_id=raw_id
        )
        for i, raw_id in enumerate(raw_ids)
    ]
    tables = {
        "raw_prices": june(ALPHA_COPPER, 1, 1, 1),
        "standard_prices": standard_prices,
    }
    lineage = ask(
        quality.price_lineage, "raw_data_id", "standard_id", "links", "status", **tables
    )
    assert lineage == [
        (1100, None, 0, "pending"),
        (1101, 0, 1, "standardized"),
        (1102, 1, 2, "repeated"),
    ]


def test_freshness_counts_raw_prices_after_last_standardized_date_as_pending(ask):
    tables = {
        "landed_pages": [
            market.make_price_page(1, "2025-06-04"),
            market.make_price_page(2, "2025-06-05", html=None),
        ],
        "raw_prices": june(ALPHA_COPPER, 1, 1, 1) + june(BETA_COPPER, 1, 1),
        "standard_prices": [
            market.make_standard_price(1, ALPHA, COPPER, "2025-06-02", 1)
        ],
    }
    columns = (
        "day(last_page_date)",
        "day(last_raw_date)",
        "days_behind",
        "pending_rows",
        "failed_fetches",
    )
    assert ask(quality.source_freshness, *columns, **tables) == [
        (4, 3, 28, 1, 1),
        (None, 2, None, 2, 0),
    ]


def test_reconciliation_reports_each_mismatch_with_raw_row(ask):
    valid_row = market.make_standard_price(
        0, ALPHA, ZINC, "2025-06-01", 5, quantity=1, unit_id=KG, raw_data_id=1200
    )
    overrides_by_id = {
        1: {},
        2: {"price_usd": "5.0001", "location_id": PORT},
        3: {"quantity": None},
    }
    # Row 1200 has no lineage. Its standard_id equals an existing raw_data_id, but the two rows must not be joined.
    overrides_by_id |= {
        1200: {"raw_data_id": None},
        5: {"raw_data_id": 7},
        ALPHA_ZINC: {"raw_data_id": 1900, "price_usd": 0},
    }
    standard_prices = [
        valid_row | overrides | {"standard_id": standard_id}
        for standard_id, overrides in overrides_by_id.items()
    ]
    tables = {
        "raw_prices": june(ALPHA_ZINC, 5) + june(19, 5),
        "standard_prices": standard_prices,
    }
    assert ask(
        quality.standard_price_reconciliation, "standard_id", "finding", **tables
    ) == [
        (2, "location"),
        (2, "price"),
        (3, "quantity"),
        (5, "raw_missing"),
        (ALPHA_ZINC, "config_missing"),
        (1200, "no_lineage"),
    ]


def test_reconciliation_is_null_safe_and_checks_all_rows_with_duplicate_ids(ask):
    # These synthetic rows deliberately violate the table constraints with null required values and duplicate ids.
    configs = [
        market.config(1, None, None, unit=None, quantity=0),
        *[market.config(2, ALPHA, ZINC)] * 2,
    ]
    raw_prices = [
        {"raw_data_id": 1, "product_config_id": 1},
        {"raw_data_id": 2},
        {"product_config_id": 1},
    ]
    raw_prices += [
        market.make_raw_price(3, 2, "2025-06-01", price, source=ALPHA)
        for price in (5, 6)
    ]
    valid_row = market.make_standard_price(
        4, ALPHA, ZINC, "2025-06-01", 5, quantity=1, unit_id=KG, raw_data_id=3
    )
    standard_prices = [
        {"standard_id": 1, "raw_data_id": 1},
        *[{"standard_id": 2, "raw_data_id": 2}] * 2,
        {},
    ]
    standard_prices += [
        valid_row | {"standard_id": 3, "raw_data_id": 1, "location_id": PORT},
        valid_row,
    ]
    tables = {
        "product_configs": configs,
        "raw_prices": raw_prices,
        "standard_prices": standard_prices,
    }
    assert ask(quality.standard_price_reconciliation, **tables) == [
        *[(2, "config_missing", 2)] * 2,
        *[
            (3, finding, 1)
            for finding in (
                "date",
                "location",
                "price",
                "product",
                "quantity",
                "source",
                "unit",
            )
        ],
        *[(4, "price", 3)] * 2,
        (None, "no_lineage", None),
    ]
    assert ask(quality.standard_price_reconciliation, raw_prices=raw_prices) == []


def test_standardize_counts_each_raw_price_under_first_matching_outcome(ask):
    tables = {
        "product_configs": [
            *market.CATALOGUE["product_configs"],
            market.config(14, ALPHA, ZINC, unit=KG),
        ],
        "raw_prices": june(ALPHA_ZINC, 1, 1)
        + june(14, 1, 1)
        + june(ALPHA_POWER, 1)
        + june(19, 1)
        + june(91, 1),
        "standard_prices": [
            market.make_standard_price(1, ALPHA, ZINC, "2025-06-01", 1)
        ],
    }
    assert ask(jobs.standardize_outcome_counts, **tables) == [
        (ALPHA, 6, 1, 1, 3, 1, True),
        (9, 1, 1, 0, 0, 0, False),
    ]


def test_extract_counts_cover_planned_days_and_page_rows(ask):
    quotes = [("Zinc", "1"), ("ZINC", "2"), ("Copper", "ask"), ("Tin", "ask")]
    tables = {
        "standard_prices": [
            market.make_standard_price(1, ALPHA, ZINC, "2025-06-28", 1)
        ],
        "landed_pages": [
            market.make_price_page(day, f"2025-06-{day}", *quotes) for day in (27, 28)
        ],
    }
    columns = (
        "source_id",
        "planned_days",
        "missing_days",
        "inserted",
        "duplicates",
        "bad_price",
        "unknown_product",
    )
    counts = ask(jobs.extract_outcome_counts, *columns, **tables)
    assert counts == [(ALPHA, 3, 2, 1, 1, 1, 1), (BETA, 181, 181, 0, 0, 0, 0)]
