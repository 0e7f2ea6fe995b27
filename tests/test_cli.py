"""End-to-end CLI tests covering the store lifecycle."""

import pytest

from priceflow.catalog import discover_queries
from priceflow.cli import main
from priceflow.sources.store import PriceStore
from priceflow.tables import STORED_TABLES
from tests import market
from tests.support import collect_sorted_rows


def test_create_initialises_nine_empty_tables(spark, tmp_path):
    main([str(tmp_path), "create"])
    assert [
        PriceStore(spark, tmp_path).read(table).count()
        for table in STORED_TABLES.values()
    ] == [0] * 9


def test_pipeline_builds_price_list_from_sheet_and_landed_page(
    spark, make_store, tmp_path
):
    root = make_store(
        config_sheet=[market.sheet_row(1, "Tin", unit_code="tonne")],
        landed_pages=[market.make_price_page(1, "2025-06-30", ("Tin", "31,250"))],
    ).root
    main([root, "sheet"])
    main([root, "daily", "--run-date", "2025-06-30", "--source", "alpha board"])
    main([root, "compact", "standard_prices"])
    main(
        [root, "query", "standard_price_list_view", "--output", str(tmp_path / "list")]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "list")), "label") == [
        ("Tin - Port - kg - 31250.0000",)
    ]
    main([root, "export-configs", str(tmp_path / "configs")])
    assert spark.read.json(str(tmp_path / "configs")).count() == 5


def test_show_prints_rejected_rows_for_site_with_custom_headers(make_store, capsys):
    html = market.render_html_table(
        ("Ware", "Gruppe", "12-30"), ("Zinc", "Metalle", "auf Anfrage")
    )
    root = make_store(
        landed_pages=[market.make_price_page(1, "2024-12-30", html=html)]
    ).root
    main(
        [
            root,
            *"daily --mode extract --run-date 2024-12-31 --first-date 2024-12-30 --headers Ware,Gruppe".split(),
        ]
    )
    main([root, "show", "rejected_page_rows"])
    assert "auf Anfrage" in capsys.readouterr().out


def test_rejects_unknown_query(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main([str(tmp_path), "query", "no_such_query"])
    assert "invalid choice" in capsys.readouterr().err


def test_all_queries_have_docstrings():
    assert all(query.__doc__ for query in discover_queries().values())
