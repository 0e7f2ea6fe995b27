"""Tests for store guarantees: atomic writes, idempotent named batches, and unique IDs."""

import os
import threading
import time
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JError
from pyspark.sql import functions as F

from priceflow.sources import claims, files
from priceflow.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from priceflow.sources.store import PriceStore
from priceflow.tables import LANDED_PAGES, PRODUCTS, RAW_PRICES
from tests.market import (
    ALPHA,
    ALPHA_COPPER,
    COPPER,
    config,
    make_price_page,
    make_raw_price,
    make_standard_price,
)
from tests.support import make_dataframe, collect_sorted_rows


def prices(spark, *rows):
    return make_dataframe(spark, RAW_PRICES, rows)


def names(spark, *product_names):
    return spark.createDataFrame([(name,) for name in product_names], ["product_name"])


def test_failed_write_leaves_table_unchanged(spark, make_store):
    store = make_store()
    rows_before = collect_sorted_rows(store.read(PRODUCTS))
    failing_df = store.read(PRODUCTS).withColumn(
        "product_name", F.raise_error("executor lost")
    )
    with pytest.raises(Exception, match="executor lost"):
        store.replace(PRODUCTS, failing_df)
    assert collect_sorted_rows(store.read(PRODUCTS)) == rows_before


def test_uncommitted_files_are_ignored(spark, make_store):
    store = make_store()
    uncommitted_dir = Path(
        store.path("metadata", "products", "write=000000001", "change=append-load")
    )
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_bytes(
        Path(store.export_path(PRODUCTS)).read_bytes()
    )
    assert not store.has_batch(PRODUCTS, "load")
    store.insert(PRODUCTS, names(spark, "Tin"), "load")
    assert collect_sorted_rows(store.read(PRODUCTS), "product_name") == [
        ("Copper",),
        ("Power",),
        ("Tin",),
        ("Zinc",),
    ]


def test_named_batch_insert_is_idempotent(spark, make_store):
    store = make_store()
    first = store.insert(
        RAW_PRICES,
        prices(spark, make_raw_price(None, ALPHA_COPPER, "2025-01-31", 1)),
        "load",
    )
    retry = store.insert(
        RAW_PRICES,
        prices(spark, make_raw_price(None, ALPHA_COPPER, "2025-02-01", 2)),
        "load",
    )
    assert (
        (retry.row_count, retry.dates)
        == (first.row_count, first.dates)
        == (1, (date(2025, 1, 31),) * 2)
    )
    assert (
        collect_sorted_rows(store.read(RAW_PRICES))
        == collect_sorted_rows(retry.rows)
        == collect_sorted_rows(first.rows)
    )


def test_rejects_path_traversal_in_batch_name(spark, make_store):
    with pytest.raises(ValueError, match="batch name"):
        make_store().insert(PRODUCTS, names(spark, "Tin"), "../elsewhere")


def test_latest_upsert_wins_before_and_after_compaction(spark, make_store):
    store = make_store(
        raw_prices=[
            make_raw_price(1, ALPHA_COPPER, "2025-01-31", 1),
            make_raw_price(2, ALPHA_COPPER, "2025-02-01", 2),
        ]
    )
    snapshot_df = store.read(RAW_PRICES)
    for price in (20, 21):
        store.upsert(
            RAW_PRICES,
            prices(
                spark, make_raw_price(2, ALPHA_COPPER, "2025-02-01", price)
            ).withColumn("seq", F.lit(7)),
        )
    for _ in range(2):
        assert collect_sorted_rows(
            store.read(RAW_PRICES.traced), "price_value", "seq"
        ) == [(1, None), (21, 7)]
        assert collect_sorted_rows(
            store.read(RAW_PRICES, (date(2025, 2, 1), date.max)), "price_value"
        ) == [(21,)]
        store.compact(RAW_PRICES)
    assert collect_sorted_rows(snapshot_df, "price_value") == [(1,), (2,)]


def test_ids_increase_across_inserts_upserts_and_empty_writes(spark, make_store):
    store = make_store(
        standard_prices=[
            make_standard_price(1, ALPHA, COPPER, "2025-01-01", 1, raw_data_id=500)
        ]
    )
    monthly_df = prices(
        spark,
        *(
            make_raw_price(None, ALPHA_COPPER, f"2025-{month:02}-01", 1)
            for month in range(1, 13)
        ),
    )
    first_ids = collect_sorted_rows(
        store.insert(RAW_PRICES, monthly_df).rows, "raw_data_id"
    )
    store.upsert(
        RAW_PRICES,
        prices(spark, make_raw_price(first_ids[0][0], ALPHA_COPPER, "2025-01-01", 2)),
    )
    store.insert(RAW_PRICES, monthly_df.limit(0))
    second_ids = collect_sorted_rows(
        store.insert(RAW_PRICES, monthly_df).rows, "raw_data_id"
    )
    assert (
        (500,) < first_ids[0]
        and first_ids[-1] < second_ids[0]
        and len({*first_ids, *second_ids}) == 24
    )


def test_new_id_does_not_reuse_orphaned_foreign_key(spark, make_store):
    store = make_store(product_configs=[config(1, ALPHA, product=4000)])
    assert store.insert(PRODUCTS, names(spark, "Tin")).rows.first().product_id > 4000


def test_ids_stay_unique_with_external_appends_between_inserts(spark, tmp_path):
    def make_pages(*page_ids):
        return make_dataframe(
            spark,
            LANDED_PAGES,
            [make_price_page(page_id, "2025-06-01") for page_id in page_ids],
        )

    store = PriceStore(spark, tmp_path)
    make_pages(1).write.parquet(store.export_path(LANDED_PAGES))
    assigned_id = (
        store.insert(LANDED_PAGES, make_pages(0), key=["url"], order=["fetched_at"])
        .rows.first()
        .page_id
    )
    make_pages(*range(assigned_id + 1, assigned_id + 101)).write.parquet(
        store.export_path(LANDED_PAGES), mode="append"
    )
    store.insert(LANDED_PAGES, make_pages(0), key=["url"], order=["fetched_at"])
    assert len(set(collect_sorted_rows(store.read(LANDED_PAGES), "page_id"))) == 103


def test_compaction_waits_for_concurrent_insert_without_data_loss(
    spark, make_store, pool
):
    store = make_store()
    lock_acquired = threading.Event()

    def slow_insert():
        with store.claim(PRODUCTS):
            lock_acquired.set()
            time.sleep(1)
            store.insert(PRODUCTS, names(spark, "Tin"))

    insert_future = pool.submit(slow_insert)
    lock_acquired.wait()
    assert PriceStore(spark, store.root).compact(PRODUCTS).row_count == 4
    insert_future.result()
    assert store.read(PRODUCTS).count() == 4


def test_second_writer_raises_until_stale_lock_expires(spark, make_store):
    store = PriceStore(spark, make_store().root, patience_seconds=0)
    lock_file = Path(store.path("metadata", "products", "_claims", "other-job"))
    lock_file.parent.mkdir(parents=True)
    lock_file.touch()
    with pytest.raises(claims.TableLockError, match="Another job"):
        store.insert(PRODUCTS, names(spark, "Tin"))
    os.utime(lock_file, (time.time() - claims.LEASE_SECONDS - 5,) * 2)
    assert store.insert(PRODUCTS, names(spark, "Tin")).row_count == 1


def test_lock_survives_failed_renewal_but_raises_on_lease_expiry(
    spark, tmp_path, monkeypatch
):
    pending_errors, original_touch = [], files.touch

    def flaky_touch(*args):
        if pending_errors:
            raise pending_errors.pop()
        original_touch(*args)

    def hold_lock(failed_renewals: int):
        with claims.claimed(spark, str(tmp_path), patience_seconds=0):
            pending_errors.extend([Py4JError("unreachable")] * failed_renewals)
            time.sleep(2.5)

    monkeypatch.setattr(claims, "LEASE_SECONDS", 2)
    monkeypatch.setattr(files, "touch", flaky_touch)
    hold_lock(failed_renewals=1)
    with pytest.raises(claims.TableLockError, match="could not be renewed"):
        hold_lock(failed_renewals=10)


def test_read_after_many_writes_scans_few_directories_without_relisting(
    spark, make_store, monkeypatch
):
    store = make_store(products=[])
    for i in range(30):
        write = store.upsert if i % 2 else store.append
        write(
            PRODUCTS, spark.sql(f"SELECT {i // 2} AS product_id, '{i}' AS product_name")
        )
    expected = [(i // 2, str(i)) for i in range(1, 30, 2)]
    assert (
        collect_sorted_rows(
            PriceStore(spark, store.root).read(PRODUCTS), "product_id", "product_name"
        )
        == expected
    )
    store.append(PRODUCTS, store.read(PRODUCTS).limit(0))
    store.upsert(PRODUCTS, store.read(PRODUCTS).limit(0))
    monkeypatch.setattr(files, "matching", None)
    products_df = store.read(PRODUCTS)
    assert collect_sorted_rows(products_df, "product_id", "product_name") == expected
    # One export directory, plus 16 appends and 16 upserts, each compacted into two groups of eight.
    assert len({Path(file).parent for file in products_df.inputFiles()}) == 1 + 2 + 2


def test_dry_run_leaves_data_directory_unchanged(spark, make_store):
    store = make_store()
    files_before = sorted(Path(store.root).rglob("*"))
    dry_run_store = PriceStore.trial(spark, store.root)
    dry_run_store.insert(PRODUCTS, names(spark, "Tin"))
    assert dry_run_store.read(PRODUCTS).count() == 4
    assert sorted(Path(store.root).rglob("*")) == files_before


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_scope_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scratch_dir = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        ).parent
        assert scratch_dir.parent == checkpoint_dir
    assert not scratch_dir.exists() and outer_scope_df.count() == 3


def test_metrics_include_filtered_out_rows(spark):
    filtered_df, metrics = materialize_with_metrics(
        spark.range(10), {"total": "sum(id)"}, keep="id > 7"
    )
    assert (collect_sorted_rows(filtered_df), metrics) == ([(8,), (9,)], {"total": 45})
