import itertools
from concurrent.futures import ThreadPoolExecutor

import pytest

from priceflow.session import build_session
from priceflow.sources.store import PriceStore
from tests import market
from tests.support import collect_sorted_rows, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one with a large UTC offset and DST.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def pool():
    """Provide a thread pool to run small Spark jobs concurrently, since they spend most of their time waiting."""
    with ThreadPoolExecutor(6) as executor:
        yield executor
        executor.shutdown(cancel_futures=True)


@pytest.fixture
def make_store(spark, tmp_path):
    """Return a factory that builds a store from the test market catalogue, adding or overriding the given tables."""
    store_ids = itertools.count()

    def build_store(**tables) -> PriceStore:
        return PriceStore(
            spark,
            write_data_dir(
                tmp_path / f"store-{next(store_ids)}", {**market.CATALOGUE, **tables}
            ),
        )

    return build_store


@pytest.fixture
def ask(spark, make_store):
    """Return a helper that runs a named query on a test store with the given tables and collects the given expressions."""
    return lambda query, *columns, **tables: collect_sorted_rows(
        query(spark, make_store(**tables).root), *columns
    )
