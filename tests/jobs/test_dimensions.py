import os
import uuid
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
)
from tests.support.rows import at, make_daily_trades, day_at
from tradeloom.jobs import dimensions
from tradeloom.operators.prices import price_bars
from tradeloom.plans import dimensions_sql
from tradeloom.sources.warehouse import (
    HISTORICAL_PRICES,
    REFRESHES,
    REGIONS,
    SECURITIES,
    TRANSACTIONS,
    WAREHOUSE_TABLES,
    ExternalWarehouse,
)


@pytest.fixture
def catalogued(warehouse):
    """A warehouse with a catalog database and a relative root path that contains a space."""
    return replace(
        warehouse,
        root=os.path.relpath(f"{warehouse.root} one"),
        database=f"test_{uuid.uuid4().hex}",
    )


def test_writes_are_visible_in_catalog_and_second_bootstrap_resets_tables(
    spark, catalogued, awkward
):
    listings = awkward.table("security_listings"), awkward.table("region_listings")
    dimensions.bootstrap(catalogued, *listings)
    for table in map(catalogued.table, WAREHOUSE_TABLES):
        assert dict(spark.table(table.catalog_name).dtypes) == dict(table.read().dtypes)

    trades = make_daily_trades(spark, "price_per_unit", [1, 2])
    for spec, df in [(TRANSACTIONS, trades), (HISTORICAL_PRICES, price_bars(trades))]:
        catalogued.table(spec).append(df)
        assert_same_rows(
            spark.table(catalogued.table(spec).catalog_name).select(*df.columns), df
        )
    partition_df = spark.sql(
        f"FROM {catalogued.database}.transactions_by_trade_date SELECT * WHERE trade_date = '{day_at(1)}'"
    )
    assert (
        partition_df.count() == 1
        and "PartitionFilters: [isnotnull(trade_date" in get_executed_plan(partition_df)
    )
    catalogued.table(REFRESHES).append_row(as_of=at(0))

    dimensions.bootstrap(catalogued, *listings)
    assert catalogued.table(REFRESHES).read().isEmpty()
    assert_matches_sql(
        dimensions.describe_tables(catalogued),
        dimensions_sql.BOOTSTRAP_WAREHOUSE,
        awkward.path,
    )


def test_bootstrap_aborts_on_failed_step(catalogued, awkward):
    without_sector = awkward.table("security_listings").drop("sector")
    with pytest.raises(AnalysisException):
        dimensions.bootstrap(
            catalogued, without_sector, awkward.table("region_listings")
        )
    assert catalogued.table(REGIONS).read().isEmpty()


def test_load_securities_is_idempotent_regardless_of_row_order(warehouse, awkward):
    listings = awkward.table("security_listings")
    dimensions.load_securities(warehouse, listings)
    initial_rows = collect_rows(warehouse.table(SECURITIES).read())
    dimensions.load_securities(warehouse, listings.repartition(3))
    assert_same_rows(warehouse.table(SECURITIES).read(), initial_rows)


def test_upsert_securities_is_idempotent(warehouse, awkward):
    table = warehouse.table(SECURITIES)
    table.replace(awkward.table("securities"))
    first_result = dimensions.upsert_securities(
        warehouse, awkward.table("security_listings")
    )
    second_result = dimensions.upsert_securities(
        warehouse, awkward.table("security_listings")
    )
    assert_same_rows(table.read(), first_result.drop("stored_id", "action"))
    assert set(collect_rows(second_result.select("action"))) == {
        ("unchanged",),
        ("unlisted",),
    }


def test_external_warehouse_loads_same_dimensions_and_preserves_other_tables(
    spark, warehouse, awkward, output
):
    external = ExternalWarehouse(spark, "orc", {"path": output + "/{table}"})
    for spec, name in [
        (SECURITIES, "securities"),
        (REGIONS, "regions"),
        (TRANSACTIONS, "trades"),
    ]:
        external.table(spec).append(awkward.table(name))
    listings = awkward.table("security_listings"), awkward.table(
        "region_listings"
    ).limit(0)
    for target in (warehouse, external):
        dimensions.load_dimensions(target, *listings)
    assert_same_rows(
        dimensions.list_dimension_rows(external),
        dimensions.list_dimension_rows(warehouse),
    )
    assert external.table(REGIONS).read().isEmpty()
    assert (
        external.table(TRANSACTIONS).read().count() == awkward.table("trades").count()
    )
