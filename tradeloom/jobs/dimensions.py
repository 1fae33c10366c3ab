"""Jobs that set up the warehouse and load its dimension tables."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tradeloom.operators.dimensions import (
    merge_securities,
    build_regions_dimension,
    build_securities_dimension,
)
from tradeloom.scratch import materialize
from tradeloom.session import run_concurrently
from tradeloom.sources.files import Location
from tradeloom.sources.tables import Table
from tradeloom.sources.warehouse import (
    AUXILIARY_TABLES,
    REGIONS,
    SECURITIES,
    WAREHOUSE_TABLES,
    ExternalWarehouse,
    Warehouse,
)

_log = logging.getLogger(__name__)


def bootstrap(
    warehouse: Warehouse, security_listings: DataFrame, region_listings: DataFrame
) -> None:
    """Initialize a new warehouse or reset an existing one, raising on the first failed step."""
    create_database(warehouse)
    create_tables(warehouse)
    load_dimensions(warehouse, security_listings, region_listings)
    _log.info("Set up database %s at %s", warehouse.database, warehouse.root)


def create_database(warehouse: Warehouse) -> None:
    """Create the warehouse database in the catalog if it does not exist."""
    if not warehouse.database:
        raise ValueError(
            "The warehouse needs a database name to be entered in the catalog."
        )
    warehouse.spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :root",
        args={
            "name": warehouse.database,
            "root": Location(warehouse.spark, warehouse.root).absolute(),
        },
    )


def create_tables(warehouse: Warehouse) -> None:
    """Create or replace the eight warehouse tables as empty, typed tables, and truncate existing auxiliary tables."""
    stale_specs = [spec for spec in AUXILIARY_TABLES if warehouse.table(spec).exists()]
    run_concurrently(
        warehouse.spark,
        *(warehouse.table(spec).create for spec in (*WAREHOUSE_TABLES, *stale_specs))
    )


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return the column and row counts of each table, queried through the catalog."""

    def describe(table: Table) -> DataFrame:
        df = warehouse.spark.table(table.catalog_name)
        return df.select(
            lit(table.spec.name).alias("table_name"),
            lit(len(df.columns)).alias("column_count"),
            count("*").alias("row_count"),
        )

    return reduce(
        DataFrame.union, (describe(warehouse.table(spec)) for spec in WAREHOUSE_TABLES)
    )


def load_dimensions(
    warehouse: Warehouse | ExternalWarehouse,
    security_listings: DataFrame,
    region_listings: DataFrame,
) -> None:
    """Overwrite both dimensions with full extracts, leaving other tables unchanged. Load errors propagate."""
    load_securities(warehouse, security_listings)
    load_regions(warehouse, region_listings)


def list_dimension_rows(warehouse: Warehouse | ExternalWarehouse) -> DataFrame:
    """Return the union of the securities and regions dimensions."""
    securities, regions = (
        warehouse.table(spec)
        .read()
        .select(lit(spec.name), *spec.schema.names)
        .toDF("table_name", "entry_id", "entry_name", *spec.schema.names[2:])
        for spec in (SECURITIES, REGIONS)
    )
    return securities.unionByName(regions, allowMissingColumns=True)


def load_securities(
    warehouse: Warehouse | ExternalWarehouse, listings: DataFrame
) -> None:
    """Overwrite the securities dimension with a full extract. Unchanged rows keep their IDs."""
    warehouse.table(SECURITIES).replace(build_securities_dimension(listings))


def load_regions(warehouse: Warehouse | ExternalWarehouse, listings: DataFrame) -> None:
    """Overwrite the regions dimension with a full extract. Unchanged rows keep their IDs."""
    warehouse.table(REGIONS).replace(build_regions_dimension(listings))


def upsert_securities(warehouse: Warehouse, listings: DataFrame) -> DataFrame:
    """Upsert an extract into the securities dimension, preserving existing IDs, and return each row's merge outcome."""
    table = warehouse.table(SECURITIES)
    merged_df = materialize(
        merge_securities(table.read(), listings), "merged-securities"
    )
    table.replace(merged_df)
    return merged_df
