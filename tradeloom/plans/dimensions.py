"""Plans that bootstrap the warehouse, maintain its dimension tables and join them to trades."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tradeloom.jobs import dimensions as jobs
from tradeloom.operators.dimensions import filter_by_regions, enrich_with_securities
from tradeloom.scratch import new_scratch_path
from tradeloom.sources.data_folder import DataFolder
from tradeloom.sources.tables import TableSpec
from tradeloom.sources.warehouse import (
    REGIONS,
    SECURITIES,
    ExternalWarehouse,
    Warehouse,
)

CHOSEN_REGIONS = ("Midlora", "Eastern Reach", "Île-Dorane")


def bootstrap_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse in a dedicated database and return each table's column and row counts."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(
        spark, new_scratch_path(spark, "warehouse"), f"tradeloom_{uuid.uuid4().hex}"
    )
    jobs.bootstrap(
        warehouse, data.table("security_listings"), data.table("region_listings")
    )
    return jobs.describe_tables(warehouse)


def load_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the securities dimension with the next full extract and return the result."""
    data = DataFolder(spark, data_dir)
    warehouse = _create_working_copy(data, SECURITIES)
    jobs.load_securities(warehouse, data.table("security_listings"))
    return warehouse.table(SECURITIES).read()


def load_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the regions dimension with the next full extract and return the result."""
    data = DataFolder(spark, data_dir)
    warehouse = _create_working_copy(data, REGIONS)
    jobs.load_regions(warehouse, data.table("region_listings"))
    return warehouse.table(REGIONS).read()


def load_external_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both dimensions of an ORC-backed external warehouse through its connector and return their rows."""
    data = DataFolder(spark, data_dir)
    warehouse = ExternalWarehouse(
        spark, "orc", {"path": new_scratch_path(spark, "external") + "/{table}"}
    )
    for dimension in (SECURITIES, REGIONS):
        warehouse.table(dimension).append(data.table(dimension.name))
    jobs.load_dimensions(
        warehouse, data.table("security_listings"), data.table("region_listings")
    )
    return jobs.list_dimension_rows(warehouse)


def upsert_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the next extract into the securities dimension and return each row with its merge action."""
    data = DataFolder(spark, data_dir)
    return jobs.upsert_securities(
        _create_working_copy(data, SECURITIES), data.table("security_listings")
    )


def enrich_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every stored trade version with its security's name, listed type and sector."""
    data = DataFolder(spark, data_dir)
    return enrich_with_securities(data.table("trades"), data.table("securities"))


def enrich_regions(
    spark: SparkSession, data_dir: str, names: Sequence[str] = CHOSEN_REGIONS
) -> DataFrame:
    """Filter stored trade versions to the given regions and add the region name and country."""
    data = DataFolder(spark, data_dir)
    return filter_by_regions(data.table("trades"), data.table("regions"), names)


def _create_working_copy(data: DataFolder, dimension: TableSpec) -> Warehouse:
    warehouse = Warehouse.in_scratch(data.spark)
    warehouse.table(dimension).replace(data.table(dimension.name))
    return warehouse
