"""Build the securities and regions dimensions and join them to trades."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from tradeloom.functions.ids import surrogate_id
from tradeloom.operators.deduplication import deduplicate_by_key
from tradeloom.operators.joins import lookup_join, anti_join
from tradeloom.schemas import REGION_ATTRIBUTES, SECURITIES, SECURITY_ATTRIBUTES


def build_securities_dimension(extract: DataFrame) -> DataFrame:
    """Deduplicate a securities extract and assign surrogate IDs."""
    return _with_surrogate_ids(extract, "security", SECURITY_ATTRIBUTES.names)


def build_regions_dimension(extract: DataFrame) -> DataFrame:
    """Deduplicate a regions extract and assign surrogate IDs."""
    return _with_surrogate_ids(extract, "region", REGION_ATTRIBUTES.names)


def merge_securities(target: DataFrame, extract: DataFrame) -> DataFrame:
    """Upsert an extract into the securities dimension by name, preserving all existing IDs.

    ``action`` is ``inserted``, ``updated``, ``unchanged`` or ``unlisted``. Unlisted securities are missing from
    the extract but retained because trades may reference them. Duplicate names in the extract resolve to the
    row that sorts first by type and sector.
    """
    source = deduplicate_by_key(
        extract.filter(isnotnull("security_name")), ["security_name"]
    )
    attributes = struct("security_type", "sector")
    source_attributes = col("listing")
    action = when(source_attributes.isNull(), "unlisted").when(
        source_attributes == attributes, "unchanged"
    )
    merged_attributes = coalesce(source_attributes, attributes)
    existing = lookup_join(
        target,
        source.select("security_name", attributes.alias("listing")),
        ["security_name"],
    )
    existing = existing.withColumns(
        {
            "stored_id": col("security_id"),
            "security_type": merged_attributes["security_type"],
            "sector": merged_attributes["sector"],
            "action": action.otherwise("updated"),
        }
    )
    inserted = build_securities_dimension(
        anti_join(source, target.select("security_name"))
    )
    return existing.select("stored_id", *SECURITIES.names, "action").unionByName(
        inserted.withColumn("action", lit("inserted")), allowMissingColumns=True
    )


def enrich_with_securities(trades: DataFrame, securities: DataFrame) -> DataFrame:
    """Add each trade's security name, listed type and sector, and a ``listed`` flag for dimension matches."""
    security_lookup = securities.withColumnRenamed(
        "security_type", "listed_security_type"
    )
    joined = lookup_join(
        trades, security_lookup.withColumn("listed", lit(True)), ["security_id"]
    )
    return joined.withColumn("listed", isnotnull("listed"))


def enrich_with_regions(trades: DataFrame, regions: DataFrame) -> DataFrame:
    """Add each trade's region name and country, which are null if its region is not in the dimension."""
    return lookup_join(trades, regions, ["region_id"])


def filter_by_regions(
    trades: DataFrame, regions: DataFrame, region_names: Sequence[str]
) -> DataFrame:
    """Filter trades to the given regions and add the region name and country."""
    return lookup_join(
        trades,
        regions.filter(col("region_name").isin(*region_names)),
        ["region_id"],
        "inner",
    )


def route_by_foreign_keys(
    trades: DataFrame, securities: DataFrame, regions: DataFrame
) -> DataFrame:
    """Join both dimensions and add a ``destination``, which is ``orphans`` if a non-null foreign key has no match."""
    region_lookup = regions.withColumn("region_listed", lit(True))
    unknown_security = isnotnull("security_id") & ~col("listed")
    unknown_region = isnotnull("region_id") & isnull("region_listed")
    return (
        enrich_with_regions(enrich_with_securities(trades, securities), region_lookup)
        .withColumn(
            "destination",
            when(unknown_security | unknown_region, "orphans").otherwise("enriched"),
        )
        .drop("listed", "region_listed")
    )


def _with_surrogate_ids(
    extract: DataFrame, entity: str, columns: Sequence[str]
) -> DataFrame:
    distinct_rows = extract.select(*columns).distinct()
    return distinct_rows.select(
        surrogate_id(entity, *columns).alias(f"{entity}_id"), *columns
    )
