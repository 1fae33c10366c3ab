"""Surrogate key generation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    regexp_replace,
    sha2,
)


def surrogate_id(namespace: str, *natural_key: str) -> Column:
    """Build a deterministic, UUID-formatted surrogate key from a namespace and natural key columns.

    Random IDs would change on every reload or task retry and orphan the rows that reference them. Values are
    length-prefixed before hashing, so ``("a:b", "c")``, ``("a", "b:c")`` and nulls do not collide.
    """
    values = [col(name).cast("string") for name in natural_key]
    parts = [
        coalesce(concat(length(value), lit("="), value), lit("null"))
        for value in values
    ]
    digest = sha2(concat_ws(":", lit(namespace), *parts), 256)
    return regexp_replace(
        digest, r"(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
