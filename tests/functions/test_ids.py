import itertools
import uuid

from tests.support.rows import make_df
from tradeloom.functions.ids import surrogate_id
from tradeloom.schemas import STRING, schema


def ids(spark, namespace, keys):
    df = make_df(spark, [{"a": a, "b": b} for a, b in keys], schema(a=STRING, b=STRING))
    return [
        value for (value,) in df.select(surrogate_id(namespace, "a", "b")).collect()
    ]


def test_ids_do_not_collide_for_keys_with_same_concatenation(spark):
    keys = list(
        itertools.product([None, "", "null", "a", "a:", ":a", "1=a", "A"], repeat=2)
    )
    generated_ids = ids(spark, "security", keys) + ids(spark, "region", keys)
    assert len(set(generated_ids)) == 2 * len(keys)
    assert all(value == str(uuid.UUID(value)) for value in generated_ids)


def test_ids_do_not_depend_on_row_order(spark):
    keys = [("a", "b"), ("c", None)]
    assert ids(spark, "security", keys) == ids(spark, "security", keys[::-1])[::-1]
