import math
import random
import statistics
from fractions import Fraction

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import make_df
from tradeloom.operators.order_statistics import (
    compute_exact_median,
    flag_top_fraction,
    find_top_fraction_cutoff,
)
from tradeloom.schemas import DOUBLE, LONG, STRING, schema

_RNG = random.Random(11)
SAMPLES = {
    "one": [1.5],
    "two": [1.0, 2.0],
    "all equal": [0.0] * 1001,
    "two halves": [-1.0, 9.0] * 10_000,
    "few values": [float(_RNG.randrange(5)) for _ in range(5_000)],
    None: [_RNG.gauss(0, 1) for _ in range(40_000)],
}


def make_scores_df(spark, scores):
    rows = [{"key": key, "score": score} for key, score in enumerate(scores)]
    return make_df(spark, rows, schema(key=LONG, score=DOUBLE)).repartition(5)


def rank_by_score(scores):
    return sorted(range(len(scores)), key=lambda key: (-scores[key], key))


def test_medians_are_exact(spark):
    rows = [
        {"name": name, "value": value}
        for name, values in SAMPLES.items()
        for value in values
    ]
    medians = compute_exact_median(
        make_df(spark, rows, schema(name=STRING, value=DOUBLE)).repartition(7),
        ["name"],
        "value",
    )
    assert dict(collect_rows(medians)) == {
        name: statistics.median(values) for name, values in SAMPLES.items()
    }


@pytest.mark.parametrize("name", ["one", "all equal", "few values"])
def test_top_fraction_rounds_up_and_breaks_ties_by_lowest_key(spark, name):
    scores = SAMPLES[name]
    flagged = flag_top_fraction(
        make_scores_df(spark, scores), ["key"], Fraction(1, 100), len(scores)
    ).filter("flagged")
    expected = rank_by_score(scores)[: math.ceil(len(scores) / 100)]
    assert_same_rows(flagged.select("key"), [(key,) for key in expected])


@pytest.mark.parametrize("share", [Fraction(1, 100), Fraction(1)])
@pytest.mark.parametrize("name", ["one", "all equal", None])
def test_finds_top_fraction_cutoff_across_partitions(spark, name, share):
    scores = SAMPLES[name]
    cutoff = find_top_fraction_cutoff(
        make_scores_df(spark, scores), ["key"], share, len(scores)
    )
    assert collect_rows(cutoff.select("key")) == [
        (rank_by_score(scores)[math.ceil(share * len(scores)) - 1],)
    ]
