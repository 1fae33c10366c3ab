import math
import random
import statistics
from fractions import Fraction

from tests.support.compare import assert_same_rows
from tests.support.rows import make_df, make_trade
from tradeloom.operators.clipping import compute_clipped_volume_baselines

_RNG = random.Random(7)
VOLUMES = {
    "single": [5],
    "constant": [7] * 30,
    "exactly on the limit": [100, 300] + [200] * 17,
    "masked": [10, 11] * 20 + [60, 5000],
    "constant once clipped": [3] * 40 + [-(10**14)],
    "never settles": [1] * 200 + [3**power for power in range(1, 30)] * 12,
    "long tail": [round(_RNG.lognormvariate(6, 1.2)) for _ in range(900)],
    "two tails": [round(_RNG.gauss(0, 40) / _RNG.random()) for _ in range(900)],
}


def reference_clip(volumes):
    inliers, iterations = [Fraction(volume) for volume in volumes], 0
    while len(inliers) > 1 and iterations < 20:
        mean, variance = statistics.mean(inliers), statistics.variance(inliers)
        next_inliers = [
            volume for volume in inliers if (volume - mean) ** 2 <= 9 * variance
        ]
        if len(next_inliers) == len(inliers):
            break
        inliers, iterations = next_inliers, iterations + 1
    std_dev = math.sqrt(statistics.variance(inliers)) if len(inliers) > 1 else None
    return (
        iterations,
        len(inliers),
        len(volumes) - len(inliers),
        float(statistics.mean(inliers)),
        std_dev,
    )


def test_sigma_clipping_matches_exact_reference(spark):
    trades = [
        make_trade(security_id=name, trade_volume=volume)
        for name in VOLUMES
        for volume in VOLUMES[name]
    ]
    trades += [
        make_trade(security_id=None),
        make_trade(security_id="no volumes", trade_volume=None),
    ]
    result = compute_clipped_volume_baselines(make_df(spark, trades))
    assert_same_rows(
        result, [(name, *reference_clip(volumes)) for name, volumes in VOLUMES.items()]
    )


def test_non_converging_case_reaches_max_iterations():
    assert reference_clip(VOLUMES["never settles"])[0] == 20
