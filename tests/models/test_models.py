import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support.compare import assert_same_rows
from tests.support.rows import make_df, day_at
from tradeloom.models import autoencoder
from tradeloom.models.autoencoder import Autoencoder
from tradeloom.models.features import FEATURES
from tradeloom.models.isolation_forest import IsolationForest
from tradeloom.models.kmeans import KMeans
from tradeloom.models.plane import PrincipalPlane
from tradeloom.models.saved import MODEL_KINDS, Detector, InsufficientDataError
from tradeloom.models.scoring import detect_anomalies
from tradeloom.operators.volumes import METRIC_KEY
from tradeloom.plans import anomalies
from tradeloom.schemas import DATE, DOUBLE, STRING, schema

FEATURE_SCHEMA = schema(
    security_id=STRING, region_id=STRING, date=DATE, **dict.fromkeys(FEATURES, DOUBLE)
)


def features(spark, points):
    rows = [
        {"security_id": f"{index:06}", "region_id": "r1", "date": day_at(0)}
        | dict(zip(FEATURES, map(float, point)))
        for index, point in enumerate(points)
    ]
    return make_df(spark, rows, FEATURE_SCHEMA)


def to_sorted_pandas(df):
    return df.toArrow().to_pandas().sort_values(list(METRIC_KEY), ignore_index=True)


def scores(model, spark, points):
    return to_sorted_pandas(model.score(features(spark, points)))["score"].to_numpy()


def standardise(points, reference=None):
    reference = points if reference is None else reference
    return (points - reference.mean(axis=0)) / reference.std(axis=0, ddof=1)


def distances_from_plane(points, training):
    normal = np.linalg.svd(standardise(training), full_matrices=False).Vh[-1]
    return np.abs(standardise(points, training) @ normal)


def sample_curved_surface(size, seed):
    x, y = np.random.default_rng(seed).uniform(-1, 1, (2, size))
    return np.sinh(6 + np.column_stack([x, y, 2 * x**2]))


def assert_top_percent_is_flagged(pdf):
    top_indices = pdf.sort_values("score", ascending=False, kind="stable").index[
        : math.ceil(len(pdf) / 100)
    ]
    assert sorted(top_indices) == list(pdf.index[pdf["flagged"]])


def test_kmeans_assigns_nearest_centroid_and_converges(spark, data_dir):
    pdf = to_sorted_pandas(anomalies.kmeans_anomalies(spark, data_dir))
    points = standardise(pdf[list(FEATURES)].to_numpy())
    assigned_centroids = np.stack(pdf["centre"])
    centroids = np.unique(assigned_centroids, axis=0)
    assert len(centroids) == pdf["cluster"].nunique() == 4
    assert np.allclose(
        pdf["score"], np.linalg.norm(points - assigned_centroids, axis=1)
    )
    assert np.allclose(
        pdf["score"], np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1)
    )
    clusters = [points[pdf["cluster"] == cluster] for cluster in set(pdf["cluster"])]
    min_inertia = sum(
        ((members - members.mean(axis=0)) ** 2).sum() for members in clusters
    )
    assert min_inertia >= 0.99 * (pdf["score"] ** 2).sum()
    assert_top_percent_is_flagged(pdf)


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_kmeans_caps_centroid_count_at_distinct_row_count(spark, distinct):
    points = [(0, 0, 0)] * 200 + [
        (10 ** (4 * power), 0, 0) for power in range(1, distinct)
    ]
    model = KMeans.fit(features(spark, points))
    assert len(model.centres) == distinct
    assert np.allclose(scores(model, spark, points), 0)


def test_reconstruction_error_equals_distance_from_principal_plane(spark, data_dir):
    pdf = to_sorted_pandas(anomalies.reconstruction_anomalies(spark, data_dir))
    points = pdf[list(FEATURES)].to_numpy()
    assert np.allclose(pdf["score"], distances_from_plane(points, points), atol=1e-8)
    assert_top_percent_is_flagged(pdf)


def test_saved_model_scores_new_dates_without_data_leakage(spark, data_dir):
    pdf = to_sorted_pandas(anomalies.reconstruction_anomalies(spark, data_dir))
    points = pdf[list(FEATURES)].to_numpy()
    is_new = pdf["date"] >= anomalies.SCORING_FROM
    training = points[~is_new]
    threshold = np.sort(distances_from_plane(training, training))[
        -math.ceil(len(training) / 100)
    ]
    scored = to_sorted_pandas(anomalies.score_with_saved_model(spark, data_dir))
    assert np.allclose(
        scored["score"], distances_from_plane(points[is_new], training), atol=1e-8
    )
    assert np.allclose(scored["threshold"], threshold)
    assert (scored["flagged"] == (scored["score"] >= scored["threshold"])).all()


def test_insufficient_data_fails_training_and_yields_no_scores(spark, awkward_dir):
    with pytest.raises(InsufficientDataError):
        Detector.train(features(spark, sample_curved_surface(2, seed=0)))
    assert anomalies.score_with_saved_model(
        spark, awkward_dir, day_at(0) - timedelta(days=365)
    ).isEmpty()


def test_isolation_forest_scores_outliers_highest_and_duplicates_equally(
    spark, data_dir
):
    pdf = to_sorted_pandas(anomalies.isolation_forest_anomalies(spark, data_dir))
    distance = np.linalg.norm(standardise(pdf[list(FEATURES)].to_numpy()), axis=1)
    assert pdf["score"][distance >= np.quantile(distance, 0.99)].median() >= pdf[
        "score"
    ].quantile(0.9)
    assert pdf["score"].between(0, 1, inclusive="right").all()
    assert (pdf.groupby(list(FEATURES))["score"].nunique() == 1).all()
    assert_top_percent_is_flagged(pdf)


def test_isolation_forest_scores_match_closed_form(spark):
    def average_path_length(size):
        return 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size

    # Any split isolates the outlier at depth 1 and leaves the identical rows in one leaf.
    points = [(9, 9, 9)] + [(1, 1, 1)] * 99
    actual = scores(IsolationForest.fit(features(spark, points)), spark, points)
    assert actual[0] == pytest.approx(2 ** (-1 / average_path_length(100)))
    assert actual[1:] == pytest.approx(
        2 ** (-(1 + average_path_length(99)) / average_path_length(100))
    )


def test_isolation_forest_draws_full_sample_per_tree_on_large_table(spark):
    # Identical rows score exactly 0.5 only if each tree's single leaf holds a full-size sample.
    df = spark.range(200_000).select(
        col("id").alias("security_id"),
        *(lit(1.0).alias(name) for name in (*METRIC_KEY[1:], *FEATURES)),
    )
    forest = IsolationForest.fit(df)
    assert len(forest.axes) == 100
    assert scores(forest, spark, [(1, 1, 1)]) == pytest.approx([0.5], abs=1e-12)


def test_autoencoder_outperforms_pca_on_nonlinear_surface(spark):
    training = sample_curved_surface(6000, seed=1)
    held_out = sample_curved_surface(1000, seed=2)
    # Multivariate outliers: each feature is in its normal range, but the points lie off the surface.
    outliers = np.sinh(
        6 + np.array([[0, 0, 1], [0.1, 0.5, 0.9], [0.9, -0.5, 0.4], [-0.9, 0.2, 0.5]])
    )
    model = Autoencoder.fit(features(spark, training))
    errors = scores(model, spark, held_out)
    assert (
        errors.mean()
        < distances_from_plane(np.arcsinh(held_out), np.arcsinh(training)).mean() / 5
    )
    assert scores(model, spark, outliers).min() > np.quantile(errors, 0.99)


def test_backpropagation_matches_finite_differences():
    points = np.random.default_rng(0).normal(size=(20, 3))
    weights = autoencoder._init_weights(seed=0)

    def loss(params):
        return (
            (autoencoder._compute_activations(params, points)[-1] - points) ** 2
        ).sum()

    numerical_grad = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    *half_grad, error = autoencoder._compute_moments(weights, points)[-1]
    assert np.allclose(
        2 * np.array(half_grad), numerical_grad, atol=1e-6
    ) and error == pytest.approx(loss(weights))


def test_autoencoder_outperforms_pca_on_volumes_and_flags_top_percent(spark, data_dir):
    pdf = to_sorted_pandas(anomalies.autoencoder_anomalies(spark, data_dir))
    transformed = np.arcsinh(pdf[list(FEATURES)].to_numpy())
    assert (pdf["score"] ** 2).mean() < (
        distances_from_plane(transformed, transformed) ** 2
    ).mean() / 2
    assert_top_percent_is_flagged(pdf)


def test_pca_scores_are_scale_invariant(spark):
    points = sample_curved_surface(50, seed=3)
    unscaled, scaled = (
        scores(PrincipalPlane.fit(features(spark, p)), spark, p)
        for p in (points, points * 1e9)
    )
    assert np.allclose(unscaled, scaled)


@pytest.mark.parametrize("kind", MODEL_KINDS)
def test_detector_save_load_round_trips_and_fit_is_independent_of_partitioning(
    spark, output, kind
):
    df = features(spark, sample_curved_surface(400, seed=4))
    detector = Detector.train(df, kind)
    detector.save(spark, output)
    assert Detector.load(spark, output) == detector
    refitted = MODEL_KINDS[kind].fit(df.repartition(5))
    actual, expected = (
        scores(model, spark, sample_curved_surface(20, seed=5))
        for model in (refitted, detector.model)
    )
    assert np.allclose(actual, expected, atol=1e-6)


@pytest.mark.parametrize("size", [0, 1])
@pytest.mark.parametrize("kind", MODEL_KINDS)
def test_models_handle_empty_and_single_row_input(spark, kind, size):
    result = detect_anomalies(
        features(spark, [(1, 2, 0)] * size), MODEL_KINDS[kind].fit
    )
    assert_same_rows(
        result.select(col("score").between(0, 1), "flagged"), [(True, True)] * size
    )


def test_coreset_preserves_full_data_curvature_and_gradient():
    rng = np.random.default_rng(0)
    points, weights = rng.normal(1, 0.3, size=(5000, 3)), autoencoder._init_weights(
        seed=0
    )
    weights += rng.normal(0, 0.1, len(weights))

    def compute_residuals(params):
        return (autoencoder._compute_activations(params, points)[-1] - points).ravel()

    # Complex-step differentiation gives exact derivatives, even for a point next to a ReLU kink.
    derivatives = [
        compute_residuals(weights + step).imag / 1e-30
        for step in 1e-30j * np.eye(len(weights))
    ]
    augmented = np.column_stack([*derivatives, compute_residuals(weights)])
    assert np.allclose(
        autoencoder._compute_moments(weights, points),
        augmented.T @ augmented,
        rtol=1e-10,
        atol=1e-8,
    )
    size_1x, size_10x = (
        len(autoencoder._build_coreset(weights, np.tile(points, (reps, 1)))[0])
        for reps in (1, 10)
    )
    assert size_1x == size_10x < len(points) / 4
