"""Tests for trained models, evaluated on held-out videos."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from reelgauge.models import category_guesser
from reelgauge.models.clusters import (
    COORDINATES,
    engagement_clusters,
    engagement_points,
)
from reelgauge.queries import predictions
from reelgauge.queries.inputs import prepared_videos
from reelgauge.schema import COUNTERS
from reelgauge.sources.tables import table_path
from tests import awkward
from tests.builders import (
    make_prepared_videos,
    collect_sorted_rows,
    stored,
    write_tables,
)


@pytest.fixture
def large_sample_dir(data_root):
    return str(data_root / "sf0.1")


def as_pandas(df):
    return df.toArrow().to_pandas().set_index("aid").sort_index()


def test_view_predictions_beat_mean_baseline(spark, large_sample_dir):
    result = as_pandas(predictions.predict_views(spark, large_sample_dir))
    held_out = result[result.held_out]
    rmse = np.sqrt(((held_out.log_views - held_out.predicted_log_views) ** 2).mean())
    assert rmse < 0.9 * np.sqrt(
        ((held_out.log_views - result[~result.held_out].log_views.mean()) ** 2).mean()
    )


def test_recommended_videos_score_higher(spark, sample_dir):
    result = as_pandas(predictions.predict_recommendation(spark, sample_dir))
    held_out = result[result.held_out & result.recommended.notna()]
    is_positive = held_out.recommended.astype(bool)
    mean_rank = held_out.probability.rank()[is_positive].mean()
    auc = (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum()
    assert auc > 0.65


def test_category_predictions_beat_creator_mode_baseline(spark, large_sample_dir):
    videos = pd.read_parquet(
        table_path(large_sample_dir, "weekly_videos"), columns=["aid", "owner_mid"]
    ).set_index("aid")
    result = as_pandas(
        predictions.fill_missing_categories(spark, large_sample_dir)
    ).join(videos)
    labelled = result[result.tname.fillna("") != ""]
    training = labelled[~labelled.held_out]
    held_out = labelled[labelled.held_out]
    mode_by_creator = training.groupby("owner_mid").tname.agg(
        lambda names: names.mode()[0]
    )
    baseline = held_out.owner_mid.map(mode_by_creator).fillna(training.tname.mode()[0])
    assert result.predicted_tname.isin(training.tname).all()
    assert (held_out.predicted_tname == held_out.tname).mean() > (
        baseline == held_out.tname
    ).mean() + 0.2


def test_classifier_uses_tokens_at_end_of_long_text(spark, tmp_path):
    examples = [{"tname": "news", "title": "today"}] * 200 + [
        {"tname": "food", "title": "好吃的饺子"}
    ] * 20
    category_guesser.train(
        stored(spark, [*examples, {"tname": "rare", "owner_mid": 5}]), str(tmp_path)
    )
    unlabelled_df = stored(
        spark, [{"description": "filler " * 20_000 + "包饺子"}, {"owner_mid": 5}, {}]
    )
    assert collect_sorted_rows(
        category_guesser.score(unlabelled_df, str(tmp_path)), "aid", "predicted_tname"
    ) == [
        (1, "food"),
        (2, "rare"),
        (3, "news"),
    ]


@pytest.mark.parametrize(
    ("query", "prediction", "change"),
    [
        (predictions.predict_views, "predicted_log_views", dict.fromkeys(COUNTERS, 77)),
        (predictions.predict_recommendation, "probability", {"rcmd_reason": " "}),
        (predictions.fill_missing_categories, "predicted_tname", {"tname": "leaked"}),
    ],
)
def test_edge_case_rows_get_predictions_without_label_leakage(
    spark, large_spark, awkward_dir, tmp_path, query, prediction, change
):
    videos = awkward.make_edge_case_tables()["weekly_videos"]
    modified_videos = [
        (
            video | change
            if (video["pubdate"] or 0) >= predictions.HOLD_OUT_FROM
            else video
        )
        for video in videos
    ]
    before = as_pandas(query(spark, awkward_dir))
    after = as_pandas(
        query(large_spark, write_tables(tmp_path, weekly_videos=modified_videos))
    )
    assert before.held_out.any()
    assert before[prediction].notna().all()
    pd.testing.assert_series_equal(
        before[prediction], after.loc[before.index, prediction], rtol=1e-9
    )


def test_clusters_have_low_inertia_and_centroids_are_saved(spark, sample_dir, tmp_path):
    videos_df = prepared_videos(spark, sample_dir)
    points = as_pandas(engagement_points(videos_df))
    result = as_pandas(engagement_clusters(videos_df, str(tmp_path)))
    means = points.groupby(result.cluster).mean()
    distances = np.linalg.norm(points.to_numpy()[:, None] - means.to_numpy(), axis=2)
    assert list(means.index) == [0, 1, 2, 3, 4]
    np.testing.assert_allclose(
        result.distance, distances[np.arange(len(points)), result.cluster]
    )
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.99

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    baseline_inertia = min(
        compute_inertia(pd.qcut(points[name].rank(method="first"), 5, labels=False))
        for name in COORDINATES
    )
    assert compute_inertia(result.cluster) <= 0.85 * baseline_inertia

    centroids = pd.read_parquet(tmp_path / "centres").set_index("cluster").sort_index()
    np.testing.assert_allclose(centroids[list(COORDINATES)], means)
    assert centroids.video_count.to_dict() == result.cluster.value_counts().to_dict()


def test_fewer_distinct_points_than_clusters(spark, tmp_path):
    base_video = dict.fromkeys(COUNTERS, 5)
    distinct_video = dict.fromkeys(COUNTERS, 5) | {"view_count": 500}
    result = as_pandas(
        engagement_clusters(
            make_prepared_videos(
                spark,
                [
                    base_video,
                    base_video,
                    distinct_video,
                    base_video | {"coin_count": 0},
                ],
            ),
            str(tmp_path),
        )
    )
    assert list(result.distance) == [0, 0, 0]
    assert result.cluster[1] == result.cluster[2] != result.cluster[3]


def test_rare_points_form_separate_clusters_in_skewed_data(spark, tmp_path):
    counter_exprs = [
        f"IF(id < 1200, 1 + pmod(hash(id, '{name}'), 900), 50) AS {name}"
        for name in COUNTERS
    ]
    videos_df = spark.range(300_000).selectExpr("id AS aid", *counter_exprs)
    cluster_sizes = dict(
        collect_sorted_rows(
            engagement_clusters(videos_df, str(tmp_path)).groupBy("cluster").count()
        )
    )
    assert sorted(cluster_sizes) == [0, 1, 2, 3, 4] and min(cluster_sizes.values()) > 5


def test_clustering_raises_if_not_converged(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("reelgauge.models.clusters.MAX_ITERATIONS", 2)
    with pytest.raises(ArithmeticError):
        engagement_clusters(prepared_videos(spark, sample_dir), str(tmp_path))


def test_predicted_views_do_not_depend_on_the_solver(spark, tmp_path, monkeypatch):
    videos = [
        {"aid": n, "owner_mid": n % 3, "tname": "ab"[n % 2], "view_count": n * n}
        for n in range(1, 90)
    ]
    data_dir = write_tables(tmp_path, weekly_videos=videos)
    expected = as_pandas(predictions.predict_views(spark, data_dir))
    monkeypatch.setattr("reelgauge.models.effects.CATEGORIES_IN_MEMORY", 0)
    pd.testing.assert_frame_equal(
        as_pandas(predictions.predict_views(spark, data_dir)), expected, rtol=1e-9
    )


def test_rare_discriminative_token_determines_category(spark, tmp_path):
    examples = (
        [{"tname": "news"}] * 8_000
        + [{"tname": "food"}] * 1_980
        + [{"tname": "food", "title": "saffron"}] * 20
    )
    category_guesser.train(stored(spark, examples), str(tmp_path))
    scored_df = category_guesser.score(
        stored(spark, [{"title": "Saffron!"}, {}]), str(tmp_path)
    )
    assert collect_sorted_rows(scored_df, "aid", "predicted_tname") == [
        (1, "food"),
        (2, "news"),
    ]
