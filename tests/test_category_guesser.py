"""Tests for scoring with a saved category model: shuffle volume and consistent predictions across size limits."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from reelgauge.models import category_guesser
from tests.builders import collect_sorted_rows, stored
from tests.metrics import collect_plan_metrics


def make_synthetic_videos(seed, count, mixed):
    """Yield videos with title words from overlapping per-category vocabularies, or from all words if ``mixed``."""
    rng = random.Random(seed)
    for _ in range(count):
        category = rng.choices(range(12), weights=range(4, 16))[0]
        words = [
            rng.randrange(50) if mixed else 3 * category + rng.randrange(8)
            for _ in range(rng.randrange(6))
        ]
        owner_mid = rng.choice([None, category + rng.randrange(4)])
        yield {
            "tname": f"类{category}",
            "title": " ".join(f"w{word}" for word in words),
            "owner_mid": owner_mid,
        }


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("category-model")
    category_guesser.train(
        stored(spark, make_synthetic_videos(1, 4_000, mixed=False)), str(model_dir)
    )
    return model_dir


def reference_suggestions(videos, model_dir):
    categories, accounts, features = (
        pq.read_table(model_dir / name).to_pylist()
        for name in category_guesser.MODEL_TABLES
    )
    accounts, votes = {row["owner_mid"]: row for row in accounts}, {
        row["clue"]: row["votes"] for row in features
    }
    default_candidate = min(
        (-math.log(row["prior"]), row["category"]) for row in categories
    )
    weight_sums = defaultdict(Counter)
    for video in videos:
        for word in set(video["title"].split()) if video["aid"] is not None else ():
            for vote in votes.get(word, ()):
                weight_sums[video["aid"]][vote["category"], vote["prior"]] += vote[
                    "weight"
                ]
    for video in videos:
        account = accounts.get(video["owner_mid"])
        account_weights = dict(account["habits"]) if account else {}
        candidates = [
            (-(math.log(prior) + float(weight)) - account_weights.get(name, 0), name)
            for (name, prior), weight in weight_sums[video["aid"]].items()
        ]
        yield video["cid"], min(
            [
                *candidates,
                tuple(account["usual"].values()) if account else default_candidate,
            ]
        )[1]


def test_scoring_does_not_shuffle_individual_votes(either_spark, model):
    videos = stored(
        either_spark, [{"title": " ".join(f"w{word}" for word in range(40))}] * 200
    )
    assert (
        sum(
            collect_plan_metrics(
                category_guesser.score(videos, str(model)), "shuffleRecordsWritten"
            )
        )
        < 2 * 200
    )


@pytest.mark.parametrize("odd_ids", [False, True])
@pytest.mark.parametrize(
    ("clue_bytes", "max_sums"), [(0, 2**21), (2_500, 100), (2**20, 2**21)]
)
def test_broadcast_and_joined_features_give_same_predictions(
    spark, model, monkeypatch, clue_bytes, max_sums, odd_ids
):
    monkeypatch.setattr(category_guesser, "BROADCAST_CLUE_BYTES", clue_bytes)
    monkeypatch.setattr(category_guesser, "MAX_SUMS", max_sums)
    ids = [*[None] * 20, *range(40), *range(240)] if odd_ids else range(300)
    videos = [
        video | {"aid": ids[n], "cid": n}
        for n, video in enumerate(make_synthetic_videos(2, 300, mixed=True))
    ]
    scored_df = category_guesser.score(stored(spark, videos), str(model))
    assert collect_sorted_rows(scored_df, "cid", "predicted_tname") == list(
        reference_suggestions(videos, model)
    )


def test_ties_break_by_category_name_in_code_point_order(spark, tmp_path):
    examples = [{"tname": name, "title": "dead heat"} for name in ("🎬", "ｚ")] * 30 + [
        {"tname": "news"}
    ] * 500
    category_guesser.train(stored(spark, examples), str(tmp_path))
    videos = stored(spark, [{"title": "dead heat"}])
    assert collect_sorted_rows(
        category_guesser.score(videos, str(tmp_path)), "predicted_tname"
    ) == [("ｚ",)]
