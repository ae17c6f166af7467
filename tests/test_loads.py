from __future__ import annotations

import random
from datetime import date
from itertools import groupby

from reelgauge.operators.readings import counter_history
from reelgauge.plans.live_totals import LiveTotals, by_day
from reelgauge.plans.loads import InsertOnlyTable, VideoStore, write_counter_history
from reelgauge.schema import VIDEOS
from tests.builders import DAY, NEW_YEAR, at, make_offers, collect_sorted_rows, stored
from tests.faults import stopped_at

STORED = [
    {"aid": 1, "pubdate": NEW_YEAR, "view_count": 10, "insert_time": at(days=5)},
    {"aid": 2, "pubdate": NEW_YEAR + DAY, "view_count": 20, "insert_time": at(days=5)},
    {"aid": 3, "pubdate": NEW_YEAR + 2 * DAY, "view_count": 30, "insert_time": None},
]
OFFERS = [
    {
        "offer_id": 1,
        "aid": 1,
        "pubdate": NEW_YEAR,
        "view_count": 11,
        "insert_time": at(days=4),
    },
    {
        "offer_id": 2,
        "aid": 2,
        "pubdate": NEW_YEAR + DAY,
        "view_count": None,
        "insert_time": at(days=5),
    },
    {
        "offer_id": 3,
        "aid": 3,
        "pubdate": None,
        "view_count": 31,
        "insert_time": at(days=1),
    },
    {"offer_id": 4, "aid": 4, "view_count": 40, "bvid": "x" * 21},
    {"offer_id": 5, "aid": 4, "view_count": 41},
    {"offer_id": 5, "aid": 4, "view_count": 41},
    {"offer_id": 6, "aid": 4, "view_count": 42},
    {"offer_id": 7, "aid": None},
]


def test_insert_is_idempotent_for_rows_and_rejects(spark, tmp_path):
    for _ in range(2):
        table = InsertOnlyTable(spark, str(tmp_path), VIDEOS)
        table.seed(stored(spark, STORED))
        table.insert(make_offers(spark, OFFERS))
        assert collect_sorted_rows(table.rows.read(), "aid", "offer_id") == [
            (1, None),
            (2, None),
            (3, None),
            (4, 5),
        ]
        assert dict(
            collect_sorted_rows(table.rejected.read(), "offer_id", "reason")
        ) == {
            **dict.fromkeys([1, 2, 3, 6], "duplicate:aid"),
            4: "too_long:bvid",
            7: "null:aid",
        }
        assert table.rejected.read().count() == 6


def test_upsert_is_atomic_and_idempotent(spark, tmp_path):
    def read_rows():
        return collect_sorted_rows(
            store.read(), "aid", "view_count", "offer_id", "outcome"
        )

    store = VideoStore(spark, str(tmp_path))
    store.seed(stored(spark, STORED))
    with stopped_at("videos"):
        store.upsert(make_offers(spark, OFFERS))
    assert read_rows() == [
        (1, 10, None, "kept"),
        (2, 20, None, "kept"),
        (3, 30, None, "kept"),
    ]

    store.upsert(make_offers(spark, OFFERS))
    expected = [
        (1, 10, None, "kept"),
        (2, None, 2, "updated"),
        (3, 31, 3, "updated"),
        (4, 42, 6, "inserted"),
    ]
    assert read_rows() == expected

    store.upsert(make_offers(spark, OFFERS))
    assert read_rows() == [(*row[:3], "kept") for row in expected]
    assert collect_sorted_rows(store.rejected.read(), "offer_id", "reason") == [
        (4, "too_long:bvid"),
        (7, "null:aid"),
    ]


def test_totals_update_is_idempotent_and_writes_only_affected_days(spark, tmp_path):
    totals = LiveTotals(spark, str(tmp_path), by_day())
    totals.seed(stored(spark, STORED))
    totals.apply(make_offers(spark, OFFERS))
    expected = [
        (date(2024, 1, 1), 10, None, 1, False),
        (date(2024, 1, 2), None, None, 1, True),
        (None, 73, None, 2, True),
    ]
    assert collect_sorted_rows(totals.read_with_changes()) == expected
    assert collect_sorted_rows(totals.table.read_written(1), "pubdate_day") == [
        (date(2024, 1, 2),),
        (date(2024, 1, 3),),
        (None,),
    ]

    totals.apply(make_offers(spark, OFFERS))
    assert collect_sorted_rows(totals.read_with_changes()) == [
        (*row[:4], False) for row in expected
    ]


def test_totals_recover_after_failure_without_batch_replay(spark, tmp_path):
    with stopped_at("totals"):
        LiveTotals(spark, str(tmp_path), by_day()).apply(make_offers(spark, OFFERS[:1]))
    restarted = LiveTotals(spark, str(tmp_path), by_day())
    restarted.apply(make_offers(spark, OFFERS[2:3]))
    assert collect_sorted_rows(restarted.read(), "pubdate_day", "view_count") == [
        (date(2024, 1, 1), 11),
        (None, 31),
    ]


def test_counter_history_for_hot_key_matches_sequential_reference(large_spark):
    rng = random.Random(8)
    seconds = sorted(rng.sample(range(40_000), 900))
    views = [
        value
        for _ in range(900)
        for value in [rng.choice([None, 1, 5])] * rng.choice([1, 1, 1, 2, 25])
    ][:900]
    readings = [
        {
            "offer_id": second,
            "aid": 1,
            "insert_time": at(seconds=second),
            "view_count": value,
        }
        for second, value in zip(seconds, views, strict=True)
    ]
    versions = [
        next(run) for _, run in groupby(readings, lambda reading: reading["view_count"])
    ]
    expected = [
        (
            current["insert_time"],
            following.get("insert_time"),
            current["view_count"],
            (
                current["view_count"] - previous["view_count"]
                if current["view_count"] and previous.get("view_count")
                else None
            ),
        )
        for previous, current, following in zip(
            [{}, *versions], versions, [*versions[1:], {}], strict=False
        )
    ]
    history = counter_history(make_offers(large_spark, rng.sample(readings * 2, 1_800)))
    assert (
        collect_sorted_rows(
            history, "valid_from", "valid_to", "view_count", "views_gained"
        )
        == expected
    )


def test_write_counter_history_is_idempotent(spark, tmp_path):
    for _ in range(2):
        history = write_counter_history(
            stored(spark, STORED), make_offers(spark, OFFERS), str(tmp_path)
        )
        assert collect_sorted_rows(history, "aid", "view_count", "valid_to") == [
            (1, 10, None),
            (1, 11, at(days=5)),
            (2, None, None),
            (3, 31, None),
        ]
