"""A small dataset of mostly edge cases. All data is synthetic, including the deliberately malformed dumps."""

from __future__ import annotations

import random

from reelgauge.schema import COUNTERS, VIDEOS
from tests.builders import DAY, NEW_YEAR, at, insert, line_rows, video_tuple

# The last two sort differently by code point than by UTF-16 code unit.
NAMES = [
    None,
    "",
    " ",
    "Café",
    "Café",
    "cafe",
    "Café ",
    "NULL",
    "音乐",
    "～",
    "\U00020bb7",
]
TEXTS = [
    None,
    "",
    "NULL",
    "it's",
    'a\\n"b"',
    "x),(y;",
    "line\nbreak\r\t ",
    "\0\x1a\b",
    "\\",
    "''",
    "🎬" * 255,
]

# Covers the epoch, both sides of midnight, the end of DST in New York, and two out-of-range values.
EDGE_CASE_TIMES = [
    None,
    -1,
    0,
    NEW_YEAR - 1,
    NEW_YEAR,
    1_730_611_800,
    1_730_615_400,
    NEW_YEAR * 1000,
    -(2**63),
]
EDGE_CASE_COUNTS = [None, -1, 0, 1, 1, 10, 1_000, 2**31 - 1]


def _make_video(rng: random.Random, aid: int | None) -> dict:
    def sample_value(edge_cases: list, default: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.35 else default

    views = sample_value(
        [*EDGE_CASE_COUNTS, 3_000_000_000], round(10 ** rng.uniform(2, 6))
    )
    return {
        **{
            name: sample_value(EDGE_CASE_COUNTS, round(10 ** rng.gauss(2, 0.3)))
            for name in COUNTERS
        },
        **{
            name: rng.choice(TEXTS)
            for name in ("title", "description", "dynamic", "rcmd_reason")
        },
        "aid": aid,
        "tname": sample_value(NAMES, rng.choice([None, "games"])),
        "owner_name": sample_value(
            NAMES, f"creator {int(rng.paretovariate(0.5)) % 40}"
        ),
        "owner_mid": sample_value([None, -5, 0], rng.randrange(900)),
        "pubdate": sample_value(EDGE_CASE_TIMES, NEW_YEAR + rng.randrange(70 * DAY)),
        "duration": sample_value([None, -60, 0, 60, 1_140], 3 * rng.randrange(380)),
        "view_count": views,
        "dimension_width": rng.choice([None, 0, 1_920]),
        "dimension_height": rng.choice([None, 0, 1_080]),
        "insert_time": sample_value(
            [None, at(), at(days=-30_000, microseconds=1)],
            at(minutes=7 * rng.randrange(4_000)),
        ),
    }


def _make_offers(rng: random.Random, videos: list[dict]) -> list[dict]:
    offers = []
    for offer_id in rng.sample(range(-20, 400), 260):
        offer = _make_video(
            rng,
            rng.choice(
                [None, 1, 1, 1, rng.randrange(380, 420), rng.randrange(380, 420)]
            ),
        )
        if rng.random() < 0.5:
            offer |= {name: videos[0][name] for name in COUNTERS}
        if rng.random() < 0.3:
            offer["insert_time"] = at(seconds=rng.randrange(1_200))
        if rng.random() < 0.15:
            column = rng.choice(
                [column for column in VIDEOS.columns if column.max_length]
            )
            offer[column.name] = "𠮷" * column.max_length + rng.choice(["", " "])
        received_at = at(
            hours=rng.choice([0, 1, 1, 30]), microseconds=rng.choice([-1, 0, 1])
        )
        offers += [
            {"offer_id": offer_id, "received_at": received_at, **offer}
        ] * rng.choice([1, 1, 1, 3])
    rng.shuffle(offers)
    return offers


def _make_dumps() -> dict[int, list[str]]:
    def make_tuple(aid: object, day: int = 0, **fields: object) -> str:
        return video_tuple(
            **{
                "aid": aid,
                "pubdate": NEW_YEAR + day * DAY,
                "view_count": 10 + day**3,
                **fields,
            }
        )

    categories_ddl = [
        "CREATE TABLE `video_categories` (",
        "  `tid` int NOT NULL,",
        "  `tname` varchar(50) NOT NULL,",
    ]
    return {
        -3: [
            *categories_ddl,
            "  PRIMARY KEY (`tid`)",
            ");",
            "  `stray` int,",
            insert(
                "(1,'Café')",
                "(2,'CAFE')",
                "(2,'tea')",
                "(3,'')",
                "(NULL,'x')",
                "(4,NULL)",
                table="video_categories",
            ),
            insert(
                make_tuple(1, title=r"'a;b),(c'"),
                make_tuple(1, title="'again'"),
                make_tuple("NULL"),
                make_tuple(900, 2),
                "()",
                "(7)",
            ),
            "-- " + insert(make_tuple(901)),
            insert(
                make_tuple(902, bvid="'" + "x" * 21 + "'"),
                make_tuple(902, 3, insert_time="'2024-03-10 02:30:00'"),
            ),
        ],
        5: ["-- nothing here", ""],
        7: [
            "CREATE TABLE `empty` (",
            "CREATE TABLE `prices` (",
            "  `amount` decimal(10,2) DEFAULT NULL,",
            "  `untyped` ",
            *categories_ddl,
            insert(
                "(5,'cafe ')",
                "(6,'tea')",
                f"(7,'{'长' * 51}')",
                "(7,'it''s')",
                table="video_categories",
            ),
            insert(
                make_tuple(903, duration=2**31),
                make_tuple(904, insert_time="'2023-02-29 00:00:00'"),
                make_tuple(905, title=5),
            ),
            insert(
                make_tuple(906, 5, title=r"'w\'z\\n\q\Z'", dynamic="'NULL'"),
                make_tuple(900, 9),
                make_tuple(2, 6),
                "(9,'cut)",
            ),
            insert(make_tuple(907), table="weekly_videos_log"),
        ],
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(11)
    videos = [_make_video(rng, aid) for aid in range(1, 400)] + [
        _make_video(rng, -(2**63)),
        _make_video(rng, 2**63 - 1),
    ]
    videos.append(
        {
            "aid": 0,
            "tname": "only nulls",
            "owner_name": "only nulls",
            "pubdate": NEW_YEAR + 99 * DAY,
        }
    )
    category_names = [*NAMES, "GAMES", "new", "Néw", "长" * 50, "长" * 51]
    category_offers = [
        {
            "offer_id": offer_id,
            "tid": rng.choice([None, *range(30)]),
            "tname": rng.choice(category_names),
        }
        for offer_id in range(40)
    ]
    return {
        "weekly_videos": videos,
        "video_categories": [
            {"tid": tid, "tname": name}
            for tid, name in enumerate(["games", "CAFÉ", "Café", "idle"])
        ],
        "incoming_videos": _make_offers(rng, videos),
        "incoming_categories": category_offers + category_offers[:5],
        "dump_lines": line_rows(_make_dumps()),
        "backup_lines": line_rows(
            _make_dumps()
            | {9: ["REPLACE INTO `weekly_videos` (`cid`, `aid`) VALUES (5,1);"]}
        ),
    }


def make_null_tables() -> dict[str, list[dict]]:
    """Return one row per table, with every nullable column set to null."""
    return {
        "weekly_videos": [{"aid": 1}],
        "video_categories": [{"tid": 1, "tname": ""}],
        "incoming_videos": [{"offer_id": 1, "received_at": at()}],
        "incoming_categories": [{"offer_id": 1}],
        "dump_lines": line_rows({1: [""]}),
        "backup_lines": line_rows({1: [""]}),
    }
