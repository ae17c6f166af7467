"""Tests for restoring dumps using their own DDL. The dumps are synthetic and contain deliberate errors."""

from __future__ import annotations

import pytest
from pyspark.sql.types import DecimalType
from reelgauge.schema import BIGINT, INT, TEXT, TIMESTAMP, ColumnSpec
from reelgauge.sources.dump_layouts import parse_table_spec
from reelgauge.sources.tables import read_table
from tests.builders import at, insert

TIPS_DDL = [
    "  `id` int unsigned COMMENT 'the tip''s id, NOT NULL DEFAULT 3',",
    "  `reason` varchar(3) NOT NULL DEFAULT 'a\\'b',",
    "  `net.amount` decimal(5,2) DEFAULT '0.50',",
    "  `paid` timestamp NULL DEFAULT CURRENT_TIMESTAMP,",
    "  UNIQUE KEY `once` (`reason`,`net.amount`),",
    "  PRIMARY KEY (`id`)",
]


def test_parses_types_defaults_and_keys_from_ddl():
    table_spec = parse_table_spec(
        "tips",
        [
            *TIPS_DDL,
            "  `kind` enum('a) b','c') DEFAULT NULL,",
            "  `small` tinyint(1) DEFAULT 7",
        ],
    )
    assert table_spec.keys == (("id",), ("reason", "net.amount"))
    assert table_spec.columns == (
        ColumnSpec(
            "id",
            BIGINT,
            "the tip's id, NOT NULL DEFAULT 3",
            required=True,
            value_range=(0, 2**32 - 1),
        ),
        ColumnSpec("reason", TEXT, max_length=3, required=True, default="a'b"),
        ColumnSpec("net.amount", DecimalType(5, 2), default="0.50"),
        ColumnSpec("paid", TIMESTAMP, defaults_to_load_time=True),
        ColumnSpec("kind", TEXT),
        ColumnSpec("small", INT, default="7", value_range=(-128, 127)),
    )
