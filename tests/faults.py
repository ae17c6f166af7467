"""Fault injection for interrupting a job at a specific table write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from reelgauge.sources.files import ManagedFolders


@contextmanager
def stopped_at(table: str, after_writing: bool = False) -> Iterator[None]:
    """Inject a failure just before or after a version of `table` is written, and assert that the enclosed job raises it."""
    original_write = ManagedFolders.write_parquet

    def failing_write(self, df, folder, *args):
        is_target = Path(folder).parent.name == table
        if after_writing or not is_target:
            original_write(self, df, folder, *args)
        if is_target:
            raise InterruptedError("stopped by the test")

    with patch.object(ManagedFolders, "write_parquet", failing_write), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
