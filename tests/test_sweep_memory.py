"""Tests that tile memory usage scales with the number of pages, not the number of page pairs."""

import tracemalloc
from types import SimpleNamespace
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from seealso.operators import tiles
from tests.support import rows


def uncounted() -> SimpleNamespace:
    return SimpleNamespace(vectors_shipped=mock.Mock(), cells_scored=mock.Mock())


def test_map_tiles_releases_unused_arrow_memory_before_processing_tile():
    mock_df, recorder = mock.Mock(), mock.Mock()
    recorder.match.return_value = []
    tiles.map_tiles(mock_df, recorder.match)
    match_tile = mock_df.groupBy().applyInArrow.call_args.args[0]
    with mock.patch.object(pa, "default_memory_pool", return_value=recorder.pool):
        assert list(match_tile(iter([pa.record_batch({"tile": [0]})]))) == []
    assert [name for name, _, _ in recorder.mock_calls] == [
        "pool.release_unused",
        "match",
    ]
