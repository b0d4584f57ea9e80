"""Late readings against a plain loop, and strict loads that succeed or fail as a whole."""

from __future__ import annotations

import os

import pytest
from wattflow.plans.late import with_newest_before
from wattflow.sources.reading_lines import MalformedLineError


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_newest_before_does_not_depend_on_blocks(spark, block):
    rows = [(seq, (seq * 37) % 23) for seq in (0, 1, 2, 5, 6, 9, 10, 11, 14, 30)]
    got = {r.seq: r.newest for r in with_newest_before(spark.createDataFrame(rows, "seq bigint, timestamp bigint"), block).collect()}
    assert got == {seq: max((t for s, t in rows if s < seq), default=None) for seq, _ in rows}
