"""Duplicate positions are the same whether copies expand in place or in spread chunks."""

from __future__ import annotations

from collections import Counter

import pytest

from basketry.operators import quality
from support import line, lines_frame


def _lines(spark):
    # Made-up lines: one line copied 23 times, a key with two versions, and singles.
    rows = [line("201", "2019-02-01", "A", "Mug", "10.00", 1, "7")] * 23
    rows += [line("202", "2019-02-02", "B", "Tea", "5.00", 2, "8")] * 3
    rows += [line("202", "2019-02-03", "B", "Tea", "5.00", 2, "8")] * 2
    rows += [line("203", "2019-02-04", "C", "Pot", "9.00", 1, None)]
    rows += [line(None, "2019-02-05", "D", "Jug", "4.00", 1, "9")] * 2
    return lines_frame(spark, rows)


@pytest.mark.parametrize("chunk", [1, 4, 1_000_000])
def test_duplicate_positions_for_any_chunk_size(spark, monkeypatch, chunk):
    monkeypatch.setattr(quality, "EXPAND_CHUNK", chunk)
    got = quality.duplicate_rows(_lines(spark)).collect()
    positions = Counter((r.transaction_no, str(r.transaction_date), r.duplicate_flag) for r in got)
    expected = Counter()
    expected.update(("201", "2019-02-01", p) for p in range(2, 24))
    expected.update(("202", "2019-02-02", p) for p in (2, 3))
    expected.update(("202", "2019-02-03", p) for p in (4, 5))
    expected.update([(None, "2019-02-05", 2)])
    assert positions == expected
