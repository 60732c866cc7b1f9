"""Deduplication, batch merges, change reports and load-window rescoring."""
from datetime import datetime, timezone

import pytest

from riskpair.plans import windows
from riskpair.sources.readers import load_messages, load_transactions
from tests.helpers import rows_of

UTC = timezone.utc


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    d = f"{data_root}/sf0.001"
    return load_transactions(spark, d, True), load_messages(spark, d, True)


def test_windows_tile_and_rerun(spark, inputs):
    t, m = inputs
    table = "test_by_load_date"
    full = windows.scored_with_load_time(t, m)
    windows.store_by_load_date(full, table)
    edges = [datetime(2026, 1, 1, tzinfo=UTC), datetime(2026, 2, 3, 6, tzinfo=UTC),
             datetime(2026, 3, 17, 18, 30, tzinfo=UTC), datetime(2026, 6, 1, tzinfo=UTC)]
    parts = []
    for a, b in zip(edges, edges[1:]):
        parts.append(rows_of(windows.rescore_load_window(spark, t, m, a, b, table)))
    again = rows_of(windows.rescore_load_window(spark, t, m, edges[1], edges[2], table))
    assert again == parts[1]
    assert sorted(sum(parts, [])) == rows_of(full)
    assert rows_of(spark.table(table).drop("load_date")) == rows_of(full)
