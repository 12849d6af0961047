"""Tests for refreshing stored rollups."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from stationwise.jobs.refresh import DAILY, MONTHLY, StoredRollup
from tests.builders import START, make_single_series_model, stopped_before_commit
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize(
    ("grain", "as_of", "first", "last"),
    [
        (DAILY, datetime(2025, 11, 5, 12), date(2025, 10, 30), date(2025, 11, 4)),
        (DAILY, datetime(2025, 11, 5), date(2025, 10, 29), date(2025, 11, 3)),
        (DAILY, datetime(2025, 11, 5, 1), date(2025, 10, 30), date(2025, 11, 4)),
        (MONTHLY, datetime(2025, 11, 5, 12), date(2025, 9, 1), date(2025, 10, 1)),
        (MONTHLY, datetime(2026, 2, 1), date(2025, 11, 1), date(2025, 12, 1)),
    ],
)
def test_refresh_window_includes_only_complete_buckets(grain, as_of, first, last):
    buckets = grain.open_buckets(as_of)
    assert (buckets[0], buckets[-1]) == (first, last)


def test_refresh_overwrites_only_buckets_in_window(spark, folder):
    def make_daily_observations(value, days):
        return make_single_series_model(
            spark, [(START + timedelta(days=d), value) for d in days]
        ).observations

    rollup = StoredRollup.daily_series(spark, f"{folder}/rollup")
    rollup.rebuild(make_daily_observations(10, range(21)))
    first_week_files = rollup.table.read([START.date()]).inputFiles()

    # The refresh window covers days 11 to 16. Day 12 has been deleted from the source.
    corrected = make_daily_observations(30, set(range(21)) - {12})
    as_of = START + timedelta(days=17, hours=12)
    with stopped_before_commit("rollup"):
        rollup.refresh(corrected, as_of)
    for _ in range(2):
        rollup.refresh(corrected, as_of)
        means = [
            mean
            for _, mean in collect_sorted_rows(rollup.read(), "obs_day", "mean_value")
        ]
        assert means == [10] * 11 + [30] * 5 + [10] * 4
    assert rollup.table.read([START.date()]).inputFiles() == first_week_files

    rollup.rebuild(make_daily_observations(5, [3]))
    assert collect_sorted_rows(rollup.read(), "mean_value") == [(5,)]
