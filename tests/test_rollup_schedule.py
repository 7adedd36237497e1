"""Refresh policies run as often as their schedules say."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from gridlake.streaming import rollups


def test_each_policy_keeps_its_schedule(monkeypatch):
    ticks = []
    monkeypatch.setattr(rollups, "tick_all", lambda spark, table, due, now: ticks.extend(due))
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    minutes = iter(range(24 * 60))
    paths = {"15 minutes": "a", "1 hour": "b", "1 day": "c"}
    tick = rollups.scheduled_ticks(None, "readings", paths, lambda: start + timedelta(minutes=next(minutes)))
    for _ in range(24 * 60):
        tick()
    assert {width: ticks.count(width) for width in paths} == {"15 minutes": 96, "1 hour": 24, "1 day": 1}
