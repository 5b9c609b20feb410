"""Compare inactivity alerts with a brute-force reference after each batch of out-of-order messages."""

from __future__ import annotations

import random

import pytest

from tests.building import at, make_df, values
from wayline.streaming.vehicles import InactivityMonitor

ACTIVITY_SCHEMA = "id string, is_removal boolean, msg_time timestamp"

ActivityEvent = tuple[str | None, bool, int]


def _process_batch(
    job: InactivityMonitor, events: list[ActivityEvent], batch_id: int
) -> None:
    rows = [
        {"id": vehicle_id, "is_removal": is_removal, "msg_time": at(second)}
        for vehicle_id, is_removal, second in events
    ]
    job.process(make_df(job.spark, rows, ACTIVITY_SCHEMA), batch_id)


def _brute_force_alerts(events: list[ActivityEvent]) -> list[tuple]:
    max_event_time = max(second for *_, second in events)
    alerts = set()
    for vehicle_id, is_removal, second in events:
        later_reports = [
            time
            for other_id, removed, time in events
            if other_id == vehicle_id and not removed and time > second
        ]
        removals = [
            time
            for other_id, removed, time in events
            if other_id == vehicle_id and removed and time >= second
        ]
        is_inactive = second + 120 < max_event_time and all(
            time > second + 120 for time in later_reports + removals
        )
        if vehicle_id is not None and not is_removal and is_inactive:
            alerts.add(
                (
                    vehicle_id,
                    at(second),
                    at(min(later_reports)) if later_reports else None,
                )
            )
    return sorted(alerts, key=lambda alert: alert[:2])


@pytest.mark.parametrize("lateness", [150, 2_000])
def test_alerts_match_brute_force_after_each_batch(spark, tmp_path, lateness):
    rng = random.Random(lateness)
    # Coarse timestamps produce many ties and many gaps of exactly two minutes.
    events = [
        (f"v{rng.randrange(60):02}", rng.random() < 0.2, 30 * rng.randrange(40))
        for _ in range(600)
    ]
    events += [(None, False, second) for second in range(0, 1_400, 100)]
    events.sort(key=lambda event: event[2] + rng.uniform(0, lateness))
    job = InactivityMonitor(spark, str(tmp_path))
    job.ended.compact_every = job.alerts.compact_every = 2
    for batch_id, start in enumerate(range(0, len(events), 125)):
        _process_batch(job, events[start : start + 125], batch_id)
        expected = _brute_force_alerts(events[: start + 125])
        assert values(job.alerts.read(), "id", "last_seen", "resumed_at") == expected


def test_active_vehicle_does_not_rewrite_history(spark, tmp_path):
    job = InactivityMonitor(spark, str(tmp_path))
    _process_batch(job, [("a", False, 0), ("a", False, 500), ("a", False, 1_000)], 0)
    _process_batch(job, [("a", False, 1_120), ("a", False, 1_240)], 1)
    assert values(job.recent.latest(), "first", "last") == [(at(1_000), at(1_240))]
    assert (
        job.ended.changes.latest().count() == job.alerts.changes.latest().count() == 0
    )
    assert values(job.alerts.read(), "last_seen", "resumed_at") == [
        (at(0), at(500)),
        (at(500), at(1_000)),
    ]
