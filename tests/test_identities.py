from datetime import datetime, timedelta

import pytest

from cadencia.plans.exploration.queries import plays_per_user_stats
from cadencia.plans.ingest.identities import publish_recovered_plays
from cadencia.sources.output import OutputFolder
from cadencia.sources.tables import APP_EVENTS, PLAYS, Source
from tests.support import create_df, collect_rows

NOON = datetime(2025, 2, 1, 12)

# Each case lists a device's events as (user_id, offset in minutes from the anonymous play),
# followed by the play's expected user_id and status.
CASES = [
    (
        [("ana", -50_000), ("ana", 50_000), ("luz", -50_001), ("luz", 50_001)],
        "ana",
        "recovered",
    ),
    (
        [("luz", -1), ("ana", 0), ("", 1), ("Desconocido", 2), (None, 3)],
        "ana",
        "recovered",
    ),
    ([("luz", 600)], "luz", "recovered"),
    ([("ana", 0), ("luz", 1)], None, "ambiguous"),
    ([("ana", -5), ("luz", -5)], None, "ambiguous"),
    ([], None, "unknown"),
]


@pytest.mark.usefixtures("cluster_like")
def test_recovers_user_id_when_adjacent_device_events_agree(spark, output):
    events = []
    for case_id, (device_events, *_) in enumerate(CASES):
        device = {"device_id": f"tv {case_id}"}
        events.append({**device, "event_id": case_id, "event_ts": NOON})
        for viewer, offset_minutes in device_events:
            event_ts = NOON + timedelta(minutes=offset_minutes)
            events.append(
                {**device, "event_id": -1, "event_ts": event_ts, "user_id": viewer}
            )
    anonymous_plays = [{"user_id": viewer} for viewer in (None, "", "Desconocido") * 2]
    extra_plays = [
        {"user_id": None},
        {"event_id": 0, "user_id": "eva"},
        {"event_id": 0},
    ]
    plays = create_df(spark, PLAYS, anonymous_plays + extra_plays)
    recovered = publish_recovered_plays(
        plays, create_df(spark, APP_EVENTS, events * 2), output
    )
    expected = [(case_id, *case[1:]) for case_id, case in enumerate(CASES)]
    expected += [(6, None, "unknown"), (0, "eva", "logged"), expected[0]]
    assert recovered.columns == [*PLAYS.columns, "status"]
    assert sorted(
        collect_rows(recovered.select("event_id", "user_id", "status"))
    ) == sorted(expected)
    kpis = (
        OutputFolder(spark, output).read("kpi_summary").select("stage", "unique_users")
    )
    assert dict(collect_rows(kpis)) == {"before": 3, "after": 4}
    assert plays_per_user_stats(spark, Source(output)).first().max_plays == 3
