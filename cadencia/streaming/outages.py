"""Live feed outage alerts based on processing-time timeouts.

`cadencia.streaming.silences` compares each feed with the other feeds' latest event, so it cannot
detect an outage of all feeds. Here each event name has a timeout in Spark's state store that is
reset on every arrival. Timeouts survive a restart, and no watermark is involved.
"""

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cadencia.functions.dates import epoch
from cadencia.functions.missing import or_unknown
from cadencia.session import register_pickle_by_value
from cadencia.sources.output import Draft
from cadencia.streaming.sink import start_stream

CHANGE_SCHEMA = "event_name string, change string, last_arrival long, noticed_at long"
STATE_SCHEMA = "last_arrival long, is_down boolean"


def start_outage_alerts(
    app_events: DataFrame,
    output_dir: str,
    interval: str = "1 minute",
    timeout: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Append to `outages` when an event name has no arrivals for `timeout`, and when it recovers.

    Each `change`, 'down' or 'up', is written once, with the `last_arrival` before the outage and
    the detection time in `noticed_at`. The stream runs until it is stopped.
    """
    register_pickle_by_value(__name__)

    def update_feed_state(
        key: tuple, _: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs()
        last_arrival, was_down = state.getOption or (now, False)
        is_down = state.hasTimedOut
        state.update((last_arrival if is_down else now, is_down))
        if not is_down:
            state.setTimeoutDuration(timeout // timedelta(milliseconds=1))
        if is_down != was_down:
            change = {"event_name": key[0], "change": "down" if is_down else "up"}
            yield pd.DataFrame(
                [{**change, "last_arrival": last_arrival, "noticed_at": now}]
            )

    def append_changes(changes: DataFrame, draft: Draft) -> None:
        time_columns = ("last_arrival", "noticed_at")
        timestamps = {
            name: epoch() + col(name) * lit(timedelta(milliseconds=1))
            for name in time_columns
        }
        draft.append("outages", changes.withColumns(timestamps))

    event_names = app_events.select(or_unknown("event_name").alias("event_name"))
    feeds = event_names.mapInArrow(
        _deduplicate_event_names, event_names.schema
    ).groupBy("event_name")
    changes = feeds.applyInPandasWithState(
        update_feed_state,
        CHANGE_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    )
    return start_stream(changes, output_dir, append_changes, "append", interval)


def _deduplicate_event_names(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate event names per partition, since all rows for a name shuffle to a single task."""
    event_names = {
        name for batch in batches for name in batch["event_name"].unique().to_pylist()
    }
    yield pa.record_batch({"event_name": pa.array(list(event_names), pa.string())})
