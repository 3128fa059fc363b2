"""Tables updated incrementally from a stream of departure board polls."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, window
from pyspark.sql.streaming import StreamingQuery

from martloom.functions.bands import ON_TIME_MINUTES
from martloom.functions.numbers import safe_divide
from martloom.functions.temporal import seconds_between
from martloom.models import transit
from martloom.operators.quality import all_not_null
from martloom.operators.versions import latest_per_key
from martloom.session import checkpoint
from martloom.sources.keyed import KeyedTable
from martloom.sources.warehouse import Snapshot, Transaction, Warehouse
from martloom.streaming.runner import POLL_SECONDS, Interval, start_stream
from martloom.streaming.totals import apply_deltas

DEPARTURE_BOARD = "departure_board"
DELAY_WINDOWS = "delay_windows"

BOARD_COLUMNS = (
    "site_id",
    "position",
    "extracted_at",
    "journey_id",
    "line_designation",
    "destination",
    "state",
    "scheduled",
    "expected",
    "delay_minutes",
)


def start_departure_board_stream(
    polls: DataFrame, warehouse: Warehouse, interval: Interval = POLL_SECONDS
) -> StreamingQuery:
    """Maintain the departures from each site's latest poll in ``departure_board``.

    Polls with a null departure list are ignored, while an empty list clears the board. The latest poll
    is also stored, so that a late-arriving older poll cannot repopulate a cleared board.
    """
    get_latest_polls = partial(
        latest_per_key, keys=["site_id"], recency=transit.POLL_ORDER
    )
    polls_table = KeyedTable(f"{DEPARTURE_BOARD}_polls", ["site_id"], get_latest_polls)

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        merge_result = polls_table.merge(
            transaction, checkpoint(get_latest_polls(batch))
        )
        board = transit.stage_observations(merge_result.after).select(*BOARD_COLUMNS)
        transaction.upsert(
            DEPARTURE_BOARD, board, ["site_id"], cleared=merge_result.before
        )

    valid_polls = polls.filter(col("data.departures").isNotNull())
    input_stream = valid_polls.select("site_id", *transit.POLL_ORDER, "data")
    return start_stream(
        DEPARTURE_BOARD, input_stream, warehouse, process_batch, interval
    )


def start_delay_windows_stream(
    polls: DataFrame,
    warehouse: Warehouse,
    interval: Interval = POLL_SECONDS,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
) -> StreamingQuery:
    """Maintain delay metrics in ``delay_windows`` per transport mode and sliding window of scheduled time.

    Only the latest observation of each departure counts; a newer observation retracts the previous one.
    """
    departures_table = KeyedTable(
        f"{DELAY_WINDOWS}_departures", transit.DEPARTURE_KEY, transit.last_sightings
    )
    delay_seconds = seconds_between(col("scheduled"), col("expected"))
    measures = {
        "departures": lit(1),
        "delayed": (delay_seconds > ON_TIME_MINUTES * 60).cast("int"),
        "measured": delay_seconds.isNotNull().cast("int"),
        "delay_seconds": delay_seconds,
    }

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        deltas = departures_table.merge(transaction, checkpoint(batch)).signed()
        windowed = deltas.withColumn(
            "window_start",
            window("scheduled", window_duration, slide_duration)["start"],
        )
        keys = ["window_start", "transport_mode"]
        apply_deltas(transaction, DELAY_WINDOWS, windowed, keys, measures)

    observations = transit.stage_observations(polls).filter(
        all_not_null(transit.DEPARTURE_KEY)
    )
    input_stream = observations.select(
        *transit.DEPARTURE_KEY, *transit.OBSERVATION_ORDER, "transport_mode", "expected"
    )
    return start_stream(DELAY_WINDOWS, input_stream, warehouse, process_batch, interval)


def read_delay_windows(snapshot: Snapshot) -> DataFrame:
    """Read ``delay_windows``, deriving the average delay in minutes from the stored exact sums."""
    return snapshot.read(DELAY_WINDOWS).select(
        "window_start",
        "transport_mode",
        "departures",
        "delayed",
        safe_divide(col("delay_seconds"), col("measured") * 60).alias(
            "avg_delay_minutes"
        ),
    )
