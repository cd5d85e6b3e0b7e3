"""Scanner session state: the current shelf, batch mode and last unknown ISBN that carry over between events.

A stored log is processed all at once. A stream is processed in micro-batches: `get_events_to_replay` resumes each
session just before its earliest new event, however late that event arrives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.scans import IS_COMMAND, resolve_log
from shelfwright.primitives.frames import lookup_join
from shelfwright.primitives.ordering import add_preceding_aggregates
from shelfwright.primitives.scratch import materialize

IS_UNKNOWN_SCAN = "(kind = 'isbn' AND book_id IS NULL)"
AFFECTS_SESSION = f"({IS_COMMAND} OR {IS_UNKNOWN_SCAN})"

# State updates made by an event: the new current shelf, and the ISBN that a later 'c' corrects.
# The ISBN is cast to a number because aggregating strings forces Spark to sort its input.
_NEW_SHELF = f"if(kind = 'loc' OR {IS_UNKNOWN_SCAN}, answered_shelf, NULL)"
_NEW_CORRECTION_TARGET = f"if({IS_UNKNOWN_SCAN}, bigint(isbn13), NULL)"
# Sentinel `seq` that sorts a session's final state row after every event.
_CLOSING_SEQ = 2**63 - 1


def get_session_events(
    labelled: DataFrame, books: DataFrame, shelves: DataFrame
) -> DataFrame:
    """Return the deduplicated commands and unknown scans of a full log, ready for `track_session_state`."""
    return add_initial_state(
        materialize(resolve_log(labelled, books, shelves).filter(AFFECTS_SESSION))
    )


def add_initial_state(events: DataFrame) -> DataFrame:
    """Add the initial session state as `opening_` columns."""
    return events.selectExpr(
        "*",
        "false AS opening_batch_mode",
        "CAST(NULL AS bigint) AS opening_shelf",
        "CAST(NULL AS string) AS opening_target",
    )


def track_session_state(events: DataFrame) -> DataFrame:
    """Compute the session state at each command and unknown scan.

    `batch_mode` is toggled by 'batch'. `current_shelf` is the last shelf entered for 'loc' or an unknown scan,
    including this event; `previous_shelf` excludes this event. `target_isbn13` and `target_seq` identify the
    last preceding unknown scan. The `opening_` columns of the resolved `events` hold the session's state
    before the first of them.
    """
    with_prior_state = add_preceding_aggregates(
        events.filter(AFFECTS_SESSION),
        by="session_id",
        order="seq",
        latest={
            "earlier_shelf": _NEW_SHELF,
            "earlier_target": _NEW_CORRECTION_TARGET,
            "target_seq": f"if({IS_UNKNOWN_SCAN}, seq, NULL)",
        },
        counts={"toggles": "kind = 'batch'"},
    )
    return with_prior_state.selectExpr(
        "seq",
        "session_id",
        "kind",
        "isbn13",
        "answered_shelf",
        "opening_batch_mode <> (toggles % 2 = 1) AS batch_mode",
        "coalesce(earlier_shelf, opening_shelf) AS previous_shelf",
        f"coalesce({_NEW_SHELF}, earlier_shelf, opening_shelf) AS current_shelf",
        "coalesce(string(earlier_target), opening_target) AS target_isbn13",
        "target_seq",
    )


def build_final_state_rows(tracked_events: DataFrame) -> DataFrame:
    """Build one sentinel row per session, without a `kind`, that holds the state after all `tracked_events`."""
    state_after = """struct(
        batch_mode <> (kind = 'batch') AS batch_mode,
        current_shelf AS previous_shelf,
        coalesce(isbn13, target_isbn13) AS target_isbn13)"""
    final_states = tracked_events.groupBy("session_id").agg(
        F.expr(f"max_by({state_after}, seq) AS state")
    )
    return final_states.selectExpr("session_id", f"{_CLOSING_SEQ} AS seq", "state.*")


def get_events_to_replay(incoming_events: DataFrame, history: DataFrame) -> DataFrame:
    """Return the new events and all later events in their sessions, ready for `track_session_state`.

    `incoming_events` must already be resolved. `history` holds previously tracked events and final state rows,
    covering each session at least from its lowest incoming `seq`. The first history row after a session's earliest
    new event provides the state to resume from.
    """
    event_columns = ["seq", "session_id", "kind", "isbn13", "answered_shelf"]
    new_events = (
        incoming_events.filter(AFFECTS_SESSION)
        .select(*event_columns)
        .join(history, ["session_id", "seq"], "left_anti")
    )
    replay_starts = new_events.groupBy("session_id").agg(
        F.expr("min(seq) AS resumed_at")
    )
    later_history = lookup_join(history, replay_starts, "session_id", "inner").filter(
        "seq > resumed_at"
    )
    state = "(batch_mode AS opening_batch_mode, previous_shelf AS opening_shelf, target_isbn13 AS opening_target)"
    initial_states = (
        later_history.groupBy("session_id")
        .agg(F.expr(f"min_by({state}, seq) AS state"))
        .select("session_id", "state.*")
    )
    events = new_events.unionByName(
        later_history.filter("kind IS NOT NULL").select(*event_columns)
    )
    with_initial_state = lookup_join(events, initial_states, "session_id").fillna(
        False, ["opening_batch_mode"]
    )
    return with_initial_state.selectExpr("*", "CAST(NULL AS bigint) AS book_id")
