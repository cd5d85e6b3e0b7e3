"""Column updates to stored books. In an edit, null means "not set" and '' is a value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.primitives.frames import lookup_join, union_all
from shelfwright.primitives.ordering import (
    add_preceding_aggregates,
    add_group_row_numbers,
)
from shelfwright.primitives.scratch import materialize
from shelfwright.schemas import BOOKS, EDITABLE_COLUMNS

EDIT_ID_COLUMNS = (*(f"{name}_set_by" for name in EDITABLE_COLUMNS), "last_edit_id")


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return one row per edited book `id` with the latest non-null value of each column and `last_edit_id`.

    `<column>_set_by` holds the id of the edit that set the column. Duplicates and row order do not affect the result.
    """
    return edits.groupBy(F.expr("book_id AS id")).agg(
        *(
            F.expr(f"max_by({name}, nvl2({name}, edit_id, NULL)) AS {name}")
            for name in EDITABLE_COLUMNS
        ),
        *(
            F.expr(f"max(nvl2({name}, edit_id, NULL)) AS {name}_set_by")
            for name in EDITABLE_COLUMNS
        ),
        F.expr("max(edit_id) AS last_edit_id"),
    )


def drop_superseded_edits(
    latest_edits: DataFrame, applied_edits: DataFrame
) -> DataFrame:
    """Null out `get_latest_edits` values superseded by `applied_edits`, keeping the highest `EDIT_ID_COLUMNS`."""
    applied_ids = applied_edits.selectExpr(
        "id", f"struct({', '.join(EDIT_ID_COLUMNS)}) AS before"
    )
    return latest_edits.join(applied_ids, "id", "left").selectExpr(
        "id",
        *(
            f"if({name}_set_by <= before.{name}_set_by, NULL, {name}) AS {name}"
            for name in EDITABLE_COLUMNS
        ),
        *(f"greatest({name}, before.{name}) AS {name}" for name in EDIT_ID_COLUMNS),
    )


def apply_changes(books: DataFrame, changes: DataFrame) -> DataFrame:
    """Update books with the non-null values of `changes` (one row per `id`), adding any extra columns it has."""
    update_cols = [
        name for name in changes.columns if name != "id" and name in books.columns
    ]
    aliases = {name: f"_new_{name}" for name in update_cols}
    return (
        books.join(changes.withColumnsRenamed(aliases), "id", "left")
        .withColumns({name: F.coalesce(alias, name) for name, alias in aliases.items()})
        .drop(*aliases.values())
    )


def apply_updates(books: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply a batch of edits and add each book's `edits` count. The highest edit id takes precedence per column."""
    counts = edits.groupBy(F.expr("book_id AS id")).agg(
        F.expr("count(DISTINCT edit_id) AS edits")
    )
    return apply_changes(
        books, get_latest_edits(edits).drop(*EDIT_ID_COLUMNS).join(counts, "id")
    ).fillna(0, ["edits"])


def apply_change_set(books: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the inserts, deletes and updates from `diff_catalogs` and add each book's `conflicts` count.

    Inserts are upserts by id. An update always overwrites its column, even with null, and counts as a conflict if the
    stored value matches neither the old value nor the new one. Updates to missing books are ignored.
    """
    changes_by_book = changes.groupBy("id").agg(
        F.expr("max(change) AS change"),
        F.expr(
            "map_from_entries(collect_set((field, (old_value, new_value)))) AS cells"
        ),
    )
    value_exprs, conflict_exprs = [], []
    for field in (field for field in BOOKS if field.name != "id"):
        name = field.name
        field_change = f"cells['{field.name}']"
        new_value = f"CAST({field_change}.new_value AS {field.dataType.simpleString()})"
        value_exprs.append(
            f"if(change = 'insert' OR {field_change} IS NOT NULL, {new_value}, {name}) AS {name}"
        )
        is_expected = f"string({name}) <=> {field_change}.old_value OR string({name}) <=> {field_change}.new_value"
        conflict_exprs.append(f"if({field_change} IS NULL OR {is_expected}, 0, 1)")
    return (
        books.selectExpr("*", "true AS stored")
        .join(changes_by_book, "id", "full")
        .filter("change = 'insert' OR (stored AND NOT change <=> 'delete')")
        .selectExpr(
            "id",
            *value_exprs,
            f"if(change = 'update', {' + '.join(conflict_exprs)}, 0) AS conflicts",
        )
    )


def book_shelf_history(books: DataFrame, edits: DataFrame) -> DataFrame:
    """Build each book's SCD Type 2 shelf history from its stored location and the edits that change it."""
    initial_locations = books.selectExpr("id AS book_id", "location")
    location_edits = edits.filter("location IS NOT NULL").selectExpr(
        "book_id", "location", "edit_id", "edited_at AS valid_from"
    )
    with_previous = add_preceding_aggregates(
        materialize(location_edits.distinct()),
        "book_id",
        "edit_id",
        latest={"previous": "location"},
    )
    location_changes = (
        lookup_join(
            with_previous,
            initial_locations.withColumnRenamed("location", "origin"),
            "book_id",
            "inner",
        )
        .filter("NOT location <=> coalesce(previous, origin)")
        .drop("previous", "origin")
    )
    later_versions = add_group_row_numbers(
        location_changes, ["book_id"], ["edit_id"], "stay"
    )
    versions = union_all(
        [initial_locations.selectExpr("*", "bigint(0) AS stay"), later_versions]
    )
    end_times = later_versions.selectExpr(
        "book_id", "stay - 1 AS stay", "valid_from AS valid_to"
    )
    return versions.join(end_times, ["book_id", "stay"], "left").selectExpr(
        "book_id",
        "int(stay) AS stay",
        "location",
        "edit_id",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
