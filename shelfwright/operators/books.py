"""Append books to a catalogue and look up existing books."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField

from shelfwright import schemas
from shelfwright.functions import text
from shelfwright.primitives.frames import first_per_group, get_max_id, lookup_join
from shelfwright.primitives.ordering import add_row_numbers
from shelfwright.schemas import BOOK_COLUMNS, RECORD_FIELDS


def flatten_lists(df: DataFrame) -> DataFrame:
    """Serialize every array column to the string format that the catalogue uses to store and compare lists."""
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns({name: text.join_list(name) for name in array_columns})


def to_book_rows(records: DataFrame, notes: Sequence[str] = ()) -> DataFrame:
    """Project onto the book schema plus the `notes` columns. Missing record fields default to '', others to null."""
    input_columns = set(records.columns)

    def to_sql(field: StructField) -> str:
        if field.name in ("isbn", *RECORD_FIELDS):
            return (
                f"coalesce({field.name}, '')" if field.name in input_columns else "''"
            )
        return (
            field.name
            if field.name in input_columns
            else f"CAST(NULL AS {field.dataType.simpleString()})"
        )

    return records.selectExpr(
        *(f"{to_sql(field)} AS {field.name}" for field in schemas.BOOKS), *notes
    )


def assign_ids(
    records: DataFrame, order_by: Sequence[str], books: DataFrame
) -> DataFrame:
    """Assign consecutive `id` values sorted by `order_by`, starting after the highest existing id."""
    return add_row_numbers(records, order_by, "id", after=get_max_id(books))


def append_books(
    candidates: DataFrame, order_by: Sequence[str], books: DataFrame
) -> DataFrame:
    """Deduplicate candidates by title and authors against `books` and earlier candidates, then assign each an `id`.

    The `order_by` columns must uniquely identify each candidate.
    """
    key = text.book_key().alias("key")
    deduplicated = first_per_group(candidates.select(key, *order_by), ["key"], order_by)
    new_records = deduplicated.join(
        books.select(key).distinct(), "key", "left_anti"
    ).drop("key")
    return candidates.join(assign_ids(new_records, order_by, books), list(order_by))


def books_exist(
    probes: DataFrame,
    books: DataFrame,
    columns: Sequence[str],
    match_all: bool = True,
    flag: str = "found",
) -> DataFrame:
    """Add a boolean `flag` column for whether a book matches the probe on all `columns`, or any if not `match_all`.

    With `match_all`, nulls are treated as '' and empty strings match each other. Otherwise, neither matches anything.
    """
    if match_all:
        join_keys = [_composite_key_sql(columns)]
    else:
        join_keys = [f"nullif({column}, '')" for column in columns]
    probes = probes.withColumn(flag, F.lit(False))
    for join_key in join_keys:
        existing_keys = books.selectExpr(
            f"{join_key} AS _key", "true AS _stored"
        ).distinct()
        joined = lookup_join(
            probes.selectExpr("*", f"{join_key} AS _key"), existing_keys, "_key"
        )
        probes = joined.withColumn(flag, F.expr(f"{flag} OR _stored IS NOT NULL")).drop(
            "_key", "_stored"
        )
    return probes


def count_matches(
    probes: DataFrame,
    probe_key: Sequence[str],
    books: DataFrame,
    all_of: Sequence[str],
    any_of: Sequence[str],
) -> DataFrame:
    """Count the books matching each probe on all of `all_of` (`all_matches`) and on any of `any_of` (`any_matches`).

    Empty values are handled as in `books_exist`. Books are pre-aggregated by value combination to avoid a
    row-level join with the probes; inclusion-exclusion over the subsets of `any_of` counts each book once.
    """
    match_rules = [(_composite_key_sql(all_of), 1, 0)]
    for size in range(1, len(any_of) + 1):
        for subset in combinations(any_of, size):
            non_empty_sql = " AND ".join(f"{column} <> ''" for column in subset)
            match_rules.append(
                (
                    f"if({non_empty_sql}, array({', '.join(subset)}), NULL)",
                    0,
                    1 if size % 2 else -1,
                )
            )
    structs_sql = ", ".join(
        f"struct({rule_id} AS test, {key_sql} AS compared, {all_weight} AS all_weight, {any_weight} AS any_weight)"
        for rule_id, (key_sql, all_weight, any_weight) in enumerate(match_rules)
    )
    explode_sql = f"inline(array({structs_sql}))"

    counts = (
        books.selectExpr(explode_sql)
        .filter("compared IS NOT NULL")
        .groupBy("test", "compared")
        .count()
    )
    exploded_probes = probes.selectExpr(*probe_key, explode_sql).filter(
        "compared IS NOT NULL"
    )
    # Force a sort-merge join. Spark estimates `counts` at one row per book instead of one per book and rule, and would
    # broadcast it even when it is far too large.
    return (
        lookup_join(exploded_probes, counts.hint("merge"), ["test", "compared"])
        .groupBy(*probe_key)
        .agg(
            *(
                F.expr(f"coalesce(sum({mode}_weight * count), 0) AS {mode}_matches")
                for mode in ("all", "any")
            )
        )
    )


def first_match(
    probes: DataFrame, probe_key: Sequence[str], books: DataFrame, any_of: Sequence[str]
) -> DataFrame:
    """Return the lowest-id book row that matches each probe on any of `any_of`. Unmatched probes are dropped."""
    probes = probes.selectExpr(*probe_key, *any_of, "CAST(NULL AS bigint) AS id")
    for column in any_of:
        min_ids = (
            books.filter(f"{column} <> ''")
            .groupBy(column)
            .agg(F.expr("min(id) AS _lowest"))
        )
        probes = (
            lookup_join(probes, min_ids, column)
            .withColumn("id", F.least("id", "_lowest"))
            .drop("_lowest")
        )
    matched = probes.filter("id IS NOT NULL").select(*probe_key, "id")
    return lookup_join(matched, books, "id", "inner").selectExpr(
        *probe_key, *BOOK_COLUMNS
    )


def _composite_key_sql(columns: Sequence[str]) -> str:
    values = ", ".join(f"coalesce({column}, '')" for column in columns)
    return f"array({values})"
