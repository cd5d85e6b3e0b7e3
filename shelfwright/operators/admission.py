"""Select the legacy records to insert into the catalogue, with the same result as inserting them sequentially."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import text
from shelfwright.operators.books import assign_ids
from shelfwright.operators.merging import SOURCES, ProviderData, enrich
from shelfwright.operators.shelves import resolve_locations
from shelfwright.primitives import first_wins
from shelfwright.primitives.frames import lookup_join
from shelfwright.primitives.scratch import materialize
from shelfwright.schemas import RECORD_KEY

_ELIGIBLE = "location IS NOT NULL AND NOT key_stored"


@dataclass(frozen=True)
class CatalogIndex:
    """The keys and ids of existing books that an import needs.

    `keys_among` returns the existing `book_keys` found in a DataFrame's `probe` column. `ids` contains the max `id`.
    """

    keys_among: Callable[[DataFrame], DataFrame]
    ids: DataFrame

    @classmethod
    def of(cls, books: DataFrame) -> Self:
        """Build an index backed by a full table scan, suitable for imports that are sizeable relative to the table."""
        keys = book_keys(books)
        return cls(
            lambda probes: lookup_join(
                keys, probes.select("probe").distinct(), "probe", "left_semi"
            ),
            books,
        )


def book_keys(books: DataFrame) -> DataFrame:
    """Return two lookup keys per book as `probe` rows: its ISBN key and its title-and-authors key."""
    return books.select(F.explode(F.array(_isbn_key(), text.book_key())).alias("probe"))


def add_lookup_keys(records: DataFrame) -> DataFrame:
    """Add the lookup key `probe` to routed records: the ISBN if valid, otherwise the title and authors."""
    return records.withColumn(
        "probe",
        F.when(F.expr("route = 'isbn'"), _isbn_key()).otherwise(text.book_key()),
    )


def mark_known_books(records: DataFrame, books: DataFrame) -> DataFrame:
    """Add the lookup key `probe` to routed records, and a `known` flag for whether it matches an existing book."""
    return _flag_existing(add_lookup_keys(records), book_keys(books), "known")


def skip_known_books(records: DataFrame, books: DataFrame) -> DataFrame:
    """Filter out routed records that are already in the catalogue. Does not deduplicate within `records`."""
    return mark_known_books(records, books).filter("NOT known").drop("known")


def admit_records(
    new_records: DataFrame,
    providers: ProviderData,
    catalog_index: CatalogIndex,
    shelves: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the merged records to insert, with `source`, `location` and a new `id`, and every record's `outcome`.

    `new_records` is the output of `skip_known_books`. Deduplication and id assignment use only the keys; the full
    records are joined back once at the end.
    """
    candidates = materialize(_candidates(new_records, providers, shelves))
    claims = _build_claims(candidates, catalog_index)
    accepted = first_wins.admit_claims(claims.filter(_ELIGIBLE))
    ids = assign_ids(accepted.select("turn.*"), RECORD_KEY, catalog_index.ids)
    return candidates.join(ids, list(RECORD_KEY)), _label_outcomes(claims, accepted)


def dedupe_first_wins(
    records: DataFrame, providers: ProviderData, books: DataFrame, shelves: DataFrame
) -> DataFrame:
    """Return each record's import `outcome`: known, unknown_shelf, duplicate or inserted."""
    candidates = _candidates(skip_known_books(records, books), providers, shelves)
    keys = materialize(
        candidates.select(*RECORD_KEY, "route", "probe", "title", "authors", "location")
    )
    claims = materialize(_build_claims(keys, CatalogIndex.of(books)))
    skipped = (
        mark_known_books(records, books)
        .filter("known")
        .selectExpr(*RECORD_KEY, "'known' AS outcome")
    )
    return _label_outcomes(
        claims, first_wins.admit_claims(claims.filter(_ELIGIBLE))
    ).unionByName(skipped)


def _label_outcomes(claims: DataFrame, accepted: DataFrame) -> DataFrame:
    outcome_sql = """CASE
        WHEN probe_taken THEN 'known'
        WHEN location IS NULL THEN 'unknown_shelf'
        WHEN key_stored OR key_taken THEN 'duplicate'
        ELSE 'inserted'
    END AS outcome"""
    return first_wins.mark_taken(claims, accepted).selectExpr("turn.*", outcome_sql)


def _candidates(
    new_records: DataFrame, providers: ProviderData, shelves: DataFrame
) -> DataFrame:
    """Enrich new records with provider data and resolve their shelf locations."""
    return resolve_locations(enrich(new_records, providers), shelves).drop(
        *SOURCES, "work_olid", "shelf_label"
    )


def _build_claims(candidates: DataFrame, catalog_index: CatalogIndex) -> DataFrame:
    """Build each candidate's deduplication keys and flag whether its merged `key` is already in the catalogue."""
    claims = candidates.withColumn("key", text.book_key()).selectExpr(
        f"struct({', '.join(RECORD_KEY)}) AS turn",
        "probe",
        "key",
        "route = 'isbn' AS holds_probe",
        "location",
    )
    existing_keys = catalog_index.keys_among(claims.selectExpr("key AS probe")).toDF(
        "key"
    )
    return _flag_existing(claims, existing_keys, "key_stored")


def _flag_existing(df: DataFrame, keys: DataFrame, flag: str) -> DataFrame:
    return lookup_join(
        df, keys.distinct().selectExpr("*", f"true AS {flag}"), keys.columns
    ).fillna(False, [flag])


def _isbn_key() -> Column:
    """Return the ISBN key, prefixed to avoid collisions with `text.book_key` values, which start with a digit."""
    return F.expr("concat('isbn:', isbn)")
