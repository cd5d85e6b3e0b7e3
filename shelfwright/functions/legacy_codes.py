"""Decode the legacy language, category and region columns using exact-match lookups."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwright.codes import CodeLists


def decode_language(name: str, codes: CodeLists) -> Column:
    """Return the English name of a language, or '' if it is missing or unknown."""
    return F.coalesce(_lookup_code(name, codes.languages), F.lit(""))


def shelf_label(category: str, region: str, codes: CodeLists) -> Column:
    """Look up the shelf label by category, or by region for guidebooks. Return null if that code is unknown."""
    return (
        F.when(~_is_guide(category, codes), _lookup_code(category, codes.categories))
        .when(F.isnull(region), codes.no_region_label)
        .otherwise(_lookup_code(region, codes.region_labels))
    )


def shelf_error(label: str, category: str, codes: CodeLists) -> Column:
    """Return the error code for a failed `shelf_label` lookup, or null if it succeeded."""
    reason = F.when(_is_guide(category, codes), "unknown_region").otherwise(
        "unknown_category"
    )
    return F.when(F.isnull(label), reason)


def _is_guide(category: str, codes: CodeLists) -> Column:
    return F.col(category).eqNullSafe(codes.guide_category)


def _lookup_code(column: str, table: Mapping[str, str]) -> Column:
    # The optimiser constant-folds the parsed JSON into a map literal.
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(dict(table))), "map<string, string>"), column
    )
