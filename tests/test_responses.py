"""Tests for provider responses with malformed JSON or unexpected schemas. All bodies are synthetic."""

import json
import random

import pytest

from shelfwright.operators.responses import PROVIDERS, read_answers
from shelfwright.plans import imports
from shelfwright.sources.tables import InputTables
from tests.support import (
    SHELVES,
    edition,
    isbn10,
    make_openlibrary_hit,
    read_table,
    response,
    rows,
    title_row,
)

# Bodies with an unmatched closing bracket or brace.
UNBALANCED_JSON_BODIES = [
    '{"name":"A"}],"publishers":[{"name":"B"}',
    '{}],"closed":true} <html>',
    '{"KEY": {"title": "T", "identifiers": {}}}],"x":[',
    '{"items": [{"volumeInfo": {"title": "T", "industryIdentifiers": []}}]}],"x":[1',
    '1],"items":[{}',
    "{}, {}]}",
]


def parse_response_bodies(spark, tables, provider, bodies, *columns):
    responses = [
        response(n, provider, str(n), body.replace("KEY", f"ISBN:{n}"))
        for n, body in enumerate(bodies)
    ]
    parsed_df = read_answers(
        InputTables(spark, tables(provider_responses=responses)).provider_responses
    )
    return dict(
        zip(
            bodies,
            (row[1:] for row in rows(parsed_df, "response_id", "outcome", *columns)),
        )
    )


def test_body_must_be_exactly_one_complete_json_value(spark, tables):
    malformed = [
        "",
        " ",
        "{} {}",
        "{},",
        "{}}",
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\n"}',
    ]
    malformed += [
        '{"KEY": {"title": "T", "identifiers": {},}}',
        '{"items": [{"volumeInfo": {"title": tru}}]}',
    ]
    malformed += [
        '"cut at the front", "a": 1',
        '{}, "closed": true}',
        *UNBALANCED_JSON_BODIES,
    ]
    misses = [
        "{}",
        " {}\n",
        "[]",
        "null",
        "7",
        '"text"',
        '{"a": 1, "a": 2}',
        '{"KEY": null, "items": []}',
    ]
    misses += [
        '{"KEY": "gone", "items": {"volumeInfo": {}}}',
        '[{"KEY": {}, "items": [{"volumeInfo": {}}]}]',
    ]
    expected = dict.fromkeys(malformed, ("malformed",)) | dict.fromkeys(
        misses, ("miss",)
    )
    for provider in ("openlibrary", "google"):
        assert parse_response_bodies(spark, tables, provider, expected) == expected


def test_unbalanced_bodies_are_quarantined_and_produce_no_submissions(spark, tables):
    responses = [
        response(n, provider, isbn10(n // 2), UNBALANCED_JSON_BODIES[n // 2])
        for n, provider in enumerate(PROVIDERS * len(UNBALANCED_JSON_BODIES))
    ]
    editions = [
        edition(key, "Is", isbn10(key)) for key in range(len(UNBALANCED_JSON_BODIES))
    ]
    data_dir = tables(
        provider_responses=responses,
        legacy_editions=editions,
        legacy_titles=[title_row(1, "Is")],
        shelves=SHELVES,
    )
    assert rows(imports.quarantine_records(spark, data_dir), "stage", "reason") == [
        ("response", "malformed")
    ] * len(responses)
    assert rows(imports.build_submissions(spark, data_dir)) == []


@pytest.mark.parametrize("provider", PROVIDERS)
def test_validation_of_truncated_bodies_matches_strict_parser(
    spark, tables, sample_dirs, provider
):
    def is_json(text):
        try:
            json.loads(text, parse_constant=int)
        except ValueError:
            return False
        return True

    rng, fragments = random.Random(1), set()
    for row in read_table(sample_dirs["small"], "provider_responses"):
        body = row["body"] or ""
        boundaries = [
            0,
            len(body),
            *(
                offset + (char in "]}")
                for offset, char in enumerate(body)
                if char in '[]{}"'
            ),
        ]
        for start, end in (sorted(rng.sample(boundaries, 2)) for _ in range(10)):
            fragments |= {body[start:end], body[start:], body[:end]}
    actual = parse_response_bodies(spark, tables, provider, sorted(fragments))
    assert {
        fragment for fragment, (outcome,) in actual.items() if outcome != "malformed"
    } == set(filter(is_json, fragments))


def test_openlibrary_field_type_mismatch_does_not_affect_other_fields(spark, tables):
    fields = [
        '"authors": "Ida"',
        '"authors": ["Ida", {"name": "Bo"}]',
        '"cover": [{"title": "x"}]',
        '"subjects": {}',
    ]
    fields += [
        '"publishers": [["a"], {"title": "x"}]',
        '"description": {"value": "x"}',
        '"ebooks": ""',
    ]
    bodies = [
        f'{{"KEY": {{"title": "T", {field}, "identifiers": {{"lccn": [7]}}, "language": "da"}}}}'
        for field in fields
    ]
    actual = parse_response_bodies(
        spark, tables, "openlibrary", bodies, "title", "lccn", "language"
    )
    assert actual == dict.fromkeys(bodies, ("hit", "T", "7", "da"))


def test_identifiers_with_unexpected_schema_still_yield_hit(spark, tables):
    lccns = {
        "[]": "",
        '""': "",
        '{"oclc": "5", "lccn": ["7"]}': "7",
        '{"lccn": ["6"], "lccn": ["7", null]}': "7",
        '{"lccn": ["7"], "LCCN": null}': "",
    }
    expected = {
        f'{{"KEY": {{"title": "", "identifiers": {identifiers}}}}}': ("hit", lccn)
        for identifiers, lccn in lccns.items()
    }
    assert (
        parse_response_bodies(spark, tables, "openlibrary", expected, "lccn")
        == expected
    )


def test_only_first_google_volume_is_used(spark, tables):
    volume = (
        '{"volumeInfo": {"title": 1984, "authors": "Ida", "industryIdentifiers": []}}'
    )
    expected = {
        f'{{"items": [{volume}, "junk"]}}': ("hit", "1984"),
        f'{{"items": [{{}}, {volume}]}}': ("miss", ""),
        '{"items": [{"volumeInfo": {}}]}': ("no_title", ""),
        '{"items": [{"volumeInfo": {"title": "T", "industryidentifiers": []}}]}': (
            "no_identifiers",
            "T",
        ),
    }
    assert parse_response_bodies(spark, tables, "google", expected, "title") == expected


def test_selects_latest_successful_response_with_ties_broken_by_highest_id(
    spark, tables
):
    minute_by_id = {1: 5, 2: 5, 3: 4}
    responses = [
        response(
            response_id,
            "openlibrary",
            "k",
            make_openlibrary_hit(0, "k", title=str(response_id))["body"],
            "Isbn",
            minute=minute,
        )
        for response_id, minute in minute_by_id.items()
    ]
    responses.append(response(4, "openlibrary", "k", "{}", status=503, minute=9))
    parsed_df = read_answers(
        InputTables(spark, tables(provider_responses=responses)).provider_responses
    )
    assert rows(parsed_df, "key_type", "response_id", "title") == [("ISBN", 2, "2")]
