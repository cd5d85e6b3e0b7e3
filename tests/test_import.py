"""Tests for the import and maintenance cycle, using a synthetic library small enough to verify by hand."""

import json
from pathlib import Path

import pytest

from shelfwright.codes import CodeLists
from shelfwright.jobs import catalog as catalog_jobs
from shelfwright.jobs import cycle, fetch, imports, loading
from shelfwright.plans import imports as queries
from shelfwright.schemas import INPUT_TABLES
from shelfwright.sources.catalog import ORIGINS, REJECTS, Catalog
from shelfwright.sources.tables import InputTables
from shelfwright.streaming.catalog import follow_editions
from tests.support import (
    GUIDE_CATEGORY,
    SHELF_IDS,
    SHELVES,
    to_multiset,
    edition,
    make_google_hit,
    isbn10,
    isbn13,
    make_openlibrary_hit,
    read_table,
    response,
    rows,
    make_scan_event,
    title_row,
    write_tables,
)


@pytest.fixture(scope="module")
def library(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("library"),
        shelves=[shelf for shelf in SHELVES if shelf["label_name"] != "2.18"],
        books=[{"id": 10, "isbn": isbn10(9), "title": "Stored", "authors": "Ida Berg"}],
        legacy_titles=[
            title_row(1, "Is", "Berg, Ida & Dal, Bo", sprog="Dansk"),
            title_row(2, "Sne", category=GUIDE_CATEGORY, land="Storbritanien"),
            title_row(3, "Uden nummer!"),
            title_row(4, "Stored"),
            title_row(5, "Atlantis", category=GUIDE_CATEGORY, land="Atlantis"),
            title_row(6, "Balkan", category=GUIDE_CATEGORY, land="Balkan"),
            title_row(7, "Bræ"),
        ],
        legacy_editions=[
            edition(1, "Is", isbn10(1), sideantal="212", forlag="Gammelt Forlag"),
            edition(2, "Sne", isbn10(2)),
            edition(3, "Sne", isbn10(3)),
            edition(4, "Bræ", isbn10(3)),
            edition(5, "Uden nummer!"),
            edition(6, "Stored", isbn10(9)),
            edition(7, "Atlantis"),
            edition(8, "Balkan", isbn10(8)),
        ],
        works=[
            {"work_olid": "OL1W", "title": "uden  nummer", "authors": ["IDA BERG"]},
            {"work_olid": "OL2A", "title": "An author"},
        ],
        work_editions=[
            {"work_olid": "OL1W", "pos": pos, "edition_olid": f"OL{pos}M"}
            for pos in (1, 2, 3)
        ],
        provider_responses=[
            make_openlibrary_hit(
                1, isbn10(1), title="Ice : a guide", subtitle="North", publishers=[]
            ),
            response(2, "openlibrary", isbn10(1), None, status=503),
            make_google_hit(
                3, isbn10(1), title="Ice", publisher='"Fjeld"', pageCount=None
            ),
            response(4, "google", isbn10(2), "<html>"),
            make_openlibrary_hit(
                5,
                "OL1M",
                "OLID",
                title="Old",
                publishers=[{"name": "P"}],
                identifiers={"lccn": ["1"]},
            ),
            make_openlibrary_hit(
                6, "OL2M", "olid", title="No number", identifiers={"OCLC": ["2"]}
            ),
        ],
        scan_events=[
            make_scan_event(1, isbn13(1), "n"),
            make_scan_event(2, isbn13(2), "c", "2.18"),
            make_scan_event(3, isbn13(77), shelf="5"),
        ],
    )


@pytest.fixture(scope="module")
def imported(spark, library, tmp_path_factory):
    root = catalog_jobs.adopt_catalog(
        spark, library, str(tmp_path_factory.mktemp("catalog"))
    ).root
    return imports.import_catalog(spark, library, root)


def test_sources_are_merged_field_by_field(imported):
    columns = (
        "id",
        "title",
        "authors",
        "publisher",
        "number_of_pages",
        "language",
        "lccn",
        "oclc",
    )
    assert rows(imported.books().filter("id IN (11, 14)"), *columns) == [
        (
            11,
            "Ice: a guide - North",
            "Ida Berg; Bo Dal",
            "Fjeld",
            "212",
            "Danish",
            "",
            "",
        ),
        (14, "No number", "Ida Berg", "", "", "", "1", "2"),
    ]


def test_skipped_record_does_not_block_later_record_with_same_isbn(imported):
    assert rows(imported.read(ORIGINS)) == [
        (11, 1, 1, "openlibrary"),
        (12, 2, 2, "legacy"),
        (13, 4, 7, "legacy"),
        (14, 5, 3, "openlibrary"),
    ]
    assert rows(imported.books().filter("id = 12"), "location") == [
        (SHELF_IDS["2.10"],)
    ]


def test_unmappable_input_is_quarantined_with_its_raw_values(imported):
    rejects = rows(imported.rejects())
    assert [reject[:3] for reject in rejects] == [
        ("legacy", "7/5", "unknown_region"),
        ("legacy", "8/6", "unknown_shelf"),
        ("response", "4", "malformed"),
        ("work", "OL2A", "bad_olid"),
    ]
    assert json.loads(rejects[0][3])["land"] == "Atlantis"
    assert rejects[2][3] == "<html>"


def test_import_is_idempotent_and_preserves_previous_version(spark, library, imported):
    reimported = imports.import_catalog(spark, library, imported.root)
    assert to_multiset(reimported.books()) == to_multiset(imported.books())
    assert to_multiset(reimported.rejects()) == to_multiset(imported.rejects())
    assert rows(Catalog(spark, imported.root, 1).books(), "id") == [(10,)]


def test_supports_custom_code_lists(spark, tables, folder):
    codes = CodeLists({"nl": "Dutch"}, {"Maps": "M"}, ["Coast"], guide_category="Maps")
    titles = [
        title_row(1, "Duinen", category="Maps", land="Coast", sprog="nl"),
        title_row(2, "Duinen"),
    ]
    data_dir = tables(legacy_titles=titles, legacy_editions=[edition(1, "Duinen")])
    cleaned = imports.clean_legacy_tables(spark, data_dir, folder("out"), codes=codes)
    assert rows(
        cleaned.read(imports.RECORDS), "title_key", "language", "shelf_label"
    ) == [(1, "Dutch", "M.0")]
    shelves_df = catalog_jobs.init_catalog(
        spark, folder("catalog"), codes=codes
    ).shelves()
    assert rows(shelves_df) == [(1, "M", "Maps"), (2, "M.0", "Coast"), (3, "M.1", None)]


def test_all_legacy_title_jobs_accept_custom_code_lists(spark, tables, folder):
    options = {"codes": CodeLists({}, {"Maps": "M"}, ["Coast"], guide_category="Maps")}
    data_dir = tables(
        shelves=[{"id": 2, "label_name": "M.0"}],
        legacy_titles=[title_row(1, "Duinen", category="Maps", land="Coast")],
        legacy_editions=[edition(1, "Duinen")],
    )
    streaming_root = catalog_jobs.adopt_catalog(spark, data_dir, folder("live")).root
    follow_editions(
        spark,
        f"{data_dir}/legacy_editions.parquet",
        data_dir,
        streaming_root,
        folder("state"),
        **options,
    ).awaitTermination()
    for catalog in (
        Catalog(spark, streaming_root),
        cycle.maintain_catalog(spark, data_dir, folder("catalog"), **options),
    ):
        assert (
            rows(catalog.books(), "title", "location"),
            rows(catalog.rejects()),
        ) == ([("Duinen", 2)], [])
    assert (
        imports.quarantine_records(spark, data_dir, folder("rejects"), **options)
        .read(REJECTS)
        .isEmpty()
    )
    assert (
        imports.write_import_audit(spark, data_dir, folder("audit"), **options)
        .read(imports.AUDIT)
        .count()
        == 4
    )
    assert (
        imports.write_submissions(spark, data_dir, folder("feed"), **options)
        .read(imports.SUBMISSIONS)
        .count()
        == 1
    )


def test_versions_are_unchanged_when_input_is_overwritten(
    spark, library, tables, folder
):
    data_dir = tables(**{name: read_table(library, name) for name in INPUT_TABLES})
    latest_version = cycle.maintain_catalog(spark, data_dir, folder("catalog")).version
    fetch.fetch_responses(
        spark,
        data_dir,
        folder("fetched"),
        service=lambda *_: (200, "{}", None),
        calls_per_second=1e9,
    )

    def snapshot_outputs():
        catalogs = [
            Catalog(spark, folder("catalog"), version)
            for version in range(1, latest_version + 1)
        ]
        fetched_dfs = [
            InputTables(spark, folder("fetched")).read(name)
            for name in ("provider_responses", "books", "works")
        ]
        return [
            to_multiset(df)
            for df in (
                *(catalog.books() for catalog in catalogs),
                catalogs[0].shelves(),
                *fetched_dfs,
            )
        ]

    before = snapshot_outputs()
    write_tables(data_dir, books=[{"id": 11, "title": "The next export"}])
    assert all(before) and snapshot_outputs() == before


def test_provider_data_is_built_only_for_requested_records(spark, library):
    inputs = InputTables(spark, library)
    responses = imports.load_provider_responses(inputs)
    records_df = imports.load_routed_records(inputs)
    for predicate, expected_keys in [
        ("edition_key = 1", [(isbn10(1),)]),
        ("edition_key = 5", [("OL1W",)]),
        ("false", []),
    ]:
        assert (
            rows(
                imports.build_provider_data(
                    inputs, responses, records_df.filter(predicate)
                ).records,
                "provider_key",
            )
            == expected_keys
        )


def test_audit_is_partitioned_by_bucket_and_replaced_on_rerun(
    spark, library, tables, folder
):
    first = imports.write_import_audit(spark, library, folder("audit"))
    buckets = {
        path.name.removeprefix("bucket=")
        for path in Path(first.paths(imports.AUDIT)[0]).glob("bucket=*")
    }
    assert buckets == {"merged", "legacy", "openlibrary", "google", "isbn", "no_isbn"}
    small_data_dir = tables(
        legacy_editions=[edition(1, "Alene")], legacy_titles=[title_row(1, "Alene")]
    )
    second = imports.write_import_audit(spark, small_data_dir, folder("audit"))
    assert rows(second.read(imports.AUDIT), "bucket") == [
        ("legacy",),
        ("merged",),
        ("no_isbn",),
        ("not_online",),
    ]


def test_only_confirmed_misses_are_submitted_as_json_lines(spark, tables, folder):
    data_dir = tables(
        legacy_editions=[edition(key, "Is", isbn10(key // 2)) for key in range(6)],
        legacy_titles=[title_row(1, "Is", "Berg, Ida og Bo Dal")],
        provider_responses=[
            response(1, "openlibrary", isbn10(0), "{}"),
            response(2, "openlibrary", isbn10(1), "{}", status=500),
        ],
    )
    store = imports.write_submissions(spark, data_dir, folder("feed"))
    files = Path(store.paths(imports.SUBMISSIONS)[0]).glob("*.json")
    (book,) = [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]
    assert (book["edition_key"], book["authors"], book["id_type"]) == (
        0,
        ["Ida Berg", "Bo Dal"],
        "isbn_10",
    )


def test_maintenance_cycle_resumes_at_first_unfinished_job(
    spark, library, folder, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(cycle, "backfill_isbns", raise_interrupted)
        cycle.maintain_catalog(spark, library, folder("catalog"))
    with monkeypatch.context() as patch:
        patch.setattr(cycle, "import_catalog", raise_interrupted)
        catalog = cycle.maintain_catalog(spark, library, folder("catalog"))
    rerun = cycle.maintain_catalog(spark, library, folder("catalog"))

    new_shelf_id = len(SHELVES) + 1
    assert (catalog.version, rerun.version) == (5, 9)
    assert (to_multiset(rerun.books()), to_multiset(rerun.register())) == (
        to_multiset(catalog.books()),
        to_multiset(catalog.register()),
    )
    assert rows(
        catalog.books().filter("id IN (11, 12, 15)"),
        "id",
        "isbn_13",
        "location",
        "in_lib",
    ) == [
        (11, isbn13(1), SHELF_IDS["3"], 0),
        (12, isbn13(2), new_shelf_id, None),
        (15, isbn13(8), new_shelf_id, None),
    ]
    assert rows(catalog.register()) == [(isbn13(77), SHELF_IDS["5"], 3)]


def test_bootstraps_catalog_from_two_csv_exports(spark, tmp_path, folder):
    editions_csv = (
        f"edition_key,Titel,ISBN-nr,Forlag,Årstal,Sideantal\n1,Is,{isbn10(1)},,1975,\n"
    )
    titles_csv = 'title_key,Titel,Forfatter,Sprog,Beskrivelse,Land\n1,Is,"Berg, Ida",Dansk,Fiktion,\n'
    (tmp_path / "editions.csv").write_text(editions_csv, encoding="utf-8")
    (tmp_path / "titles.csv").write_text(titles_csv, encoding="utf-8")
    loading.load_legacy_exports(
        spark, folder("editions.csv"), folder("titles.csv"), folder("input")
    )
    catalog = cycle.maintain_catalog(spark, folder("input"), folder("catalog"))
    assert rows(catalog.books(), "id", "isbn_13", "authors", "location") == [
        (1, isbn13(1), "Ida Berg", SHELF_IDS["3"])
    ]
