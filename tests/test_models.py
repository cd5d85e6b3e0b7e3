"""The three models, judged on held-out rows. The place names and authors built here are made up."""

import random
import string
from collections import Counter

import pytest

from shelfwright.jobs import models
from shelfwright.jobs.catalog import adopt_catalog
from shelfwright.operators import search
from shelfwright.operators.works import title_forms, work_forms
from shelfwright.plans import curation, works
from shelfwright.sources.tables import InputTables
from tests.support import (
    GUIDE_CATEGORY,
    SHELF_IDS,
    SHELVES,
    edition,
    isbn10,
    make_openlibrary_hit,
    read_table,
    rows,
    run_reference_sql,
    title_row,
)

EDGE_CASE_TITLES = [None, "", "?!", "山の道", "x" * 5000]


def make_random_word(seed):
    return "".join(random.Random(seed).choices(string.ascii_lowercase, k=9)).title()


def assert_beats_baseline(written):
    predictions = rows(
        written.read(models.PREDICTIONS), "split", "label", "predicted", "confidence"
    )
    trained = Counter(label for split, label, *_ in predictions if split == "train")
    tested = [
        (label, predicted)
        for split, label, predicted, _ in predictions
        if split == "test"
    ]
    accuracy = sum(label == predicted for label, predicted in tested) / len(tested)
    baseline = sum(label == trained.most_common(1)[0][0] for label, _ in tested) / len(
        tested
    )
    assert rows(written.read(models.REPORT)) == [
        (trained.total(), len(tested), accuracy, baseline)
    ]
    assert accuracy >= baseline + 0.25
    assert all(
        predicted in trained and 0 <= confidence <= 1
        for *_, predicted, confidence in predictions
    )


def test_regions_are_learnt(spark, sample_dirs, folder):
    assert_beats_baseline(
        models.predict_regions(spark, sample_dirs["medium"], folder("out"))
    )


def test_shelves_are_learnt(spark, sample_dirs, folder):
    catalog = adopt_catalog(spark, sample_dirs["medium"], folder("catalog"))
    assert_beats_baseline(models.suggest_shelves(spark, catalog.root, folder("out")))


def test_a_place_name_ending_gives_the_region(spark, tables):
    places = [("breen", "Norge"), ("himal", "Asien"), ("horn", "Schweiz")] * 20
    titles = [
        title_row(
            key,
            f"Ruter på {make_random_word(key)}{ending}",
            category=GUIDE_CATEGORY,
            land=region if key < 51 else None,
        )
        for key, (ending, region) in enumerate(places)
    ]
    titles += [
        title_row(key, odd, None, category=GUIDE_CATEGORY, land="Andre")
        for key, odd in enumerate(EDGE_CASE_TITLES, 101)
    ]
    predictions = curation.predict_missing_regions(spark, tables(legacy_titles=titles))
    assert rows(predictions, "title_key", "predicted_region")[:60] == list(
        enumerate(region for _, region in places)
    )


def test_short_place_names_authors_and_languages_tell_the_region_too(spark, tables):
    kinds = [
        ("Ruter i Norge", None, None, "Norge"),
        ("Ruter i Nepal", None, None, "Asien"),
        ("Ruter i Wallis", None, None, "Schweiz"),
        ("Ruter i Tirol", None, None, "Østrig"),
        ("Ruter", "Dal, Bo", None, "Sverige"),
        ("Ruter", None, "Fransk", "Frankrig"),
    ] * 20
    titles = [
        title_row(
            key, title, author, category=GUIDE_CATEGORY, sprog=language, land=region
        )
        for key, (title, author, language, region) in enumerate(kinds)
    ]
    predictions = curation.predict_missing_regions(spark, tables(legacy_titles=titles))
    assert rows(predictions, "title_key", "predicted_region") == list(
        enumerate(region for *_, region in kinds)
    )


def test_subjects_give_the_shelf_of_books_that_have_none(spark, tables):
    kinds = [("Mystery stories", "3"), ("First aid", "4")] * 20
    unshelved = {1: None, 2: 999, 3: SHELF_IDS["2.21"]}
    books = [
        {
            "id": n,
            "title": EDGE_CASE_TITLES[n % 7 % 5],
            "subjects": subject,
            "location": unshelved.get(n, SHELF_IDS[label]),
        }
        for n, (subject, label) in enumerate(kinds)
    ]
    suggestions = curation.suggest_book_shelves(
        spark, tables(books=books, shelves=SHELVES)
    )
    assert rows(suggestions, "id", "predicted_label") == list(
        enumerate(label for _, label in kinds)
    )
    assert rows(suggestions.filter("split = 'unlabelled'"), "id") == [(1,), (2,), (3,)]


def test_matching_learns_to_forgive_typos_and_to_tell_namesakes_apart(spark, tables):
    titles, offered, answers = [], [], []
    for key in range(80):
        title = f"A guide to {make_random_word(key)} by ski"
        author = f"Ida {make_random_word(key + 100)}"
        typed = title.replace(" by", "x by") if key % 2 else title
        titles.append(title_row(key, title, author))
        offered.append({"work_olid": f"OL{key}M", "title": typed, "authors": [author]})
        offered.append(
            {
                "work_olid": f"OL0{key}M",
                "title": title,
                "authors": [f"Bo {make_random_word(key + 200)}"],
            }
        )
        answers.append(
            make_openlibrary_hit(
                key,
                isbn10(key),
                title=title,
                identifiers={"openlibrary": [f"OL{key}M"]},
            )
        )
    editions = [
        edition(row["title_key"], row["titel"], isbn10(row["title_key"]))
        for row in titles
    ]
    titles += [
        title_row(key, odd, None) for key, odd in enumerate(EDGE_CASE_TITLES, 100)
    ]
    data = tables(
        legacy_titles=titles,
        legacy_editions=editions,
        works=offered,
        provider_responses=answers,
    )
    expected = [(key, f"OL{key}M") for key in range(80)] + [
        (key, None) for key in range(100, 105)
    ]
    assert (
        rows(works.learn_work_matching(spark, data), "title_key", "work_olid")
        == expected
    )


def test_the_matcher_sees_every_work_that_passes_a_threshold(spark, tables):
    namesakes = [
        {
            "work_olid": f"OL{n:02}W",
            "title": "Vandringen",
            "authors": [make_random_word(n)],
        }
        for n in range(12)
    ]
    titles = [title_row(1, "Vandring"), title_row(2, "Vandringen", None)]
    given = InputTables(spark, tables(legacy_titles=titles, works=namesakes))
    asked = title_forms(given.legacy_titles)
    offered = work_forms(given.works)
    searches = {
        1: search.search_by_trigrams(asked, offered),
        2: search.search_by_words(asked, offered, min_score=0.01),
    }
    for key, found in searches.items():
        pairs = (
            found.leaders.select("query", "group")
            .join(found.members, "group")
            .drop("group")
            .distinct()
        )
        passing = found.judge(pairs).filter("score > 0")
        assert rows(passing, "query", "work_olid") == [
            (key, work["work_olid"]) for work in namesakes
        ]


def test_held_out_labels_never_reach_the_model(spark, tables):
    others = [
        title_row(5, "Fjeld", category=GUIDE_CATEGORY, land="Norge"),
        title_row(7, "Fjeld", category=GUIDE_CATEGORY, land="?"),
    ]
    untrained = curation.predict_missing_regions(spark, tables(legacy_titles=others))
    assert rows(untrained) == [(5, "test", None, None), (7, "unlabelled", None, None)]
    example = title_row(-1, None, None, category=GUIDE_CATEGORY, land="Asien")
    trained = curation.predict_missing_regions(
        spark, tables(legacy_titles=[example, *others])
    )
    assert rows(trained) == [
        (-1, "train", "Asien", 1),
        (5, "test", "Asien", 1),
        (7, "unlabelled", "Asien", 1),
    ]


def test_learnt_matching_finds_more_than_the_exact_search_and_is_precise(
    spark, sample_dirs, folder
):
    data = sample_dirs["large"]
    written = models.learn_work_matching(spark, data, folder("out"))
    links = {
        tuple(link.values())
        for link in run_reference_sql("linked_works", data).to_pylist()
    }
    tested = rows(
        written.read(models.PREDICTIONS).filter("split = 'test'"),
        "title_key",
        "work_olid",
    )
    assert {key for key, _ in tested} == {key for key, _ in links if key % 5 == 0}

    right = len(links.intersection(tested))
    chosen = sum(work is not None for _, work in tested)
    exact, model = rows(written.read(models.REPORT), "method", "precision", "recall")
    assert model == ("model", right / chosen, right / len(tested))
    assert model[1] >= 0.9
    assert model[2] > exact[2]


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (works.learn_work_matching, "legacy_titles"),
        (curation.suggest_book_shelves, "books"),
    ],
)
def test_models_answer_for_every_awkward_row(spark, awkward_dir, query, table):
    answers = rows(query(spark, awkward_dir))
    assert [row[0] for row in answers] == sorted(
        next(iter(row.values())) for row in read_table(awkward_dir, table)
    )
    assert all(
        (choice is None) == (score is None) and 0 <= (score or 0) <= 1
        for *_, choice, score in answers
    )
