"""Queries on Open Library's works and editions."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.jobs import models
from shelfwright.operators import books, search, works
from shelfwright.operators.responses import read_answers
from shelfwright.plans.trial import create_scratch_dir
from shelfwright.sources.tables import InputTables


def match_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each legacy title to at most one work by title and primary author."""
    tables = InputTables(spark, data_dir)
    return works.match_works(tables.legacy_titles, tables.works).select(
        "title_key", "work_olid", "candidates"
    )


def rank_search_results(
    spark: SparkSession,
    data_dir: str,
    top: int = 5,
    min_score: float = search.MIN_SCORE,
) -> DataFrame:
    """Return up to `top` works scoring at least `min_score` for each legacy title and author, ranked best first.

    Scores range from 0 to 1. Titles with no qualifying match are kept with a null work.
    """
    tables = InputTables(spark, data_dir)
    title_forms = works.title_forms(tables.legacy_titles)
    work_forms = works.work_forms(tables.works)
    return search.rank_search_results(title_forms, work_forms, top, min_score)


def fuzzy_match_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a work by title similarity for legacy titles that have no exact match."""
    tables = InputTables(spark, data_dir)
    return search.fuzzy_match_works(
        works.title_forms(tables.legacy_titles), works.work_forms(tables.works)
    )


def learn_work_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each legacy title's work using a model trained on ISBN-confirmed matches."""
    return models.learn_work_matching(spark, data_dir, create_scratch_dir(spark)).read(
        models.PREDICTIONS
    )


def expand_work_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the editions to look up for each search result."""
    tables = InputTables(spark, data_dir)
    return works.expand_work_editions(tables.works, tables.work_editions)


def fold_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Open Library edition records into one record per work."""
    openlibrary_responses = read_answers(
        InputTables(spark, data_dir).provider_responses, ["openlibrary"]
    )
    return works.fold_editions(
        expand_work_editions(spark, data_dir), openlibrary_responses
    )


def summarize_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, publish date, authors and publishers for each edition of a work."""
    return works.summarize_editions(InputTables(spark, data_dir).work_editions)


def compose_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct edition title and subtitle with the combined title used in the catalog."""
    return works.compose_titles(InputTables(spark, data_dir).work_editions)


def extract_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct edition publish date with the year extracted by each provider's rule."""
    return works.extract_years(InputTables(spark, data_dir).work_editions)


def flatten_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edition summaries with array columns serialized for the catalog and CSV files."""
    return books.flatten_lists(summarize_editions(spark, data_dir))


def group_books_by_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edition and book counts for each work in the library's holdings."""
    tables = InputTables(spark, data_dir)
    return works.group_books_by_work(tables.books, tables.work_editions, tables.works)
