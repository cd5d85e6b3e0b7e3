"""Jobs that train a model and write its `predictions` and a holdout evaluation `report`."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfwright.codes import STANDARD_CODES, CodeLists
from shelfwright.operators import classifiers, work_matcher, works
from shelfwright.operators.responses import read_answers
from shelfwright.primitives.scratch import materialize, materialize_all, scratch_scope
from shelfwright.sources.catalog import Catalog
from shelfwright.sources.tables import InputTables
from shelfwright.sources.versions import Table, VersionedFolder

log = logging.getLogger(__name__)

PREDICTIONS = Table("predictions")
REPORT = Table("report")


def predict_regions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    codes: CodeLists = STANDARD_CODES
) -> VersionedFolder:
    """Predict a region for every legacy guide and report accuracy against the baseline."""
    with scratch_scope(spark):
        predictions_df = classifiers.predict_missing_regions(
            InputTables(spark, input_dir).legacy_titles, codes
        )
        return _write_results(
            output_dir, predictions_df, classifiers.accuracy_report(predictions_df)
        )


def suggest_shelves(
    spark: SparkSession,
    catalog_dir: str,
    output_dir: str,
    *,
    codes: CodeLists = STANDARD_CODES
) -> VersionedFolder:
    """Suggest a shelf for every book in the catalog and report accuracy against the baseline."""
    catalog = Catalog.existing(spark, catalog_dir)
    with scratch_scope(spark):
        predictions_df = classifiers.suggest_book_shelves(
            catalog.books(), catalog.shelves(), codes
        )
        return _write_results(
            output_dir, predictions_df, classifiers.accuracy_report(predictions_df)
        )


def learn_work_matching(
    spark: SparkSession, input_dir: str, output_dir: str
) -> VersionedFolder:
    """Train a model to match legacy titles to works, and report precision and recall against exact matching."""
    tables = InputTables(spark, input_dir)
    responses_df = read_answers(tables.provider_responses, ["openlibrary"])
    editions_df = works.expand_work_editions(tables.works, tables.work_editions)
    with scratch_scope(spark):
        title_forms_df, work_forms_df, links_df = materialize_all(
            works.title_forms(tables.legacy_titles),
            works.work_forms(tables.works),
            work_matcher.get_confirmed_links(
                tables.legacy_editions, responses_df, editions_df
            ),
        )
        exact_df = materialize(works.match_forms(title_forms_df, work_forms_df))
        predictions_df = materialize(
            work_matcher.train_and_match_works(
                tables.legacy_titles, title_forms_df, work_forms_df, links_df, exact_df
            )
        )
        report_df = work_matcher.matching_report(predictions_df, exact_df, links_df)
        return _write_results(output_dir, predictions_df.drop("titel"), report_df)


def _write_results(
    output_dir: str, predictions_df: DataFrame, report_df: DataFrame
) -> VersionedFolder:
    folder = VersionedFolder(predictions_df.sparkSession, output_dir)
    folder.commit(replace={PREDICTIONS: predictions_df, REPORT: report_df})
    # Safe to collect: the report has only one row per evaluated method.
    for row in folder.read(REPORT).collect():
        log.info("On held-out rows: %s", row.asDict())
    return folder
