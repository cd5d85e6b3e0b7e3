"""Jobs that ingest a library's raw source files into input tables."""

from pyspark.sql import SparkSession

from shelfwright.operators.quarantine import dump_rejects, export_rejects
from shelfwright.primitives.frames import union_all
from shelfwright.primitives.ordering import add_row_numbers
from shelfwright.primitives.scratch import materialize, scratch_scope
from shelfwright.schemas import INPUT_TABLES
from shelfwright.sources import openlibrary_dump
from shelfwright.sources.catalog import REJECTS
from shelfwright.sources.legacy_csv import validate_export, read_export
from shelfwright.sources.tables import get_input_table
from shelfwright.sources.versions import VersionedFolder


def load_legacy_exports(
    spark: SparkSession,
    editions_csv: str,
    titles_csv: str,
    input_dir: str,
    *,
    crlf: bool = False,
    separator: str = ",",
    encoding: str = "utf-8",
    quarantine: bool = False,
) -> VersionedFolder:
    """Load the legacy database's CSV exports, with LF line endings or CRLF if `crlf` is set.

    `encoding` is UTF-8 or a code page such as windows-1252. By default, a malformed row fails the load and nothing
    is committed. If `quarantine` is set, malformed rows go to `rejects` instead.
    """
    csv_paths = {"legacy_editions": editions_csv, "legacy_titles": titles_csv}
    dialect = "\r\n" if crlf else "\n", separator, encoding
    with scratch_scope(spark):
        if quarantine:
            checked_dfs = {
                name: materialize(validate_export(spark, name, path, *dialect))
                for name, path in csv_paths.items()
            }
            valid_dfs = {
                name: df.filter("reason IS NULL").to(INPUT_TABLES[name])
                for name, df in checked_dfs.items()
            }
            rejects = {REJECTS: union_all(map(export_rejects, checked_dfs.values()))}
        else:
            valid_dfs, rejects = {
                name: read_export(spark, name, path, *dialect)
                for name, path in csv_paths.items()
            }, {}
        tables = {get_input_table(name): df for name, df in valid_dfs.items()}
        return VersionedFolder(spark, input_dir).commit(replace=tables, append=rejects)


def load_manual_lists(
    spark: SparkSession, lists_dir: str, input_dir: str
) -> VersionedFolder:
    """Load a directory's YAML files into `manual_lists`, assigning IDs in file name order."""
    files_df = spark.read.text(lists_dir, wholetext=True, pathGlobFilter="*.{yaml,yml}")
    lists_df = files_df.selectExpr("_metadata.file_name", "value AS content")
    with scratch_scope(spark):
        numbered_df = add_row_numbers(lists_df, ["file_name"], "list_id")
        return VersionedFolder(spark, input_dir).commit(
            replace={get_input_table("manual_lists"): numbered_df}
        )


def load_openlibrary_dump(
    spark: SparkSession, dump_dir: str, input_dir: str
) -> VersionedFolder:
    """Load `works` and `work_editions` from Open Library's bulk dump, writing malformed lines to `rejects`.

    Decompress large dumps first: gzip is not splittable, so each file is read by a single task.
    """
    with scratch_scope(spark):
        dump_df = materialize(openlibrary_dump.read_dump(spark, dump_dir))
        with_authors_df = materialize(
            openlibrary_dump.with_author_names(
                openlibrary_dump.get_latest_records(dump_df)
            )
        )
        return VersionedFolder(spark, input_dir).commit(
            replace={
                get_input_table("works"): openlibrary_dump.to_works(with_authors_df),
                get_input_table("work_editions"): openlibrary_dump.to_work_editions(
                    with_authors_df
                ),
                REJECTS: dump_rejects(dump_df),
            }
        )
