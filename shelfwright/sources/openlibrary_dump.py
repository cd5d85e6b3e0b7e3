"""Reader for Open Library's bulk dump: unordered, tab-separated lines of type, key, revision, timestamp and JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.functions import strict_json
from shelfwright.primitives.frames import evaluate_once, first_per_group, lookup_join
from shelfwright.primitives.ordering import add_group_row_numbers

# Supported record types and their key prefixes.
WORK = "/type/work"
EDITION = "/type/edition"
AUTHOR = "/type/author"
KEY_PREFIXES = {WORK: "/works/", EDITION: "/books/", AUTHOR: "/authors/"}

# Shared by all three types. Works reference an author as `{"author": {"key": ...}}`, editions as `{"key": ...}`.
_RECORD_SCHEMA = """struct<
    key string, name string, title string, subtitle string, publish_date string, publishers array<string>,
    authors array<struct<key string, author struct<key string>>>, works array<struct<key string>>
>"""


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Return a row per work, edition or author line, plus malformed lines with a `reason` and their `raw` text.

    The key in the JSON record takes precedence over the line's key. JSON fields of the wrong type are read as missing.
    """
    lines = spark.read.text(path, lineSep="\n").filter(F.col("value").rlike(r"\S"))
    fields = evaluate_once(lines, fields=F.split("value", "\t", 5)).selectExpr(
        "value",
        "get(fields, 0) AS type",
        "get(fields, 1) AS key",
        "get(fields, 2) AS number",
        "get(fields, 4) AS json",
    )
    is_valid_line = F.isnotnull("json") & F.col("type").startswith("/type/")
    record = F.coalesce(
        strict_json.parse("json", _RECORD_SCHEMA, '{"key":"%s"}')[0],
        F.when(
            strict_json.parse("json").isNotNull() & F.col("json").rlike(r"^\s*\{"),
            F.from_json("json", _RECORD_SCHEMA),
        ),
    )
    parsed = evaluate_once(
        fields.filter(F.col("type").isin(*KEY_PREFIXES) | ~is_valid_line), record=record
    )

    key = F.coalesce("record.key", "key")
    revision = F.col("number").try_cast("bigint")
    prefix = F.coalesce(
        *(
            F.when(F.col("type") == record_type, key_prefix)
            for record_type, key_prefix in KEY_PREFIXES.items()
        )
    )
    reason = (
        F.when(~is_valid_line, "bad_line")
        .when(F.isnull("record"), "bad_json")
        .when(~key.startswith(prefix), "bad_key")
        .when(revision.isNull(), "bad_revision")
    )
    return parsed.select(
        "type",
        F.substr(key, F.length(prefix) + 1).alias("id"),
        revision.alias("revision"),
        *(f"record.{name}" for name in ("name", "title", "subtitle", "publish_date")),
        F.expr("coalesce(array_compact(record.publishers), array()) AS publishers"),
        F.expr(
            f"{_extract_ids_sql('transform(record.authors, a -> coalesce(a.author.key, a.key))', AUTHOR)} AS author_ids"
        ),
        F.expr(
            f"array_distinct({_extract_ids_sql('record.works.key', WORK)}) AS work_ids"
        ),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("value")).alias("raw"),
    )


def get_latest_records(lines: DataFrame) -> DataFrame:
    """Return the highest revision of each record, ignoring malformed lines."""
    valid_lines = lines.filter("reason IS NULL").selectExpr(
        "* EXCEPT (revision, reason, raw)", "-revision AS age"
    )
    return first_per_group(valid_lines, ["id", "type"], ["age"]).drop("age")


def with_author_names(records: DataFrame) -> DataFrame:
    """Return works and editions with an `authors` array of names in listed order. Authors with no record are omitted."""
    author_names = (
        records.filter(F.col("type") == AUTHOR)
        .selectExpr("id AS author_id", "name")
        .dropna()
    )
    author_refs = records.selectExpr(
        "type", "id", "posexplode(author_ids) AS (place, author_id)"
    )
    authors_by_record = (
        lookup_join(author_refs, author_names, "author_id", "inner")
        .groupBy("id", "type")
        .agg(F.expr("sort_array(collect_list((place, name))).name AS authors"))
    )
    enriched = (
        records.filter(F.col("type") != AUTHOR)
        .drop("name", "author_ids")
        .join(authors_by_record, ["id", "type"], "left")
    )
    return enriched.withColumn("authors", F.coalesce("authors", F.array()))


def to_works(records: DataFrame) -> DataFrame:
    """Build the `works` table. Editions that reference no work are included as standalone searchable records."""
    works = records.filter(F.col("type") == WORK)
    orphan_editions = records.filter(
        (F.col("type") == EDITION) & (F.size("work_ids") == 0)
    ).join(works, "id", "left_anti")
    return works.unionByName(orphan_editions).selectExpr(
        "id AS work_olid", "title", "authors"
    )


def to_work_editions(records: DataFrame) -> DataFrame:
    """Build the `work_editions` table. The dump is unordered, so each work's editions are numbered by id, oldest first."""
    authors_expr = (
        "transform(authors, author -> named_struct('name', author)) AS authors"
    )
    edition_expr = f"struct(title, subtitle, publish_date, {authors_expr}, publishers)"
    work_editions = records.filter(F.col("type") == EDITION).selectExpr(
        "explode(work_ids) AS work_olid",
        "id AS edition_olid",
        "length(id) AS digits",
        f"{edition_expr} AS edition",
    )
    numbered = add_group_row_numbers(
        work_editions, ["work_olid"], ["digits", "edition_olid"], "number"
    )
    return numbered.selectExpr(
        "work_olid", "number - 1 AS pos", "edition_olid", "edition"
    )


def _extract_ids_sql(keys_expr: str, record_type: str) -> str:
    prefix = KEY_PREFIXES[record_type]
    ids_expr = f"transform(filter({keys_expr}, key -> startswith(key, '{prefix}')), key -> substr(key, {len(prefix) + 1}))"
    return f"coalesce({ids_expr}, array())"
