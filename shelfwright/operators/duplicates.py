"""Detect and merge duplicate books that the exact match on title and authors misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import text
from shelfwright.operators.isbns import with_isbn13
from shelfwright.primitives.components import connected_components, build_star_edges
from shelfwright.primitives.frames import lookup_join
from shelfwright.primitives.scratch import materialize
from shelfwright.primitives.similarity import find_similarity_edges, find_similar_pairs
from shelfwright.schemas import (
    BOOK_COLUMNS,
    BOOK_TEXT_COLUMNS,
    EXTERNAL_ID_COLUMNS,
    ISBN_COLUMNS,
)

# Books with the same text are paired in tiles of roughly TILE_SIDE x TILE_SIDE ids.
TILE_SIDE = 256


def cluster_duplicate_books(books: DataFrame) -> DataFrame:
    """Return `(id, cluster_id, cluster_size)`, clustering books transitively by shared identifiers.

    Books with the same non-empty title and the same authors are also linked. `cluster_id` is the cluster's lowest id.
    """
    return _add_singleton_clusters(books, find_duplicate_members(books))


def find_duplicate_members(books: DataFrame) -> DataFrame:
    """Return the rows of `cluster_duplicate_books` for clusters of at least two books."""
    identifiers = {
        "isbn": text.split_non_empty(F.concat_ws(text.LIST_SEPARATOR, *ISBN_COLUMNS)),
        **{name: text.split_non_empty(name) for name in EXTERNAL_ID_COLUMNS},
        "title": F.when(F.col("title") != "", F.array(text.book_key())),
    }
    identifier_map = F.map_from_arrays(
        F.lit(list(identifiers)), F.array(*identifiers.values())
    )
    entries = books.select(
        "id", F.explode(identifier_map).alias("scheme", "entries")
    ).selectExpr("id", "scheme", "explode(array_distinct(entries)) AS entry")
    keys = with_isbn13(
        entries.withColumn("isbn", F.expr("if(scheme = 'isbn', entry, NULL)")), "isbn"
    ).selectExpr("id", "scheme", "if(scheme = 'isbn', isbn13, entry) AS value")
    return _build_clusters(
        build_star_edges(
            materialize(keys.filter("value IS NOT NULL")), "id", ["scheme", "value"]
        )
    )


def consolidate_duplicates(books: DataFrame, members: DataFrame) -> DataFrame:
    """Merge each cluster into one book, taking each column from the oldest member (lowest id) that has a value."""

    def build_merge_expr(name: str) -> str:
        if name in BOOK_TEXT_COLUMNS:
            return f"coalesce(min_by({name}, id) FILTER (WHERE {name} <> ''), '') AS {name}"
        return f"min_by({name}, id) FILTER (WHERE {name} IS NOT NULL) AS {name}"

    merge_exprs = [build_merge_expr(name) for name in BOOK_COLUMNS if name != "id"]
    return (
        books.join(members, "id")
        .groupBy("cluster_id")
        .agg(*map(F.expr, merge_exprs), F.expr("count(*) AS members"))
        .withColumnRenamed("cluster_id", "id")
    )


def near_duplicate_books(books: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return `(id_a, id_b, similarity)` for pairs of books with similar title and authors.

    Only distinct texts are compared. The output is quadratic in the number of books that share a text, so pairs
    are generated in tiles across the executors. Use `cluster_near_duplicates` to get one row per book instead.
    """
    book_texts = _build_book_texts(books)
    distinct_texts = materialize(
        book_texts.groupBy("text").agg(
            F.expr("min(id) AS id"), F.expr("count(*) AS copies")
        )
    )
    self_pairs = distinct_texts.filter("copies > 1").selectExpr(
        "id AS id_a", "id AS id_b", "1D AS similarity"
    )
    id_buckets = materialize(
        lookup_join(
            book_texts, distinct_texts.withColumnRenamed("id", "text_id"), "text"
        )
        .groupBy(
            "text_id",
            F.expr(f"pmod(xxhash64(id), ceil(copies / {TILE_SIDE})) AS strip"),
        )
        .agg(F.expr("collect_list(id) AS ids"))
        .drop("strip")
    )
    tiles = (
        find_similar_pairs(distinct_texts, threshold)
        .unionByName(self_pairs)
        .join(id_buckets.toDF("id_a", "ids_a"), "id_a")
        .join(id_buckets.toDF("id_b", "ids_b"), "id_b")
    )
    # Use a fixed partition count because tiles are small in bytes but expensive to explode.
    num_partitions = int(books.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        tiles.repartition(
            num_partitions, F.expr("array_min(ids_a)"), F.expr("array_min(ids_b)")
        )
        .selectExpr(
            "id_a = id_b AS same_text", "explode(ids_a) AS a", "ids_b", "similarity"
        )
        .selectExpr("same_text", "a", "explode(ids_b) AS b", "similarity")
        .filter("a < b OR NOT same_text")
        .selectExpr("least(a, b) AS id_a", "greatest(a, b) AS id_b", "similarity")
    )


def cluster_near_duplicates(books: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return `(id, cluster_id, cluster_size)`, clustering books transitively by title and author similarity."""
    book_texts = _build_book_texts(books)
    distinct_texts = book_texts.groupBy("text").agg(F.expr("min(id) AS id"))
    similarity_edges = find_similarity_edges(distinct_texts, threshold).selectExpr(
        "id_a AS a", "id_b AS b"
    )
    return _add_singleton_clusters(
        books,
        _build_clusters(
            build_star_edges(book_texts, "id", ["text"]).unionByName(similarity_edges)
        ),
    )


def _build_book_texts(books: DataFrame) -> DataFrame:
    """Return `(id, text)` with the normalized title and authors, for books with a title and at least one trigram."""
    normalized_text = text.search_form(F.concat_ws(" ", "title", "authors"))
    books_with_title = books.filter(text.search_form("title") != "")
    return books_with_title.select("id", normalized_text.alias("text")).filter(
        "length(text) >= 3"
    )


def _build_clusters(edges: DataFrame) -> DataFrame:
    components = connected_components(edges)
    summaries = components.groupBy("component").agg(
        F.expr("min(node) AS cluster_id"), F.expr("count(*) AS cluster_size")
    )
    return lookup_join(components, summaries, "component").selectExpr(
        "node AS id", "cluster_id", "cluster_size"
    )


def _add_singleton_clusters(books: DataFrame, members: DataFrame) -> DataFrame:
    return books.join(members, "id", "left").selectExpr(
        "id",
        "coalesce(cluster_id, id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )
