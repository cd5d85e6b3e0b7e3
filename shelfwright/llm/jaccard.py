"""Cluster near-duplicate documents with an exact Jaccard join on word shingles, using prefix filtering.

1. Deduplicate identical texts and compute the document frequency of every shingle.
2. Prune texts with too many unique shingles to reach the threshold. For the rest, compute the token-combination prefix
   signatures of `shelfwright.llm.prefixes`. Any two similar texts share at least one signature.
3. Group texts that share signatures into bounded blocks, replicate their pivot text to each block, and verify pairs
   within the block. This connects a near-duplicate cluster of any size with one comparison per member.
4. Compare pairs of blocks for signatures that still span multiple components, so no link is missed.

Text pairs are only materialized inside a task. False-positive candidates, such as templated pages, cost a few machine
words per pair and are processed in bounded tiles distributed over as many tasks as needed.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.arrays import (
    KeyHashTable,
    flatten_list_array,
    to_list_array,
    mix64,
    sizes_to_offsets,
    run_offsets,
    count_values,
)
from shelfwright.llm.prefixes import Tile, prefix_signatures, shingle_sets
from shelfwright.llm.steps import (
    CheckpointWorkspace,
    join_by_digest,
    deduplicate_texts,
    most_frequent,
)
from shelfwright.llm.tasks import (
    ID_COLUMNS,
    Columns,
    map_blocks,
    map_groups,
    pack_by_key,
    text_digest,
)
from shelfwright.primitives.components import connected_components
from shelfwright.primitives.frames import lookup_join, union_all
from shelfwright.primitives.scratch import scratch_scope

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Target number of shingles per counting task and per block of texts, respectively.
BUCKET_TOKENS = 1 << 21
BLOCK_TOKENS = 1 << 20
# Maximum number of hot shingles held by a task. These are too frequent to shuffle to a single partition for counting.
HOT_TOKENS = 1 << 18

_SCAN_BYTES = 4 << 20
_MIN_HOT_COUNT_PER_BLOCK = 4
_TIER_BITS = 6
# Fixed per-text overhead, in tokens. This also bounds the number of texts in a block.
_TEXT_WEIGHT = 1 << 10
# A bucket requests up to this many texts from a block by node id. Above that, it requests the whole block.
_NAMED_TEXTS = 8
_BLOCKS_PER_TASK = 16


def group_similar(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_tokens: int = BLOCK_TOKENS,
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Add `n_shingles` (distinct shingle count) and `component_id` (lowest `doc_id` in the connected component).

    Text is split on ASCII whitespace, with A-Z lowercased. Two rows are linked if the Jaccard similarity of their
    shingle sets, compared as 64-bit hashes, is at least `threshold`. A text shorter than `shingle_words` forms a single
    shingle. A text with no words is never linked, even to its duplicates. Ids are only labels: duplicate ids do not
    link rows, and a component with only null ids gets a null `component_id`. `block_tokens` only affects performance.
    """
    components = _label_components(docs, shingle_words, threshold, block_tokens).drop(
        "is_first"
    )
    result = join_by_digest(docs, components, list(dict.fromkeys([*keep, "doc_id"])))
    result = result.withColumn(
        "component_id", F.expr("if(n_shingles = 0, doc_id, component_id)")
    )
    return result if "doc_id" in keep else result.drop("doc_id")


def drop_similar(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest-id row of each `group_similar` component with all its columns.

    Null ids sort last, and ties are broken by row content. Rows with no words are always kept.
    """
    representatives = _label_components(
        docs, shingle_words, threshold, BLOCK_TOKENS
    ).filter("is_first")
    has_words = F.col("text").rlike(r"[^\x20\x09-\x0D]").eqNullSafe(True)
    rows = docs.filter(has_words).select(
        F.struct("*").alias("row"), text_digest().alias("digest")
    )
    first_row = F.expr(
        "min_by(row, struct(row.doc_id IS NULL, row.doc_id, xxhash64(to_json(row)))) AS row"
    )
    # The join reuses the partitioning from the deduplication, so the texts are shuffled only once.
    deduplicated = rows.groupBy("digest").agg(first_row).join(representatives, "digest")
    return deduplicated.select("row.*").union(docs.filter(~has_words))


def count_links(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_tokens: int = BLOCK_TOKENS,
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Add `n_links`, the number of other rows each row is linked to, as defined by `group_similar`.

    Exact duplicates are counted without comparison. Every link between distinct texts must be verified, so the work
    for a near-duplicate cluster is quadratic in its size and is distributed across tiles.
    """
    exact_threshold = _to_fraction(threshold)
    with CheckpointWorkspace(docs.sparkSession) as workspace:
        texts, signature_sets = _build_signature_sets(
            docs, shingle_words, exact_threshold, workspace
        )
        postings = workspace.store(_shared_postings(signature_sets))
        assignments = _assign_blocks(
            _assign_home_pivots(postings), ["home"], block_tokens
        ).join(texts, "node")
        singletons = assignments.selectExpr(
            "node",
            "size",
            "block",
            "copies",
            "node AS component",
            "node AS first_block",
        )
        blocks = workspace.store(singletons)
        members = _pair_candidate_blocks(
            postings.withColumnRenamed("pivot", "pivot_component"), blocks
        ).distinct()

        def count_tile_links(rows: pa.Table) -> Columns:
            return [
                rows["node"].to_numpy(),
                Tile(rows, exact_threshold).link_counts(rows["copies"].to_numpy()),
            ]

        tile_counts = _map_tiles(
            workspace.store(members),
            signature_sets,
            count_tile_links,
            "node bigint, links bigint",
        )
        totals = texts.join(
            tile_counts.groupBy("node").agg(F.expr("sum(links) AS links")),
            "node",
            "left",
        )
        n_links = "coalesce(links, 0) + if(n_shingles = 0, 0, copies - 1) AS n_links"
        return join_by_digest(
            docs, workspace.publish(totals.selectExpr("digest", n_links)), keep
        )


def _label_components(
    docs: DataFrame, shingle_words: int, threshold: float, block_tokens: int
) -> DataFrame:
    """Return `(digest, n_shingles, component_id, is_first)` for each distinct text.

    `is_first` marks the text with the lowest id in its component.
    """
    exact_threshold = _to_fraction(threshold)
    with CheckpointWorkspace(docs.sparkSession) as workspace, scratch_scope(
        docs.sparkSession
    ):
        texts, signature_sets = _build_signature_sets(
            docs, shingle_words, exact_threshold, workspace
        )
        labelled = texts.join(
            _find_components(signature_sets, exact_threshold, block_tokens, workspace),
            "node",
            "left",
        ).selectExpr(
            "digest", "n_shingles", "doc_id", "coalesce(component, node) AS component"
        )
        first_digest = F.expr(
            "min_by(digest, struct(doc_id IS NULL, doc_id, digest)) AS first"
        )
        component_ids = labelled.groupBy("component").agg(
            F.expr("min(doc_id) AS component_id"), first_digest
        )
        result = lookup_join(labelled, component_ids, "component")
        return workspace.publish(
            result.selectExpr(
                "digest", "n_shingles", "component_id", "digest = first AS is_first"
            )
        )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and be at most 1.")
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_signature_sets(
    docs: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    workspace: CheckpointWorkspace,
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts with `n_shingles`, and the shingle sets and signatures of the candidate texts."""
    if shingle_words < 1:
        raise ValueError("A shingle must have at least one word.")
    texts = workspace.store(
        _profile_texts(deduplicate_texts(docs, lowest=["doc_id"]), shingle_words)
    )
    total_shingles = texts.selectExpr("sum(n_shingles)").first()[0] or 1
    num_buckets = math.ceil(total_shingles / BUCKET_TOKENS)
    hot_counts = (
        texts.selectExpr("inline(arrays_zip(hot, counts))")
        .groupBy("hot")
        .agg(F.expr("sum(counts) AS count"))
    )
    hot_tokens = most_frequent(hot_counts, "count", total_shingles, HOT_TOKENS)
    shared_tokens = workspace.store(
        _find_shared_tokens(texts, hot_tokens, shingle_words, num_buckets)
    )
    is_candidate = (
        F.size("tiered").cast("bigint") * threshold.denominator
        >= F.col("n_shingles") * threshold.numerator
    )
    return texts, workspace.store(
        _compute_signatures(
            shared_tokens.join(texts, "node").filter(is_candidate),
            shingle_words,
            num_buckets,
            threshold,
        )
    )


def _profile_texts(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Add `n_shingles`, and store each block's `hot` tokens and their document `counts` in its first row."""

    def profile_block(*columns: pa.Array) -> Columns:
        tokens, offsets = shingle_sets(columns[-1], shingle_words)
        keys, counts = count_values(_hot_key(tokens))
        hot_indices = np.flatnonzero(counts >= _MIN_HOT_COUNT_PER_BLOCK)
        hot_offsets = np.append(0, np.full(len(offsets) - 1, len(hot_indices)))
        return [
            *columns,
            np.diff(offsets),
            to_list_array(keys[hot_indices], hot_offsets),
            to_list_array(counts[hot_indices], hot_offsets),
        ]

    rows = texts.select("digest", "node", "doc_id", "copies", "text")
    schema = f"{rows.schema.toDDL()}, n_shingles bigint, hot array<bigint>, counts array<bigint>"
    return map_blocks(rows, profile_block, schema, _SCAN_BYTES)


def _find_shared_tokens(
    texts: DataFrame, hot_tokens: pa.Table, shingle_words: int, num_buckets: int
) -> DataFrame:
    """Return `(node, tiered)`, listing the short id and frequency tier of each token shared with another text.

    Tokens are shuffled as short ids. A collision only overestimates their frequency, so no similar pair is missed.
    """
    hot_lookup = KeyHashTable(hot_tokens["hot"].to_numpy())
    hot_counts = hot_tokens["count"].to_numpy()

    def partition_tokens(nodes: pa.Array, text_column: pa.Array) -> Columns:
        """Assign tokens to buckets. Hot tokens are sent by lookup index to extra buckets keyed by node to avoid skew."""
        tokens, offsets = shingle_sets(text_column, shingle_words)
        node_ids = np.repeat(nodes, np.diff(offsets))
        short_ids = _token_short_ids(tokens, num_buckets)
        hot_ids = hot_lookup.find(_hot_key(tokens))
        hot_indices = np.flatnonzero(hot_ids >= 0)
        short_ids[hot_indices] = (
            num_buckets + _node_bucket(node_ids[hot_indices], num_buckets) << 32
            | hot_ids[hot_indices]
        )
        return pack_by_key(short_ids >> 32, short_ids.astype(np.int32), node_ids)

    def count_tokens(group: pa.Table) -> Columns:
        """Emit the short id and frequency tier of each shared token, bucketed by the nodes that contain it."""
        bucket, (tokens, _), (node_ids, _) = (
            group["bucket"][0].as_py(),
            flatten_list_array(group["tokens"]),
            flatten_list_array(group["owners"]),
        )
        if bucket >= num_buckets:
            short_ids = _token_short_ids(
                hot_lookup.keys[tokens].view(np.uint64), num_buckets
            )
            counts = hot_counts[tokens]
        else:
            by_token = np.sort(tokens.astype(np.int64) << 32 | np.arange(len(tokens)))
            run_lengths = np.diff(run_offsets(by_token >> 32))
            counts = np.empty(len(tokens), np.int64)
            counts[by_token & 0xFFFFFFFF] = np.repeat(run_lengths, run_lengths)
            shared_indices = np.flatnonzero(counts > 1)
            short_ids = (
                bucket << 32 | tokens[shared_indices].astype(np.int64) & 0xFFFFFFFF
            )
            counts = counts[shared_indices]
            node_ids = node_ids[shared_indices]
        return pack_by_key(
            _node_bucket(node_ids, num_buckets),
            short_ids << _TIER_BITS | np.log2(counts).astype(np.int64),
            node_ids,
        )

    def group_by_node(group: pa.Table) -> Columns:
        (tiered, _), (node_ids, _) = flatten_list_array(
            group["tiered"]
        ), flatten_list_array(group["owners"])
        order = np.argsort(node_ids, kind="stable")
        offsets = run_offsets(node_ids[order])
        return [node_ids[order[offsets[:-1]]], to_list_array(tiered[order], offsets)]

    schema = "bucket bigint, tokens array<int>, owners array<bigint>"
    bucketed_tokens = map_blocks(
        texts.select("node", "text"), partition_tokens, schema, _SCAN_BYTES
    )
    token_tiers = map_groups(
        bucketed_tokens,
        "bucket",
        count_tokens,
        "home bigint, tiered array<bigint>, owners array<bigint>",
        num_buckets,
    )
    return map_groups(
        token_tiers, "home", group_by_node, "node bigint, tiered array<bigint>"
    )


def _hot_key(tokens: np.ndarray) -> np.ndarray:
    return (tokens & (1 << 63) - 1).view(np.int64)


def _token_short_ids(tokens: np.ndarray, num_buckets: int) -> np.ndarray:
    """Pack each token's bucket into the high 32 bits of an id, keeping the token's low 32 bits."""
    return (
        (tokens >> 32 & (1 << 31) - 1) * num_buckets >> 31 << 32 | tokens & 0xFFFFFFFF
    ).view(np.int64)


def _node_bucket(nodes: np.ndarray, num_buckets: int) -> np.ndarray:
    return (mix64(nodes.view(np.uint64)) % num_buckets).view(np.int64)


def _compute_signatures(
    candidates: DataFrame, shingle_words: int, num_buckets: int, threshold: Fraction
) -> DataFrame:
    """Return `(node, size, tokens, signatures, reach)` for each candidate text."""

    def compute_block_signatures(
        nodes: pa.Array, tiered: pa.Array, text_column: pa.Array
    ) -> Columns:
        tokens, offsets = shingle_sets(text_column, shingle_words)
        short_ids = _token_short_ids(tokens, num_buckets)
        results = []
        for (start, end), shared_tokens in zip(pairwise(offsets), tiered):
            shared_tokens = np.sort(shared_tokens.values.to_numpy())
            entries = shared_tokens.take(
                np.searchsorted(shared_tokens, short_ids[start:end] << _TIER_BITS),
                mode="clip",
            )
            tiers = np.where(
                entries >> _TIER_BITS == short_ids[start:end],
                entries & (1 << _TIER_BITS) - 1,
                0,
            )
            results.append(
                prefix_signatures(tokens[start:end], tiers.astype(np.int8), threshold)
            )
        signature_offsets = sizes_to_offsets(
            [len(signatures) for signatures, _ in results]
        )
        prefixes = (
            to_list_array(np.concatenate(parts), signature_offsets)
            for parts in zip(*results)
        )
        return [
            nodes,
            np.diff(offsets),
            to_list_array(tokens.view(np.int64), offsets),
            *prefixes,
        ]

    schema = "node bigint, size bigint, tokens array<bigint>, signatures array<bigint>, reach array<bigint>"
    return map_blocks(
        candidates.select("node", "tiered", "text"), compute_block_signatures, schema
    )


def _find_components(
    signature_sets: DataFrame,
    threshold: Fraction,
    block_tokens: int,
    workspace: CheckpointWorkspace,
) -> DataFrame:
    """Return `(node, component)` for each text with at least one link."""

    def merge_components(members: DataFrame, *passthrough_cols: str) -> DataFrame:
        def merge_tile(rows: pa.Table) -> Columns:
            labels = rows["component"].to_numpy()
            return [
                labels,
                Tile(rows, threshold).merged(labels),
                *(rows[name].combine_chunks() for name in passthrough_cols),
            ]

        schema = ", ".join(f"{name} bigint" for name in ("a", "b", *passthrough_cols))
        return _map_tiles(workspace.store(members), signature_sets, merge_tile, schema)

    postings = workspace.store(_shared_postings(signature_sets))
    home_pivots = _assign_home_pivots(postings)
    replicated_pivots = _parts(home_pivots, ["home"], block_tokens).selectExpr(
        "home AS node",
        "explode(transform(sequence(0L, parts - 1), part -> xxhash64(home, part))) AS block",
    )
    members = union_all(
        [_assign_blocks(home_pivots, ["home"], block_tokens), replicated_pivots]
    )
    initial_tiles = members.selectExpr("*", "block AS tile", "node AS component")
    first_pass = workspace.store(
        merge_components(initial_tiles, "size", "home", "block")
    )
    links = first_pass.filter("a <> b").select("a", "b")
    components = connected_components(links)

    def with_component(df: DataFrame, node_col: str, output_col: str) -> DataFrame:
        return lookup_join(
            df, components.toDF(node_col, output_col), node_col
        ).withColumn(output_col, F.coalesce(output_col, node_col))

    # Texts already in their home pivot's component go into separate blocks, which need not be compared with each other.
    assignments = first_pass.filter("home IS NOT NULL").selectExpr(
        "a AS node", "size", "home", "block AS first_block"
    )
    labelled = with_component(
        with_component(assignments, "node", "component"), "home", "main"
    )
    blocks = _assign_blocks(
        labelled.selectExpr("*", "component = main AS joined"),
        ["home", "joined"],
        block_tokens,
    )
    blocks = workspace.store(
        blocks.select("node", "size", "block", "component", "first_block")
    )
    candidate_tiles = _pair_candidate_blocks(
        with_component(postings, "pivot", "pivot_component"), blocks
    )
    new_links = workspace.store(merge_components(candidate_tiles).filter("a <> b"))
    return (
        components
        if new_links.isEmpty()
        else connected_components(links.union(new_links))
    )


def _map_tiles(
    members: DataFrame,
    signature_sets: DataFrame,
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to each tile's checkpointed `members` and their shingle sets, balancing the work across tasks."""
    total_weight = members.selectExpr(
        f"coalesce(sum(size + {_TEXT_WEIGHT}), 0)"
    ).first()[0]
    num_tasks = max(
        total_weight // (_BLOCKS_PER_TASK * BLOCK_TOKENS),
        members.sparkSession.sparkContext.defaultParallelism,
    )
    # Each set is replicated to all its tiles, so the join also needs more partitions than its input size suggests.
    token_sets = signature_sets.selectExpr(
        "node", "tokens", "array_max(reach) / size AS room"
    ).repartition(num_tasks, "node")
    return map_groups(
        members.repartition(num_tasks, "node").join(token_sets, "node"),
        "tile",
        func,
        schema,
        num_tasks,
    )


def _shared_postings(signature_sets: DataFrame) -> DataFrame:
    """Return `(bucket, members, pivot, node, size, reach)` for signatures shared by multiple texts.

    Signatures with identical posting lists form one bucket. Its pivot is the member with the highest `reach / size`,
    which tolerates the most differences.
    """
    postings = signature_sets.selectExpr(
        "node", "size", "inline(arrays_zip(signatures, reach)) AS (signature, reach)"
    )
    agg_exprs = [
        "bit_xor(xxhash64(node)) AS bucket",
        "count(*) AS members",
        "max_by(node, room) AS pivot",
    ]
    # The hash breaks ties the same way in every bucket.
    scored = postings.withColumn("room", F.expr("reach / size + xxhash64(node) / 1e28"))
    buckets = (
        scored.groupBy("signature").agg(*map(F.expr, agg_exprs)).filter("members > 1")
    )
    grouped = lookup_join(postings, buckets, "signature", "inner").groupBy(
        "bucket", "members", "node", "size"
    )
    return grouped.agg(F.expr("max(pivot) AS pivot"), F.expr("max(reach) AS reach"))


def _assign_home_pivots(postings: DataFrame) -> DataFrame:
    """Return `(node, size, home)`, where `home` is the pivot of the text's largest bucket."""
    return postings.groupBy("node", "size").agg(
        F.expr("max(struct(members, pivot)).pivot AS home")
    )


def _parts(texts: DataFrame, keys: list[str], block_tokens: int) -> DataFrame:
    return texts.groupBy(*keys).agg(
        F.expr(f"ceil(sum(size + {_TEXT_WEIGHT}) / {block_tokens}) AS parts")
    )


def _assign_blocks(texts: DataFrame, keys: list[str], block_tokens: int) -> DataFrame:
    """Add `block`, which hash-partitions each `keys` group into blocks of about `block_tokens` tokens."""
    block = F.xxhash64(*keys, F.expr("pmod(xxhash64(node), parts)"))
    return (
        lookup_join(texts, _parts(texts, keys, block_tokens), keys)
        .withColumn("block", block)
        .drop("parts")
    )


def _pair_candidate_blocks(postings: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign a `tile` to each block pair that may contain a new link, and return the `blocks` rows each tile needs.

    A new link connects texts in different components that were not compared in their `first_block`. At least one of
    them is outside the bucket pivot's component, so blocks of an already connected cluster are never paired.
    """
    agg_exprs = [
        f"if(count(*) <= {_NAMED_TEXTS}, collect_list(node), array(block)) AS wanted",
        "if(min(component) = max(component), min(component), NULL) AS sole_component",
        "if(min(first_block) = max(first_block), min(first_block), NULL) AS sole_first_block",
        "bool_and(component = pivot_component) AS with_pivot",
        "min(size) AS smallest",
        "max(reach) AS furthest",
    ]
    block_stats = (
        postings.join(blocks.drop("size"), "node")
        .groupBy("bucket", "block")
        .agg(*map(F.expr, agg_exprs))
    )
    join_condition = F.expr(
        "x.bucket = y.bucket AND (y.with_pivot OR x.block <= y.block)"
        " AND (x.sole_component = y.sole_component OR x.sole_first_block = y.sole_first_block) IS NOT TRUE"
        " AND x.smallest <= y.furthest AND y.smallest <= x.furthest"
    )
    block_pairs = (
        block_stats.filter("NOT with_pivot")
        .alias("x")
        .join(block_stats.alias("y"), join_condition)
    )
    tile = "xxhash64(least(x.block, y.block), greatest(x.block, y.block)) AS tile"
    member_keys = block_pairs.selectExpr(
        tile, "explode(array_union(x.wanted, y.wanted)) AS name"
    ).distinct()
    return member_keys.join(
        blocks.selectExpr("*", "explode(array(node, block)) AS name"), "name"
    ).drop("name")
