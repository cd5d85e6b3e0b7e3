"""Tests for the distributed primitives against simple reference implementations."""

import random
from collections import defaultdict
from itertools import combinations, pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfwright.primitives import first_wins, similarity
from shelfwright.primitives.components import connected_components
from shelfwright.primitives.frames import lookup_join
from shelfwright.primitives.ordering import (
    add_preceding_aggregates,
    add_row_numbers,
    add_group_row_numbers,
)
from shelfwright.primitives.scratch import materialize, new_scratch_path, scratch_scope
from tests.support import to_multiset, jaccard, rows, settings, trigram_set

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_lookup_join_never_matches_null_keys(spark):
    facts_df = spark.createDataFrame(
        [(1, "a"), (2, None), (3, "")], "n int, key string"
    )
    lookup_df = spark.createDataFrame([("a", 10), (None, 20)], "key string, value int")
    assert rows(lookup_join(facts_df, lookup_df, "key")) == [
        (1, "a", 10),
        (2, None, None),
        (3, "", None),
    ]


def test_lookup_join_splits_skewed_key_against_unmaterialized_aggregate(spark):
    facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    lookup_df = spark.range(60_000).groupBy(F.expr("id % 50000 AS key")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        joined = (
            lookup_join(facts_df, lookup_df, "key")
            .selectExpr("*", "spark_partition_id() AS task")
            .toPandas()
        )
    assert joined[joined.key == 0].task.nunique() >= 4
    assert len(joined) == 60_000


def test_row_numbers_match_window_function(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 7) AS shelf", "md5(string(id % 50)) AS name"
    )
    with settings(spark, NO_PARTITION_COALESCING):
        per_shelf_df = add_group_row_numbers(df, ["shelf"], ["name", "id"], "n")
        global_df = add_row_numbers(df, ["name", "id"], "n", after=-7)
    assert to_multiset(per_shelf_df) == to_multiset(
        df.selectExpr("*", "row_number() OVER (PARTITION BY shelf ORDER BY name, id)")
    )
    assert to_multiset(global_df) == to_multiset(
        df.selectExpr("*", "row_number() OVER (ORDER BY name, id) - 7")
    )


@pytest.mark.parametrize("order", ["id * id - 1000", "9000000000000000000 + id"])
def test_preceding_aggregates_match_window_functions(spark, order):
    events_df = spark.range(3000).selectExpr(
        f"{order} AS seq",
        "if(id % 3 = 0, 0, id % 40) AS session",
        "if(id % 701 = 5, id, NULL) AS rare",
    )
    window_clause = "OVER (PARTITION BY session ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected = events_df.selectExpr(
        "*",
        f"last(rare, true) {window_clause}",
        f"count_if(seq % 5 = 0) {window_clause}",
    )
    actual = add_preceding_aggregates(
        events_df,
        "session",
        "seq",
        latest={"last_rare": "rare"},
        counts={"fives": "seq % 5 = 0"},
    )
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("task_edges", [0, 10_000])
def test_connected_components_of_long_chain_star_and_pairs(spark, task_edges):
    nodes = random.Random(1).sample(range(-500, 500), 400)
    chain = nodes[:150]
    star = nodes[150:300]
    pair_nodes = nodes[300:]
    pairs = list(zip(pair_nodes[::2], pair_nodes[1::2]))
    edges = [
        *pairwise(sorted(chain)),
        *((star[0], leaf) for leaf in star),
        *pairs,
        *pairs,
    ]
    components = defaultdict(set)
    for node, component in rows(
        connected_components(spark.createDataFrame(edges, "a long, b long"), task_edges)
    ):
        components[component].add(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )
    assert all(component in members for component, members in components.items())


def reference_admit_claims(claims):
    claimed_keys, admitted = set(), []
    for seq, probe, key, holds_probe in sorted(claims):
        if probe not in claimed_keys and key not in claimed_keys:
            admitted.append((seq,))
            claimed_keys |= {key, probe} if holds_probe else {key}
    return admitted


@pytest.mark.parametrize("task_claims", [25, 10_000])
def test_admit_claims_matches_sequential_reference(spark, task_claims):
    rng = random.Random(2)
    chain = [
        (f"number {(step + 1) // 2}", f"name {step // 2}", True) for step in range(70)
    ]
    skewed = [("placeholder", f"t{rng.randrange(300)}", True) for _ in range(100)]
    by_number = [
        (f"i{rng.randrange(120)}", f"t{rng.randrange(120)}", True) for _ in range(150)
    ]
    by_name = [
        (f"t{rng.randrange(120)}", f"t{rng.randrange(120)}", False) for _ in range(80)
    ]
    mixed = rng.sample(skewed + by_number + by_name, 330)
    claims = [(seq, *claim) for seq, claim in enumerate(chain + mixed + chain)]
    claims_df = spark.createDataFrame(
        claims, "turn long, probe string, key string, holds_probe boolean"
    )
    assert rows(
        first_wins.admit_claims(claims_df, task_claims), "turn"
    ) == reference_admit_claims(claims)


@pytest.mark.parametrize("crowded_above", [0, 128])
def test_similarity_join_matches_brute_force(spark, monkeypatch, crowded_above):
    monkeypatch.setattr(similarity, "CROWDED_BUCKET", crowded_above)
    monkeypatch.setattr(similarity, "MISS_RATE", 1e-7)
    rng = random.Random(3)
    guide_titles = {
        "a guide to the huts of " + "".join(rng.choices("abcdø𝔸", k=rng.randint(2, 9)))
        for _ in range(150)
    }
    texts = [
        "",
        "ab",
        "aaa",
        "aaaaaaa",
        "abab",
        "baba",
        "xyz" * 2000 + "end",
        "xyzxyzend",
        *sorted(guide_titles),
    ]
    expected = [
        (id_a, id_b, score)
        for (id_a, trigrams_a), (id_b, trigrams_b) in combinations(
            enumerate(map(trigram_set, texts)), 2
        )
        if (score := jaccard(trigrams_a, trigrams_b)) >= 0.8
    ]
    texts_df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    assert rows(similarity.find_similar_pairs(texts_df, 0.8)) == expected


def make_guide_titles(spark, count):
    """Generate synthetic titles whose shared prefix produces oversized buckets."""
    rng = random.Random(5)
    names = {
        "".join(rng.choices("abcdefgø", k=rng.randint(2, 8))) for _ in range(count)
    }
    titles = [f"a guide to the mountain huts of {name}" for name in sorted(names)]
    return spark.createDataFrame(list(enumerate(titles)), "id long, text string")


@pytest.mark.parametrize("stand_ins", [False, True])
def test_single_task_and_distributed_buckets_yield_same_pairs(
    spark, monkeypatch, stand_ins
):
    texts_df = make_guide_titles(spark, 200).selectExpr(
        "nullif(id, 3) AS id_a", "if(id % 3 > 0, id, NULL) AS id_b", "text"
    )
    sketches = similarity._materialize_sketches(texts_df, 0.7)

    def count_candidate_pairs(max_texts_per_task):
        monkeypatch.setattr(similarity, "TASK_TEXTS", max_texts_per_task)
        return rows(
            similarity._generate_candidates(sketches, 0.7, stand_ins)
            .groupBy("id_a", "id_b", "rest_b")
            .count()
        )

    assert (
        count_candidate_pairs(1)
        == count_candidate_pairs(60)
        == count_candidate_pairs(50_000)
        != []
    )


def test_texts_are_not_shuffled_per_cell_of_oversized_bucket(spark, capsys):
    sketches = similarity._materialize_sketches(
        make_guide_titles(spark, 200).selectExpr("id id_a", "id id_b", "text"), 0.7
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        similarity._generate_candidates(sketches, 0.7, True).explain()
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert shuffles and not any("cell#" in line for line in shuffles)


def test_scratch_scope_removes_only_its_own_intermediates(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert inner_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not inner_file.exists()
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")
