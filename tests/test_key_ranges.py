"""Tests that key lookups on sorted tables match a full scan and prune unneeded files."""

import random

import pyarrow.parquet as pq
import pytest

from shelfwright.primitives.key_ranges import ROWS_PER_FILE_CONF, prune_files
from shelfwright.sources import versions
from shelfwright.sources.versions import Table, VersionedFolder
from tests.support import rows, settings

NUMBERS = Table("numbers", key=("id",), order=("id",))


def count_input_file_rows(df):
    return sum(
        pq.read_metadata(path.removeprefix("file://")).num_rows
        for path in df.inputFiles()
    )


@pytest.fixture
def store(spark, folder):
    with settings(spark, {ROWS_PER_FILE_CONF: "50"}):
        yield VersionedFolder(spark, folder("state"))


@pytest.mark.parametrize("count", [0, 3, 100, 101, 400])
def test_lookup_prunes_files_for_small_and_large_key_sets(spark, store, count):
    result_df = store.commit(append={NUMBERS: spark.range(500)}).find(
        NUMBERS, spark.range(count + 1).selectExpr("nullif(id, 0) * 2 AS id")
    )
    assert rows(result_df) == [(2 * i,) for i in range(1, min(count + 1, 250))]
    assert count_input_file_rows(result_df) <= 2 * count + 50


def test_point_lookups_read_small_fraction_of_large_table(spark, folder):
    store = VersionedFolder(spark, folder("state"))
    store.commit(
        append={
            NUMBERS: spark.range(0, 1_000_000, 1, 1).selectExpr(
                "id * 7919 % 1000000 AS id"
            )
        }
    )
    result_df = store.find(NUMBERS, spark.range(5, 1_000_000, 499_000))
    assert rows(result_df) == [(5,), (499_005,), (998_005,)]
    assert count_input_file_rows(result_df) < 100_000


def test_scattered_keys_fully_scan_small_table_and_scan_size_stays_constant_as_it_grows(
    spark, store
):
    def measure_lookup(table_size):
        keys_df = spark.range(7, table_size, table_size // 20)
        result_df = store.commit(replace={NUMBERS: spark.range(table_size)}).find(
            NUMBERS, keys_df
        )
        assert rows(result_df) == rows(keys_df)
        return count_input_file_rows(result_df), prune_files(
            store.paths(NUMBERS), keys_df
        ) == store.paths(NUMBERS)

    assert measure_lookup(1_000) == (1_000, True)
    assert measure_lookup(10_000) == (1_000, False)


def test_lookup_fully_scans_part_that_fits_in_one_file_and_skips_null_key_files(
    spark, store
):
    def count_scanned_rows(null_count):
        numbers_df = spark.range(-null_count, 40).selectExpr(
            "if(id < 0, NULL, id) AS id"
        )
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            store.commit(replace={NUMBERS: numbers_df})
        result_df = store.find(NUMBERS, spark.range(39, 41))
        assert rows(result_df) == [(39,)] and len(store.read(NUMBERS).inputFiles()) > 1
        return count_input_file_rows(result_df)

    assert count_scanned_rows(null_count=0) == 40
    assert count_scanned_rows(null_count=500) <= 50


def test_string_key_lookup_returns_latest_upsert_after_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_PARTS", 3)
    table, rng, latest_versions = (
        Table("names", key=("name",), order=("name",)),
        random.Random(3),
        {},
    )
    # The last two characters would sort in the opposite order under UTF-16.
    names = sorted(
        {"".join(rng.choices('aZ "å\0�𝔸', k=rng.randint(0, 4))) for _ in range(900)}
    )
    for version in range(5):
        upserts = dict.fromkeys(
            [None, *rng.sample(names, rng.choice([20, 300]))], version
        )
        store.commit(
            append={
                table: spark.createDataFrame(
                    list(upserts.items()), "name string, version int"
                )
            }
        )
        latest_versions |= upserts
    for lookup_keys in (names, names[-9:], rng.sample(names, 6), ["no such name"]):
        result_df = store.find(
            table,
            spark.createDataFrame(
                [(name,) for name in [None, *lookup_keys]], "name string"
            ),
        )
        assert rows(result_df) == [
            (name, latest_versions[name])
            for name in sorted(lookup_keys)
            if name in latest_versions
        ]


def test_lookup_applies_lower_bound_per_key(spark, store):
    table = Table("events", key=("session", "seq"), order=("session", "seq"))
    store.commit(
        append={
            table: spark.range(3000).selectExpr(
                "if(id % 100 = 0, id, 7) AS session", "id AS seq"
            )
        }
    )
    batch_df = spark.createDataFrame(
        [(7, 2999), (7, 2997), (100, 5), (200, 201)], ["session", "seq"]
    )
    result_df = store.find(table, batch_df)
    assert rows(result_df) == [(7, 2997), (7, 2998), (7, 2999), (100, 100)]
    assert count_input_file_rows(result_df) <= 100
