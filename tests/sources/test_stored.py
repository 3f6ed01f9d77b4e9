import pytest
from pyspark.sql.functions import array_join, col, collect_list, sort_array

from civicframe.sources.stored import (
    CompactedLog,
    LedgeredTable,
    LogPart,
    VersionedTable,
)
from tests.support.compare import assert_rows_equal
from tests.support.stops import stop_before_commit

SCHEMA = "year int, name string"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA)


@pytest.fixture
def versioned(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), SCHEMA, partition=col("year"))


def test_upsert_rewrites_only_affected_partitions(versioned, rows, tmp_path):
    assert_rows_equal(versioned.read(), [])
    versioned.overwrite(rows((2020, "a"), (2021, "b"), (None, "c")))
    versioned.upsert(rows((2021, "B"), (2022, "D")), ["year"])
    assert_rows_equal(
        versioned.read(), [(2020, "a"), (2021, "B"), (2022, "D"), (None, "c")]
    )
    assert sorted(path.name for path in tmp_path.glob("version=2/part=*")) == [
        "part=2021",
        "part=2022",
    ]
    assert versioned.superseded_folders() == [f"{tmp_path}/version=1/part=2021"]


def test_empty_upsert_is_a_noop(versioned, rows):
    versioned.upsert(rows(), ["year"])
    assert versioned.n_commits() == 0


def test_interrupted_upsert_does_not_affect_table_or_next_commit(versioned, rows):
    versioned.overwrite(rows((2020, "old")))
    with stop_before_commit():
        versioned.upsert(rows((2020, "lost"), (2021, "lost")), ["year"])
    assert_rows_equal(versioned.read(), [(2020, "old")])
    versioned.upsert(rows((2022, "new")), ["year"])
    assert_rows_equal(versioned.read(), [(2020, "old"), (2022, "new")])


def test_rows_and_ledger_are_committed_atomically(spark, rows, tmp_path):
    def count_by_year(df):
        return df.groupBy("year").count()

    table = LedgeredTable(spark, str(tmp_path), SCHEMA, "year int, count bigint")
    table.append(rows((2020, "a"), (2020, "b")), count_by_year)
    with stop_before_commit():
        table.append(rows((2021, "lost")), count_by_year)
    assert_rows_equal(table.read(), [(2020, "a"), (2020, "b")])
    table.append(rows((2022, "c")), count_by_year)
    assert_rows_equal(table.read(), [(2020, "a"), (2020, "b"), (2022, "c")])
    assert_rows_equal(table.ledger(), [(2020, 2), (2022, 1)])


def test_log_compacts_incrementally_without_data_loss(
    spark, rows, tmp_path, monkeypatch
):
    def concat_names_by_year(df):
        return df.groupBy("year").agg(
            array_join(sort_array(collect_list("name")), "").alias("name")
        )

    monkeypatch.setattr("civicframe.sources.stored.LOADS_PER_MERGE", 2)
    log = CompactedLog(
        spark, str(tmp_path), names=LogPart(SCHEMA, concat_names_by_year, "year")
    )
    for n_commits, letter in enumerate("abcdef"):
        assert log.n_commits() == n_commits
        with stop_before_commit():
            log.append(names=rows((2020, "lost")))
        log.append(names=rows((2020, letter)))
    assert_rows_equal(log.read("names"), [(2020, "abcdef")])
    assert {path.split("/")[-2] for path in log.read("names").inputFiles()} == {
        "load=4",
        "load=6",
    }
    assert log.superseded_folders() == [
        f"{tmp_path}/names/load={load}" for load in (1, 2, 3, 5)
    ]
