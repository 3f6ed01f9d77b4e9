import pytest

from civicframe.llm.mixing import cyclic_weights, mix_corpus, named_weights, plan_mix
from civicframe.llm.queries import source_mix
from tests.llm.corpus import assert_columns_preserved, prose, with_conflicting_columns
from tests.support.compare import assert_rows_equal, group_rows_by, collect_rows

SCHEMA = "doc_id bigint, text string, source string"


def allocate_by_water_filling(sizes, weights):
    capped = {}
    while True:
        active_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(active_weights.values())
            for source, weight in active_weights.items()
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in active_weights
                if targets[source] > 3 * sizes[source]
            }
        ):
            return capped | targets
        capped |= newly_capped


def test_excess_is_redistributed_until_no_source_exceeds_cap(spark):
    counts = {"B": 10, "a": 100, "é": 890}
    rows = [
        (1000 * len(str(n)) + n + i, "w " * 10, source)
        for source, n in counts.items()
        for i in range(n)
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    plan = plan_mix(df, cyclic_weights([5, 2, 1]))
    totals = (
        plan.selectExpr("source", "target", "size * repeats AS taken")
        .groupBy("source", "target")
        .sum("taken")
    )
    assert_rows_equal(
        totals, [("B", 300.0, 300), ("a", 3000.0, 3000), ("é", 6700.0, 6700)]
    )
    assert_rows_equal(
        plan_mix(df.repartition(3), cyclic_weights([5, 2, 1])), collect_rows(plan)
    )
    assert set(collect_rows(plan_mix(df, cyclic_weights([5, 2, 1]), seed=1))) != set(
        collect_rows(plan)
    )


def test_edge_case_rows_are_repeated_unchanged(spark):
    long_text = prose(0, 100_000)
    rows = [
        (1, "a\xa0b\x0bc", None),
        (None, None, None),
        (2, "x", "z"),
        (2, "x", "z"),
        (3, "", "wordless"),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame([*rows, (4, long_text, "unwanted")], SCHEMA),
        "repeats",
        "target",
    )
    weights = named_weights({None: 1, "z": 1, "wordless": 5})
    plan = plan_mix(df, weights)
    expected = [
        (1, 2, 2, 6.0, 3),
        (None, 0, 2, 6.0, 3),
        *[(2, 1, 2, 6.0, 3)] * 2,
        (3, 0, 0, 0.0, 0),
    ]
    expected += [(4, 100_000, 100_000, 0.0, 0)]
    assert_rows_equal(
        plan.select("doc_id", "size", "source_size", "target", "repeats"), expected
    )
    assert_columns_preserved(plan, "SIZE")
    assert_rows_equal(mix_corpus(df, weights), collect_rows(df)[:4] * 3)


def test_cyclic_weights_order_null_source_last(spark):
    sources = {1: None, 2: "\U0001f333", 3: "\uffff"}
    df = spark.createDataFrame(
        [(doc_id, "w " * 8, source) for doc_id, source in sources.items()], SCHEMA
    )
    assert_rows_equal(
        plan_mix(df, cyclic_weights([5, 2, 1])).select("doc_id", "target"),
        [(3, 15.0), (2, 6.0), (1, 3.0)],
    )


def test_source_with_only_duplicate_rows_meets_target(spark):
    rows = [(None, "one two", "copies")] * 1000 + [
        (7, prose(seed, 2), None) for seed in range(1000)
    ]
    df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA), "_last")
    plan = plan_mix(df, named_weights({"copies": 7, None: 3}))
    assert_rows_equal(
        plan.groupBy("source").sum("repeats"), [("copies", 1400), (None, 600)]
    )
    assert_columns_preserved(plan, "SIZE")
    assert_rows_equal(
        plan_mix(df.repartition(3), named_weights({"copies": 7, None: 3})),
        collect_rows(plan),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(mix_corpus(spark.createDataFrame([], SCHEMA), cyclic_weights([1])))
        == []
    )


def test_full_dataset_sources_meet_targets_within_tolerance(spark, data):
    sizes = {
        row["doc_id"]: len((row["text"] or "").encode().split())
        for row in data.rows("documents")
    }
    rows_by_source = group_rows_by(source_mix(spark, data.path).collect(), "source")
    totals = {
        source: sum(sizes[row.doc_id] for row in rows)
        for source, rows in rows_by_source.items()
    }
    sorted_sources = sorted(totals, key=lambda source: (source is None, source))
    targets = allocate_by_water_filling(
        totals,
        {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)},
    )
    assert sum(map(len, rows_by_source.values())) == len(sizes)
    for source, rows in rows_by_source.items():
        assert all(
            (row.size, row.source_size) == (sizes[row.doc_id], totals[source])
            for row in rows
        )
        assert all(
            row.target == pytest.approx(targets[source]) and row.taken <= 3 * row.size
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )
