"""Validate the edit-distance jobs against brute-force pairwise comparison."""

from itertools import combinations

from civicframe.plans.communes.names import commune_name_repair
from civicframe.plans.waste.treatments import treatment_label_groups
from tests.support.brute_force import edit_distance, fold
from tests.support.compare import assert_rows_equal


def test_name_repair(spark, data):
    communes = [(row["comuna"], row["cut_comuna"]) for row in data.rows("communes")]
    lookup = {(fold(name), code) for name, code in communes if None not in (name, code)}
    expected = []
    for name in {
        row["comuna"]
        for table in ("waste_records", "named_reports")
        for row in data.rows(table)
    } - {None}:
        normalized = fold(name)
        matches = [
            (distance, code)
            for ref_name, code in lookup
            if (distance := edit_distance(normalized, ref_name)) <= 2
        ]
        min_distance = min((distance for distance, _ in matches), default=None)
        best_codes = {code for distance, code in matches if distance == min_distance}
        expected.append(
            (
                name,
                min_distance,
                len(best_codes),
                min(best_codes) if len(best_codes) == 1 else None,
            )
        )
    assert_rows_equal(commune_name_repair(spark, data.path), expected)


def test_label_groups(spark, data):
    labels = {
        row["tratamiento"]: row
        for row in data.stated("treatment_classes")
        if row["tratamiento"] is not None
    }
    normalized = {label: fold(label) for label in labels}
    group_by_label = {label: {label} for label in labels}
    for left, right in combinations(labels, 2):
        if (
            right not in group_by_label[left]
            and edit_distance(normalized[left], normalized[right]) <= 2
        ):
            merged = group_by_label[left] | group_by_label[right]
            group_by_label |= dict.fromkeys(merged, merged)
    expected = []
    for label, group in group_by_label.items():
        canonical = min(group, key=lambda member: (-labels[member]["n_rows"], member))
        has_class_mismatch = (
            labels[label]["tipo_tratamiento"] != labels[canonical]["tipo_tratamiento"]
        )
        expected.append((label, canonical, len(group), has_class_mismatch))
    assert_rows_equal(treatment_label_groups(spark, data.path), expected)
