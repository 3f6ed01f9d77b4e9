"""Small synthetic corpora for the operator tests."""

import random
from itertools import product

from civicframe.operators.columns import column

SCHEMA = "doc_id bigint, text string"
WORDS = [
    "".join(parts)
    for parts in product(
        "bdfgklmnñrst", "aeiouö", ["l", "nt", "r", "sk", "mo"], ["", "a", "es"]
    )
]
# Column names that operators add or use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "SIZE",
    "data",
    "text_hash",
    "node",
    "start",
    "range",
    "row",
    "_key",
    "_own_doc_id",
    "_blocks",
    "a.b",
]


def prose(seed, n_words):
    """Generate seeded random text. Texts from different seeds share no passages."""
    return " ".join(random.Random(seed).choices(WORDS, k=n_words))


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) tuples or plain texts, which use their zero-based index as the ID."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    return spark.createDataFrame(rows_with_ids, SCHEMA).coalesce(2)


def make_invalid_utf8_document(spark, text):
    """Create a single-document DataFrame whose text deliberately starts with an invalid UTF-8 byte."""
    return documents(spark, [text]).selectExpr(
        "doc_id", "concat(string(X'FF20'), text) AS text"
    )


def with_conflicting_columns(df, *extra_columns):
    """Add CONFLICTING_COLUMNS and any extra columns, each with its own name as a literal value."""
    return df.selectExpr(
        "*",
        *[f"'{name}' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_columns)],
    )


def assert_columns_preserved(result_df, *replaced_columns):
    """Assert that column names are unique and the conflicting columns, except the replaced ones, are unchanged."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    preserved_columns = [
        name for name in CONFLICTING_COLUMNS if name not in replaced_columns
    ]
    assert {
        tuple(row)
        for row in result_df.select(*map(column, preserved_columns)).collect()
    } == {tuple(preserved_columns)}


def label_connected_components(n_nodes, edges, node_ids):
    """Return, for each node, the minimum non-null ID in its connected component."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return [
        min(
            (node_ids[node] for node in component if node_ids[node] is not None),
            default=None,
        )
        for component in components
    ]
