"""Reference SQL statements that define each job's output, kept in a ``sql`` folder next to the job's code.

They are written for DuckDB, over views named after the input tables, and favour clarity over performance. The tests
compare the Spark jobs against them. A ``{{name}}`` placeholder expands to the statement in ``name.sql``, as a subquery.
"""

import re
from pathlib import Path


def load_sql_statements() -> dict[str, str]:
    """Load all statements, keyed by file stem, with their placeholders expanded recursively."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("sql/*.sql")
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {name: expand(name) for name in sorted(templates)}
