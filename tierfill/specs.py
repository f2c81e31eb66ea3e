"""Reference SQL that specifies each query's result, in the DuckDB dialect.

The statements favour clarity over scale and share no code with the Spark jobs, so they serve as
both documentation and an independent check. Each is stored in a ``sql`` directory next to the code
it describes. A statement can query others as tables by listing them in a ``-- uses:`` line.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    files = Path(__file__).parent.rglob("sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in sorted(files)}


def load_spec_sql(name: str) -> str:
    """Return statement ``name`` with its dependencies as CTEs, so it reads only input tables."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        uses_match = _USES_PATTERN.search(statements()[current])
        dependencies[current] = uses_match[1].split(", ") if uses_match else []
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    sorted_names = TopologicalSorter(dependencies).static_order()
    ctes = (f"{cte_name} AS (\n{statements()[cte_name]})" for cte_name in sorted_names)
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
