"""DuckDB SQL reference implementations that the tests compare each Spark job's output against.

The queries favour obvious correctness over speed: they enumerate every pair and traverse every
chain. A ``-- uses: a, b`` directive exposes the results of files a and b as CTEs with those names.
"""

import re
from collections.abc import Iterator
from pathlib import Path


def render_sql_statements(*extra_dirs: Path) -> dict[str, str]:
    """Return a standalone query per SQL file in this package and ``extra_dirs``, keyed by stem."""
    sql_dirs = [Path(__file__).parent, *extra_dirs]
    queries = {
        path.stem: path.read_text("utf-8")
        for d in sql_dirs
        for path in d.rglob("*.sql")
    }

    def iter_dependencies(name: str) -> Iterator[str]:
        for directive in re.findall(r"^-- uses: (.*)$", queries[name], re.MULTILINE):
            for dependency in directive.split(", "):
                yield from iter_dependencies(dependency)
                yield dependency

    def render_statement(name: str) -> str:
        ctes = [
            f"{n} AS MATERIALIZED (\n{queries[n]})"
            for n in dict.fromkeys([*iter_dependencies(name), name])
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {name: render_statement(name) for name in sorted(queries)}
