"""DuckDB SQL reference implementations of the corpus queries, used to verify results in tests."""

from pathlib import Path


def load_sql_queries() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.glob("*.sql")
    }
