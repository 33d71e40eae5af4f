"""DuckDB reference queries for the job outputs, over views named after the input tables.

They are written for clarity, not for speed, and share no code with the jobs, so the tests use them as an
independent check. A first line ``-- uses: a, b`` declares other SQL files that a query depends on as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def load_statement(name: str, *search_dirs: Path) -> str:
    """Return the statement in ``<name>.sql``, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_ctes(cte_name: str) -> None:
        paths = [
            directory / f"{cte_name}.sql"
            for directory in (*search_dirs, SQL_DIR, SQL_DIR / "shared")
        ]
        sql = next((path for path in paths if path.exists()), paths[0]).read_text(
            encoding="utf-8"
        )
        uses_match = re.match(r"-- uses: (.*)", sql)
        for dependency in uses_match[1].split(", ") if uses_match else ():
            if dependency not in ctes:
                collect_ctes(dependency)
        ctes[cte_name] = sql

    collect_ctes(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
