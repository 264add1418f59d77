"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

Each query is stored next to its job as ``sql/<job>.sql``, and the tests compare the jobs against them.
They favour readability over scalability. A query may depend on the results of other queries,
which it declares on a line like ``-- uses: clean_loans, bank_scorecard``.
"""

import re
from pathlib import Path

SQL_FOLDERS = tuple(
    Path(__file__).parent / package / "sql" for package in ("plans", "streaming")
)

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_specifications(*folders: Path) -> dict[str, str]:
    """Load the queries in the folders by name, each with its dependencies prepended as CTEs."""
    queries = {
        file.stem: file.read_text(encoding="utf-8")
        for folder in folders or SQL_FOLDERS
        for file in sorted(folder.glob("*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        deps = [
            dep.strip()
            for line in USES_PATTERN.findall(queries[name])
            for dep in line.split(",")
        ]
        return [resolved for dep in deps for resolved in resolve_dependencies(dep)] + [
            name
        ]

    def build_query(name: str) -> str:
        *deps, _ = dict.fromkeys(resolve_dependencies(name))
        ctes = ",\n".join(f"{dep} AS MATERIALIZED (\n{queries[dep]})" for dep in deps)
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{queries[name]})" if deps else queries[name]
        )

    return {name: build_query(name) for name in queries}
