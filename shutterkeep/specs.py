"""Reference implementations of each job's result, written in plain SQL for DuckDB.

Each spec lives in ``sql/<job>.sql`` next to the job's code and favors clarity over scalability.
The tests compare each job's output with its spec. A spec's first line may declare dependencies on
shared CTEs from ``sources/sql``, as in ``-- uses: page_entries, term_words``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE_DIR / "sources" / "sql"


def load_sql_specs(root_dir: Path = _PACKAGE_DIR) -> dict[str, str]:
    """Load the specs under ``root_dir`` as self-contained queries, keyed by job name."""
    files = (
        path
        for path in sorted(root_dir.rglob("*.sql"))
        if path.parent != _SHARED_SQL_DIR
    )
    return {
        path.stem: inline_shared_sql(path.read_text(encoding="utf-8")) for path in files
    }


def inline_shared_sql(query: str) -> str:
    """Prepend the shared CTEs that a query depends on."""
    ctes = [
        f"{name} AS (\n{sql})" for name, sql in _resolve_sql_dependencies(query).items()
    ]
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})"


def _resolve_sql_dependencies(query: str) -> dict[str, str]:
    """Recursively resolve the shared CTEs that a query uses, in dependency order."""
    uses_match = re.match(r"-- uses: (.*)", query)
    ctes = {}
    for name in uses_match[1].split(", ") if uses_match else []:
        sql = (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
        ctes |= _resolve_sql_dependencies(sql) | {name: sql}
    return ctes
