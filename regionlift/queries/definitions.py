"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

`sql/<query>.sql` is written for clarity, not for scale. It can reference the CTEs in `sql/shared/terms.sql`,
and each `{name}` placeholder expands to the contents of `sql/shared/<name>.sql`.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def complete(query: str) -> str:
    """Expand `query` into a self-contained SQL statement that depends only on the input tables."""
    return _expand_placeholders(f"WITH {{terms}}\nSELECT * FROM (\n{query}\n)")


def load_statements() -> dict[str, str]:
    """Load and expand all reference SQL statements, keyed by query name."""
    return {
        path.stem: complete(path.read_text(encoding="utf-8"))
        for path in sorted(_SQL_DIR.glob("*.sql"))
    }


def _expand_placeholders(template: str) -> str:
    def load_fragment(match: re.Match) -> str:
        return _expand_placeholders(
            (_SQL_DIR / "shared" / f"{match[1]}.sql")
            .read_text(encoding="utf-8")
            .strip()
        )

    return re.sub(r"\{([a-z_]+)\}", load_fragment, template)
