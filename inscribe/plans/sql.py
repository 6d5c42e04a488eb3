"""Reference SQL of the queries whose results SQL can state, one ``.sql`` file each in ``sql/``.

The statements are written for DuckDB over the raw feeds registered as views
under their own names; the tests compare each query with its statement.  A line
``-- with NAME`` stands for the common table expression in ``sql/shared/NAME.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    def shared(line: re.Match) -> str:
        return (SQL_DIR / "shared" / f"{line[1]}.sql").read_text()

    return {p.stem: re.sub(r"(?m)^-- with (\w+)\n", shared, p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))}
