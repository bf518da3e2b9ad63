"""DuckDB SQL stating the expected result of jobs, used to test them.

Each ``sql/<name>.sql`` file holds the final SELECT of one job; ``sql/common.sql``
holds the shared cleaning steps as CTEs over the raw tables (registered as
views under their own names).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def with_cleaning_steps(body: str) -> str:
    """Prefix a final SELECT with the shared cleaning CTEs."""
    common = (SQL_DIR / "common.sql").read_text().strip().rstrip(",")
    return f"WITH {common}\n{body.strip().rstrip(';')}"


def oracle_queries() -> dict[str, str]:
    """Job name -> complete DuckDB query."""
    common = (SQL_DIR / "common.sql").read_text() if (SQL_DIR / "common.sql").exists() else ""
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.stem == "common":
            continue
        body = path.read_text().strip().rstrip(";")
        out[path.stem] = f"WITH {common.strip().rstrip(',')}\n{body}" if common and "-- standalone" not in body \
            else body
    return out
