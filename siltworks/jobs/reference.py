"""Reference SQL of the jobs whose result plain SQL can state, for checking them with DuckDB.

Each `<job>.sql` file beside the jobs computes that job's result over the input
tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every `.sql` file beside the jobs."""
    return {path.stem: path.read_text() for path in sorted(_HERE.glob("*.sql"))}
