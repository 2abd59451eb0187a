"""Named jobs over a data folder, each ``(spark, data_dir) -> DataFrame``.

``genedup/plans/sql`` holds DuckDB statements that restate what some jobs return, written
independently of the Spark plans; the tests compare both. A statement may embed another one by name
with a ``__name__`` token, which ``reference_sql`` expands.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_TOKEN = re.compile(r"__([a-z0-9_]+?)__")


def reference_sql(name: str) -> str:
    """The DuckDB statement for ``name``, with embedded statements expanded."""
    text = (_SQL_DIR / f"{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).strip().rstrip(";")
    return _TOKEN.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", body)


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
