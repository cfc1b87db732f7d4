"""Reference SQL (DuckDB dialect) stating what some catalog queries return.

Each file computes one query directly from the source tables, registered as
views under their table names. A file may use another file's query as a
subquery by naming it in double braces, e.g. ``{{turnover_range}}``, or paste
another file's text verbatim with ``{{raw:name}}``. Files whose name starts
with '_' are shared parts only. Tests run the SQL and the Spark query on the
same tables and compare the results.
"""

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(raw:)?(\w+)\}\}")


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load(name: str) -> str:
    """The SQL of ``name`` with its includes expanded."""

    def expand(m: re.Match) -> str:
        text = load(m.group(2))
        return text if m.group(1) else f"(\n{text}\n)"

    return _INCLUDE.sub(expand, _text(name))


def available() -> list[str]:
    """Queries with reference SQL; files starting with '_' are shared parts only."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
