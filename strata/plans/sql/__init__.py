"""DuckDB reference SQL for the jobs, one file per result, used by the tests.

A file may embed another result as a subquery with a ``{{name}}`` placeholder.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    """The SQL text for ``name`` with every ``{{other}}`` placeholder expanded."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return _PLACEHOLDER.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", text)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
