"""DuckDB statements that state what some jobs return, used to test them.

Each ``<job>.sql`` file beside the job code is one statement over views
named after the input tables.  They are deliberately simple (some are
quadratic) and are meant for small test tables only.
"""

from __future__ import annotations

import pathlib

_HERE = pathlib.Path(__file__).parent


def _fragments() -> dict[str, str]:
    """Shared common table expressions (``<name>.cte``), spliced in as ``{{name}}``."""
    return {p.stem: p.read_text().strip() for p in sorted(_HERE.glob("*.cte"))}


def reference_sql() -> dict[str, str]:
    """Map of job name to its DuckDB statement."""
    parts = _fragments()
    out = {}
    for p in sorted(_HERE.glob("*.sql")):
        text = p.read_text()
        for name, body in parts.items():
            text = text.replace("{{" + name + "}}", body)
        out[p.stem] = text
    return out
