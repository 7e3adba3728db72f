"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``NAME.sql`` file answers one job directly over the raw tables, registered as
views under their own names.  Shared steps (``log_lines``, ``session_events``, ...)
live in their own files and are spliced in where a query names them as
``{step}``.  The test suite runs these files in DuckDB and compares the results
with the Spark jobs.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)
_TOKEN = re.compile(r"\{([a-z_0-9]+)\}")


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The SQL text of ``name`` with every ``{step}`` replaced by that step's SQL."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()

    def splice(m: re.Match) -> str:
        step = m.group(1)
        if not os.path.exists(os.path.join(_HERE, f"{step}.sql")):
            return m.group(0)
        return reference_sql(step)

    return _TOKEN.sub(splice, text)
