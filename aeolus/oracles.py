"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each ``aeolus/plans/<query>.sql`` file computes what the query of that name
returns, at its default parameters, over the stored tables registered as
views under their own names. Tests run both and compare.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "plans")


def oracle_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(_SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(_SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
