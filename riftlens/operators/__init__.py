"""DataFrame-to-DataFrame operators of the match analytics.

Each query that has a checkable definition also ships an equivalent SQL text
for DuckDB beside its code (``<query>.sql``), written over views named like
the stored tables.  The tests run both and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def check_sql(name: str) -> str:
    """The DuckDB SQL text that states what query ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text()
