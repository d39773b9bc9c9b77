"""Reference SQL of the queries whose result can be stated exactly.

Each ``<query>.sql`` file next to this module is DuckDB SQL over the input
tables registered as views under their names; the tests run it and compare
its rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
