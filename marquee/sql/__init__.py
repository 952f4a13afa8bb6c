"""Result SQL (DuckDB dialect) stating what queries return.

Each ``<query>.sql`` file reads the tables as views named ``movies``,
``ratings``, ``movie_files``, ``rating_files`` and ``run_requests``, and
states the result of the job of the same name in ``marquee.runs``
independently of the Spark code, as a test of it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def result_sql() -> dict[str, str]:
    """Query name -> SQL text, for every .sql file in this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
