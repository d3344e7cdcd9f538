"""DuckDB statements that state what some jobs return.

Each ``<job>.sql`` file sits beside the module that implements the job and
reads the input tables as views named after them (``tagged_reviews``,
``review_feed``, ``uploads``, ``questions``, ``stop_words``). The tests run
both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_ROOT = Path(__file__).resolve().parent


def all_sql() -> dict[str, str]:
    """Every job's DuckDB statement, keyed by job name."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(PACKAGE_ROOT.rglob("*.sql"))}
