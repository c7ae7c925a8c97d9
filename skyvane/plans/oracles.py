"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file beside the plan and operator modules reads the service's tables
as views named after them and is written independently of the Spark plan
(window ranking instead of ``min_by``, explicit cross products instead of
folded expressions), so the tests can compare the two.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGES = [Path(__file__).parent, Path(__file__).parent.parent / "operators"]


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in the plans and operators packages."""
    return {p.stem: p.read_text() for pkg in _PACKAGES for p in sorted(pkg.glob("*.sql"))}
