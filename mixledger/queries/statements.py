"""DuckDB reference SQL for each query that returns exact results.

The statements in ``sql/`` read each table through a view of the same name. They favour clarity over
speed, and the tests compare every query with its reference statement. A ``-- include: name``
directive expands to the common table expressions in ``sql/shared/name.sql``; any arguments after
the name replace that file's ``<1>``, ``<2>``, ... placeholders.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE_PATTERN = re.compile(r"^-- include: (.+)$", re.MULTILINE)


def _expand_includes(sql: str) -> str:
    def render_include(match: re.Match[str]) -> str:
        name, *arguments = match[1].split()
        fragment = (
            (_SQL_DIR / "shared" / f"{name}.sql").read_text(encoding="utf-8").rstrip()
        )
        for index, argument in enumerate(arguments, start=1):
            fragment = fragment.replace(f"<{index}>", argument)
        return _expand_includes(fragment)

    return _INCLUDE_PATTERN.sub(render_include, sql)


def load_statements(sql_dir: Path = _SQL_DIR) -> dict[str, str]:
    """Return every statement in ``sql_dir`` with includes expanded, keyed by query name."""
    return {
        path.stem: _expand_includes(path.read_text(encoding="utf-8"))
        for path in sorted(sql_dir.glob("*.sql"))
    }
