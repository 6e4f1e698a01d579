"""Load the reference SQL definitions stored alongside the jobs.

Each ``<name>.sql`` file defines a result in DuckDB's dialect, written for simplicity rather than
scale. The tests validate the Spark jobs against them.

``${other}`` includes ``other.sql``; ``${other: text}`` also replaces its ``$input`` with ``text``.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?:: ([^{}]+))?\}")


def load_definition(name: str, argument: str | None = None) -> str:
    """Return the named definition as one self-contained SQL statement."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return expand_includes(sql.replace("$input", argument) if argument else sql)


def expand_includes(sql: str) -> str:
    """Recursively resolve the includes in ``sql``."""
    return _INCLUDE_PATTERN.sub(lambda match: load_definition(*match.groups()), sql)


def has_definition(name: str) -> bool:
    return name in _find_sql_files()


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
