"""Reference SQL definitions of the job results, in the DuckDB dialect.

Definitions live in each package's ``sql`` directory. They favour clarity over scalability, and the
tests validate the Spark jobs against them. In a definition, ``${name}`` references another
definition, and ``${name(rows)}`` also substitutes ``rows`` for that definition's ``$source``.
"""

import re
from pathlib import Path

_REFERENCE_PATTERN = re.compile(r"\$\{(\w+)(?:\((\w+)\))?\}")


def find_definition_files() -> dict[str, Path]:
    """Map each definition name to its SQL file."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_definition(name: str, source: str | None = None) -> str:
    """Load a definition as a self-contained SQL statement over the input tables."""
    sql = find_definition_files()[name].read_text(encoding="utf-8")
    return expand_definitions(sql.replace("$source", source) if source else sql)


def expand_definitions(sql: str) -> str:
    """Inline referenced definitions as subqueries."""
    return _REFERENCE_PATTERN.sub(
        lambda match: f"(\n{load_definition(*match.groups())})", sql
    )
