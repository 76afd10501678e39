"""Reference SQL definitions of each job's expected output.

Each package stores them in its ``sql`` directory, one DuckDB statement per file. They are written
for clarity rather than scale, and the tests compare every job against its definition. A statement
can reference source tables by name, and any definitions listed in its ``-- uses:`` directive.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)\n", re.MULTILINE)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _files()


def definition(name: str) -> str:
    """Return the named definition as a single SQL statement over the source tables."""
    return inline_definitions(_files()[name].read_text())


def inline_definitions(statement: str) -> str:
    """Prepend the definitions that ``statement`` depends on as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(statement).items()
    )
    return (
        _USES_DIRECTIVE_PATTERN.sub("", f"WITH {ctes}\nSELECT * FROM (\n{statement})")
        if ctes
        else statement
    )


def _resolve_dependencies(statement: str) -> dict[str, str]:
    dependencies = {}
    for names in _USES_DIRECTIVE_PATTERN.findall(statement):
        for name in names.split(", "):
            sql = _files()[name].read_text()
            dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies
