"""Load the DuckDB reference queries stored alongside the jobs, which tests use to verify job output.

``NAME.sql`` defines the expected output of the job or intermediate result of that name. A
``-- uses: a, b`` line declares other queries that it reads as tables. Some queries depend on parsed
HTML, which SQL cannot produce; the caller must supply it as views. ``key_of(column)`` is a macro
for the text key expression.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_TEXT_KEY_SQL = r"lower(regexp_replace(strip_accents(translate(\1, 'đĐ', 'dd')), '[^A-Za-z]', '', 'g'))"


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_SQL_FILES)


def build_query(name: str) -> str:
    """Build a single query for ``name``, with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_sql(dep)})"
        for dep in _resolve_dependencies(name)
        if dep in _SQL_FILES
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_standalone_query(name: str) -> bool:
    """Return whether ``name`` has a query that can run on the input tables alone."""
    return all(dep in _SQL_FILES for dep in _resolve_dependencies(name))


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name`` itself."""
    uses_match = (
        re.search(r"^-- uses: (.+)$", _load_sql(name), re.MULTILINE)
        if name in _SQL_FILES
        else None
    )
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            [
                *(
                    dep
                    for direct_dep in direct_deps
                    for dep in _resolve_dependencies(direct_dep)
                ),
                name,
            ]
        )
    )


def _load_sql(name: str) -> str:
    return re.sub(
        r"key_of\(([^()]+)\)",
        _TEXT_KEY_SQL,
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
