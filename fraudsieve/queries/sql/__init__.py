"""Single-node reference SQL (DuckDB dialect) for each query with exact results.

``<query>.sql`` reads the input tables by name and may reference the CTEs in ``shared/``.
The statements deliberately ignore scalability, which makes them an independent check of the Spark code.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def _load_sql_files(folder: Traversable) -> dict[str, str]:
    scripts = sorted(
        (entry for entry in folder.iterdir() if entry.name.endswith(".sql")), key=str
    )
    return {
        script.name.removesuffix(".sql"): script.read_text(encoding="utf-8")
        for script in scripts
    }


def prepend_shared_ctes(
    statement: str, shared_ctes: dict[str, str] | None = None
) -> str:
    """Make a statement self-contained by prepending the shared CTEs it needs, in dependency order."""
    shared_ctes = (
        _load_sql_files(files(__name__) / "shared")
        if shared_ctes is None
        else shared_ctes
    )
    required_ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in shared_ctes and name not in required_ctes:
                collect_dependencies(shared_ctes[name])
                required_ctes[name] = shared_ctes[name]

    collect_dependencies(statement)
    definitions = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in required_ctes.items()
    )
    return (
        f"WITH {definitions}\nSELECT * FROM (\n{statement})"
        if required_ctes
        else statement
    )


def load_statements() -> dict[str, str]:
    """Load all reference SQL as self-contained statements, keyed by query name."""
    shared_ctes = _load_sql_files(files(__name__) / "shared")
    return {
        name: prepend_shared_ctes(sql, shared_ctes)
        for name, sql in _load_sql_files(files(__name__)).items()
    }
