"""Reference SQL definitions of the jobs, written in DuckDB's dialect against the landing tables.

They live in each package's `sql` folder, express each result as directly as possible, and are not meant to scale.
No job runs them: they serve as documentation, and tests compare each job's output with its definition.
"""

from importlib.resources import files

DEPENDENCY_PREFIX = "-- Uses:"


def load_definition(name: str) -> str:
    """The complete statement for a name such as 'reports/top_products'.

    A file lists the definitions that it builds on in a line `-- Uses: model/sales, ...`, and reads each under the
    last part of its name. They are put before it as common table expressions.
    """
    *dependencies, _ = _resolve_dependencies(name)
    ctes = ",\n".join(
        f"{dep.split('/')[1]} AS (\n{_read_sql_file(dep)})" for dep in dependencies
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_read_sql_file(name)})"
        if dependencies
        else _read_sql_file(name)
    )


def _read_sql_file(name: str) -> str:
    package, stem = name.split("/")
    return (files("tillhouse") / package / "sql" / f"{stem}.sql").read_text(
        encoding="utf-8"
    )


def _resolve_dependencies(name: str) -> list[str]:
    declarations = [
        line.removeprefix(DEPENDENCY_PREFIX)
        for line in _read_sql_file(name).splitlines()
        if line.startswith(DEPENDENCY_PREFIX)
    ]
    dependencies = [
        dep
        for names in declarations
        for direct_dep in names.split(",")
        for dep in _resolve_dependencies(direct_dep.strip())
    ]
    return list(dict.fromkeys([*dependencies, name]))
