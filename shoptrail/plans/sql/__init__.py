"""DuckDB reference queries that define each job's exact result over the input tables.

The queries are written for clarity rather than scale, and the tests validate the jobs against them.
In a SQL file, `$name` expands to the query of that name from this directory or from `parts/`.
"""

from importlib.resources import files
from string import Template


def definition(name: str) -> str:
    """Return the SQL for the job or subquery `name`, with placeholders expanded recursively."""
    sql_file = files(__name__) / f"{name}.sql"
    if not sql_file.is_file():
        sql_file = files(__name__) / "parts" / f"{name}.sql"
    template = Template(sql_file.read_text(encoding="utf-8"))
    return template.safe_substitute(
        {
            subquery: f"(\n{definition(subquery)})"
            for subquery in template.get_identifiers()
        }
    )


def defined_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        filename.removesuffix(".sql")
        for filename in filenames
        if filename.endswith(".sql")
    )
