"""Reference SQL (DuckDB dialect) that defines the jobs' expected output from the input tables.

The queries live next to the jobs, in ``plans/sql`` and ``streaming/sql``. They favour obvious
correctness over performance, and the tests compare each job's output with its reference query.
"""

from importlib.resources import files
from string import Template

# Regular expressions substituted into the queries as $space, $integer and $day.
_SPACE = r"[\t-\r\x{85}\p{Z}]"
_PATTERNS = {
    "space": _SPACE,
    "integer": rf"^{_SPACE}*([+-]?[0-9]+){_SPACE}*$",
    "day": "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}",
}
_SQL_DIRS = [files("starloom") / package / "sql" for package in ("plans", "streaming")]
_COMMON_TABLES_FILE = "_common_tables.sql"


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    filenames = [
        file.name
        for sql_dir in _SQL_DIRS
        for file in sql_dir.iterdir()
        if file.name != _COMMON_TABLES_FILE
    ]
    return sorted(filename.removesuffix(".sql") for filename in filenames)


def get_job_sql(job_name: str) -> str:
    """Return the full reference query for a job listed by :func:`list_sql_jobs`."""
    for sql_dir in _SQL_DIRS:
        if (sql_dir / f"{job_name}.sql").is_file():
            return with_common_tables((sql_dir / f"{job_name}.sql").read_text())
    raise KeyError(job_name)


def with_common_tables(query: str) -> str:
    """Prepend the shared CTEs (``clean``, ``training``, etc.) and fill in regex placeholders."""
    common_ctes = (_SQL_DIRS[0] / _COMMON_TABLES_FILE).read_text()
    return Template(f"{common_ctes}SELECT * FROM (\n{query}\n)").safe_substitute(
        _PATTERNS
    )
