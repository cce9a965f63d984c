"""DuckDB reference queries for the jobs, written for clarity rather than scale.

They expect the landed tables as views of the same names. The tests compare each job's output with
the result of its reference query.
"""

from importlib.resources import files


def load_statement(name: str) -> str:
    """Return the complete SQL for a job: the shared definitions followed by the job's query."""
    shared_sql, job_sql = [
        (files(__name__) / f"{stem}.sql").read_text() for stem in ("_shared", name)
    ]
    return f"{shared_sql}SELECT * FROM (\n{job_sql})"


def list_statement_names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    filenames = [
        path.name for path in files(__name__).iterdir() if not path.name.startswith("_")
    ]
    return sorted(filename.removesuffix(".sql") for filename in filenames)
