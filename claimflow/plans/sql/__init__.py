"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The statements are written for clarity, not for scale. Tests compare each job with its reference statement.
A ``{name}`` placeholder expands to the common table expressions in ``shared/name.sql``, or to the
full statement of the job with that name.
"""

import re
from importlib.resources import files

# Header of statements that omit ``system_timestamp`` because the job sets it to the run timestamp.
_NO_RUN_TIME_MARKER = "-- Without the run's time."


def list_statement_names() -> list[str]:
    """Return the names of jobs that have a reference SQL statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def render_statement(job: str) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return render_statement(
            match[1] if match[1] in list_statement_names() else f"shared/{match[1]}"
        ).strip()

    return re.sub(r"\{([a-z_]+)\}", expand_placeholder, _read_sql_file(job))


def has_all_job_columns(job: str) -> bool:
    """Return whether the statement produces all of the job's output columns."""
    return not _read_sql_file(job).startswith(_NO_RUN_TIME_MARKER)


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
