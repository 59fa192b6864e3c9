"""Reading the DuckDB SQL that states what a report returns.

Several reports have a plain SQL statement of their result, kept beside
their code in ``sql/<name>.sql``. The tests run that SQL in DuckDB over the
same tables and compare its rows with what Spark returns.
"""

from __future__ import annotations

from importlib import resources


def sql_text(package: str, name: str) -> str:
    """The SQL file ``sql/<name>.sql`` of ``package`` (e.g. ``sightline.plans``)."""
    return resources.files(package).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
