"""SQL statements of what the jobs return, for checking them against DuckDB.

Each ``sql/<name>.sql`` file states, over the input tables registered as
views under their own names, the rows a job returns with its default
parameters.  They are test material: the jobs themselves never run them.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def expected_sql_names() -> list[str]:
    """Names of all shipped SQL statements."""
    return sorted(p.name[:-4] for p in resources.files(__package__).joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))
