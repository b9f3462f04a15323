"""Reference SQL for the jobs whose result can be stated in plain SQL.

Each ``sql/<job>.sql`` file computes, over the raw datasets registered as views under their own names, the same
rows as the job of that name. The statements are written for DuckDB and serve as independent checks of the
Spark plans.
"""

from __future__ import annotations

from importlib import resources


def oracle_names() -> list[str]:
    """Jobs that have reference SQL."""
    folder = resources.files("fundmart.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def oracle_sql(name: str) -> str:
    """The reference SQL of one job."""
    return (resources.files("fundmart.plans") / "sql" / f"{name}.sql").read_text()


def all_oracle_sql() -> dict[str, str]:
    return {name: oracle_sql(name) for name in oracle_names()}
