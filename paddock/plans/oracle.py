"""Reference SQL for the analyses, one ``.sql`` file per query beside the
analysis modules (``paddock/plans/sql``), written for DuckDB over the landed
tables registered as views under their names.  The tests run each file and
compare its rows with the Spark result."""

from __future__ import annotations

from importlib import resources


def sql_names() -> list[str]:
    folder = resources.files("paddock.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql"))


def sql_for(name: str) -> str:
    return (resources.files("paddock.plans") / "sql" / f"{name}.sql") \
        .read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {name: sql_for(name) for name in sql_names()}
