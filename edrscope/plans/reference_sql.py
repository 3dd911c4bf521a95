"""Reference SQL for the queries whose result plain SQL can state.

One ``.sql`` file per query in ``sql/``, in the DuckDB dialect over tables named ``edr_logs``,
``ggsn_config`` and ``content_dictionary``. Tests run them and compare with the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files("edrscope.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files("edrscope.plans").joinpath("sql", f"{name}.sql").read_text()
