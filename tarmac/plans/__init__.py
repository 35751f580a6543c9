"""Ready-made questions and jobs over a folder of stored tables.

Every function in :mod:`tarmac.plans.questions` takes a session and the root
folder holding the tables (``<root>/<table>.parquet``) and returns the answer
as a DataFrame.  :mod:`tarmac.plans.jobs` holds the jobs that write results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """SQL over the stored tables, registered as views under their names, that
    states what question ``name`` returns.  Used to test the Spark plans."""
    return resources.files("tarmac.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files("tarmac.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
