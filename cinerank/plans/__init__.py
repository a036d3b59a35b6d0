"""Named jobs over the rating service's tables.

Each job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a lazy DataFrame (model fitting, where a job has
one, is the only eager step).  Where a job's result can be stated in plain
SQL, a ``<job>.sql`` file beside its module states it; the tests run that
SQL in DuckDB over the same tables and compare.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str | None:
    """The SQL statement of a job's expected result, or None when it has none."""
    path = os.path.join(_HERE, "sql", f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    folder = os.path.join(_HERE, "sql")
    return sorted(f[:-4] for f in os.listdir(folder) if f.endswith(".sql"))
