"""Independent SQL statements of what some jobs return, kept beside the jobs as ``sql/<job>.sql``.

They are written for an embedded SQL engine over the same tables registered as views under their
table names, and serve as an independent check of the Spark jobs.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def all_statements() -> dict[str, str]:
    return {n: load(n) for n in names()}
