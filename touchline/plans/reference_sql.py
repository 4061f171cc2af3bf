"""DuckDB SQL that states what a job returns, used to check the Spark jobs.

Each ``<job>.sql`` file beside this module computes the job's result over
the input tables registered as views under their own names. A file whose
first line is ``-- with: <shared>`` is placed into ``<shared>.sql`` at its
``{body}`` marker, so common clean-up steps are written once. A line
``-- include: <snippet>`` is replaced by that snippet file (a list of CTEs
whose first line is ``-- snippet``), used for the network layers. A line
``-- query: <job>`` is replaced by that job's whole SQL, to build on its result.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
_WITH = re.compile(r"^-- with: (\w+)\s*$", re.M)
_QUERY = re.compile(r"^-- query: (\w+)\s*$", re.M)
_INCLUDE = re.compile(r"^-- include: (\w+)\s*$", re.M)


def reference_sql(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    m = _WITH.search(text)
    text = _INCLUDE.sub(lambda i: (HERE / f"{i.group(1)}.sql").read_text(), text)
    text = _QUERY.sub(lambda q: reference_sql(q.group(1)), text)
    if m:
        shared = reference_sql(m.group(1))
        return shared.replace("{body}", text)
    return text


def available() -> list[str]:
    """Names of the jobs that have reference SQL (shared fragments excluded)."""
    names = []
    for p in sorted(HERE.glob("*.sql")):
        text = p.read_text()
        if "{body}" not in text and not text.startswith("-- snippet"):
            names.append(p.stem)
    return names
