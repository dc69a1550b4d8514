"""Reference SQL of queries whose result is fully determined, for tests.

Each `<query>.sql` file in `civicflow/plans/sql/` states, in DuckDB SQL over
the input tables registered as views under their names, what the query of
the same name returns. Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    """Query SQL with the shared `{{silver}}` and `{{gold}}` CTE lists filled in.

    Files starting with `_` hold those CTE lists: Silver rows, and the Gold
    fact, dimensions and marts built from them.
    """
    folder = resources.files("civicflow.plans").joinpath("sql")
    parts = {e.name[1:-4]: e.read_text().strip() for e in folder.iterdir()
             if e.name.startswith("_") and e.name.endswith(".sql")}
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            text = entry.read_text()
            for name, body in parts.items():
                text = text.replace("{{" + name + "}}", body)
            out[entry.name[:-4]] = text
    return out


REFERENCE_SQL = _load()
