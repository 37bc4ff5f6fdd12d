"""Reference SQL implementations (DuckDB dialect) of the exact jobs, over the input tables.

The files live in the ``sql`` directory next to the jobs. Each is named after its result and can
reference another file's result by name. Tests compare each job with the SQL file of the same name.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def build_query(name: str) -> str:
    """Build a self-contained query with the SQL file ``name`` and its dependencies as CTEs."""
    ctes = {}

    def add_cte(cte_name: str) -> None:
        sql = SQL_FILES[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if dependency in SQL_FILES and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
