"""Reference implementations of the models, jobs and reports in DuckDB SQL.

Each ``sql/<name>.sql`` file defines the expected result of the query ``name`` and is not tuned for
scale. The tests compare Spark's output against it, and it also serves as a readable specification.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_DEPENDENCY_PATTERN = re.compile(r"^-- needs: (.+)$", re.MULTILINE)


def find_sql_files(extra_dirs: Iterable[Path] = ()) -> dict[str, Path]:
    """Map each query name to its SQL file, searching the package and ``extra_dirs``."""
    return {
        path.stem: path
        for root in (_PACKAGE_DIR, *extra_dirs)
        for path in root.rglob("*.sql")
    }


def build_sql(name: str, extra_dirs: Iterable[Path] = ()) -> str:
    """Build the query ``name`` over the raw tables, with its ``-- needs:`` dependencies as CTEs."""
    sql_files, ctes = find_sql_files(extra_dirs), {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text()
        for dependency in re.findall(
            r"\w+", " ".join(_DEPENDENCY_PATTERN.findall(sql))
        ):
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} as (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"with {definitions}\nselect * from {name}"
