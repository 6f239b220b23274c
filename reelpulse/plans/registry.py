"""Look up predefined queries and their reference SQL by name.

A ``NAME.sql`` file next to a query is its reference implementation in simple DuckDB SQL, not
optimized for scale. The tests compare each query against it. A first line ``-- uses: a, b``
declares dependencies, making the statements with those names available as CTEs.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each subpackage's ``archive`` and ``live`` modules, keyed by name."""
    module_infos = pkgutil.walk_packages([str(_PLANS_DIR)], f"{__package__}.")
    modules = (
        importlib.import_module(name)
        for _, name, _ in module_infos
        if name.endswith((".archive", ".live"))
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    return any(_PLANS_DIR.glob(f"*/{name}.sql"))


def build_sql(name: str) -> str:
    """Build a self-contained DuckDB statement over the stored tables for the query or shared CTE ``name``."""
    ctes: dict[str, str] = {}

    def load_cte(cte_name: str) -> None:
        (path,) = _PLANS_DIR.glob(f"*/{cte_name}.sql")
        sql = path.read_text(encoding="utf-8")
        uses_match = re.match(r"-- uses: (.*)\n", sql)
        for dependency in uses_match[1].split(", ") if uses_match else []:
            load_cte(dependency)
        ctes.setdefault(cte_name, sql[uses_match.end() :] if uses_match else sql)

    load_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
