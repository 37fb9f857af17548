"""Look up predefined queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable, Iterable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_ROOT = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{([a-z][a-z0-9_]*)\}")
_BARS_DIRECTIVE_PATTERN = re.compile(r"^-- bars: (\w+)$", re.MULTILINE)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every subpackage's ``queries`` module, keyed by name."""
    subpackages = sorted(path.parent.name for path in _ROOT.glob("*/queries.py"))
    modules = [
        import_module(f"{__package__}.{subpackage}.queries")
        for subpackage in subpackages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_reference_sql(name: str, extra_files: Iterable[Path] = ()) -> str | None:
    """Return a query's reference DuckDB SQL, or None if it has none. The SQL reads views named after the tables.

    A file includes another as a CTE with ``{file_stem}``. ``{bars}`` resolves to ``merged_bars`` unless the
    query's own file overrides it with a ``-- bars: <name>`` directive. Use ``extra_files`` to add custom
    SQL files that build on the bundled ones.
    """
    sql_files = {path.stem: path for path in (*_ROOT.glob("*/*.sql"), *extra_files)}
    if name not in sql_files:
        return None
    bars_directive = _BARS_DIRECTIVE_PATTERN.search(
        sql_files[name].read_text(encoding="utf-8")
    )
    aliases = {"bars": bars_directive[1] if bars_directive else "merged_bars"}
    ctes: dict[str, str] = {}

    def register_cte(cte_name: str) -> str:
        cte_name = aliases.get(cte_name, cte_name)
        if cte_name not in ctes:
            ctes[cte_name] = _INCLUDE_PATTERN.sub(
                lambda match: register_cte(match[1]),
                sql_files[cte_name].read_text(encoding="utf-8"),
            )
        return cte_name

    register_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
