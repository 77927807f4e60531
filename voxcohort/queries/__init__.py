"""Predefined reports over a folder of study tables. Each report function takes ``(spark, folder)``.

Reports that run a job write its output to a new folder in the shared scratch space. For reports that can be
expressed in plain SQL, ``sql/<name>.sql`` holds an independent DuckDB implementation that the tests compare against.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession


def discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all reports, keyed by name. A report is any public function in this package's public modules."""
    module_names = [
        f"{__name__}.{module_info.name}"
        for module_info in pkgutil.iter_modules(__path__)
        if not module_info.name.startswith("_")
    ]
    return {
        name: function
        for module_name in module_names
        for name, function in inspect.getmembers(
            importlib.import_module(module_name), inspect.isfunction
        )
        if function.__module__ == module_name and not name.startswith("_")
    }


def load_equivalent_sql() -> dict[str, str]:
    """Load the DuckDB SQL for each report that has it, keyed by report name.

    A ``{name}`` placeholder is replaced with the common table expressions in ``sql/shared/<name>.sql``.
    """
    sql_folder = files(__name__) / "sql"

    def render_sql(path: str) -> str:
        template = sql_folder.joinpath(path).read_text("utf-8").strip()
        return re.sub(
            r"\{([a-z_]+)\}",
            lambda match: render_sql(f"shared/{match[1]}.sql"),
            template,
        )

    file_names = sorted(entry.name for entry in sql_folder.iterdir() if entry.is_file())
    return {name.removesuffix(".sql"): render_sql(name) for name in file_names}
