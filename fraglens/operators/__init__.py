"""DataFrame operators: detection, features, ordered scans, quality, reports, trends and models.

Beside the modules lie ``.sql`` files: DuckDB SQL that states, over tables
registered under their own names, what several operators return.  They serve
as independent checks of the Spark operators.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL ``<name>.sql`` stored beside the operators."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
