"""DuckDB SQL reference implementations of the named queries, used to verify the Spark versions.

`<query>.sql` may use the catalogue's tables and the views in `shared/`.
"""

import re
from importlib.resources import files

# In dependency order: each view may reference those listed before it.
_SHARED_VIEWS = (
    "current_works",
    "citation_links",
    "authorship_items",
    "work_authors",
    "raw_lines",
    "raw_members",
    "misfit_members",
    "good_records",
    "latest_records",
)


def list_sql_queries() -> list[str]:
    names = (file.name for file in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def duckdb_sql(query_name: str) -> str:
    """Return the query's SQL with the shared views it needs included as CTEs.

    The catalogue's tables must be registered as views under their own names.
    """
    body, ctes = _read(query_name), []
    for view in reversed(_SHARED_VIEWS):
        if re.search(rf"\b{view}\b", " ".join([body, *ctes])):
            ctes.insert(0, f"{view} AS MATERIALIZED (\n{_read(f'shared/{view}')})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{body})" if ctes else body


def _read(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text()
