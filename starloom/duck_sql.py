"""DuckDB statements that state what the jobs return, for cross-checking.

Each ``.sql`` file beside the code it describes defines one relation over the
raw tables (``customer_master``, ``product_master``, ``txn_feed``) or over the
relations before it.  ``statement(name)`` strings them together as common
table expressions into one query, so a test can run it on DuckDB over the same
Parquet files and compare the rows with the Spark job's.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

# Shared relations, in dependency order: (package, relation).
BASE_RELATIONS = [
    ("starloom.operators", "customer_rows"),
    ("starloom.operators", "customer_dim"),
    ("starloom.operators", "product_dim"),
    ("starloom.operators", "product_lookup"),
    ("starloom.operators", "store_dim"),
    ("starloom.operators", "supplier_dim"),
    ("starloom.operators", "time_dim"),
    ("starloom.operators", "feed_lines"),
    ("starloom.operators", "sales_fact"),
    ("starloom.operators", "reject_rows"),
    ("starloom.operators", "assign_sales_id"),
    ("starloom.operators", "sales_star_view"),
    ("starloom.operators", "master_rejects"),
]
_BASE_NAMES = {name for _, name in BASE_RELATIONS}
PACKAGES = ("starloom.operators", "starloom.plans", "starloom.streaming", "starloom.sources")


@cache
def relation_text(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()


def _find(name: str) -> tuple[str, str]:
    for package in PACKAGES:
        if resources.files(package).joinpath(f"{name}.sql").is_file():
            return package, name
    raise KeyError(f"no statement for {name}")


def statement(name: str) -> str:
    """One DuckDB query returning the rows of ``name``."""
    ctes = [f"{rel} AS (\n{relation_text(pkg, rel)}\n)" for pkg, rel in BASE_RELATIONS]
    if name in _BASE_NAMES:
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    package, rel = _find(name)
    ctes.append(f"result_rows AS (\n{relation_text(package, rel)}\n)")
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result_rows"


# Relations that only serve the others.
_HELPERS = {"customer_rows", "feed_lines"}


def available() -> list[str]:
    """Names that have a statement."""
    names = []
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                names.append(entry.name[:-4])
    return sorted(set(names) - _HELPERS)
