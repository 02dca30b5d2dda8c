"""Whole queries over a folder of tables.

Every public function here has the form ``f(spark, tables_dir) -> DataFrame``
and reads ``<tables_dir>/<table>.parquet``.  Where a query's result can be
stated in SQL, a ``<query>.sql`` file beside its code states it for DuckDB
over the same tables (registered as views under their names); the tests
compare the two.
"""

from __future__ import annotations

from importlib import resources


def load_sql(package: str, name: str) -> str:
    """Text of ``<name>.sql`` stored in ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def sql_names(package: str) -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(package).iterdir()
                  if p.name.endswith(".sql"))
