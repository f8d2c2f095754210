"""Discover queries: public functions that take ``spark`` and ``data_dir`` first and return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = ("plans", "quality", "reports", "models")


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    queries = {}
    for package in (importlib.import_module(f"shopstrata.{name}") for name in PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if name.startswith("_") or not inspect.isfunction(member):
                    continue
                signature = inspect.signature(member)
                has_query_params = list(signature.parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]
                if has_query_params and signature.return_annotation is DataFrame:
                    queries[name] = member
    return queries
