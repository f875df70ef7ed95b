"""Discovers the retail queries and their reference SQL, matched by name within the same package."""

import inspect
import pkgutil
from importlib import import_module

from hemline import jobs, models, plans, streaming

MODULES = {
    module.name: import_module(module.name)
    for package in (jobs, models, plans, streaming)
    for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
}

QUERIES = {
    name: function
    for module_name, module in MODULES.items()
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module_name
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def _find_reference_sql(query_name: str) -> str | None:
    package = QUERIES[query_name].__module__.rpartition(".")[0]
    return getattr(MODULES.get(f"{package}.sql"), query_name.upper(), None)


SQL = {name: sql for name in QUERIES if (sql := _find_reference_sql(name))}
