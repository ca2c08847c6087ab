"""Discover the queries and jobs in ``eventlens.plans`` and index them by name."""

import inspect
import pkgutil
import re
from collections.abc import Callable, Iterator
from importlib import import_module, resources
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from eventlens import plans
from eventlens.job import Job

Query = Callable[[SparkSession, str], DataFrame]


def queries() -> dict[str, Query]:
    """Return the public functions of all ``queries`` modules, keyed by name."""
    return {
        name: member
        for name, member in _public_members()
        if inspect.isfunction(member) and member.__module__.endswith(".queries")
    }


def jobs() -> dict[str, type[Job]]:
    """Return all job classes, keyed by kebab-case name (``hot-items`` for ``HotItems``)."""
    return {
        re.sub(r"(?<=.)([A-Z])", r"-\1", name).lower(): member
        for name, member in _public_members()
        if inspect.isclass(member) and issubclass(member, Job)
    }


def plain_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for ``query``, or None if it has no SQL file."""
    package = query.__module__.rpartition(".")[0]
    sql_file = package and resources.files(package) / f"{query.__name__}.sql"
    return (
        sql_file.read_text(encoding="utf-8")
        if sql_file and sql_file.is_file()
        else None
    )


def _public_members() -> Iterator[tuple[str, Any]]:
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(import_module(module_info.name)).items():
            if (
                not name.startswith("_")
                and getattr(member, "__module__", None) == module_info.name
            ):
                yield name, member
