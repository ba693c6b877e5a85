"""Discover the library's reports and jobs by name, and load their reference SQL."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Report = Callable[..., DataFrame]

_PACKAGES = ("pitboard.plans", "pitboard.jobs", "pitboard.models", "pitboard.streaming")


def reports() -> dict[str, Report]:
    """Return all public functions with the signature ``(spark, data_dir, ...) -> DataFrame``, keyed by name."""
    reports_by_name = {}
    for package in map(import_module, _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if (
                    func.__module__ == module_info.name
                    and not name.startswith("_")
                    and _is_report_function(func)
                ):
                    reports_by_name[name] = func
    return dict(sorted(reports_by_name.items()))


def _is_report_function(func: Callable) -> bool:
    signature = inspect.signature(func)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def get_reference_sql(report: Report) -> str | None:
    """Return DuckDB SQL that reproduces a report's default output from the raw tables, or None if unavailable.

    The query is read from the ``sql`` directory next to the report's module. Queries for racing reports
    depend on ``plans/sql/shared_views.sql``.
    """
    if not (package := report.__module__.rpartition(".")[0]):
        return None
    if not (
        sql_file := resources.files(package) / "sql" / f"{report.__name__}.sql"
    ).is_file():
        return None
    statement = sql_file.read_text("utf-8")
    return prepend_shared_views(statement) if package in _PACKAGES else statement


def prepend_shared_views(statement: str) -> str:
    """Prepend the shared view definitions to make a SELECT statement self-contained."""
    views_sql = (
        resources.files("pitboard.plans") / "sql" / "shared_views.sql"
    ).read_text("utf-8")
    return f"{views_sql}\nSELECT * FROM (\n{statement}\n)"
