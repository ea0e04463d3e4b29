"""Registry of named jobs that take a session and a directory and return a DataFrame."""

import inspect
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame

from orderloom.plans import queries as warehouse_queries
from orderloom.predictions import queries as prediction_queries
from orderloom.quality import queries as quality_queries
from orderloom.reports import queries as report_queries

Query = Callable[..., DataFrame]

_SETTING_PARSERS = {
    date: date.fromisoformat,
    bool: {"true": True, "false": False}.__getitem__,
    str: str,
}


def named_queries() -> dict[str, Query]:
    """Return the public functions of the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in (
            warehouse_queries,
            quality_queries,
            report_queries,
            prediction_queries,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def parse_settings(query: Query, settings: Iterable[str]) -> dict:
    """Parse strings such as ``cutoff=2025-01-01`` into keyword arguments for ``query``."""
    optional_params = list(inspect.signature(query).parameters.values())[2:]
    param_types = {
        p.name: p.annotation
        for p in optional_params
        if p.annotation in _SETTING_PARSERS
    }
    kwargs = {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        try:
            kwargs[name] = _SETTING_PARSERS[param_types[name]](raw_value)
        except (KeyError, ValueError):
            supported = ", ".join(
                f"{param}=<{type_.__name__}>" for param, type_ in param_types.items()
            )
            message = (
                f"{query.__name__} takes {supported or 'no settings'}, not {setting}"
            )
            raise ValueError(message) from None
    return kwargs
