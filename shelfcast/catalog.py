"""Discovery of queries and jobs, and parsing of their command-line parameters."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from datetime import date
from typing import Any, get_type_hints

from pyspark.sql import DataFrame

from shelfcast.plans.series.splits import PRESETS, SplitPlan

_PACKAGES = ["shelfcast.plans", "shelfcast.forecasting", "shelfcast.streaming"]

_TYPE_PARSERS: dict[Any, Callable[[str], Any]] = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    bool: {"true": True, "false": False}.__getitem__,
    date: date.fromisoformat,
    SplitPlan: PRESETS.__getitem__,
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first two parameters are ``spark`` and ``data_dir``, keyed by name."""
    queries = {}
    for package in map(importlib.import_module, _PACKAGES):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                parameters = list(inspect.signature(function).parameters)
                if parameters[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                    queries[name] = function
    return dict(sorted(queries.items()))


def parse_parameters(
    query: Callable[..., DataFrame], assignments: Iterable[str]
) -> dict[str, Any]:
    """Parse strings such as 'history=90' into typed arguments for ``query``. Split plans are given by preset name."""
    hints = get_type_hints(query).items()
    types = {
        name: hint
        for name, hint in hints
        if hint in _TYPE_PARSERS and name not in ("data_dir", "output_dir")
    }
    parameters = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in types:
            raise ValueError(
                f"{query.__name__} has no parameter {name!r}. It has: {', '.join(types) or 'none'}."
            )
        try:
            parameters[name] = _TYPE_PARSERS[types[name]](raw_value)
        except (KeyError, ValueError):
            raise ValueError(
                f"{raw_value!r} is no {types[name].__name__}, which {name} must be."
            ) from None
    return parameters
