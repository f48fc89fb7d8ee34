"""Job registry for callers that supply job names and arguments as strings."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame

from tillhouse.errors import InvalidSettingError

type Job = Callable[..., DataFrame]

_PACKAGES = (
    "models",
    "plans",
    "quality",
    "dashboard",
    "ask",
    "incremental",
    "streaming",
    "analytics",
    "learning",
)

# Argument parsers, keyed by the parameter's type annotation.
_PARSERS = {"str": str, "str | None": str, "int": int, "date": date.fromisoformat}


def jobs() -> dict[str, Job]:
    """Return the public functions of each package's ``jobs`` module by name. All take a session and a location."""
    modules = (import_module(f"tillhouse.{package}.jobs") for package in _PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def parse_arguments(job: Job, raw_args: Mapping[str, str]) -> dict[str, object]:
    """Parse string arguments into typed values for the optional parameters of ``job``."""
    optional_params = (
        param
        for param in inspect.signature(job).parameters.values()
        if param.default is not param.empty
    )
    parsers = {
        param.name: _PARSERS[param.annotation]
        for param in optional_params
        if param.annotation in _PARSERS
    }
    if unknown_args := sorted(raw_args.keys() - parsers.keys()):
        raise InvalidSettingError(
            f"{job.__name__} takes {', '.join(parsers) or 'no settings'}, not {unknown_args[0]}"
        )
    try:
        return {name: parsers[name](value) for name, value in raw_args.items()}
    except ValueError as error:
        raise InvalidSettingError(str(error)) from error
