"""Catalog of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("sources", "sinks", "streaming", "operators")


class Job(NamedTuple):
    """A named job whose ``run`` function takes a SparkSession and the input table directory."""

    name: str
    package: str
    run: Callable[[SparkSession, str], DataFrame]

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


def all_jobs() -> dict[str, Job]:
    """Discover the public functions in each package's ``jobs`` module and return them as jobs keyed by name."""
    jobs = {}
    for package in PACKAGES:
        module = import_module(f"tablefeed.{package}.jobs")
        for name, value in vars(module).items():
            if (
                inspect.isfunction(value)
                and value.__module__ == module.__name__
                and not name.startswith("_")
            ):
                jobs[name] = Job(name, package, value)
    return jobs
