"""Named queries. Each is a function of a session and a folder of input tables that returns a DataFrame.

A query that writes also takes ``out_dir``, the store to publish to; by default it gets a new one in the
session's shared folder. Where SQL can say what a query returns, a DuckDB statement named after it, such
as ``TOP_GROWTH_SQL``, stands beside it, and the tests compare the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quarterbook.plans import (
    audit,
    discovery,
    etl,
    filings,
    identity,
    ledger,
    models,
    quality,
    rankings,
    reports,
    series,
    service,
    states,
    streams,
    warehouse,
)

MODULES = (
    discovery,
    filings,
    ledger,
    audit,
    etl,
    quality,
    identity,
    warehouse,
    rankings,
    states,
    series,
    service,
    reports,
    streams,
    models,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every query of this package by its name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
