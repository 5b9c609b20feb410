"""Predefined plans that run on a dataset directory (see `wayline.sources.dataset`).

Every plan is a function of `(spark, data_dir)` that returns a DataFrame. Plans that write output
also take `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Plans named `stream_...` replay a table through a streaming job, restarting it partway through.

Where a plan can be expressed in SQL, the `<PLAN>_SQL` constant next to it holds a DuckDB reference
query. These queries favour simplicity over scalability, and the tests compare each plan against its query.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Plan = Callable[..., DataFrame]


def all_plans() -> dict[str, Plan]:
    """Discover all plans in this package and return them keyed by name."""
    plans = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_plan_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                function.__module__ == module.__name__
                and has_plan_signature
                and not name.startswith("_")
            ):
                plans[name] = function
    return dict(sorted(plans.items()))


def get_reference_sql(plan: Plan) -> str | None:
    """Return the DuckDB reference query for `plan`, or None if it has none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
