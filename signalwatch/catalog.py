"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from signalwatch import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name: public functions of ``(spark, data_dir)``, excluding readers."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            jobs |= {
                name: member
                for name, member in vars(module).items()
                if _is_job(member, module.__name__)
            }
    return jobs


def _is_job(member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not member.__name__.startswith(("_", "read_"))
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
