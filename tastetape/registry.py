"""Register and discover the functions exposed as CLI jobs."""

import importlib
import pkgutil
from collections.abc import Callable, Iterator
from pathlib import Path

_JOBS: dict[str, Callable] = {}


def job(function: Callable) -> Callable:
    """Register ``function(spark, ...)`` as a CLI job under its own name and return it unchanged."""
    _JOBS[function.__name__] = function
    return function


def _iter_modules(package: str) -> Iterator[str]:
    """Recursively yield module names under ``package``, skipping standalone subpackages that have their own CLI."""
    for module in pkgutil.iter_modules(importlib.import_module(package).__path__):
        if not module.ispkg and module.name != "__main__":
            yield f"{package}.{module.name}"
        elif (
            module.ispkg
            and not Path(module.module_finder.path, module.name, "__main__.py").exists()
        ):
            yield from _iter_modules(f"{package}.{module.name}")


def discover_jobs(package: str = __package__) -> dict[str, Callable]:
    """Import the modules in ``package`` and return their registered jobs, keyed by name."""
    module_names = {
        importlib.import_module(name).__name__ for name in _iter_modules(package)
    }
    return {
        name: function
        for name, function in sorted(_JOBS.items())
        if function.__module__ in module_names
    }
