"""Discovery of a module's public functions."""

import inspect
from collections.abc import Callable
from types import ModuleType


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the module's public functions in definition order, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
