"""Caching of loaded models across the tasks of a Python worker."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Hashable
from typing import TypeVar

Model = TypeVar("Model")

_MODEL_CACHE_NAME = "lotline_loaded_models"


def once_per_worker(role: str, identity: Hashable, load: Callable[[], Model]) -> Model:
    """Return this process's cached model for ``role``, loading it on first use or when ``identity`` changes.

    This package is pickled by value, so each task gets fresh module globals. The cache is therefore kept in a separate
    module that lives as long as the worker process. Caching one model per role bounds memory usage.
    """
    cache = vars(
        sys.modules.setdefault(_MODEL_CACHE_NAME, types.ModuleType(_MODEL_CACHE_NAME))
    )
    if role not in cache or cache[role][0] != identity:
        cache.pop(role, None)
        cache[role] = identity, load()
    return cache[role][1]
