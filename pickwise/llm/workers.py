"""State that a Python worker process keeps from one task to the next."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable
from typing import Any

REGISTRY = "pickwise_worker_state"


def per_process(name: str, version: object, make: Callable[[], Any]) -> Any:
    """``make()``'s result, kept in the process until another ``name`` or ``version`` is asked for.

    A process keeps one such thing at a time: a worker that goes from one job to the next lets go
    of what the last job needed. The package travels to the workers by value, so its own module
    variables start anew in each task; a module registered by name lives as long as the process.
    """
    made = sys.modules.setdefault(REGISTRY, types.ModuleType(REGISTRY)).__dict__
    if made.get("holds") != (name, version):
        made["holds"], made["value"] = None, None  # the old one goes before the new one comes
        made["value"] = make()
        made["holds"] = name, version
    return made["value"]
