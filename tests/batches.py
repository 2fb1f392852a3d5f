"""Run many small queries concurrently, since planning dominates and leaves cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_concurrently(
    check: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Run ``check`` on each name in a thread pool and return the completed futures by name."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        return {name: pool.submit(check, name) for name in names}


def selected_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the distinct ``name`` parameters of selected tests that use the requesting fixture."""
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    dependent_items = [
        item for item in module_items if request.fixturename in item.fixturenames
    ]
    return list(dict.fromkeys(item.callspec.params["name"] for item in dependent_items))
