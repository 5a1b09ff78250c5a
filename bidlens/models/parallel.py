"""Submit independent Spark fits concurrently from driver threads.

Folds and bags are independent MLlib jobs over the same cached table; the
Spark scheduler runs their stages side by side, which keeps a cluster busy
while each fit's small per-iteration jobs would otherwise leave it idle.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

MAX_CONCURRENT_FITS = 8

# Ensembles nest (folds of bags of fits); the cap applies to the MLlib fits
# themselves, so nesting never multiplies the number in flight.
_FIT_SLOTS = threading.BoundedSemaphore(MAX_CONCURRENT_FITS)


@contextmanager
def fit_slot():
    """Hold one of the process-wide slots while an MLlib fit runs."""
    with _FIT_SLOTS:
        yield


def run_parallel(fn: Callable, items: Iterable, workers: int = MAX_CONCURRENT_FITS) -> list:
    items = list(items)
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))
