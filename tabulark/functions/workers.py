"""Memory tuning and caching for Python workers, which Spark reuses across tasks."""

import gc
import os
import pickle
from collections.abc import Callable
from typing import TypeVar

import numpy as np
from pyspark import SparkContext, cloudpickle

_GC_FROZEN_FLAG = "TABULARK_SETTLED_WORKER"
_RETAIN_SCRATCH_FLAG = "TABULARK_WORKER_KEEPS_SCRATCH"
# Just under the upper limit of glibc's dynamic mmap threshold.
_SCRATCH_BYTES = 31 << 20

T = TypeVar("T")


def freeze_worker_gc() -> None:
    """Exclude loaded libraries from the full garbage collection that follows every task. Runs on executors.

    That collection otherwise takes longer than a short task itself.
    """
    # Each task is deserialized with fresh globals, so the flag is stored in the process environment.
    if os.environ.get(_GC_FROZEN_FLAG) != str(os.getpid()):
        os.environ[_GC_FROZEN_FLAG] = str(os.getpid())
        gc.collect()
        gc.freeze()


def keep_scratch_memory() -> None:
    """Retain freed memory for reuse by executor-side code that repeatedly allocates multi-megabyte arrays.

    glibc returns freed memory to the OS, which must zero it again for the next array. Its trim threshold is twice the
    largest block freed so far, so allocating and freeing one untouched block has the same effect as `session.SETTINGS`
    on any session. This is a no-op with those settings or with a different allocator.
    """
    if os.environ.get(_RETAIN_SCRATCH_FLAG) != str(os.getpid()):
        os.environ[_RETAIN_SCRATCH_FLAG] = str(os.getpid())
        np.empty(_SCRATCH_BYTES, np.uint8)


def cache_per_worker(sc: SparkContext, factory: Callable[[], T]) -> Callable[[], T]:
    """Return an executor-side getter that calls `factory` and caches the result across a worker's consecutive tasks."""
    broadcast = sc.broadcast({"make": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        if "value" not in broadcast.value:
            freeze_worker_gc()
            broadcast.value["value"] = pickle.loads(broadcast.value["make"])()
        return broadcast.value["value"]

    return get_or_create
