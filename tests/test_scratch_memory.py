"""Test that a worker reuses scratch array memory when no MALLOC_* environment variables are set."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import resource

import numpy as np

from tabulark.functions.workers import keep_scratch_memory


def new_pages():
    before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
    [np.ones(1 << 20, np.uint8) for _ in range(16)]
    return resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before


keep_scratch_memory()
print(new_pages(), sum(new_pages() for _ in range(20)))
"""


def test_scratch_arrays_avoid_repeated_page_faults():
    clean_env = {
        name: value
        for name, value in os.environ.items()
        if not name.startswith("MALLOC_")
    }
    stdout = subprocess.check_output(
        [sys.executable, "-c", SCRIPT], env=clean_env, cwd=Path(__file__).parents[1]
    )
    initial_faults, subsequent_faults = map(int, stdout.split())
    assert subsequent_faults <= initial_faults
