"""Read-only, memory-mapped arrays that let all Python workers on a host share a single copy."""

from __future__ import annotations

import os
import sys
import tempfile
import uuid

import numpy as np
from pyspark import SparkContext, SparkFiles, cloudpickle

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Arrays below this size are copied into each worker instead of being memory-mapped.
MMAP_THRESHOLD_BYTES = 2**20


def shared(array: np.ndarray) -> np.ndarray | str:
    """Return the value to broadcast: the array itself if it is small, otherwise the name of a file containing it.

    Executors keep the file until the application ends.
    """
    if array.nbytes < MMAP_THRESHOLD_BYTES:
        return array
    filename = f"array-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()), filename)
    np.save(path, array)
    SparkContext.getOrCreate().addFile(path)
    return filename


def opened(source: np.ndarray | str) -> np.ndarray:
    """Resolve a value returned by :func:`shared` to its array. Files are memory-mapped rather than read in full."""
    return (
        np.asarray(np.load(SparkFiles.get(source), mmap_mode="r"))
        if isinstance(source, str)
        else source
    )
