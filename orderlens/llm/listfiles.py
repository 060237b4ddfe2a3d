"""Handing read-only arrays to the executors as files they can map into memory."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Mapping

import numpy as np
from pyspark.sql import SparkSession


#: Folders of sent files. Executors may fetch a file at any later time, so they last as long as the process.
_FOLDERS: list[tempfile.TemporaryDirectory] = []


def ship(spark: SparkSession, arrays: Mapping[str, np.ndarray]) -> dict[str, str]:
    """Sends each array to all executors as a ``.npy`` file; returns the names for ``SparkFiles.get``.

    Spark copies the files over the network, also to executors that join later,
    so nothing depends on a folder shared between machines.
    """
    _FOLDERS.append(tempfile.TemporaryDirectory(prefix="orderlens-"))
    names = {}
    for name, array in arrays.items():
        names[name] = f"{name}-{uuid.uuid4().hex}.npy"
        path = os.path.join(_FOLDERS[-1].name, names[name])
        np.save(path, array)
        spark.sparkContext.addFile(path)
    return names
