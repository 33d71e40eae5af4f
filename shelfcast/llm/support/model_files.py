"""Serialize small models as a single file of arrays and metadata. The format is data-only, so loading runs no code."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import SparkSession

from shelfcast.llm.support.array_files import map_arrays, write_arrays
from shelfcast.storage.workspace import path_exists, qualified_path


def write_model(
    spark: SparkSession, path: str, metadata: dict, **arrays: np.ndarray
) -> None:
    """Write arrays of any shape and JSON-serializable metadata to a new file."""
    if path_exists(spark, path):
        raise FileExistsError(f"There is a file at {path} already.")
    header = json.dumps(
        [metadata, {name: values.shape for name, values in arrays.items()}]
    )
    flat_arrays = {name: values.ravel() for name, values in arrays.items()}
    write_arrays(
        qualified_path(spark, path),
        flat_arrays | {"_header": np.frombuffer(header.encode(), np.uint8)},
    )


def read_model(spark: SparkSession, path: str) -> tuple[dict, dict[str, np.ndarray]]:
    """Return the metadata and arrays saved by ``write_model``."""
    flat_arrays = map_arrays(qualified_path(spark, path))
    metadata, shapes = json.loads(flat_arrays["_header"].tobytes())
    return metadata, {
        name: flat_arrays[name].reshape(shape) for name, shape in shapes.items()
    }
