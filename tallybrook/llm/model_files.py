"""Save and load fitted classifiers as JSON for reuse across batch and streaming jobs."""

import json

import numpy as np
from pyspark.sql import SparkSession

from tallybrook.llm.licenses import LicenseModel
from tallybrook.llm.toxicity import ToxicityModel
from tallybrook.sources.storage import StoragePath

_MODEL_CLASSES = {cls.__name__: cls for cls in (LicenseModel, ToxicityModel)}


def save_model(
    spark: SparkSession, model: LicenseModel | ToxicityModel, path: str
) -> None:
    """Write a model to any Spark-supported file system, failing if the file already exists."""
    directory, _, filename = StoragePath(spark, path).absolute().rpartition("/")
    payload = {"kind": type(model).__name__, "values": {}, "arrays": {}}
    for field, value in vars(model).items():
        if isinstance(value, np.ndarray):
            payload["arrays"][field] = [
                value.dtype.name,
                value.shape,
                value.ravel().tolist(),
            ]
        else:
            payload["values"][field] = value
    StoragePath(spark, directory).add_text(filename, json.dumps(payload))


def load_model(spark: SparkSession, path: str) -> LicenseModel | ToxicityModel:
    """Load a model written by :func:`save_model`. Its scores match the original's exactly."""
    payload = json.loads(StoragePath(spark, path).read_text())
    arrays = {
        field: np.array(elements, dtype).reshape(shape)
        for field, (dtype, shape, elements) in payload["arrays"].items()
    }
    return _MODEL_CLASSES[payload["kind"]](**payload["values"], **arrays)
