"""Save and load trained classifiers so that they can be applied to unlabelled corpora.

A model is stored as a small Parquet table with one row per array. It contains only numbers and
strings, so loading a model never executes code from it.
"""

import io
from dataclasses import fields
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from pitwall.llm.language import LanguageModel
from pitwall.llm.text_cnn import TextCnn

Model = TypeVar("Model", LanguageModel, TextCnn)


def save_model(spark: SparkSession, model: LanguageModel | TextCnn, path: str) -> None:
    """Save a model to any path that Spark can write to. Fails if the path already exists."""
    names = [field.name for field in fields(model)]
    arrays = pa.table(
        {
            "name": names,
            "content": [_serialize_array(getattr(model, name)) for name in names],
        }
    )
    spark.createDataFrame(arrays).write.parquet(path, mode="errorifexists")


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model that scores identically to the saved one. Raises ``ValueError`` if it is not a ``model_class``."""
    arrays = {
        row["name"]: _deserialize_array(row["content"])
        for row in spark.read.parquet(path).toArrow().to_pylist()
    }
    if arrays.keys() != {field.name for field in fields(model_class)}:
        raise ValueError(f"{path} holds no {model_class.__name__}.")
    return model_class(**arrays)


def _serialize_array(values: np.ndarray | tuple[str, ...]) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, values, allow_pickle=False)
    return buffer.getvalue()


def _deserialize_array(content: bytes) -> np.ndarray | tuple[str, ...]:
    values = np.load(io.BytesIO(content), allow_pickle=False)
    return tuple(values.tolist()) if values.dtype.kind == "U" else values
