"""Save and load fitted models, so that training and prediction can run separately."""

from __future__ import annotations

import json
from dataclasses import fields
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from spokeline.operators.lookup import Measured, materialize
from spokeline.storage import escape_glob

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: object, model_dir: str) -> None:
    """Write a model to a new directory: first its tables as Parquet, then parameters as JSON."""
    parameters = {}
    for name, value in vars(model).items():
        if isinstance(value, Measured):
            value.rows.write.parquet(f"{model_dir}/{name}")
        else:
            parameters[name] = value
    parameters_df = spark.range(0, 1, numPartitions=1).select(
        lit(json.dumps(parameters))
    )
    parameters_df.write.text(f"{model_dir}/parameters")


def load_model(spark: SparkSession, model_class: type[Model], model_dir: str) -> Model:
    """Load a saved model of the given class."""
    model_dir = escape_glob(model_dir)
    parameters = json.loads(spark.read.text(f"{model_dir}/parameters").first().value)
    tables = {
        field.name: materialize(spark.read.parquet(f"{model_dir}/{field.name}"))
        for field in fields(model_class)
        if field.name not in parameters
    }
    return model_class(**parameters, **tables)
