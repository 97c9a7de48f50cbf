"""Input tables and intermediate results of the training-data operators."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hourbook.session import fresh_folder


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write `frame` once under the cluster's checkpoint folder and read it back.

    Later steps then neither repeat its work nor depend on the executors that did it.
    """
    path = fresh_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
