"""Session-level settings shared by the operators."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Every reliable checkpoint and every intermediate table the library writes
    goes below it, so it must be visible to all executors (HDFS, S3, a shared
    mount). The library never picks a machine-local folder on its own.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the checkpoint root for one intermediate table."""
    return f"{checkpoint_root(spark).rstrip('/')}/tilefactor/{name}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def broadcast_byte_limit(spark: SparkSession) -> int:
    """Largest size, in bytes, of a lookup table that operators may broadcast."""
    return int(spark.conf.get("tilefactor.broadcast.maxBytes", str(256 << 20)))


def ship_by_value(module) -> None:
    """Serialize the Python task code of ``module`` with the task itself.

    Executors then need only the library's dependencies (NumPy, PyArrow), not
    this package on their path.
    """
    from pyspark import cloudpickle
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
