"""Shared storage for intermediate results that survives executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shoptide.files import folder_until_success
from shoptide.session import overridden

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SCRATCH_DIR_KEY = "spark.shoptide.scratchFolder"


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="shoptide-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store the ``with`` block's intermediate results in a new scratch directory, which is deleted on success."""
    with folder_until_success(spark, get_shared_root(spark)) as scratch_dir, overridden(
        spark, {_SCRATCH_DIR_KEY: scratch_dir}
    ):
        yield


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the active scratch directory, or under the shared root if there is none."""
    return f"{spark.conf.get(_SCRATCH_DIR_KEY, None) or get_shared_root(spark)}/{label}-{uuid4().hex}"


def staged(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared storage and read them back.

    Besides truncating the lineage, this preserves column pruning and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
