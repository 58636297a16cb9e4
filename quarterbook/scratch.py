"""Checkpoint and materialize intermediate results in shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quarterbook.errors import QuarterbookError
from quarterbook.filesystem import Folder
from quarterbook.frames import get_broadcast_threshold

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    In local mode, this falls back to a temporary directory. On a cluster it must be configured,
    since the nodes do not share local disks.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise QuarterbookError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="quarterbook-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/quarterbook/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate their lineage. Use for results that are reread in full."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str, **write_options: str) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and gives Spark an accurate size when
    planning broadcast joins. It is kept until the application exits.
    """
    return _write_and_read_back(rows, label, **write_options)[0]


@contextmanager
def materialized_briefly(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table's directory when the context exits."""
    materialized_df, scratch_dir = _write_and_read_back(rows, label)
    try:
        yield materialized_df
    finally:
        scratch_dir.remove()


def broadcast_if_small(rows: DataFrame, label: str) -> DataFrame:
    """Materialize one side of a join and hint broadcast if it fits the broadcast threshold, otherwise sort-merge.

    Use this for joins against exploded rows. Spark estimates their size from before the explode, so
    without a hint it might broadcast the exploded side instead.
    """
    materialized_df, scratch_dir = _write_and_read_back(rows, label)
    return materialized_df.hint(
        "broadcast"
        if scratch_dir.size() <= get_broadcast_threshold(rows.sparkSession)
        else "merge"
    )


def _write_and_read_back(
    rows: DataFrame, label: str, **write_options: str
) -> tuple[DataFrame, Folder]:
    spark = rows.sparkSession
    scratch_dir = Folder(spark, new_scratch_path(spark, label))
    rows.write.mode("errorifexists").options(**write_options).parquet(scratch_dir.path)
    scratch_dir.remove_at_exit()
    return spark.read.schema(rows.schema).parquet(scratch_dir.path), scratch_dir
