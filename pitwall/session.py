"""Session-level helpers: work folders and lineage cuts.

Jobs that write tables keep them under a warehouse folder. By default that
folder lives in the shared checkpoint folder the cluster names in
``spark.checkpoint.dir``; it is never a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    It is the folder ``spark.checkpoint.dir`` names, else the one set on the
    context. A session with neither gets a folder beside its tables, under
    ``spark.sql.warehouse.dir``, which executors share as well.
    """
    current = spark.sparkContext.getCheckpointDir()
    value = spark.conf.get(CHECKPOINT_CONF, None) or current
    if not value:
        value = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if current is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def new_warehouse(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder for one run's tables, under the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/pitwall/{label}-{uuid.uuid4().hex[:12]}"


#: Folders that ``stored`` has written inside ``discarding``, in this thread.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def discarding(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete what :func:`stored` writes inside the block when it ends. What comes after
    can't read these tables; the function that the block gets stores one that stays."""
    outer, own, kept = _written.get(), [], []
    mark = _written.set(own)

    def keep(df: DataFrame, label: str) -> DataFrame:
        out = stored(df, label)
        kept.append(own.pop())
        return out
    try:
        yield keep
    finally:
        _written.reset(mark)
        if outer is not None:
            outer += kept
        for folder in own:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, label: str = "step") -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    What follows starts from stored rows: nothing is computed twice, a lost
    executor costs no recomputation, and Spark knows the table's size, so it
    can choose and split later joins by it. The shuffle files of the step go
    as soon as it has ended, so the disk a job needs is that of its largest
    step, not of all of them.
    """
    spark = df.sparkSession
    path = new_warehouse(spark, label)
    before = spark.conf.get(CLEANUP_CONF)
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        if before != "true":  # a thread may have found the setting of another
            spark.conf.set(CLEANUP_CONF, before)
    if _written.get() is not None:
        _written.get().append(path)
    return spark.read.schema(df.schema).parquet(path)
