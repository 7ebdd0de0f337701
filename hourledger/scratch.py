"""Working space in the folder that the cluster shares through `spark.checkpoint.dir`.

This is the only module that removes anything, and only folders that it has made in the same run.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from hourledger.sources.files import resolve_hadoop_path

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hourledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/hourledger/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder scoped to the enclosing `short_lived` block, or to the session."""
    path = new_scratch_path(spark, prefix)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    if (stack := _cleanup_stack.get()) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        stack.callback(fs.delete, hadoop_path, True)
    return path


def materialize(
    df: DataFrame, path: str | None = None, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write `df` to a scratch folder as Parquet and return a DataFrame that reads it back.

    Unlike a cache, the copy survives executor loss, truncates the lineage and gives the optimizer
    accurate size statistics. `path` is an unused scratch folder to write to, and `options` are
    passed to the writer.
    """
    spark = df.sparkSession
    path = path or create_scratch_folder(spark, "step")
    df.write.mode("append").options(**options or {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived() -> Iterator[None]:
    """Delete the block's scratch folders on exit. The block must write all results to a store."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


class FolderTracker:
    """Creates and tracks persistent folders, so that it only ever deletes those it created."""

    def __init__(self) -> None:
        self._made: list[str] = []

    def make(self, spark: SparkSession, path: str) -> str:
        """Create a folder at `path`, which must not exist yet, and return the path."""
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
            raise FileExistsError(f"cannot make the new folder {path}")
        self._made.append(f"{fs.makeQualified(hadoop_path).toString()}/")
        return path

    def remove_leading(self, spark: SparkSession, paths: Sequence[str]) -> list[str]:
        """Delete `paths` in order until one is outside the tracked folders; return the rest."""
        tracked = list(
            takewhile(lambda path: f"{path}/".startswith(tuple(self._made)), paths)
        )
        for path in tracked:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)
        return list(paths[len(tracked) :])
