"""Scratch space on storage shared by all cluster nodes."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from reeltally.sources import filesystem
from reeltally.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

P = ParamSpec("P")

_OWNER: ContextVar[ExitStack | None] = ContextVar(
    "owner_of_temporary_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session, where every task sees the same disk, may leave the setting out.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reeltally-"))
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/reeltally/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty temporary folder in the shared folder and return its path.

    It is deleted when the enclosing scope closes, or on application exit if there is no scope.
    """
    path = new_work_path(spark, prefix)
    cleanup = filesystem.make_temporary_folder(spark, path)
    if owner := _OWNER.get():
        owner.callback(cleanup)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once, write it to a temporary table and return a scan of that table.

    Unlike a cache, the table survives executor loss. Unlike a checkpoint, it is columnar and has a
    known size, which Spark uses to decide whether to broadcast it.
    """
    return write_table(df, f"{create_scratch_folder(df.sparkSession, 'step')}/rows")


@contextmanager
def owned_by(owner: ExitStack | None) -> Iterator[None]:
    """Register temporary tables created in this block for deletion when ``owner`` is closed.

    Without an owner, they are kept until the application exits.
    """
    token = _OWNER.set(owner)
    try:
        yield
    finally:
        _OWNER.reset(token)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the temporary tables created in a block or decorated function when it exits."""
    with ExitStack() as owner, owned_by(owner):
        yield


def materialize_result(compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate tables."""

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with ExitStack() as cleanup_stack:
            with owned_by(cleanup_stack):
                result = compute(*args, **kwargs)
            return materialize(result)

    return wrapper
