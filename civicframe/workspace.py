"""Scratch storage in the cluster's shared folder, for intermediate tables that must survive executor loss."""

import tempfile
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from civicframe.sources.filesystem import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_settings_lock = threading.Lock()
_previous_settings: dict[tuple[int, str], list[str]] = defaultdict(list)

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="civicframe-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str = "output") -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    return f"{get_shared_folder(spark)}/civicframe-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_path(
    spark: SparkSession, output_dir: str | None, dataset: str
) -> str:
    """Return a dataset's output path. It is always a subfolder, so nothing else in ``output_dir`` is overwritten."""
    return f"{output_dir or new_folder_path(spark)}/{dataset}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    This truncates the lineage. Unlike a checkpoint, the written table supports column pruning and has accurate size
    statistics, which Spark uses to decide whether to broadcast a side of a join.
    """
    return _write_and_reload(df, new_folder_path(df.sparkSession, "step"))


@contextmanager
def temporary_copy(df: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the written folder when the context exits."""
    path = new_folder_path(df.sparkSession, "step")
    try:
        yield _write_and_reload(df, path, *partition_by)
    finally:
        Folder(df.sparkSession, path).remove()


@contextmanager
def temporary_tables() -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are all deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(temporary_copy(df))


def _write_and_reload(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    # Shuffle files are not reused after the write, so clean them up without waiting for garbage collection.
    with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. With concurrent threads, the last to exit restores the original value."""
    with _settings_lock:
        _previous_settings[id(spark), name].append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(name, _previous_settings[id(spark), name].pop())
