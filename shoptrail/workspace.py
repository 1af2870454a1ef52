"""Manage scratch and output data on the cluster's shared storage, which survives executor loss."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable
from pathlib import Path
from weakref import WeakKeyDictionary, WeakSet

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shoptrail.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_contexts_with_library: WeakSet = WeakSet()
_scratch_removers: WeakKeyDictionary = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def output_folder(spark: SparkSession, path: str | None) -> str:
    """Return a job's output folder: `path` if given, otherwise a new persistent path in the shared folder."""
    return (
        path.rstrip("/")
        if path
        else f"{shared_folder(spark)}/shoptrail-output-{uuid.uuid4().hex}"
    )


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path for intermediate data that is cleaned up when the application exits."""
    return _create_scratch_folder(spark)[0]


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    """
    path, cleanup = _create_scratch_folder(rows.sparkSession)
    rows.write.parquet(path)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _scratch_removers[materialized] = cleanup
    return materialized


def release_materialized(*dfs: DataFrame | None) -> None:
    """Delete the scratch data of any `dfs` created by `materialize`. They must not be read afterwards."""
    for df in dfs:
        if df in _scratch_removers:
            _scratch_removers.pop(df)()


def materialize_and_measure(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and collect aggregate metrics in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in measures.items())
        )
    )
    return materialized, observation.get


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without installing it.

    Skipped when running from an archive, which `--py-files` has already distributed.
    """
    package = Path(__file__).parent
    if spark.sparkContext in _contexts_with_library or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = f"{scratch_path(spark)}/{package.name}-{uuid.uuid4().hex}.zip"
    filesystem.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def _create_scratch_folder(spark: SparkSession) -> tuple[str, Callable[[], object]]:
    folder = f"{shared_folder(spark)}/shoptrail-scratch-{uuid.uuid4().hex}"
    return f"{folder}/data", filesystem.make_temporary_folder(spark, folder)
