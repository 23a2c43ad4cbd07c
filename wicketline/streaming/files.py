"""Moving landed files between folders, distributed over tasks.

Archiving consumed snapshot files is a per-file rename. The list of files is a
DataFrame and the renames run inside ``mapInPandas`` tasks, so no file list passes
through the driver and a failed move is reported without stopping the others. Storage
is reached through ``pyarrow.fs``, which serves local folders, HDFS and cloud stores.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.shipping import by_value

MOVE_SCHEMA = "path string, target string, moved boolean, error string"


def as_uri(path: str) -> str:
    """A path or Spark file URI as a URI that ``pyarrow.fs`` accepts."""
    if path.startswith("file:///"):
        return path
    if path.startswith(("s3a://", "s3n://")):
        return "s3://" + path[len("s3a://"):]
    if path.startswith("file:/"):
        return "file:///" + path[len("file:/"):].lstrip("/")
    if "://" in path:
        return path
    return "file://" + path


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the storage that Spark resolves it to."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def for_small_files(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` whose tasks list and read thousands of small files each.

    Spark lists the files of a stream's batch with a task for each, and the driver gets some kilobytes from every task.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            own.conf.set(key, value)
    own.conf.set("spark.sql.files.openCostInBytes", str(64 << 10))
    own.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(2 * spark.sparkContext.defaultParallelism))
    return own


def child_names(spark: SparkSession, path: str, complete: bool = False) -> list[str]:
    """Names of what lies in the folder ``path``, if ``complete`` only of folders that a job finished writing."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = hadoop_path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    found = [status.getPath() for status in fs.listStatus(folder)]
    return [child.getName() for child in found if not complete or fs.exists(hadoop_path(child, "_SUCCESS"))]


def create_marker(spark: SparkSession, path: str) -> None:
    """Creates an empty file, with the folders above it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, True).close()


def _free(fs, path: str) -> str:
    """``path``, or the same name in the first numbered folder beside it that has no such file."""
    import pyarrow.fs as pafs

    folder, _, name = path.rpartition("/")
    found, n = path, 0
    while fs.get_file_info(found).type != pafs.FileType.NotFound:
        n += 1
        found = f"{folder}/{n}/{name}"
    return found


def _move_batches(batches, source_root: str, target_root: str, set_apart: bool):
    import pyarrow.fs as pafs

    src_root, dst_root = as_uri(source_root).rstrip("/"), as_uri(target_root).rstrip("/")
    for pdf in batches:
        rows = []
        for path, modified_at in zip(pdf["path"], pdf["modified_at"]):
            src = as_uri(path)
            target = dst_root + src[len(src_root):] if src.startswith(src_root + "/") else None
            moved, error = False, None
            try:
                if target is None:
                    raise ValueError(f"{path} is not under {source_root}")
                fs, src_path = pafs.FileSystem.from_uri(src)
                _, dst_path = pafs.FileSystem.from_uri(target)
                info = fs.get_file_info(src_path)
                if info.type == pafs.FileType.NotFound:
                    error = "missing"
                elif info.mtime_ns // 1_000_000 != modified_at:
                    error = "landed again"
                    if set_apart:
                        folder, _, name = src_path.rpartition("/")
                        fs.create_dir(f"{folder}/landed-{info.mtime_ns}", recursive=True)
                        fs.move(src_path, f"{folder}/landed-{info.mtime_ns}/{name}")
                else:
                    dst_path = _free(fs, dst_path)
                    fs.create_dir(dst_path.rsplit("/", 1)[0], recursive=True)
                    fs.move(src_path, dst_path)
                    moved = True
            except Exception as exc:  # a failed move must not stop the others
                error = f"{type(exc).__name__}: {exc}"
            rows.append((path, target, moved, error))
        yield pd.DataFrame(rows, columns=["path", "target", "moved", "error"])


def move_files(paths: DataFrame, source_root: str, target_root: str, set_apart: bool = True) -> DataFrame:
    """Moves each ``path`` from under ``source_root`` to the same place under ``target_root``.

    ``modified_at`` is the time of the version that was read. A file with another time landed
    later under the same name and has not been read: it goes to a new folder beside it, for a
    stream that reads each path once to find, or stays where it is without ``set_apart``. A file already in the archive is never overwritten.
    Returns one row per path with ``moved`` and ``error`` (``missing`` when it was already
    gone, as after an earlier partial run). Lazy: nothing moves until the result is used.
    """
    by_value(__name__)

    def run(batches):
        return _move_batches(batches, source_root, target_root, set_apart)

    return paths.select(F.col("path").cast("string"), F.unix_millis("modified_at").alias("modified_at")).distinct().mapInPandas(run, MOVE_SCHEMA)


def write_named(lines: DataFrame, folder: str, *order: str) -> None:
    """Writes ``lines(file_name, line)`` as text files named by ``file_name`` under ``folder``.

    A file holds all lines of its name, sorted by the columns ``order``. It is written under a hidden name and then
    renamed, so readers see whole files only, and a task that runs again replaces its files by equal ones.
    """
    by_value(__name__)
    root = as_uri(folder).rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.fs as pafs

        store, target = pafs.FileSystem.from_uri(root)
        name, file = None, None

        def finish() -> None:
            if file is not None:
                file.close()
                store.move(f"{target}/.{name}", f"{target}/{name}")

        store.create_dir(target, recursive=True)
        for batch in batches:
            for own, line in zip(batch["file_name"], batch["line"], strict=True):
                if own.as_py() != name:
                    finish()
                    name = own.as_py()
                    file = store.open_output_stream(f"{target}/.{name}")
                file.write(line.as_py().encode() + b"\n")
            yield batch.slice(0, 0).select(["file_name"])
        finish()

    rows = lines.repartition("file_name").sortWithinPartitions("file_name", *order).select("file_name", "line")
    rows.mapInArrow(write, "file_name string").write.format("noop").mode("overwrite").save()
