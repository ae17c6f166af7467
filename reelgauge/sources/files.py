"""Result table output and file system helpers for any Hadoop-compatible store."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

_LOSSLESS_CSV = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join_path(folder: str, *names: str) -> str:
    """Join path segments with slashes, which works for both URIs and local paths."""
    return "/".join([folder.rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path that may be relative or have no scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def folder_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path of a folder, or of a file's parent, with a trailing slash and no scheme or host."""
    file_system, hadoop_path = _resolve(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    folder = status.getPath() if status.isDirectory() else status.getPath().getParent()
    return folder.toUri().getPath().rstrip("/") + "/"


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def has_entries(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file, or a folder with at least one entry that Spark does not skip as hidden."""
    file_system, hadoop_path = _resolve(spark, path)
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if not entries.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def save(
    rows: DataFrame,
    folder: str,
    name: str,
    format: str = "parquet",
    replace: bool = False,
) -> DataFrame:
    """Write the table ``<folder>/<name>`` and read it back. Fails if it already exists, unless ``replace`` is set."""
    path = join_path(folder, name)
    options = _LOSSLESS_CSV if format == "csv" else {}
    rows.write.format(format).options(**options).save(
        path, mode="overwrite" if replace else "error"
    )
    return (
        rows.sparkSession.read.format(format)
        .options(**options)
        .schema(rows.schema)
        .load(path)
    )


def make_temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a new folder in ``parent`` that is deleted when the Spark application exits."""
    folder = join_path(parent, name)
    file_system, hadoop_path = _resolve(spark, folder)
    if file_system.exists(hadoop_path):
        raise FileExistsError(folder)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot create {folder}")
    file_system.deleteOnExit(hadoop_path)
    return folder


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only for folders that the library created during this run."""
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


class ManagedFolders:
    """Tracks the folders it writes, so that cleanup never deletes any others."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def write_parquet(
        self, rows: DataFrame, folder: str, partition_by: str | None = None
    ) -> None:
        """Write Parquet to a folder that must not exist yet. A ``_SUCCESS`` marker indicates a committed write."""
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(folder, mode="error", partitionBy=partition_by)
        self._made.add(folder)

    def remove_all_but(self, retained_folders: Iterable[str]) -> None:
        for folder in self._made - set(retained_folders):
            remove_own_folder(self._spark, folder)
            self._made.remove(folder)
