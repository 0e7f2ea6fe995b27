"""File system helpers built on the Hadoop FileSystem API, so they work on any storage that Spark supports."""

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that any process or host interprets the same way."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, overwriting any existing one."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.create(hadoop_path, True).close()


def get_modification_times(spark: SparkSession, folder: str) -> dict[str, float]:
    """Map each file name in a directory to its modification time, in seconds on the file system's clock."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    return {
        status.getPath().getName(): status.getModificationTime() / 1000
        for status in file_system.listStatus(hadoop_path)
    }


def remove(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.delete(hadoop_path, True)
