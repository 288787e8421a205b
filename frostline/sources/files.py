"""File operations missing from the Spark API, for any Hadoop-compatible file system."""

import json
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")
_PARTIAL_WRITE_ERRORS = (
    "org.apache.hadoop.fs.ChecksumException",
    "java.io.EOFException",
)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. The destination must not exist."""
    (fs, src), (_, dst) = resolve_hadoop_path(spark, path), resolve_hadoop_path(
        spark, new_path
    )
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"could not rename {path} to {new_path}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List the names in a folder. A file returns its own name, and a missing path an empty list."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_data_names(spark: SparkSession, path: str) -> list[str]:
    """List the names at ``path``, excluding hidden marker, checksum and temporary files."""
    return [
        name
        for name in list_names(spark, path)
        if not name.startswith(_HIDDEN_PREFIXES)
    ]


def contains_data(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a data file or a folder with at least one non-hidden entry."""
    return bool(list_data_names(spark, path))


@dataclass(frozen=True)
class AtomicJsonFile:
    """A small JSON document at ``path``, replaced atomically by one writer at a time.

    Writes alternate between two files, and reads return the latest valid version. This avoids
    renames, which object stores do not support.
    """

    spark: SparkSession
    path: str

    def read(self) -> tuple[int, dict]:
        """Return the latest valid ``(version, content)``, or ``(0, {})`` if there is none."""
        fs, hadoop_path = resolve_hadoop_path(self.spark, self.path)
        versions = [(0, {})]
        for file_path in (hadoop_path.suffix(".0.json"), hadoop_path.suffix(".1.json")):
            if fs.exists(file_path):
                versions += _read_valid_version(fs, file_path)
        return max(versions, key=lambda version: version[0])

    def write(self, version: int, content: dict) -> None:
        """Write ``content`` as ``version``, which must be the last version read plus one."""
        fs, file_path = resolve_hadoop_path(
            self.spark, f"{self.path}.{version % 2}.json"
        )
        stream = fs.create(file_path, True)
        try:
            stream.write(json.dumps({"version": version, "content": content}).encode())
        finally:
            stream.close()


def _read_valid_version(
    fs: JavaObject, file_path: JavaObject
) -> list[tuple[int, dict]]:
    stream = fs.open(file_path)
    try:
        document = json.loads(stream.readAllBytes())
        return [(document["version"], document["content"])]
    except json.JSONDecodeError:
        return []
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() in _PARTIAL_WRITE_ERRORS:
            return []
        raise
    finally:
        stream.close()
