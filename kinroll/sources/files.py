"""Path and small-file utilities for any file system that Spark is configured to use."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from contextlib import closing
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode
from pyspark.sql.types import StructType


def plain_path(uri: str) -> str:
    """Decode a file URI. Spark reports percent-encoded URIs, but its readers accept only decoded paths."""
    scheme, authority, path, _, _ = urlsplit(uri)
    return f"{scheme}://{authority}{unquote(path)}"


def file_path() -> Column:
    """Return a ``path`` column with each row's source file, in :func:`plain_path` format."""
    uri_with_authority = regexp_replace(
        "_metadata.file_path", r"^([^:]+):/(?!/)", "$1:///"
    )
    return url_decode(replace(uri_with_authority, lit("+"), lit("%2B"))).alias("path")


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file that Spark has listed for ``df``, including empty files."""
    paths = pa.array(map(plain_path, df.inputFiles()), pa.string())
    return df.sparkSession.createDataFrame(pa.table({"path": paths}))


def read_paths(
    spark: SparkSession,
    paths: Sequence[str],
    file_format: str,
    schema: StructType | str,
    **options: str | bool,
) -> DataFrame:
    """Read files without glob expansion and add a ``path`` column. A missing or corrupt file fails the job."""
    escaped_paths = [re.sub(r"[][*?{}\\]", r"\\\g<0>", path) for path in paths]
    strict_options = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}
    return spark.read.load(
        escaped_paths, file_format, schema, **strict_options, **options
    ).select("*", file_path())


class HadoopDirectory:
    """A directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path_type(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path = plain_path(
            self._system.makeQualified(self._path_type(path)).toUri().toString()
        )

    def _child(self, name: str):
        return self._path_type(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._child(pattern)) or []
        ]

    def move(self, src: str, dst: str) -> None:
        """Move an entry within this directory. Raise ``FileExistsError`` rather than overwrite ``dst``."""
        self._system.mkdirs(self._child(dst).getParent())
        if self.has(dst) or not self._system.rename(self._child(src), self._child(dst)):
            raise FileExistsError(f"{self.path}/{dst} was written by another run")

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by renaming a temporary file. Never overwrites an existing file."""
        temp_name = f"{uuid.uuid4().hex}.pending"
        with closing(self._system.create(self._child(temp_name), False)) as stream:
            stream.write(text.encode())
        self.move(temp_name, name)
