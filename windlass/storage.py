"""Shared storage access and scratch space for intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing, contextmanager, suppress
from contextvars import ContextVar
from functools import cached_property
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from windlass.frames import empty_frame
from windlass.session import parquet_settings, session_settings

# Up to this many directories, listing sequentially is faster than launching a Spark job.
_LISTING_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "128"}

# Maps Hadoop schemes for object stores, where a rename is a copy, to ``pyarrow.fs`` schemes.
OBJECT_STORES = {"s3": "s3", "s3a": "s3", "s3n": "s3", "gs": "gs"}

_FOOTER_THREADS = 16

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class Folder:
    """A directory on any Spark-accessible file system. Not used to read or write table data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        if self._mounted is not None:
            return (self._mounted / name).exists()
        return self._files.exists(self._hadoop_path(self.child(name)))

    def names(self, name: str = "") -> list[str]:
        """List this directory or its subdirectory ``name``. Return an empty list if missing."""
        if self._mounted is not None:
            return _list_visible_names(self._mounted / name)
        if not self.exists(name):
            return []
        statuses = self._files.listStatus(self._hadoop_path(self.child(name)))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch a joined string in one Py4J call; iterating the array takes several calls per entry.
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under ``name``."""
        return self._files.getContentSummary(
            self._hadoop_path(self.child(name))
        ).getLength()

    def read_bytes(self, name: str) -> bytes:
        if self._mounted is not None:
            return (self._mounted / name).read_bytes()
        with closing(self._files.open(self._hadoop_path(self.child(name)))) as stream:
            return bytes(stream.readAllBytes())

    def read_if_present(self, name: str) -> bytes | None:
        """Read a file, or return None if it is missing or was deleted after being listed."""
        try:
            return self.read_bytes(name)
        except (FileNotFoundError, Py4JJavaError):
            return self.read_bytes(name) if self.exists(name) else None

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def footers(self, names: Collection[str]) -> dict[str, pq.FileMetaData]:
        """Read the footers of the given Parquet files without reading any rows."""
        if self._mounted is not None:
            return {name: pq.read_metadata(self._mounted / name) for name in names}
        with ThreadPoolExecutor(_FOOTER_THREADS) as pool:
            return dict(zip(names, pool.map(self._remote_footer, names)))

    def create(self, name: str = "") -> None:
        if self._mounted is not None:
            (self._mounted / name).mkdir(parents=True, exist_ok=True)
        else:
            self._files.mkdirs(self._hadoop_path(self.child(name)))

    def names_of(self, uris: Collection[str]) -> dict[str, str]:
        """Map Spark file URIs to paths relative to this directory, skipping URIs outside it."""
        base_uri = urlsplit(self.uri())
        parsed_uris = {uri: urlsplit(uri) for uri in uris}
        prefix = f"{unquote(base_uri.path).rstrip('/')}/"
        return {
            uri: unquote(parsed.path).removeprefix(prefix)
            for uri, parsed in parsed_uris.items()
            if parsed[:2] == base_uri[:2] and unquote(parsed.path).startswith(prefix)
        }

    def uri(self) -> str:
        """Return the directory's fully qualified URI, which is unambiguous across machines."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path)).toUri().toString()
        )

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._files.create(self._hadoop_path(self.child(name)), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, name: str, text: str = "") -> None:
        self.write_bytes(name, text.encode())

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically so concurrent readers never see a partial write."""
        self._files.rename(*self._paths(self._draft(text.encode()), name))

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Like :meth:`publish_text`, but ``name`` must be unused and its parent must exist."""
        self.move(self._draft(content), name)

    def move(self, name: str, new_name: str) -> None:
        if not self.try_move(name, new_name):
            raise FileNotFoundError(self.child(name))

    def try_move(self, name: str, new_name: str) -> bool:
        """Move a file, returning False if the source is missing.

        ``new_name`` must be unused and its parent directory must exist.
        """
        try:
            if self._mounted is not None:
                _rename_with_checksum(self._mounted / name, self._mounted / new_name)
            elif not self._files.rename(*self._paths(name, new_name)):
                raise OSError(
                    f"Cannot move {self.child(name)} to {self.child(new_name)}"
                )
        except (OSError, Py4JJavaError):
            if self.exists(name):
                raise
            return False
        return True

    def try_move_folder(self, name: str, new_name: str) -> bool:
        """Rename a directory atomically. Return False on failure, e.g. if the name is in use."""
        try:
            if self._mounted is not None:
                os.rename(self._mounted / name, self._mounted / new_name)
            else:
                # FileSystem.rename would nest the source inside an existing destination directory.
                context_cls = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
                option_cls = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
                empty_options = self.spark.sparkContext._gateway.new_array(
                    option_cls, 0
                )
                context = context_cls.getFileContext(
                    self._files.getUri(), self._files.getConf()
                )
                context.rename(*self._paths(name, new_name), empty_options)
        except (OSError, Py4JJavaError):
            return False
        return True

    def remove_own(self, name: str = "") -> None:
        """Recursively delete a path. Use only on uniquely named paths that the caller created."""
        self._files.delete(self._hadoop_path(self.child(name)), True)

    def _remote_footer(self, name: str) -> pq.FileMetaData:
        """Read a Parquet footer, located using the 4-byte length before the final magic bytes."""
        path = self._hadoop_path(self.child(name))
        footer_end = self._files.getFileStatus(path).getLen() - 8
        with closing(self._files.open(path)) as stream:
            stream.seek(footer_end)
            stream.seek(footer_end - int.from_bytes(stream.readNBytes(4), "little"))
            return pq.read_metadata(pa.BufferReader(bytes(stream.readAllBytes())))

    def _draft(self, content: bytes) -> str:
        temp_name = f"_draft-{uuid.uuid4().hex}"
        if self._mounted is None:
            self.write_bytes(temp_name, content)
        else:
            self._mounted.mkdir(parents=True, exist_ok=True)
            (self._mounted / temp_name).write_bytes(content)
        return temp_name

    @cached_property
    def _mounted(self) -> Path | None:
        """The directory's local path if it is on a local or mounted disk, otherwise None.

        Without its native library, Hadoop spawns two processes for each local file it creates.
        """
        uri = self._files.makeQualified(self._hadoop_path(self.path)).toUri()
        return Path(uri.getPath()) if uri.getScheme() == "file" else None

    def _paths(self, *names: str) -> list:
        return [self._hadoop_path(self.child(name)) for name in names]


def _rename_with_checksum(src: Path, dst: Path) -> None:
    os.rename(src, dst)
    with suppress(FileNotFoundError):
        os.rename(src.with_name(f".{src.name}.crc"), dst.with_name(f".{dst.name}.crc"))


def _list_visible_names(folder: Path) -> list[str]:
    """List a local directory as Hadoop would, excluding its checksum files."""
    try:
        names = os.listdir(folder)
    except FileNotFoundError:
        return []
    except NotADirectoryError:
        return [folder.name] if folder.exists() else []
    return sorted(
        name for name in names if not (name.startswith(".") and name.endswith(".crc"))
    )


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI, such as ``s3a://bucket/key``, to its ``pyarrow.fs`` equivalent."""
    scheme, colon, rest = uri.partition(":")
    return f"{OBJECT_STORES.get(scheme, scheme)}{colon}{rest}"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="windlass-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def store(frame: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    spark = frame.sparkSession
    with parquet_settings(spark):
        frame.write.parquet(path, partitionBy=list(partition_by) or None)
    return read_folders(spark, frame.schema, [path])


def read_folders(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read the given Parquet directories without listing their siblings.

    Return an empty DataFrame if ``paths`` is empty.
    """
    if not paths:
        return empty_frame(spark, schema)
    with session_settings(spark, _LISTING_SETTINGS):
        return spark.read.schema(schema).parquet(*paths)


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared directory so it is computed only once.

    The result is unaffected by executor loss or later changes to its source tables. It is
    deleted when the innermost :func:`scratch_scope` exits, or kept indefinitely if there is none.
    """
    if (scope := _SCRATCH_SCOPE.get()) is not None:
        return scope.enter_context(staged(frame, label))
    return store(frame, scratch_path(frame.sparkSession, label))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete everything that :func:`materialize` wrote inside the block.

    DataFrames returned by jobs inside the block must be consumed or written before it exits.
    """
    with ExitStack() as scope:
        token = _SCRATCH_SCOPE.set(scope)
        try:
            yield
        finally:
            _SCRATCH_SCOPE.reset(token)


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[Folder]:
    """Yield a unique temporary location in the shared directory and delete it on exit."""
    temp_dir = Folder(spark, scratch_path(spark, label))
    try:
        yield temp_dir
    finally:
        temp_dir.remove_own()


@contextmanager
def staged(
    frame: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the copy on exit. Intended for large DataFrames."""
    with scratch_folder(frame.sparkSession, label) as temp_dir:
        yield store(frame, temp_dir.path, partition_by)


class ScratchScope(ExitStack):
    """Context manager that stores intermediate tables and deletes them on exit."""

    def store(self, frame: DataFrame, label: str) -> DataFrame:
        return self.enter_context(staged(frame, label))
