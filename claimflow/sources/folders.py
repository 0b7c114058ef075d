"""File and folder utilities built on the Hadoop FileSystem API, so they work with any storage backend."""

import json
import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

_block_scratch: ContextVar[list[str] | None] = ContextVar("block_scratch", default=None)
# Scratch folders created by this process. Scratch cleanup never deletes any other folder.
_owned_scratch_folders: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimflow-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, or a new path in shared storage if it is None."""
    if out_dir is not None:
        return out_dir.rstrip("/")
    folder = f"{get_shared_folder(spark)}/claimflow/output-{uuid4().hex}"
    log.info("writing to %s", folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder in shared storage that is deleted when the application or enclosing scratch block exits."""
    folder = f"{get_shared_folder(spark)}/claimflow/scratch-{uuid4().hex}"
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    _owned_scratch_folders.add(folder)
    if (created_folders := _block_scratch.get()) is not None:
        created_folders.append(folder)
    return folder


@contextmanager
def scratch_block(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in this block on exit, so they do not accumulate in streaming jobs.

    Nothing used after the block may read from these folders.
    """
    created_folders: list[str] = []
    token = _block_scratch.set(created_folders)
    try:
        yield
    finally:
        _block_scratch.reset(token)
        for folder in _owned_scratch_folders.intersection(created_folders):
            delete_scratch_folder(spark, folder)


def delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Delete a scratch folder created by this process. Raises ``ValueError`` for any other folder."""
    if folder not in _owned_scratch_folders:
        raise ValueError(f"{folder} was not made by this run")
    fs, path = _get_fs_and_path(spark, folder)
    fs.delete(path, True)
    fs.cancelDeleteOnExit(path)
    _owned_scratch_folders.remove(folder)


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, with scheme and host, so it resolves identically outside the JVM."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path without percent-encoding, as Spark's catalog expects."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def generate_unique_name() -> str:
    """Generate a unique name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def get_file_signature(spark: SparkSession, location: str) -> str | None:
    """Return a signature of the file's size and modification time, or None for a folder or missing path."""
    fs, path = _get_fs_and_path(spark, location)
    if not fs.isFile(path):
        return None
    status = fs.getFileStatus(path)
    return f"{status.getLen()}-bytes-{status.getModificationTime()}"


def get_folder_size(spark: SparkSession, folder: str) -> int:
    fs, path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, file: str) -> str:
    return read_bytes(spark, file).decode()


def read_bytes(spark: SparkSession, file: str) -> bytes:
    fs, path = _get_fs_and_path(spark, file)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_text(spark: SparkSession, file: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    fs, path = _get_fs_and_path(spark, file)
    _, staging_path = _get_fs_and_path(
        spark, f"{file.rsplit('/', 1)[0]}/_draft-{uuid4().hex}"
    )
    stream = fs.create(staging_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(staging_path, path):
        raise FileExistsError(file)


def publish_folder(spark: SparkSession, draft: str, folder: str) -> None:
    """Rename a fully written folder to its final path, so readers never see partial output."""
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path.getParent())
    if fs.exists(path) or not fs.rename(_get_fs_and_path(spark, draft)[1], path):
        raise FileExistsError(folder)


@contextmanager
def draft_in(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new hidden staging path under ``parent``. It is deleted on exit unless it has been published."""
    draft = f"{parent}/_draft-{uuid4().hex}"
    fs, path = _get_fs_and_path(spark, draft)
    try:
        yield draft
    finally:
        fs.delete(path, True)


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging folder that replaces ``folder`` on exit. If the block raises, ``folder`` is unchanged."""
    recover_output(spark, folder)
    with draft_in(spark, qualify_path(spark, folder).rpartition("/")[0]) as draft:
        yield draft
        _swap_folders(spark, {folder: draft}, _get_backup_folder(spark, folder))


@contextmanager
def replacing_parts(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging folder whose subfolders replace the matching ones in ``folder`` on exit, all or nothing."""
    recover_output(spark, folder)
    with draft_in(spark, folder) as draft:
        yield draft
        drafts = {
            f"{folder}/{name}": f"{draft}/{name}" for name in list_names(spark, draft)
        }
        _swap_folders(spark, drafts, f"{folder}/_replaced")


def publish_staged_folder(spark: SparkSession, draft: str, folder: str) -> None:
    """Publish a complete staging folder. Old data is backed up in a sibling ``_replaced`` and restored on failure."""
    recover_output(spark, folder)
    _swap_folders(spark, {folder: draft}, _get_backup_folder(spark, folder))


def recover_output(spark: SparkSession, folder: str) -> None:
    """Roll back ``folder`` if a process crashed while replacing it or its subfolders.

    Every write runs this first. Call it directly to read the folder before the next write, but never during a write.
    """
    backup_folder = _get_backup_folder(spark, folder)
    for home in (
        backup_folder.rpartition("/")[0],
        backup_folder,
        f"{folder}/_replaced",
    ):
        names = list_names(spark, f"{home}/_swaps")
        for name in (
            name
            for name in names
            if name.endswith(".json") and f"{name}.settled" not in names
        ):
            swaps = [
                _FolderSwap(*fields)
                for fields in json.loads(read_text(spark, f"{home}/_swaps/{name}"))
            ]
            if not all(swap.is_done(spark) for swap in swaps):
                log.warning(
                    "a write to %s was cut short; its earlier content is put back",
                    folder,
                )
                for swap in swaps:
                    swap.undo(spark)
            create_text(spark, f"{home}/_swaps/{name}.settled", "")


class _FolderSwap(NamedTuple):
    """A folder replacement: the staging path, the target path, and a backup path if the target already exists."""

    draft: str
    folder: str
    kept: str | None

    def do(self, spark: SparkSession) -> None:
        if self.kept:
            publish_folder(spark, self.folder, self.kept)
        publish_folder(spark, self.draft, self.folder)

    def is_done(self, spark: SparkSession) -> bool:
        return exists(spark, self.folder) and (
            not self.kept or exists(spark, self.kept)
        )

    def undo(self, spark: SparkSession) -> None:
        if self.is_done(spark):
            publish_folder(spark, self.folder, self.draft)
        if self.kept and exists(spark, self.kept):
            publish_folder(spark, self.kept, self.folder)


def _swap_folders(spark: SparkSession, drafts: dict[str, str], home: str) -> None:
    """Replace each target with its staging folder. Multiple renames use a temporary write-ahead log in ``home``."""

    def plan_swap(folder: str, draft: str) -> _FolderSwap:
        backup = (
            f"{_get_backup_folder(spark, folder)}/{generate_unique_name()}"
            if exists(spark, folder)
            else None
        )
        return _FolderSwap(
            qualify_path(spark, draft), qualify_path(spark, folder), backup
        )

    swaps = [plan_swap(folder, draft) for folder, draft in drafts.items()]
    wal_file = f"{home}/_swaps/{generate_unique_name()}.json"
    fs, path = _get_fs_and_path(spark, wal_file)
    if len(swaps) > 1 or any(swap.kept for swap in swaps):
        create_text(spark, wal_file, json.dumps(swaps))
    try:
        for swap in swaps:
            swap.do(spark)
    except BaseException:
        for swap in swaps:
            swap.undo(spark)
        fs.delete(path, False)
        raise
    fs.delete(path, False)


def list_output_backups(spark: SparkSession, folder: str) -> list[str]:
    """List the backups of ``folder``, oldest first. Their owner may delete them at any time."""
    backup_folder = _get_backup_folder(spark, folder)
    return [f"{backup_folder}/{name}" for name in list_names(spark, backup_folder)]


def _get_backup_folder(spark: SparkSession, folder: str) -> str:
    parent, _, name = qualify_path(spark, folder).rpartition("/")
    return f"{parent}/_replaced/{name}"


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
