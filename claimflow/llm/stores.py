"""Read and write files directly from tasks, on any file system that Arrow supports.

Locations are fully qualified URIs, as returned by :func:`claimflow.sources.folders.qualify_uri`.
"""

import hashlib
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


@contextmanager
def whole_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``uri`` on success, so a failed task leaves no partial file there."""
    filesystem, path = resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/_draft-{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def write_arrays(uri: str, **arrays: np.ndarray) -> None:
    """Write 1-D arrays, which may differ in length, as a single row in an uncompressed Arrow IPC file."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
    )
    with whole_file(uri) as stream, pa.ipc.new_file(stream, batch.schema) as writer:
        writer.write_batch(batch)


def mmap_arrays(uri: str) -> dict[str, np.ndarray]:
    """Memory-map the arrays written by :func:`write_arrays`, so workers on the same machine share one copy.

    A remote file is first downloaded to the executor's local directory, which Spark cleans up.
    """
    filesystem, path = resolve_filesystem(uri)
    if not isinstance(filesystem, fs.LocalFileSystem):
        local_path = os.path.join(
            SparkFiles.getRootDirectory(), hashlib.sha1(uri.encode()).hexdigest()
        )
        if not os.path.exists(local_path):
            with filesystem.open_input_stream(
                path, compression=None
            ) as source, whole_file(os.path.abspath(local_path)) as sink:
                sink.upload(source)
        path = local_path
    with pa.memory_map(path) as mapped_file:
        batch = pa.ipc.open_file(mapped_file).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}
