"""Storage-specific strategies for moving a table's files in bulk.

Both strategies skip files that have already been moved, so they are safe to retry after any failure.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from posixpath import basename, dirname
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem

from windlass.frames import local_frame
from windlass.schemas import TEXT, schema_of
from windlass.storage import OBJECT_STORES, Folder, to_arrow_uri

Mover = Callable[[Folder, Mapping[str, str]], None]

_MOVES_SCHEMA = schema_of(source=TEXT, target=TEXT)


def move_on_driver(folder: Folder, moves: Mapping[str, str]) -> None:
    """Move files on the driver, for file systems where a rename copies no data.

    Moving an entire directory takes a single rename.
    """
    moves_by_dir: dict[tuple[str, str], dict[str, str]] = defaultdict(dict)
    for source, target in moves.items():
        moves_by_dir[dirname(source), dirname(target)][basename(source)] = basename(
            target
        )
    for (source, target), renames in moves_by_dir.items():
        if sorted(renames) == sorted(renames.values()) == folder.names(source):
            folder.create(dirname(target))
            if folder.try_move_folder(source, target):
                continue
        folder.create(target)
        for name, new_name in renames.items():
            folder.try_move(f"{source}/{name}", f"{target}/{new_name}")


def move_on_executors(folder: Folder, moves: Mapping[str, str]) -> None:
    """Move files in parallel on the executors, for object stores where a rename is a copy.

    Executors access the store through ``pyarrow.fs``, using credentials from their environment.
    """
    uri = to_arrow_uri(folder.uri())

    def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for source, target in zip(*batch.to_pydict().values()):
                fs.create_dir(f"{root}/{dirname(target)}")
                with suppress(FileNotFoundError):
                    fs.move(f"{root}/{source}", f"{root}/{target}")
            yield batch

    moved = local_frame(folder.spark, moves.items(), _MOVES_SCHEMA).mapInArrow(
        move_files, _MOVES_SCHEMA
    )
    moved.write.format("noop").mode("append").save()


MOVERS: dict[str, Mover] = {"driver": move_on_driver, "executors": move_on_executors}


def resolve_mover(folder: Folder, publish_by: str | None) -> Mover:
    """Return the mover named by ``publish_by``, or infer it from the folder's URI scheme."""
    if publish_by is None:
        publish_by = (
            "executors" if urlsplit(folder.uri()).scheme in OBJECT_STORES else "driver"
        )
    if publish_by not in MOVERS:
        raise ValueError(
            f"publish_by must be one of {list(MOVERS)}, not {publish_by!r}"
        )
    return MOVERS[publish_by]
