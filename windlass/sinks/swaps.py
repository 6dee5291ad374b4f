"""Replace files in a partitioned table with staged files, tolerating writer crashes and stalls.

Each swap writes a manifest of its files before moving any. Any writer can complete an unfinished
swap, and because the manifest lists no files written later, doing so never undoes another writer's
work. Readers need no knowledge of this protocol: the table remains a plain Parquet directory.

A swap is proposed, validated by its owner, then marked as begun. A later writer to the same
partitions aborts proposed swaps and rolls begun swaps forward. A single rename decides between the
two, so an owner that stalls at any point resumes to find its swap either completed or aborted. An
append-only swap conflicts with no other swap, so it never aborts one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from posixpath import dirname

from windlass.jobs.errors import PartitionChanged, RowLossError
from windlass.sinks.moves import Mover
from windlass.storage import Folder

# Files that a swap removes from the table are archived here, under the swap's name.
REPLACED_DIR = "_replaced"

_PENDING_SWAPS_DIR = "_swaps"
_PROPOSED, _BEGUN = "proposed", "begun"


@dataclass(frozen=True)
class _Swap:
    name: str
    outgoing: list[str]
    incoming: dict[str, str]

    @property
    def archive(self) -> str:
        return f"{REPLACED_DIR}/{self.name}"

    @property
    def partitions(self) -> set[str]:
        return set(map(dirname, [*self.outgoing, *self.incoming.values()]))

    @property
    def moves(self) -> dict[str, str]:
        return {
            file: f"{self.archive}/{file}" for file in self.outgoing
        } | self.incoming

    def record(self, state: str) -> str:
        return f"{_PENDING_SWAPS_DIR}/{self.name}.{state}"


class SwapManager:
    """Manages file swaps for one table. All file and partition paths are relative to ``folder``."""

    def __init__(self, folder: Folder, mover: Mover) -> None:
        self.folder = folder
        self.move = mover

    @contextmanager
    def workspace(self) -> Iterator[str]:
        """Yield a new staging directory path, removed on exit unless a pending swap needs it."""
        staging_dir = f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            pending_files = (file for swap in self._pending() for file in swap.incoming)
            if not any(file.startswith(staging_dir) for file in pending_files):
                self.folder.remove_own(staging_dir)

    def swap(
        self,
        outgoing: Collection[str],
        incoming: Mapping[str, str],
        validate: Callable[[], None],
    ) -> None:
        """Archive the outgoing files and publish the staged ones, unless ``validate`` raises."""
        swap = _Swap(uuid.uuid4().hex, sorted(outgoing), dict(incoming))

        def take_over_and_validate() -> None:
            self.take_over(swap.partitions, own=swap.name)
            validate()

        if not self._attempt(swap, take_over_and_validate):
            raise PartitionChanged(
                f"Another writer has taken over {sorted(swap.partitions)}"
            )

    def add(self, incoming: Mapping[str, str], validate: Callable[[], None]) -> None:
        """Append staged files. If another writer aborts the swap, retry and ``validate`` again."""
        added = False
        while not added:
            added = self._attempt(_Swap(uuid.uuid4().hex, [], dict(incoming)), validate)

    def take_over(self, partitions: Collection[str], own: str | None = None) -> None:
        """Fence off earlier writers by aborting or completing their swaps on ``partitions``."""
        for swap in self._pending():
            if swap.name != own and not swap.partitions.isdisjoint(partitions):
                self._close(swap, _PROPOSED)
                self._complete(swap)

    def recover(self) -> None:
        """Roll forward every swap that has begun. This is safe even if its owner is still running."""
        for swap in self._pending():
            self._complete(swap)

    def _attempt(self, swap: _Swap, validate: Callable[[], None]) -> bool:
        """Propose, validate and apply a swap. Return False, with no files moved, if it was aborted."""
        self.folder.create(_PENDING_SWAPS_DIR)
        self.folder.publish_bytes(
            swap.record(_PROPOSED), json.dumps(asdict(swap)).encode()
        )
        try:
            validate()
        except Exception:
            self.folder.remove_own(swap.record(_PROPOSED))
            raise
        if not self.folder.try_move(swap.record(_PROPOSED), swap.record(_BEGUN)):
            return False
        self._apply(swap)
        self.folder.remove_own(swap.record(_BEGUN))
        return True

    def _pending(self) -> Iterator[_Swap]:
        for name in sorted(
            {entry.partition(".")[0] for entry in self.folder.names(_PENDING_SWAPS_DIR)}
        ):
            for state in (_PROPOSED, _BEGUN):
                if content := self.folder.read_if_present(
                    f"{_PENDING_SWAPS_DIR}/{name}.{state}"
                ):
                    yield _Swap(**json.loads(content))
                    break

    def _complete(self, swap: _Swap) -> None:
        missing = [
            move
            for move in swap.moves.items()
            if not any(map(self.folder.exists, move))
        ]
        if not self.folder.exists(swap.record(_BEGUN)):
            return
        if missing:
            file = missing[0][0]
            manifest = self.folder.child(swap.record(_BEGUN))
            hint = f"Put its partitions right, with {swap.archive} if need be, and remove it."
            if file in swap.incoming:
                raise RowLossError(
                    f"The unfinished {manifest} lacks its staged file {file}. {hint}"
                )
            raise PartitionChanged(
                f"{file} was replaced past the unfinished {manifest}. {hint}"
            )
        self._apply(swap)
        self._close(swap, _BEGUN)

    def _apply(self, swap: _Swap) -> None:
        self.move(self.folder, moves := swap.moves)
        # Renaming a whole partition may have archived concurrently added files, so restore them.
        for partition in set(map(dirname, swap.outgoing)):
            for name in self.folder.names(f"{swap.archive}/{partition}"):
                if (file := f"{partition}/{name}") not in moves:
                    self.move(self.folder, {f"{swap.archive}/{file}": file})

    def _close(self, swap: _Swap, state: str) -> None:
        self.folder.create(swap.archive)
        self.folder.try_move(swap.record(state), f"{swap.archive}/{state}.json")
