"""A persistent log of the stages that each run attempt started and finished."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from bankgauge.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RunLogEntry:
    """A stage start or completion event. ``basis`` is a fingerprint of the stage's dependencies."""

    number: int
    attempt: int
    stage: str
    basis: str
    finished: bool


class RunLog:
    """An append-only log stored as sequentially numbered JSON files under ``run_log/``."""

    def __init__(self, warehouse: Warehouse):
        self._files = warehouse.files
        self._folder = warehouse.path("run_log")
        self._read: dict[str, RunLogEntry] = {}

    def next_attempt(self) -> int:
        return next((entry.attempt for entry in self._newest_first()), 0) + 1

    def last_entry(self, stage: str) -> RunLogEntry | None:
        return next(
            (entry for entry in self._newest_first() if entry.stage == stage), None
        )

    def finishing_attempt(self, stage: str) -> int | None:
        """Return the attempt that last ran a stage if it completed the stage, otherwise None."""
        entry = self.last_entry(stage)
        return entry.attempt if entry and entry.finished else None

    @contextmanager
    def recording(self, attempt: int, stage: str, fingerprint: str) -> Iterator[None]:
        """Log a stage's start, invalidating any earlier result, and its completion on success."""
        sequence_no = next((entry.number for entry in self._newest_first()), 0) + 1
        self._add(RunLogEntry(sequence_no, attempt, stage, fingerprint, finished=False))
        yield
        self._add(
            RunLogEntry(sequence_no + 1, attempt, stage, fingerprint, finished=True)
        )

    def _add(self, entry: RunLogEntry) -> None:
        self._files.add_record(f"{self._folder}/{entry.number:08d}.json", asdict(entry))

    def _newest_first(self) -> Iterator[RunLogEntry]:
        for name in reversed(self._files.names_in(self._folder)):
            if name.endswith(".json"):
                if name not in self._read:
                    self._read[name] = RunLogEntry(
                        **self._files.read_record(f"{self._folder}/{name}")
                    )
                yield self._read[name]
