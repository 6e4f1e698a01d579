"""Stand-ins for the services. They run inside tasks, so they note their calls in a folder."""

import json
import sys
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext, cloudpickle

from swelter.sinks.dashboard import Request
from swelter.sources.sharded_stream import RECORD_SCHEMA
from swelter.sources.weather_service import Page

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class FakeService:
    folder: Path

    def connect(self):
        return self

    def close(self) -> None:
        pass

    def note(self, **call) -> None:
        # Named only once it is whole, because other tasks read the calls meanwhile.
        draft = self.folder / uuid.uuid4().hex
        draft.write_text(json.dumps(call))
        draft.rename(self.folder / f"call-{time.time_ns()}-{draft.name}")

    @property
    def task(self) -> int:
        return TaskContext.get().taskAttemptId()

    @property
    def calls(self) -> list[dict]:
        return [
            json.loads(path.read_text()) for path in sorted(self.folder.glob("call-*"))
        ]


@dataclass
class FakeWeatherService(FakeService):
    """Answers the known paths and fails to connect for any other."""

    replies: Mapping[str, tuple[int, str]]
    seconds_per_call: float = 0.0

    def get(self, path: str) -> tuple[int, str]:
        started = time.time()
        time.sleep(self.seconds_per_call)
        self.note(path=path, started=started, ended=time.time())
        if path not in self.replies:
            raise ConnectionError(path)
        return self.replies[path]


@dataclass
class FakeCatalogService(FakeService):
    """Hands out each path's pages to every run. None, or a page that isn't there, times out."""

    pages: Mapping[str, Sequence[tuple[int, str] | None]]

    def get_page(self, run_id: int, path: str, page_no: int) -> Page:
        self.note(run_id=run_id, path=path, page_no=page_no, task=self.task)
        pages = self.pages.get(path, ())
        if page_no > len(pages) or pages[page_no - 1] is None:
            raise TimeoutError(path)
        return Page(*pages[page_no - 1], len(pages))


@dataclass
class FakeDashboard(FakeService):
    """Gives each record its scripted answers in turn, then 200. None stands for a timeout."""

    answers: dict[int, list[int | None]] = field(default_factory=dict)
    lose_first_task_attempt: bool = False

    def post(self, request: Request, timeout_seconds: float) -> int:
        script = self.answers.get(request.sequence_no)
        if script:
            earlier = [call["sequence_no"] for call in self.calls].count(
                request.sequence_no
            )
            script = script[earlier:]
        self.note(**request._asdict(), timeout_seconds=timeout_seconds, task=self.task)
        status = script[0] if script else 200
        if status is None:
            raise TimeoutError(request.url)
        return status

    def close(self) -> None:
        if self.lose_first_task_attempt and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")


@dataclass
class FakeStreamService(FakeService):
    """Refuses each station's record as often as ``refusals`` says."""

    state: str | None = "ACTIVE"
    refusals: dict[str, int] = field(default_factory=dict)

    def status(self) -> str:
        if self.state is None:
            raise ConnectionError
        return self.state

    def put(self, records: Sequence[tuple[str, str]]) -> list[bool]:
        stored = [self.refusals.get(key, 0) <= 0 for key, _ in records]
        self.refusals = {key: left - 1 for key, left in self.refusals.items()}
        self.note(
            stored=[pair for pair, kept in zip(records, stored) if kept], task=self.task
        )
        return stored


class FakeShards(FakeService):
    """A sharded stream whose records are the calls noted by ``arrive``."""

    def arrive(self, shard_id: str, *sequence_nos: int) -> None:
        for number in sequence_nos:
            value = f"v\n{number}"
            self.note(
                sequence_no=number, shard_id=shard_id, arrived_at=number, value=value
            )

    def shard_ranges(self) -> dict[str, tuple[int, int]]:
        shard_ids = [call["shard_id"] for call in self.calls]
        return {shard_id: (0, shard_ids.count(shard_id)) for shard_id in shard_ids}

    def skip_gap(self, shard_id: str, start: int, end: int) -> int:
        return start

    def read(self, shard_id: str, start: int, end: int) -> Iterator[pa.RecordBatch]:
        records = [call for call in self.calls if call["shard_id"] == shard_id]
        yield pa.RecordBatch.from_pylist(records[start:end], RECORD_SCHEMA)
