"""What a task's API calls bring, written down while the task runs.

A task appends each answer as a line of JSON to a file of its own in the shared folder, so a stop at any call keeps
all earlier ones. Where files can't grow (object stores), every write is a file. A task that Spark runs again makes
no call that one of its earlier attempts has written down.
"""

from __future__ import annotations

import json
import sys
from dataclasses import dataclass

from pyarrow import fs
from pyspark import TaskContext, cloudpickle


@dataclass(frozen=True)
class Journal:
    """The folder for one run's calls, ``every`` how many answers a write holds. After ``max_failures`` calls
    without an answer in all tasks together, ``gives_up`` says so to each."""

    folder: str
    request_cols: list[str]
    every: int = 1
    max_failures: int | None = None

    def open(self) -> TaskJournal:
        return TaskJournal(self, TaskContext.get())


class TaskJournal:
    def __init__(self, journal: Journal, task: TaskContext):
        self.journal, self.lines, self.out, self.files, self.failures = journal, [], None, 0, 0
        self.store, self.folder = fs.FileSystem.from_uri(journal.folder)
        self.task, self.name = f"{task.partitionId()}-", f"{task.partitionId()}-{task.taskAttemptId()}"
        self.known = set(self._earlier_calls())

    def _files(self, folder: str) -> list[fs.FileInfo]:
        return self.store.get_file_info(fs.FileSelector(folder, allow_not_found=True))

    def _earlier_calls(self):
        for file in self._files(self.folder):
            if file.base_name.startswith(self.task):
                with self.store.open_input_stream(file.path) as lines:
                    for line in lines.read().split(b"\n"):
                        if line.endswith(b"}"):  # the last line of a stopped task may be cut off
                            yield self._key(json.loads(line))

    def _key(self, row: dict) -> tuple:
        return tuple(None if row[c] is None else str(row[c]) for c in self.journal.request_cols)

    def has(self, request: dict) -> bool:
        return self._key(request) in self.known

    def add(self, row: dict) -> None:
        # ``attempts`` comes last: a line that has it is whole.
        self.lines.append(json.dumps({c: v for c, v in row.items() if c != "attempts"} | {"attempts": row["attempts"]},
                                     default=str, ensure_ascii=False))
        if row["http_status"] != 200 and self.journal.max_failures is not None:
            self.failures += 1
            self.store.create_dir(f"{self.folder}-failures")
            self.store.open_output_stream(f"{self.folder}-failures/{self.name}-{self.failures}").close()
        if len(self.lines) >= self.journal.every:
            self.write()

    def gives_up(self) -> bool:
        most = self.journal.max_failures
        return most is not None and len(self._files(f"{self.folder}-failures")) > most

    def write(self) -> None:
        if not self.lines:
            return
        if self.out is None:
            self.files += 1
            self.store.create_dir(self.folder)
            self.out = self.store.open_output_stream(f"{self.folder}/{self.name}-{self.files}.json")
        self.out.write("".join(f"{line}\n" for line in self.lines).encode())
        self.lines = []
        if self.store.type_name == "local":
            self.out.flush()
        else:
            self.close()

    def close(self) -> None:
        self.write()
        if self.out is not None:
            self.out.close()
            self.out = None


# Tasks get this module's classes themselves, so the workers needn't have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
