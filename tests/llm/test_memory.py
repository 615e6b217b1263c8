"""Tasks give memory back that they no longer use."""

import re
from pathlib import Path

import pyarrow as pa

from payrisk.llm import packing
from payrisk.llm.memory import release_freed


def _held_mb() -> int:
    return int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) // 1024


def _leave_freed_memory() -> list[bytes]:
    """Fills 200 MB and frees all but every 20th piece, so that none of it goes back by itself."""
    return [bytes([i % 255 + 1]) * 100_000 for i in range(2000)][19::20]


def test_freed_memory_goes_back_to_the_system():
    kept = _leave_freed_memory()
    before = _held_mb()
    release_freed()
    assert before - _held_mb() > 150 and len(kept) == 100


def test_packing_starts_without_what_earlier_tasks_left(spark, monkeypatch):
    look_up = packing.word_ids

    def packed_from(held: list[int]):
        def word_ids(vocabulary: str):
            held.append(_held_mb())
            return look_up(vocabulary)

        return word_ids

    class Docs:
        """Runs the task of mapInArrow in this process."""

        sparkSession = spark

        def select(self, *columns):
            return self

        def mapInArrow(self, task, schema):
            return task

    held: list[int] = []
    monkeypatch.setattr(packing, "word_ids", packed_from(held))
    monkeypatch.setattr(packing.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 0})())
    task = packing.pack_documents(Docs())
    kept = _leave_freed_memory()
    before = _held_mb()
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array([1], pa.int64()), "text": ["one text"]})
    assert sum(b.num_rows for b in task(iter([batch]))) >= 1
    assert before - held[0] > 150 and len(kept) == 100
