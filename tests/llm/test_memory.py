"""What tasks leave behind in the Python workers that later tasks use too, and how much they take meanwhile."""

from __future__ import annotations

import os
import tracemalloc
from pathlib import Path

import pyarrow as pa

from estatelake.llm import language_id
from estatelake.llm.memory import freed_after


def resident_mb() -> float:
    return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_a_finished_task_gives_its_memory_back():
    kept = []

    def run(batches):
        for batch in batches:
            held = [b"x" * 50_000 for _ in range(4000)]
            kept.append(b"x" * 50_000)  # lies behind the rest, which the C library then keeps by itself
            yield batch.slice(0, len(held))

    batch = pa.RecordBatch.from_pydict({"id": [1, 2]})
    before = resident_mb()
    assert [b.num_rows for b in freed_after(run)(iter([batch, batch]))] == [2, 2]
    assert resident_mb() < before + 50


def test_learning_languages_takes_little_memory():
    texts = [" ".join(map(chr, range(97 + i % 20, 120))) * 60 for i in range(800)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": ["en", "fr"] * 400})
    tracemalloc.start()
    counts = pa.Table.from_batches(language_id._counted(1 << 16)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(counts["n"].to_pylist()) == 3 * sum(len(t) + 1 for t in texts)
    assert peak < 25_000_000
