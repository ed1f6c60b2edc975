"""Spark keeps Python workers for later tasks, so what a task has freed must not stay with them."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from clickflow.llm.jaccard import _packed, _shared

STATM = Path("/proc/self/statm")


def resident_mb() -> float:
    return int(STATM.read_text().split()[1]) * 4096 / 1e6


@pytest.mark.skipif(not STATM.exists(), reason="the resident memory is read from /proc")
def test_a_group_leaves_no_freed_memory_behind():
    hashes = np.arange(20, dtype=np.uint64)
    ids, sizes = np.array([1, 2], np.int64).tobytes(), np.array([10, 10], "<u4").tobytes()
    row = {"fragment": 0, "spread": 0, "doc_ids": ids, "sizes": sizes, "payload": _packed(hashes)}
    rows, before = pa.Table.from_pylist([row]), resident_mb()
    # Small arrays kept between large ones, so that the freed ones can't just be cut off at the end.
    freed, kept = [], []
    for _ in range(3000):
        freed.append(np.ones(9000))
        kept.append(np.ones(200))
    assert resident_mb() > before + 150
    freed.clear()
    _shared(4)((pa.scalar(0),), rows)
    assert resident_mb() < before + 50
