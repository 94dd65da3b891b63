"""Tests that workers release unused Arrow memory between batches."""

from types import SimpleNamespace

import pyarrow as pa

from tallyhouse.llm.words import iter_slices


def test_releases_unused_memory_before_and_after_each_batch(monkeypatch):
    events = []
    pool_names = ["default_memory_pool", "system_memory_pool"]
    for name in pool_names:
        pool = SimpleNamespace(release_unused=lambda name=name: events.append(name))
        monkeypatch.setattr(pa, name, lambda pool=pool: pool)
    for batch_slice in iter_slices(pa.array(["one", "two"]), 3):
        events.append(batch_slice)
    assert events == [*pool_names, slice(0, 1), slice(1, 2), *pool_names]
