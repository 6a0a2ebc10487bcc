"""The chunk store after files were added, changed and removed, and after a failed refresh."""

from __future__ import annotations

from datetime import datetime

import pytest

from vellum.plans.chunk_store import ChunkStore


def listing(spark, **days):
    return spark.createDataFrame([(f, datetime(2026, 1, day)) for f, day in days.items()],
                                 "fileId string, modified_at timestamp")


def reader(spark, texts, seen):
    """Fetches made-up texts and notes which files were asked for."""
    def fetch(files):
        asked = sorted(r.fileId for r in files.collect())
        seen.append(asked)
        return spark.createDataFrame([(f, texts.get(f), None if f in texts else "missing") for f in asked],
                                     "fileId string, text string, error string")
    return fetch


def stored(store):
    return sorted(map(tuple, store.chunks().collect()))


def test_only_new_and_changed_files_are_read(spark, tmp_path):
    store, seen = ChunkStore(spark, str(tmp_path / "store")), []
    assert stored(store) == []
    first = listing(spark, a=1, b=1, c=1, d=1)
    assert store.refresh(first, reader(spark, {"a": "one\ntwo", "b": "old", "c": "gone"}, seen), limit=3)
    assert stored(store) == [("a", 1, "one ", 1), ("a", 2, "two ", 1), ("b", 1, "old ", 1), ("c", 1, "gone ", 1)]
    assert [tuple(r) for r in store.failures().collect()] == [("d", "missing", 1)]

    second = listing(spark, a=1, b=2, d=2, e=2)
    fetch = reader(spark, {"b": "new", "d": " \n", "e": "more"}, seen)
    assert store.refresh(second, fetch, limit=3)
    after = [("a", 1, "one ", 1), ("a", 2, "two ", 1), ("b", 1, "new ", 2), ("e", 1, "more ", 2)]
    assert stored(store) == after and store.failures().count() == 0
    assert not store.refresh(second, fetch, limit=3)
    assert stored(ChunkStore(spark, str(tmp_path / "store"))) == after
    assert seen == [["a", "b", "c", "d"], ["b", "d", "e"]]

    assert store.refresh(listing(spark, a=1), fetch)
    assert stored(store) == after[:2] and seen[-1] == []


def test_a_failed_refresh_changes_nothing(spark, tmp_path):
    store = ChunkStore(spark, str(tmp_path / "store"))
    store.refresh(listing(spark, a=1), reader(spark, {"a": "one"}, []))

    def broken(files):
        raise OSError("made-up failure of the store")

    with pytest.raises(OSError):
        store.refresh(listing(spark, a=2, b=1), broken)
    assert stored(store) == [("a", 1, "one ", 1)]
    store.refresh(listing(spark, a=2, b=1), reader(spark, {"a": "two", "b": "new"}, []))
    assert stored(store) == [("a", 1, "two ", 2), ("b", 1, "new ", 2)]
