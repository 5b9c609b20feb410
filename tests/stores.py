"""In-memory fake of Spark's state store, so that tests can run a stateful processor many times."""

from __future__ import annotations

from collections import Counter, defaultdict


class FakeStateStore:
    """Run a stateful processor for each grouping key and count state accesses by type."""

    def __init__(self, processor) -> None:
        self.step = processor
        self.key = None
        self.held = defaultdict(dict)
        self.accesses = Counter()
        processor.init(self)

    def _variable(self, name, *_):
        return _FakeStateVariable(self, name)

    getValueState = getListState = getMapState = _variable

    def run(self, rows, n_key_columns):
        groups = defaultdict(list)
        for row in rows:
            groups[tuple(row)[:n_key_columns]].append(row)
        for self.key, group_rows in groups.items():
            yield from self.step.handleInputRows(self.key, iter(group_rows), None)


class _FakeStateVariable:
    def __init__(self, store: FakeStateStore, name: str) -> None:
        self.store, self.name = store, name

    def _entries(self, access_type: str) -> dict:
        self.store.accesses[access_type, self.name] += 1
        return self.store.held[self.name, self.store.key]

    def getValue(self, key=None):
        return self._entries("read").get(key)

    def containsKey(self, key):
        return key in self._entries("read")

    def keys(self):
        return iter(self._entries("list"))

    def updateValue(self, key, value):
        self._entries("write")[key] = value

    def removeKey(self, key):
        del self._entries("write")[key]

    def update(self, value):
        self.updateValue(None, value)

    def appendValue(self, value):
        self._entries("append").setdefault(None, []).append(value)

    get = getValue
