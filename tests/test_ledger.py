from functools import partial

import pytest

from logsilt.sinks import ledger
from logsilt.sinks.ledger import ConcurrentCommitError, Ledger
from logsilt.storage import Folder


@pytest.fixture
def opened(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "_MARKERS_PER_SHELF", 2)
    return partial(
        Ledger,
        spark,
        Folder.of(spark, str(tmp_path)),
        {"a": "id bigint", "b": "id bigint"},
    )


def test_ledger_reads_snapshot_as_of_open_time(spark, opened):
    opened().commit(a=spark.range(0, 1), b=spark.range(9, 10))
    opened().commit(a=spark.range(1, 2))
    snapshot = opened()
    opened().commit(a=spark.range(2, 3))

    assert sorted(opened().history("a").collect()) == [(0, 0), (1, 1), (2, 2)]
    assert (snapshot.latest("a").collect(), opened().latest("b").collect()) == (
        [(1, 1)],
        [(9, 0)],
    )


def test_concurrent_commits_conflict_only_when_replacing_same_table(opened):
    first = opened()
    second = opened()
    unrelated = opened()
    first.commit(a=first.latest("a"))
    unrelated.commit(b=unrelated.latest("b"))
    with pytest.raises(ConcurrentCommitError):
        second.commit(a=second.latest("a"))
    assert opened().has("b") and not opened().has("a", commits=2)


def test_reads_stay_cheap_after_thousands_of_commits(spark, tmp_path, monkeypatch):
    """Tables are stubbed with in-memory lists so that the commits finish in seconds."""
    rows_by_folder, listed_paths = {}, []

    class FakeDataFrame(list):
        def withColumn(self, *_):
            return self

        hint = withColumn

    class SpyFolder(Folder):
        def entries(self, path):
            listed_paths.append(path)
            return super().entries(path)

    class InMemoryLedger(Ledger):
        def _write(self, table, name, rows):
            rows_by_folder[table, name] = rows

        def _read(self, table, entries):
            self.folders_read = [rows_by_folder[table, entry.name] for entry in entries]
            return FakeDataFrame(row for rows in self.folders_read for row in rows)

    monkeypatch.setattr(ledger, "_MARKERS_PER_SHELF", 40)
    monkeypatch.setattr(
        ledger, "in_parallel", lambda _, func, items: list(map(func, items))
    )
    schemas = dict.fromkeys(["merged", "plain", "rare", "never"])
    open_ledger = partial(
        InMemoryLedger,
        spark,
        SpyFolder(str(tmp_path)),
        schemas,
        dict.fromkeys(["merged", "rare"]),
    )
    stale_ledger = open_ledger()
    for n in range(2_000):
        open_ledger().commit(
            merged=FakeDataFrame([n]),
            plain=FakeDataFrame([n]),
            **({} if n else {"rare": FakeDataFrame([n])}),
        )
    stale_ledger.commit(merged=FakeDataFrame([-1]))

    listed_paths.clear()
    current_ledger = open_ledger()
    assert (
        current_ledger.history("rare"),
        current_ledger.has("never"),
        current_ledger.latest("plain"),
    ) == ([0], False, [1_999])
    assert sorted(current_ledger.history("merged")) == list(range(-1, 2_000))
    assert len(current_ledger.folders_read) <= 30 and len(listed_paths) <= 3
    assert sorted(current_ledger.history("plain")) == list(range(2_000))
