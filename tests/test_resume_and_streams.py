"""Resuming reports after a stop, and results kept current from arrival streams."""

import datetime as dt
import glob
import tempfile

from builders import BatchBuilder, golden_batch, ts
from pyspark.sql import Row
from setweave.streaming.choose import FilePreviews


def three_batches():
    b = BatchBuilder()
    for batch_id in (1, 2, 3):
        golden_batch(b, batch_id)
    return b


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land(spark, slices, schema, root):
    """One Parquet file per slice, in order."""
    for i, rows in enumerate(slices):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/slice={i:04d}")


def _with_late_export():
    b = three_batches()
    # a later version of batch 1's productivity export arrives two days late
    late = b.file(1, "Total_Productivity_Table-2.csv", [["Moderator", "Prod(Case/h)"], ["ann@example.com", "1"]], modified=ts(4, 9))
    return b, late


class CountedState:
    """One stored value that counts how often it is read or written."""

    def __init__(self):
        self.value, self.calls = None, 0

    def getValueState(self, name, schema, ttl=None):
        return self

    def get(self):
        self.calls += 1
        return self.value

    def update(self, value):
        self.calls += 1
        self.value = value


def test_a_files_state_is_read_and_written_once_for_all_its_lines():
    state = CountedState()
    previews = FilePreviews(dt.timedelta(days=1))
    previews.init(state)
    line = lambda number: Row(batch_id=None, file_name=None, modified_us=None, record_no=number, line=f"L{number}")
    assert list(previews.handleInputRows((5,), iter([line(n) for n in range(20, 1, -1)]), None)) == []
    assert state.calls == 2
    listing = Row(batch_id=1, file_name="a.csv", modified_us=7, record_no=None, line=None)
    (facts,) = previews.handleInputRows((5,), iter([listing, line(1)]), None)
    assert state.calls == 4
    want = "\n".join(f"l{n}" for n in range(1, 21))
    assert facts == Row(file_id=5, batch_id=1, file_name="a.csv", modified_us=7, record_count=20, preview=want)
