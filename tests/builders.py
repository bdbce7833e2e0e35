"""Small input tables built in tests."""

from __future__ import annotations

import datetime as dt

from setweave.tables import Tables

UTC = dt.timezone.utc

BATCH_SCHEMA = "batch_id long, site string, folder string, report_day date, received_at timestamp, timezone string"
FILE_SCHEMA = (
    "file_id long, batch_id long, path string, file_name string, modified_at timestamp, "
    "byte_size long, sheet_name string"
)
RECORD_SCHEMA = "file_id long, record_no long, cells array<string>"
ROSTER_SCHEMA = "roster_id long, batch_id long, file_name string, modified_at timestamp, body string"


def ts(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 4, day, hour, minute, tzinfo=UTC)


class BatchBuilder:
    """Collects batches, files with their records, and rosters, then makes Tables."""

    def __init__(self):
        self.batches, self.files, self.records, self.rosters = [], [], [], []
        self._next_file = 100

    def batch(self, batch_id: int, site: str = "site-a", day: int = 1, due_hour: int = 12) -> int:
        self.batches.append(
            (batch_id, site, f"/exports/{batch_id}/", dt.date(2026, 4, day), ts(day + 1, due_hour), "UTC+08:00")
        )
        return batch_id

    def file(self, batch_id: int, name: str, rows: list[list[str]], modified=None, file_id: int | None = None) -> int:
        if file_id is None:
            self._next_file += 1
            file_id = self._next_file
        modified = modified or ts(2, 1)
        sheet = "Sheet1" if name.lower().endswith((".xlsx", ".xlsm")) else None
        self.files.append((file_id, batch_id, f"/exports/{batch_id}/{name}", name, modified, 100, sheet))
        for i, cells in enumerate(rows, start=1):
            self.records.append((file_id, i, list(cells)))
        return file_id

    def roster(self, roster_id: int, batch_id: int, body: str, modified=None, name: str = "roster.txt") -> None:
        self.rosters.append((roster_id, batch_id, name, modified or ts(2, 0), body))

    def tables(self, spark) -> Tables:
        return Tables(
            batches=spark.createDataFrame(self.batches, BATCH_SCHEMA),
            export_files=spark.createDataFrame(self.files, FILE_SCHEMA),
            export_records=spark.createDataFrame(self.records, RECORD_SCHEMA),
            rosters=spark.createDataFrame(self.rosters, ROSTER_SCHEMA),
        )


GOLDEN_ROSTER = """04-01-2026

Team: North/East
ANN@example.com, bob@example.com,
ann@example.com

Nights
bob@example.com

Heading without accounts

Fused
cy@example.com
dee@example.com
"""

GOLDEN_ONDUTY = [
    ["Timezone:"],
    ["Notes"],
    ["邮箱/Email", "Shift Type", "Moderation Task"],
    ["ann@example.com", "Day", "6.5"],
    ["\u00a0Bob@Example.com", "Night", "7"],
    ["cy@example.com", "Day", "5"],
]
GOLDEN_PRODUCTIVITY = [
    ["Moderator", "Prod(Case/h)"],
    ["bob@example.com", "110"],
    ["ann@example.com", "95"],
    ["ann@example.com", "N/A"],
]
GOLDEN_UR = [
    ["Date", "Name", "Occupancy", "EPH Hrs", "Working Hrs"],
    ["Sum", "ann@example.com", "80%", "12.8", "16"],
    ["2026-04-01", "ann@example.com", "85%", "6.8", "8"],
    ["", "bob@example.com", "75%", "6", "8"],
]
GOLDEN_ACCURACY = [
    ["Moderator", "Sampled"],
    ["ann@example.com", "040"],
    ["", "7"],
]


def golden_batch(builder: BatchBuilder, batch_id: int = 1) -> dict[str, int]:
    """A hand-checked batch: four feeds as CSV and a roster with three kept sets."""
    builder.batch(batch_id)
    ids = {
        "onduty": builder.file(batch_id, "data-1_1.csv", GOLDEN_ONDUTY),
        "productivity": builder.file(batch_id, "Total_Productivity_Table-1.csv", GOLDEN_PRODUCTIVITY),
        "ur": builder.file(batch_id, "On_Duty_UR-1.csv", GOLDEN_UR),
        "accuracy": builder.file(batch_id, "Label_ACCR_Total-1.csv", GOLDEN_ACCURACY),
    }
    builder.roster(batch_id * 10, batch_id, GOLDEN_ROSTER)
    return ids
