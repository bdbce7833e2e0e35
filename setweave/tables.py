"""Input tables of a run and how to read them."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setweave.session import apply_sql_conf, ensure_checkpoint_dir, scratch_dir

TABLE_NAMES = ("batches", "export_files", "export_records", "rosters")


@dataclass(frozen=True)
class Tables:
    """The four inputs: batch folders, their file listing, decoded records, rosters.

    - batches(batch_id, site, folder, report_day, received_at, timezone)
    - export_files(file_id, batch_id, path, file_name, modified_at, byte_size, sheet_name)
    - export_records(file_id, record_no, cells array<string>)
    - rosters(roster_id, batch_id, file_name, modified_at, body)
    """

    batches: DataFrame
    export_files: DataFrame
    export_records: DataFrame
    rosters: DataFrame
    derived: dict = field(default_factory=dict, compare=False, repr=False)
    stored_paths: dict = field(default_factory=dict, compare=False, repr=False)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex, compare=False)


def derive(t: Tables, name: str, build: Callable[[], DataFrame], materialize: bool = False) -> DataFrame:
    """A table derived from ``t``, built once per run and shared by every job that needs it.

    Many jobs start from the same intermediate tables (the classified file
    list, file headers, parsed rosters, cleaned data records). Building each
    once keeps one copy of its plan; with ``materialize`` it is also written
    as Parquet below the session's shared checkpoint folder and read back.
    That cuts the lineage in one pass over the data: later jobs scan the
    stored rows (with column pruning and filter pushdown) instead of
    re-reading and re-cleaning the sources, and a lost executor costs a
    re-read of stored rows rather than the whole derivation. Materialize
    per-file and per-roster tables (small next to the records) and tables
    that several later steps read.
    """
    if name not in t.derived:
        df = build()
        if materialize:
            spark = df.sparkSession
            path = f"{scratch_dir(spark, 'derived')}/{t.run_id}/{name}"
            df.write.mode("overwrite").parquet(path)
            t.stored_paths[name] = path
            df = spark.read.parquet(path)
        t.derived[name] = df
    return t.derived[name]


FEW_ROWS = 1_000_000


def few(rows: DataFrame, most: int = FEW_ROWS) -> DataFrame:
    """``rows`` of some short columns, given whole to every task of a join if they are at most ``most``.

    The large side then stays where it is instead of being shuffled.
    """
    return F.broadcast(rows) if rows.count() <= most else rows


def release_derived(t: Tables) -> None:
    """Remove the folder of tables this run derived and stored; call it once its results are written.

    Only the run's own folder below the checkpoint folder is removed, never
    an input or output path. DataFrames built from ``t`` cannot be used after.
    """
    if not t.stored_paths:
        return
    from setweave.sources.files import delete_folder

    spark = t.batches.sparkSession
    delete_folder(f"{scratch_dir(spark, 'derived')}/{t.run_id}")
    t.derived.clear()
    t.stored_paths.clear()


def read_tables(spark: SparkSession, root: str) -> Tables:
    """Read the four Parquet tables ``<root>/<name>.parquet``.

    Also applies the jobs' SQL settings to the session, so every job plans
    with them whichever session it is given.
    """
    apply_sql_conf(spark)
    ensure_checkpoint_dir(spark)
    root = root.rstrip("/")
    frames = {name: spark.read.parquet(f"{root}/{name}.parquet") for name in TABLE_NAMES}
    return Tables(**frames)
