"""Jobs on files, columns and accounts against hand-built tables with their expected rows."""

import pytest
from builders import BatchBuilder, golden_batch
from pyspark.sql import functions as F

from setweave.operators import feeds, headers, membership, selection
from setweave.operators.types import inferred_types_of
from setweave.plans import daily


@pytest.fixture(scope="module")
def golden(spark):
    b = BatchBuilder()
    ids = golden_batch(b)
    return b.tables(spark), ids


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_type_of_a_column_needs_all_its_values(spark):
    names = ["whole", "number", "flag", "text", "blank", "short"]
    one = [
        ["1", "1", "true", "1", "", "5"],
        ["-02", "1.5e3", "FALSE", "x", "N/A"],
        ["", ".5", "null", "true", "nan", None, "beyond the header"],
        None,
    ]
    data = [(1, names, cells) for cells in one] + [(2, ["whole"], ["x"]), (2, ["whole"], ["3"]), (3, [], ["x"])]
    data = spark.createDataFrame(data, "file_id long, names array<string>, cells array<string>")
    heads = [(1, i, n) for i, n in enumerate(names, 1)] + [(2, 1, "whole"), (4, 1, "empty file")]
    heads = spark.createDataFrame(heads, "file_id long, col long, name string")
    expected = [
        (1, 1, "long", 2), (1, 2, "double", 1), (1, 3, "boolean", 2), (1, 4, "string", 1), (1, 5, "double", 4),
        (1, 6, "long", 3), (2, 1, "string", 0), (4, 1, "double", 0),
    ]
    for parts in (1, 7):
        found = inferred_types_of(data.repartition(parts), heads)
        assert rows(found, "file_id", "col", "type", "nulls") == expected


def test_types_and_clean_values_of_files(golden):
    t, ids = golden
    types = feeds.infer_types(t).where(F.col("file_id").isin(ids["onduty"], ids["accuracy"]))
    assert rows(types, "name", "type", "nulls") == [
        ("Moderation Task", "double", 0), ("Moderator", "string", 1), ("Sampled", "long", 0),
        ("Shift Type", "string", 0), ("邮箱/Email", "string", 0),
    ]
    values = feeds.sanitize_table(t)
    assert rows(values.where(F.col("file_id") == ids["onduty"]), "record_no", "column", "value") == [
        (4, "Moderation Task", "6.5"), (4, "Shift Type", "Day"), (4, "邮箱/Email", "ann@example.com"),
        (5, "Moderation Task", "7.0"), (5, "Shift Type", "Night"), (5, "邮箱/Email", "Bob@Example.com"),
        (6, "Moderation Task", "5.0"), (6, "Shift Type", "Day"), (6, "邮箱/Email", "cy@example.com"),
    ]
    accuracy = values.where((F.col("file_id") == ids["accuracy"]) & (F.col("column") == "Sampled"))
    assert rows(accuracy, "value") == [("40",), ("7",)]


def test_first_alias_names_the_account_column(spark):
    b = BatchBuilder()
    b.batch(1)
    names = [["Email", "邮箱/Email"], ["邮箱", "Email"], ["Mailbox", "email"]]
    ids = [b.file(1, f"data-{i}_1.csv", [["Timezone:"], [], [*n, "Moderation Task"]]) for i, n in enumerate(names)]
    found = headers.resolve_account_column(b.tables(spark))
    assert rows(found, "file_id", "account_column", "col") == [(ids[0], "邮箱/Email", 2), (ids[1], "Email", 2), (ids[2], None, None)]


def test_rows_of_listed_accounts(golden):
    t, ids = golden
    feed = {i: f for f, i in ids.items()}
    listed = [(feed[f], n) for f, n in rows(membership.account_semi_join(t), "file_id", "record_no")]
    assert sorted(listed) == [
        ("accuracy", 2), ("onduty", 4), ("onduty", 5), ("productivity", 2), ("productivity", 3), ("productivity", 4),
        ("ur", 3), ("ur", 4),
    ]
    unlisted = membership.unmatched_feed_accounts(t)
    assert rows(unlisted, "feed", "account_key", "rows") == [("onduty", "cy@example.com", 1)]


def test_report_reads_only_rows_of_listed_accounts(golden):
    t, _ = golden
    feed, accounts = daily.report_inputs(t)
    members = membership.membership_of(accounts)
    listed = {r.account_key for r in members.collect()}
    assert feed.count() == 8 and {r.account_key for r in feed.collect()} <= listed
    every = feeds.feed_rows(t)
    assert membership.without_unlisted(every, members, most=0).count() == every.count() > 8


def test_accounts_of_each_roster_set(golden):
    found = rows(membership.roster_distinct(golden[0]), "account_key", "listed")
    assert found == [
        ("ann@example.com", 2), ("bob@example.com", 1), ("bob@example.com", 1), ("cy@example.com dee@example.com", 1),
    ]
    many = membership.accounts_in_many_sets(golden[0])
    assert [(r.account_key, len(r.sets)) for r in many.collect()] == [("bob@example.com", 2)]


def test_batches_miss_feeds(spark):
    b = BatchBuilder()
    golden_batch(b)
    b.batch(2)
    b.file(2, "On_Duty_UR-1.csv", [["Occupancy", "EPH Hrs", "Working Hrs"]])
    b.file(2, "notes.csv", [["hello"]])
    b.batch(3)
    found = selection.batch_completeness(b.tables(spark))
    assert rows(found, "batch_id", "files", "missing", "complete") == [
        (1, 4, [], True),
        (2, 2, ["onduty", "productivity", "accuracy"], False),
        (3, 0, ["onduty", "productivity", "ur", "accuracy"], False),
    ]
