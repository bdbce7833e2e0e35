import pytest
from builders import BatchBuilder
from pyspark.sql import functions as F
from setweave.operators.classify import feed_of
from setweave.operators.headers import unique_names
from setweave.sources.rosters import parse_rosters, report_date_check


@pytest.mark.parametrize(
    "name, text, feed",
    [
        ("accr.csv", "prod(case/h) sampled", "productivity"),
        ("accrual.csv", "x", "accuracy"),
        ("x.csv", "on duty hours moderation task", "ur"),
        ("on duty ur.csv", "x", "ur"),
        ("on_duty_ur.csv", "x", None),
        ("x.csv", "rest no. of task", "onduty"),
        ("data-1.csv", "shift type", "onduty"),
        ("x.csv", "", None),
    ],
)
def test_feed_rules(spark, name, text, feed):
    df = spark.createDataFrame([(name, text)], "name string, text string")
    assert df.select(feed_of(F.col("name"), F.col("text")).alias("f")).first().f == feed


def test_preview_reads_twenty_records_only(spark):
    from setweave.operators.classify import classify_feed

    b = BatchBuilder()
    b.batch(1)
    rows = [["x"]] * 20 + [["Sampled"]]
    fid = b.file(1, "x.csv", rows)
    t = b.tables(spark)
    assert classify_feed(t).where(F.col("file_id") == fid).first().feed is None


@pytest.mark.parametrize(
    "header, names",
    [
        (["a", "", "a", "a"], ["a", "Unnamed: 1", "a.1", "a.2"]),
        (["Queue", "Queue.1", "Queue"], ["Queue", "Queue.1", "Queue.2"]),
        (["q", "q", "q.1"], ["q", "q.1", "q.1.1"]),
        ([""], ["Unnamed: 0"]),
    ],
)
def test_unique_names(spark, header, names):
    df = spark.createDataFrame([(header,)], "h array<string>")
    assert df.select(unique_names(F.col("h")).alias("n")).first().n == names


def roster_rows(spark, body):
    df = spark.createDataFrame([(1, 1, "roster.txt", None, body)], "roster_id long, batch_id long, file_name string, modified_at timestamp, body string")
    accounts, rejected = parse_rosters(df)
    return accounts.orderBy("set_ord", "acct_ord").collect(), rejected.collect()


def test_roster_parsing(spark):
    body = "\ufeff\r\n 04-01-2026 \r\nTeam A\r\nA@x, b@x,\r\n\r\n\r\nLonely\r\n\r\nB\r\nc@x\r\nd@x\r\n \r\nC\r\n ,  ,\r\n"
    accounts, rejected = roster_rows(spark, body)
    got = [(r.set_ord, r.set_name, r.acct_ord, r.account, r.account_key) for r in accounts]
    assert got == [
        (1, "Team A", 1, "A@x", "a@x"),
        (1, "Team A", 2, "b@x", "b@x"),
        (2, "B", 1, "c@x d@x", "c@x d@x"),
    ]
    assert rejected == []


def test_roster_without_blank_after_date(spark):
    accounts, _ = roster_rows(spark, "04-01-2026\nNights\nz@x\n")
    assert [(r.set_name, r.account) for r in accounts] == [("Nights", "z@x")]


@pytest.mark.parametrize(
    "body, reason", [("", "empty"), ("  \n\n", "empty"), ("2026-04-01\nA\nb@x", "bad date"), ("04-01-2026\nA\n", "no sets")]
)
def test_roster_rejections(spark, body, reason):
    accounts, rejected = roster_rows(spark, body)
    assert accounts == []
    assert [r.reason for r in rejected] == [reason]


def test_report_date_check(spark):
    df = spark.createDataFrame(
        [(1, 1, "r", None, "17-45-2026\nA\nb"), (2, 1, "r", None, "2026-04-01"), (3, 1, "r", None, "02-28-2026"), (4, 1, "r", None, "")],
        "roster_id long, batch_id long, file_name string, modified_at timestamp, body string",
    )
    got = {r.roster_id: (r.report_date, r.shape_ok, None if r.parsed is None else r.parsed.isoformat()) for r in report_date_check(df).collect()}
    assert got == {1: ("17-45-2026", True, None), 2: ("2026-04-01", False, None), 3: ("02-28-2026", True, "2026-02-28")}
