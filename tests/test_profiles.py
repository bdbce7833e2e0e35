"""Approximate profiles against exact brute-force counts over the sf0.01 tables."""

import os

from pyspark.sql import functions as F

from setweave.operators.feeds import feed_rows
from setweave.operators.profiling import approx_distinct_accounts, frequent_accounts
from setweave.tables import read_tables


def test_distinct_accounts_within_bounds(spark, data_dir):
    t = read_tables(spark, os.path.join(data_dir, "sf0.01"))
    days = t.batches.select("batch_id", "site", "report_day")
    exact = (
        feed_rows(t)
        .where(F.col("account_key") != "")
        .join(days, "batch_id")
        .groupBy("site", "report_day")
        .agg(F.countDistinct("account_key").alias("exact"))
    )
    joined = approx_distinct_accounts(t).join(exact, ["site", "report_day"], "full_outer").collect()
    assert joined
    errors = [abs(r.estimate - r.exact) / r.exact for r in joined]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_frequent_accounts_hold_every_heavy_key(spark, data_dir):
    t = read_tables(spark, os.path.join(data_dir, "sf0.01"))
    rows = feed_rows(t).where(F.col("account_key") != "")
    total = rows.count()
    counts = {r.account_key: r["count"] for r in rows.groupBy("account_key").count().collect()}
    got = {r.account_key: r for r in frequent_accounts(t).collect()}
    for key, n in counts.items():
        if n >= 0.01 * total:
            assert key in got
        if n < 0.005 * total:
            assert key not in got
    for key, r in got.items():
        assert abs(r.rows - counts[key]) <= 0.001 * total
        assert abs(r.share - r.rows / total) < 1e-9


def test_file_size_quantiles_near_exact_ranks(spark, data_dir):
    from setweave.operators.profiling import data_row_counts, file_size_quantiles

    t = read_tables(spark, os.path.join(data_dir, "sf0.01"))
    sizes = {}
    for r in data_row_counts(t).collect():
        sizes.setdefault(r.feed, []).append(r.n)
    for r in file_size_quantiles(t).collect():
        ns = sorted(sizes[r.feed])
        assert r.files == len(ns)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            # ranks the estimate may take, against the exact rank of q
            below = sum(n < value for n in ns)
            at_most = sum(n <= value for n in ns)
            target = q * len(ns)
            slack = max(0.01 * len(ns), 1)
            assert below - slack <= target <= at_most + slack
