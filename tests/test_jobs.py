"""Jobs over the test tables: gates, invariants, round trips, and checks of approximate results."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import duck_views
from txlake.operators.validation import GateError
from txlake.plans import checks, gold, silver, silver_reports
from txlake.plans.feeds import clean_rows, collapsed_silver, flagged_rows
from txlake.sources.feeds import read_csv_feed, read_feeds, write_csv_feed
from txlake.sources.tables import Warehouse


def scratch(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="txlake-job-"))


def test_strict_silver_fails_before_writing(spark, scale_dir):
    wh = scratch(spark)
    with pytest.raises(GateError, match="repeat"):
        silver.build_silver(spark, scale_dir, wh, collapse=False)
    assert not wh.exists(silver.SILVER_TABLE) and not wh.exists(silver.REJECT_TABLE)


def test_collapsed_silver_reconciles(spark, scale_dir):
    wh = scratch(spark)
    build = silver.build_silver(spark, scale_dir, wh, collapse=True)
    assert build.silver.count() == build.silver.select("transaction_key").distinct().count()
    rec = {r["source_system"]: r for r in build.reconciliation.collect()}
    for r in rec.values():
        assert r["clean_rows"] + r["rejected_rows"] == r["bronze_rows"]
    assert build.rejects.count() == rec["TOTAL"]["rejected_rows"]
    assert build.silver.count() + build.collapsed_rows() == rec["TOTAL"]["clean_rows"]
    assert build.silver.select("ingested_at").distinct().count() == 1


def test_odd_tables_build_a_star(spark, odd_dir):
    star = gold.build_star(spark, odd_dir, scratch(spark))
    assert star.fact.count() == star.silver.count()
    assert {r["foreign_key"] for r in star.reports["null_keys"].collect()} == {
        "date_sk", "time_id", "card_id", "location_id", "status_id"}


def test_restart_with_prior_dims_keeps_keys_and_writes_nothing_new(spark, scale_dir):
    wh = scratch(spark)
    gold.build_star(spark, scale_dir, wh, prior_dims=True)
    first = {(r["dimension"], r["member_name"]): r["member_key"] for r in
             gold.dimension_rows({d: wh.read(gold.DIM_TABLES[d]) for d in ("card", "location", "status")}, "long").collect()}
    prior = {r["city_name"]: r["location_id"] for r in spark.read.parquet(f"{scale_dir}/prior_dim_location.parquet").collect()}
    for name, key in prior.items():
        assert first[("location", name)] == key
    silver_df = wh.read(silver.SILVER_TABLE)
    assert not any(gold.upsert_label_dims(silver_df, wh).values())
    again = {(r["dimension"], r["member_name"]): r["member_key"] for r in
             gold.dimension_rows({d: wh.read(gold.DIM_TABLES[d]) for d in ("card", "location", "status")}, "long").collect()}
    assert again == first


def test_landing_again_keeps_columns_the_old_table_had(spark, scale_dir):
    wh = scratch(spark)
    feed = read_feeds(spark, scale_dir)["trx_10k"]
    wh.overwrite_merge_schema(feed.withColumn("legacy", F.lit("x")), "bronze_trx_10k")
    again = wh.overwrite_merge_schema(feed, "bronze_trx_10k")
    assert "legacy" in again.columns
    assert again.filter(F.col("legacy").isNotNull()).count() == 0
    assert again.count() == feed.count()


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_near_duplicates_match_brute_force(spark, scale_dir):
    members = [(r["dimension"], r["member_name"]) for r in silver_reports.dim_members(spark, scale_dir).collect()]
    want = set()
    for d, a in members:
        for e, b in members:
            if d == e and a.encode() < b.encode():
                dist = levenshtein(a, b)
                if 1 <= dist <= 2:
                    want.add((d, a, b, dist))
    got = {tuple(r) for r in silver_reports.near_duplicate_dimension_values(spark, scale_dir).collect()}
    assert got == want and want


def test_amount_ceiling_rank_is_within_tolerance(spark, scale_dir):
    got = {r["source_system"]: r for r in checks.amount_ceiling_percentile(spark, scale_dir).collect()}
    amounts = {}
    rows = flagged_rows(spark, scale_dir).filter(F.col("amount").isNotNull()).select(
        "source_system", F.abs("amount").alias("a")).collect()
    for r in rows:
        amounts.setdefault(r["source_system"], []).append(r["a"])
        amounts.setdefault("ALL", []).append(r["a"])
    for source, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[source]["rows"] == n
        ranks = [i + 1 for i, v in enumerate(values) if v == got[source]["ceiling"]]
        assert ranks and any(abs(k - 0.999 * n) <= 0.001 * n + 1 for k in ranks)


def test_approximate_cardinality_is_close(spark, scale_dir):
    exact = {r["source_system"]: r for r in checks.key_cardinality(spark, scale_dir).collect()}
    for r in checks.key_cardinality_approx(spark, scale_dir).collect():
        e = exact[r["source_system"]]
        assert r["rows"] == e["rows"]
        for a, b in ((r["approx_distinct_ids"], e["distinct_ids"]), (r["approx_distinct_keys"], e["distinct_keys"])):
            assert abs(a - b) <= 0.05 * b and a <= r["rows"]


def test_surrogate_keys_are_unique(spark, scale_dir):
    fact = silver_reports.fact_with_surrogate(spark, scale_dir)
    n = collapsed_silver(spark, scale_dir).count()
    assert fact.count() == n == fact.select("transaction_sk").distinct().count()


def test_csv_round_trip_keeps_values(spark, scale_dir):
    feed = read_feeds(spark, scale_dir)["trx_10k"].drop("_source_file", "ingested_at")
    path = tempfile.mkdtemp(prefix="txlake-csv-") + "/export"
    write_csv_feed(feed, path)
    back = read_csv_feed(spark, f"{path}/*.csv", feed.schema)
    assert back.count() == feed.count()
    assert back.filter(F.col("_source_file").isNull()).count() == 0
    assert back.select(*feed.columns).exceptAll(feed).count() == 0


def test_conformed_columns(spark, scale_dir):
    df = clean_rows(spark, scale_dir)
    assert df.columns[:3] == ["transaction_key", "source_system", "id"] and len(df.columns) == 18
    extra = df.filter(F.col("source_system") == "trx_extra_10k")
    assert extra.filter(F.col("fees").isNotNull()).count() == 0
    assert df.filter((F.col("source_system") != "trx_extra_10k") & F.col("discount").isNotNull()).count() == 0
    assert extra.agg(F.max("discount")).first()[0] <= Decimal("50.00")


def test_table_sinks(spark, scale_dir):
    from txlake.sources.tables import retype_column
    wh = scratch(spark)
    stage = spark.read.parquet(f"{scale_dir}/ecom_staging.parquet")
    wh.overwrite(stage, "staging")
    spark.read.parquet(wh.path("staging")).createOrReplaceTempView("staged_items")
    cheap = wh.replace_with_query("SELECT * FROM staged_items WHERE price < 100", "cheap_items")
    assert cheap.count() == stage.filter("price < 100").count()
    wh.append(cheap.limit(3), "cheap_items")
    assert wh.read("cheap_items").count() == stage.filter("price < 100").count() + 3
    assert dict(retype_column(stage, "price", "string").dtypes)["price"] == "string"
    counts = {r["table_name"]: r["rows"] for r in wh.row_counts(["staging", "cheap_items"]).collect()}
    assert counts["staging"] == stage.count()


def test_command_line_runs_a_job(spark, scale_dir, capsys):
    from txlake.__main__ import main
    main(["retail", "--tables", scale_dir])
    out = capsys.readouterr().out
    assert "discount_ranges" in out and "No discount" in out


def test_near_duplicates_on_long_and_short_names(spark):
    from txlake.operators.profiling import near_duplicates
    # Made-up names for the test: long addresses a few edits apart, short codes, and other scripts.
    base = "No. 12, Valiasr Street, near the old bazaar, District 6"
    names = [base, base.replace("12", "13"), base.replace("Street", "St"), base[:-1], base + "!!",
             "a", "b", "ab", "abc", "xyz", "Tehran", "Tehrn", "تهران", "تهرا", "Visa card", "Visa Card"]
    rows = spark.createDataFrame([("location", n) for n in names], "dimension string, member_name string")
    want = set()
    for a in names:
        for b in names:
            if a.encode() < b.encode() and 1 <= levenshtein(a, b) <= 2:
                want.add(("location", a, b, levenshtein(a, b)))
    assert {tuple(r) for r in near_duplicates(rows).collect()} == want


def test_near_duplicates_random_names_match_brute_force(spark):
    import random
    from txlake.operators.profiling import near_duplicates
    rng = random.Random(7)
    # Made-up names for the test, from a tiny alphabet so that near matches are dense.
    names = sorted({"".join(rng.choice("ab c") for _ in range(rng.randint(1, 9))).strip() or "a" for _ in range(160)})
    rows = spark.createDataFrame([("d", n) for n in names], "dimension string, member_name string")
    want = {("d", a, b, levenshtein(a, b)) for a in names for b in names
            if a.encode() < b.encode() and 1 <= levenshtein(a, b) <= 2}
    assert {tuple(r) for r in near_duplicates(rows).collect()} == want


def test_reject_table_holds_every_failing_row(spark, scale_dir):
    from conftest import normalized
    from txlake.plans.sqlbase import FEED_CTES
    rejects = silver.silver_rejects(spark, scale_dir)
    columns = [c for c in rejects.columns if c != "ingested_at"]
    assert len(columns) == 19
    raw = {"time": "time_raw", "discount": "discount_raw", "balance_before": "balance_before_raw", "is_weekend": "is_weekend_raw"}
    sql = f"{FEED_CTES} SELECT {', '.join(raw.get(c, c) for c in columns)} FROM flagged_rows WHERE reject_reason IS NOT NULL"
    assert normalized(rejects.select(*columns).collect()) == normalized(duck_views(scale_dir).sql(sql).fetchall())


def test_lineage_names_each_file_once(spark, scale_dir):
    rows = checks.source_lineage(spark, scale_dir)
    want = {(s, f, n) for s, df in read_feeds(spark, scale_dir).items() for f, n in df.groupBy("_source_file").count().collect()}
    assert {(r["source_system"], r["_source_file"], r["rows"]) for r in rows.collect()} == want
    assert rows.select("ingested_at").distinct().count() == 1
