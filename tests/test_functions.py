"""Edge cases of the column expressions and row rules, on small rows built here.

All rows in this file are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from txlake.config import CARD_TYPE_LABELS, CITY_LABELS, FEEDS_BY_SOURCE, STATUS_LABELS
from txlake.functions.labels import lookup_label, replace_chain, titlecase_then_lookup
from txlake.functions.parsing import clock_pattern, parse_amount, parse_bool, parse_int, parse_wall_clock
from txlake.operators.cleaning import derive, stage_feed, trim_all_strings
from txlake.operators.retail import discount_bucket, repair_purchase_date
from txlake.operators.validation import flag_rejects, numeric_reject_rules, reject_rules


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def mapped(spark, values, expr, type_="string"):
    return [r[0] for r in one_column(spark, values, type_).select(expr(F.col("v"))).collect()]


def test_status_labels(spark):
    got = mapped(spark, [" SUCCEED ", "0", "on hold", None, "failed", "FAIL", " PROCESSING"],
                 lambda c: lookup_label(c, STATUS_LABELS))
    assert got == ["Success", "0", "On Hold", None, "Fail", "Fail", "Processing"]


def test_card_labels(spark):
    got = mapped(spark, ["MASTER-CARD", "vsa", "nan", "", " visa card ", "NaN"], lambda c: lookup_label(c, CARD_TYPE_LABELS))
    assert got == ["Master Card", "Visa Card", "Nan", "", "Visa Card", "Nan"]


def test_city_labels(spark):
    got = mapped(spark, ["THR", "tehr@n", "Tehrn", " karaj ", "N/A", "Bandar-Abbas", "تهران", "\tqom"],
                 lambda c: lookup_label(c, CITY_LABELS))
    assert got == ["Tehran", "Tehran", "Tehrn", "Karaj", "N/a", "Bandar-abbas", "تهران", "\tqom"]


def test_titlecase_then_lookup_trims_only_when_asked(spark):
    got = mapped(spark, [" visa card ", "vsa"], lambda c: titlecase_then_lookup(c, {"Vsa": "Visa Card"}, trim=False))
    assert got == [" Visa Card ", "Visa Card"]


def test_replace_chain_sees_earlier_output(spark):
    got = mapped(spark, ["Vsa", "thr"], lambda c: replace_chain(c, [("Vsa", "Visa Card"), ("Visa", "Visa Card")]))
    assert got == ["Visa Card Card", "thr"]


def test_parse_amount(spark):
    got = mapped(spark, ["12.3457", "1e5", "۱۲۰۰۰۰", "1,250,000.00", "12.500.00", "--", "", " -5.5 ",
                         "12345678901234567", "abc", None], parse_amount)
    assert got == [Decimal("12.35"), Decimal("100000.00"), Decimal("120000.00"), None, None, None, None,
                   Decimal("-5.50"), None, None, None]


def test_parse_int(spark):
    got = mapped(spark, ["007", " 45", "12.5", "ID-17", "", "2147483648", "-3", None], parse_int)
    assert got == [7, 45, None, None, None, None, -3, None]


def test_parse_bool(spark):
    got = mapped(spark, ["True", " yes ", "1", "FALSE", "n", "0", "maybe", "", None], parse_bool)
    assert got == [True, True, True, False, False, False, None, None, None]


def test_clock_pattern():
    regex, fields = clock_pattern("HH:mm yyyy-MM-dd")
    assert fields == {"hour": (1, 2), "minute": (4, 2), "year": (7, 4), "month": (12, 2), "day": (15, 2)}
    assert regex.endswith(r"\z")


def test_wall_clock_parsing(spark):
    fmt = "yyyy-MM-dd HH:mm:ss"
    values = ["2024-01-05 02:13:40", " 2024-01-05 02:13:40", "2024-02-30 08:15:00", "2024-01-05 24:00:00",
              "2024-01-05 23:59:60", "2024-1-5 08:15:00", "2024-01-05 02:13:40\n", "09:05 2024-01-02", "", None]
    got = mapped(spark, values, lambda c: parse_wall_clock(c, fmt))
    assert got == [dt.datetime(2024, 1, 5, 2, 13, 40)] + [None] * 9
    minute_first = mapped(spark, ["09:05 2024-01-02"], lambda c: parse_wall_clock(c, "HH:mm yyyy-MM-dd"))
    assert minute_first == [dt.datetime(2024, 1, 2, 9, 5, 0)]


def test_purchase_date_repair(spark):
    got = mapped(spark, ["2024-04-03", "03-04-2024", "2024/04/03", "31-02-2024", "2025-3-4", "20240105",
                         " 03-04-2024", "03-04-2024\n", "", None], repair_purchase_date)
    assert got == [dt.date(2024, 4, 3), dt.date(2024, 4, 3)] + [None] * 8


def test_discount_buckets(spark):
    got = mapped(spark, [0, 10, 11, 25, 26, None, -5, 100], discount_bucket, "int")
    assert got == ["No discount", "Low discount", "Medium discount", "Medium discount", "High discount",
                   "No discount", "Low discount", "High discount"]


def main_feed(spark, rows):
    spec = FEEDS_BY_SOURCE["trx_10k"]
    df = spark.createDataFrame(rows, spec.schema)
    return derive(stage_feed(df, spec), (spec,), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))


LANDED = dt.datetime(2024, 1, 6)


def test_reject_reasons_in_priority_order(spark):
    rows = [  # status, time, card, city, amount, id, file, landed
        ("ok", "not-a-time", "visa", "Qom", None, None, "f", LANDED),
        ("ok", None, "visa", "Qom", "10.00", 1, "f", LANDED),
        ("ok", "", "visa", "Qom", "10.00", 1, "f", LANDED),
        ("ok", "2024-01-05 01:00:00", "visa", "Qom", "5000000.00", 1, "f", LANDED),
        ("ok", "2024-01-05 01:00:00", "visa", "Qom", "5000000.01", 1, "f", LANDED),
        ("ok", "2024-01-05 01:00:00", "visa", "Qom", "-5000000.01", 1, "f", LANDED),
        ("ok", "2024-01-05 01:00:00", "visa", "Qom", "-999999.00", 1, "f", LANDED),
        ("ok", "2024-01-05 01:00:00", "visa", "Qom", "abc", 1, "f", LANDED),
        ("ok", "2024-01-05 01:00:00", "visa", "Qom", "1.00", None, "f", LANDED),
    ]
    flagged = flag_rejects(main_feed(spark, rows), reject_rules())
    got = [r["reject_reason"] for r in flagged.collect()]
    assert got == ["invalid_time", None, None, None, "amount_out_of_range", "amount_out_of_range", None,
                   "missing_amount", "missing_id"]


def test_older_numeric_rules(spark):
    rows = [("ok", "2024-01-05 01:00:00", "v", "Q", a, None, "f", LANDED)
            for a in ["abc", None, "-9000000.00", "5000000.01", "9000000.00", ""]]
    flagged = flag_rejects(main_feed(spark, rows), numeric_reject_rules())
    got = [r["reject_reason"] for r in flagged.collect()]
    assert got == ["non_numeric_amount", None, None, None, "amount_out_of_range", "non_numeric_amount"]


def test_content_key(spark):
    rows = [("ok", "2024-01-05 01:00:00", "visa", "Qom", "10.00", 7, "f", LANDED),
            ("ok", "2024-01-05 01:00:00", "visa", "Qom", "11.00", 7, "f", LANDED),
            ("ok", "2024-01-05 01:00:00", "visa", "Qom", "10.00", 7, "g", LANDED)]
    keys = [r["transaction_key"] for r in main_feed(spark, rows).collect()]
    assert keys[0] != keys[1] and keys[0] == keys[2]
    import hashlib
    text = "trx_10k||7||Ok||Visa Card||Qom||2024-01-05||1||0||0||10.00"
    assert keys[0] == hashlib.sha256(text.encode()).hexdigest()
    spec = FEEDS_BY_SOURCE["trx_99"]
    other = spark.createDataFrame([("ok", "01:00 2024-01-05", "visa", "Qom", "10.00", 7, "f", LANDED)], spec.schema)
    other_key = derive(stage_feed(other, spec), (spec,), LANDED).first()["transaction_key"]
    assert other_key != keys[0]


def test_trim_all_strings_is_idempotent(spark):
    df = spark.createDataFrame([("  a ", "\tb ", 3), (None, "", 4)], "x string, y string, n int")
    once = trim_all_strings(df)
    assert once.collect() == trim_all_strings(once).collect()
    assert [tuple(r) for r in once.collect()] == [("a", "\tb", 3), (None, "", 4)]
