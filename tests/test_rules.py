"""Hand-computed cases for the per-row rules: names, sentinels, log lines, text forms, vectors."""

from __future__ import annotations

import math

import pytest

from harrier.functions.families import day_of, family_of, filled_country, industry_label, known_country
from harrier.functions.vectors import dot, squared_distance
from harrier.operators import matching
from harrier.sources import logs, stores

FAMILY_CASES = [
    ("TROJ_AGENT.ABC", "TROJ_AGENT"), ("WORM_DOWNAD_X.AD", "WORM_DOWNAD"), ("Malware", "Malware"),
    ("HI.A_B", "HI"), ("TROJ_", "TROJ"), ("TROJ__", "TROJ"), ("A__B", "A_"), ("_A", "_A"), ("A_B_", "A_B"),
    (".X", ""), ("", ""), (".", ""), ("_", ""), ("_.X", ""), ("Mal/Foo-A.B", "Mal/Foo-A"),
    ("TROJ_GEN ", "TROJ_GEN "), ("malware", "malware"), ("ТROJ_Х.A", "ТROJ_Х"),
]


def test_family_rule(spark):
    df = spark.createDataFrame([(r,) for r, _ in FAMILY_CASES], "raw string")
    got = dict(df.select("raw", family_of("raw").alias("f")).collect())
    assert got == dict(FAMILY_CASES)


def test_country_and_industry_sentinels(spark):
    rows = [("TW",), ("",), (None,), (" ",), ("tw",), ("TW ",), ("XXX",)]
    df = spark.createDataFrame(rows, "c string")
    got = {r[0]: (r[1], r[2]) for r in df.select("c", filled_country("c"), known_country("c")).collect()}
    assert got["TW"] == ("TW", "TW") and got[""] == ("XXX", None) and got[None] == ("XXX", None)
    assert got[" "] == (" ", " ") and got["TW "] == ("TW ", "TW ") and got["XXX"] == ("XXX", None)
    ind = spark.createDataFrame([("-",), (" -",), ("Bank",)], "i string")
    labels = dict(ind.select("i", industry_label("i")).collect())
    assert labels == {"-": "Not specified", " -": " -", "Bank": "Bank"}


def test_day_number_is_a_floor(spark):
    df = spark.createDataFrame([(0,), (86399,), (86400,), (-1,), (1771691633000,)], "ts long")
    got = dict(df.select("ts", day_of("ts")).collect())
    assert got == {0: 0, 86399: 0, 86400: 1, -1: -1, 1771691633000: 1771691633000 // 86400}


# Log lines made up for the test: one valid case per rule and one per rejection.
LOG_CASES = [
    ("g1\t1\t\tA_B.C\t-", None, ("g1", 1, "XXX", "A_B.C", "-")),
    ("g2\t2\tTW\t\"Q\tBank", None, ("g2", 2, "TW", "\"Q", "Bank")),
    ("g4\t4\tTW\tA\tBank\textra", None, ("g4", 4, "TW", "A", "Bank")),
    ("g7\t+7\tTW\tA\tBank\r", None, ("g7", 7, "TW", "A", "Bank\r")),
    ("g8\t8\tTW\tA\tBank\t\t", None, ("g8", 8, "TW", "A", "Bank")),
    ("g3\t3\tTW\tA\t", "too_few_fields", None),
    ("g5\tx\tTW\tA\tBank", "bad_ts", None),
    ("g6\t6\tTW", "too_few_fields", None),
    ("", "too_few_fields", None),
    ("g9\t 9\tTW\tA\tBank", "bad_ts", None),
    ("g9\t9.5\tTW\tA\tBank", "bad_ts", None),
    ("g9\t99999999999999999999\tTW\tA\tBank", "bad_ts", None),
    ("g9\t9\r\tTW\tA\tBank", "bad_ts", None),
]


def test_log_line_validity(spark):
    lines = spark.createDataFrame([("f", i + 1, line) for i, (line, _, _) in enumerate(LOG_CASES)],
                                  "log_file string, line_no long, line string")
    valid, bad = logs.parse_detection_lines(lines, "quarantine")
    got_valid = {r["line_no"]: (r["guid"], r["ts"], r["country"], r["family_raw"], r["industry"])
                 for r in valid.collect()}
    got_bad = {r["line_no"]: r["reason"] for r in bad.collect()}
    for i, (_, reason, fields) in enumerate(LOG_CASES):
        if reason is None:
            assert got_valid[i + 1] == fields
        else:
            assert got_bad[i + 1] == reason and i + 1 not in got_valid
    assert {r["line_no"]: r["n_fields"] for r in bad.collect()}[9] == 0


def test_strict_mode_stops_on_a_malformed_line(spark):
    lines = spark.createDataFrame([("f", 1, "g\t1\tTW\tA\tB"), ("f", 2, "g\tx\tTW\tA\tB")],
                                  "log_file string, line_no long, line string")
    valid, _ = logs.parse_detection_lines(lines, "fail")
    with pytest.raises(Exception, match="malformed log line"):
        valid.collect()


def test_report_member_extraction(spark):
    line = "(1.5E-4,4,(A_B,3)\t(Mal/Foo,4)\t(C-D,5)\t(,7))"
    report = spark.createDataFrame([(1, line), (2, "(3,2,(X,5)\t(Y.Z,6))")], "line_no int, line string")
    members = [(r["cluster_id"], r["pos"], r["member"]) for r in matching.extracted_members(report).collect()]
    assert sorted(members) == [(1, 1, "A_B"), (1, 2, "C-D"), (1, 3, ""), (2, 1, "X")]
    labels = {r["cluster_id"]: (r["label"], r["n_members"]) for r in matching.cluster_labels(report).collect()}
    assert labels[1] == ("A_B\tC-D\t", 3)
    parsed = stores.parse_report(report).collect()
    first = [p for p in parsed if p["cluster_id"] == 1][0]
    assert first["sse"] == 1.5e-4 and first["size"] == 4
    assert [(m["family"], m["support"]) for m in first["members"]] == [("A_B", 3), ("Mal/Foo", 4), ("C-D", 5), ("", 7)]


def test_index_text_round_trip_keeps_odd_names(spark, scratch):
    # Made-up dictionary names that stress the text form: commas, parentheses, tabs, CR, Unicode, empty.
    names = ["A_B", "a,b", "(x)", "t\tab", "cr\r", "Вирус", "", "a,1)", " lead"]
    idx = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "family string, family_id long")
    stores.write_index_text(idx, f"{scratch}/idx")
    back = {r["family"]: r["family_id"] for r in stores.read_index_text(spark, f"{scratch}/idx").collect()}
    assert back == {n: i for i, n in enumerate(names)}


def test_factor_text_round_trip_is_exact(spark, scratch):
    vals = [0.1, 1 / 3, -0.0, 1e-300, 1.7976931348623157e308, -2.5e-7, 123456789.123456789, 5e-324]
    fac = spark.createDataFrame([(7, vals), (8, [1.0])], "family_id long, features array<double>")
    stores.write_factors_text(fac, f"{scratch}/fac")
    back = {r["family_id"]: r["features"] for r in stores.read_factors_text(spark, f"{scratch}/fac").collect()}
    assert [math.copysign(1, x) for x in back[7]] == [math.copysign(1, x) for x in vals]
    assert back[7] == vals and back[8] == [1.0]


def test_vector_arithmetic(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0], [4.0, 5.0, 6.0]), ([1.0], [1.0, 2.0]), (None, [1.0])],
                               "a array<double>, b array<double>")
    got = [tuple(r) for r in df.select(dot("a", "b"), squared_distance("a", "b")).collect()]
    assert got == [(32.0, 27.0), (None, None), (None, None)]


def test_filter_by_pattern_partitions_rows(spark, odd_dir):
    from harrier.plans.logs import filter_by_pattern
    from harrier.sources.tables import read_detections

    total = read_detections(spark, odd_dir).count()
    kept = filter_by_pattern(spark, odd_dir, "^BKDR_", True).count()
    dropped = filter_by_pattern(spark, odd_dir, "^BKDR_", False).count()
    assert kept + dropped == total and kept > 0


def test_matrix_and_count_text_round_trips(spark, scratch):
    m = spark.createDataFrame([(0, 1, 3, "train"), (5, 2, 1, "test"), (7, 0, 12, "train")],
                              "host_id long, family_id long, n_detections long, split string")
    stores.write_matrix_text(m, f"{scratch}/m")
    assert sorted(tuple(r) for r in stores.read_matrix_text(spark, f"{scratch}/m").collect()) == sorted(tuple(r) for r in m.collect())
    assert stores.read_matrix_text(spark, f"{scratch}/m", "test").count() == 1
    # Made-up host ids and family names, including ones with commas, parentheses and tabs.
    c = spark.createDataFrame([("G-1", "TROJ_X", 2), ("G-2", "a,b", 1), ("G-3", "(p),q\t", 4), ("G-4", "", 9)],
                              "guid string, family string, n_detections long")
    stores.write_counts_text(c, f"{scratch}/c")
    assert sorted(tuple(r) for r in stores.read_counts_text(spark, f"{scratch}/c").collect()) == sorted(tuple(r) for r in c.collect())


def test_scanned_log_files_get_exact_line_numbers(spark, scratch):
    import os

    # Made-up log files: one long enough to be read as several splits, one short, one with a CR line.
    os.makedirs(f"{scratch}/logs", exist_ok=True)
    expected = {}
    for name, n in (("a.log", 400), ("b.log", 3), ("c.log", 1)):
        lines = [f"G{i}\t{i}\tTW\tTROJ_X.{i}\t-" for i in range(n)]
        if name == "c.log":
            lines = ["G\t1\tTW\tA\tBank\r"]
        with open(f"{scratch}/logs/{name}", "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
        expected.update({(name, i + 1): line for i, line in enumerate(lines)})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = logs.scan_log_files(spark, f"{scratch}/logs")
        got = {(r["log_file"].rsplit("/", 1)[-1], r["line_no"]): r["line"] for r in df.collect()}
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan  # the text itself is not shuffled
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected


def test_malformed_stored_lines_give_nulls_not_failures(spark):
    # Made-up damaged report and dictionary lines.
    report = spark.createDataFrame([(1, "(x,2,(A,3))"), (2, "not a report line")], "line_no int, line string")
    rows = {r["cluster_id"]: r for r in stores.parse_report(report).collect()}
    assert rows[1]["sse"] is None and rows[1]["size"] == 2
    assert rows[2]["sse"] is None and rows[2]["members"] == []
    from harrier.functions import textforms

    idx = spark.createDataFrame([("(A,1)",), ("(B,x)",)], "line string")
    n, i = textforms.parse_index_line("line")
    assert sorted(tuple(r) for r in idx.select(n, i).collect()) == [("", None), ("A", 1)]


def test_report_text_round_trip(spark, scratch):
    report = spark.createDataFrame(
        [(2, 7, 1.5e-4, 2, [("A_B", 3), ("Mal/Foo", 4)]), (1, 3, 0.5, 2, [("", 7), ("C-D", 5)])],
        "rank int, cluster_id int, sse double, size long, members array<struct<family:string,support:long>>")
    stores.write_report_text(report, f"{scratch}/r")
    back = stores.read_report_text(spark, f"{scratch}/r").orderBy("line_no").collect()
    assert [r["line"] for r in back] == ["(0.5,2,(,7)\t(C-D,5))", "(1.5E-4,2,(A_B,3)\t(Mal/Foo,4))"]
    parsed = stores.parse_report(stores.read_report_text(spark, f"{scratch}/r")).orderBy("cluster_id").collect()
    assert [(m["family"], m["support"]) for m in parsed[0]["members"]] == [("", 7), ("C-D", 5)]


def test_compressed_log_files_keep_line_numbers(spark, scratch):
    import gzip
    import os

    # Made-up gzip log file (not splittable: one split per file).
    os.makedirs(f"{scratch}/gz", exist_ok=True)
    lines = [f"G{i}\t{i}\tTW\tBKDR_X.{i}\tBank" for i in range(50)]
    with gzip.open(f"{scratch}/gz/a.log.gz", "wt", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    got = {r["line_no"]: r["line"] for r in logs.scan_log_files(spark, f"{scratch}/gz").collect()}
    assert got == {i + 1: line for i, line in enumerate(lines)}
