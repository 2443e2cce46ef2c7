"""Generated inputs checked against a plain Python statement of each rule."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from harrier.functions.families import family_of
from harrier.sources import logs

NAME_CHARS = st.sampled_from(list("AB_._ xЖ/-\t"))


def family_rule(raw: str) -> str:
    head = raw.split(".", 1)[0].rstrip("_")
    return "_".join(head.split("_")[:2])


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(NAME_CHARS, max_size=12), min_size=1, max_size=60))
def test_family_rule_matches_plain_python(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "raw string")
    got = {r[0]: r[1] for r in df.select("raw", family_of("raw")).collect()}
    assert got == {n: family_rule(n) for n in names}


def line_rule(line: str):
    fields = line.split("\t")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 5:
        return "too_few_fields"
    ts = fields[1]
    body = ts[1:] if ts[:1] in "+-" and ts else ts
    if not body or not all("0" <= c <= "9" for c in body):
        return "bad_ts"
    if not -(2**63) <= int(ts) < 2**63:
        return "bad_ts"
    return None


FIELD = st.sampled_from(["", "g", "12", "+3", "-4", " 5", "9.5", "x", "TW", "A_B.C", "-", "99999999999999999999", "\r"])


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(FIELD, max_size=7).map("\t".join), min_size=1, max_size=80))
def test_line_validity_matches_plain_python(spark, lines):
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "log_file string, line_no long, line string")
    parsed = logs.with_parse(df).select("line_no", "reason").collect()
    assert {r[0]: r[1] for r in parsed} == {i: line_rule(line) for i, line in enumerate(lines)}


MATCH_CHARS = st.sampled_from(list("AB_.Ж"))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(MATCH_CHARS, max_size=8), min_size=1, max_size=40),
       st.lists(st.tuples(st.integers(1, 4), st.text(MATCH_CHARS, max_size=4)), min_size=1, max_size=12))
def test_substring_matching_matches_brute_force(spark, names, members):
    from harrier.operators.matching import exact_pairs, substring_pairs

    nd = spark.createDataFrame([(n,) for n in set(names)], "family_raw string")
    md = spark.createDataFrame(members, "cluster_id int, member string")
    got = {tuple(r) for r in substring_pairs(nd, md).collect()}
    expected = {(n, c) for n in set(names) for c, m in members if m and m in n}
    assert got == expected
    exact = {tuple(r) for r in exact_pairs(nd, md).collect()}
    assert exact == {(n, c) for n in set(names) for c, m in members if m and family_rule(n) == m}
