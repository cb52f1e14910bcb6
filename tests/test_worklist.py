"""The worklist: splitting lists into tokens and cleaning them into the day's keys.

All keys and lists here are made up for the tests.
"""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from regflow.schemas import WORKLIST_SCHEMA
from regflow.sources import worklist


def items(spark, rows):
    return spark.createDataFrame(rows, WORKLIST_SCHEMA)


def test_split_keeps_order_repeats_inner_spaces_and_empty_tokens(spark):
    wl = items(spark, [("2024-01-01", " 1, 2,,1,\n"), ("2024-01-02", "9")])
    out = [(r["position"], r["token"]) for r in worklist.worklist_split_keys(wl, "2024-01-01").orderBy("position").collect()]
    assert out == [(0, "1"), (1, " 2"), (2, ""), (3, "1"), (4, "")]


def test_unicode_white_space_is_stripped_from_the_whole_list_only(spark):
    wl = items(spark, [("d", " \t1 , 2 \n"), ("d", " \n"), ("d", None)])
    out = sorted((r["lista_cnpjs"], r["position"], r["token"]) for r in worklist.worklist_split_keys(wl, "d").collect())
    assert [(p, t) for _, p, t in out] == [(0, ""), (0, "1 "), (1, " 2")]


def test_daily_keys_are_cleaned_and_distinct(spark):
    wl = items(spark, [
        ("2024-01-01", " 1, 2,,1,\n"),
        ("2024-01-01", "12.345.678/0001-90,12345678000190, \t3"),
        ("2024-01-01", "AB-1, -, ./"),
        ("2024-01-02", "other"),
    ])
    keys = sorted(r["cnpj"] for r in worklist.daily_keys(wl, "2024-01-01").collect())
    assert keys == ["\t3", "1", "12345678000190", "2", "AB1"]


def test_a_day_without_keys_fails_clearly(spark):
    wl = items(spark, [("2024-03-10", " \n"), ("2024-03-11", None)])
    for day in ("2024-03-10", "2024-03-11", "2024-03-12"):
        with pytest.raises(worklist.NoKeysForDate, match=day):
            worklist.require_keys(worklist.daily_keys(wl, day), day)


def test_audit_counts_tokens_and_keys(spark):
    wl = items(spark, [("d", " 1, 2,,1,\n"), ("d", None), ("d", "12345678000190,12.345.678/0001-90"), ("e", None)])
    out = {r["data"]: tuple(r)[1:] for r in worklist.worklist_token_audit(wl).collect()}
    assert out["d"] == (3, 1, 7, 2, 3, 2, 2)
    assert out["e"] == (1, 1, 0, 0, 0, 0, 0)


def test_missing_days_distinguishes_no_item_from_no_keys(spark):
    wl = items(spark, [("2024-01-01", "1"), ("2024-01-02", " \n"), ("2024-01-02", None), ("2024-1-3", "5"), ("2023-12-31", "9")])
    out = sorted(tuple(r) for r in worklist.missing_worklist_days(wl, "2024-01-01", "2024-01-04").collect())
    assert out == [("2024-01-02", "no_keys"), ("2024-01-03", "no_item"), ("2024-01-04", "no_item")]


# Unicode white space (the White_Space property) and characters that only look blank.
_WHITE = [" ", "\t", "\n", "\r", "\x0b", "\x0c", "\x85", "\xa0", "\u2003", "\u3000"]
_TOKENS = st.sampled_from(["1", "12.345.678/0001-90", "AB-1", "", " ", " 7 ", "\t9", "-", "x y"])


def _brute_force_split(text):
    start, end = 0, len(text)
    while start < end and text[start] in _WHITE:
        start += 1
    while end > start and text[end - 1] in _WHITE:
        end -= 1
    return text[start:end].split(",")


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    lead=st.lists(st.sampled_from(_WHITE), max_size=3),
    tokens=st.lists(_TOKENS, min_size=1, max_size=6),
    trail=st.lists(st.sampled_from(_WHITE + [","]), max_size=3),
)
def test_split_and_clean_match_a_brute_force_version(spark, lead, tokens, trail):
    text = "".join(lead) + ",".join(tokens) + "".join(trail)
    wl = items(spark, [("d", text)])
    got = [r["token"] for r in worklist.worklist_split_keys(wl, "d").orderBy("position").collect()]
    assert got == _brute_force_split(text)
    cleaned = {t.strip(" ").replace(".", "").replace("/", "").replace("-", "") for t in got}
    keys = sorted(r["cnpj"] for r in worklist.daily_keys(wl, "d").collect())
    assert keys == sorted(k for k in cleaned if k)
