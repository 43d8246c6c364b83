"""Property tests against plain-Python versions of the rules, on generated inputs."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillflow.operators.dedup import distinct_rows, one_row_per_key
from tillflow.operators.enrich import link_accounts
from tillflow.schemas import FEED_FIELDS
from tillflow.sources import scan_feed

PATHS = [
    "landing/n00/transactions_2025-03-01_8.csv",
    "landing/n00/retry/transactions_2025-03-01_8.csv",
    "landing/n00/transactions_2025-03-02_08.csv",
    "landing/n00/archive_transactions_2025-03-01_8.csv",
    "landing/n00/transactions_export_manual.csv",
]
# Field texts chosen to hit every typing rule: padding, signs, decimals,
# invalid dates, overflow, comments and a repeated header.
FIELD = st.sampled_from(
    ["t1", "t2", "", " ", "#c", "  #i", "8", "08", "+8", " 8", "2.0", "x", "-3",
     "2025-03-01", "2025-02-30", "01/03/2025", "99999999999", "transaction_id", None]
)
FIRST = st.sampled_from(["t1", "t2", "", "   ", "# note", "  # indented", "transaction_id", "8"])
LINE = st.tuples(FIRST, *[FIELD] * 7)
FILES = st.dictionaries(st.sampled_from(PATHS), st.lists(LINE, min_size=0, max_size=6), min_size=1, max_size=4)


def plain_int(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def iso_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def brute_force_scan(files):
    """The file rules read literally: text, skip, header, split, type."""
    out = []
    for path, lines in files.items():
        if not path.rsplit("/", 1)[-1].startswith("transactions_"):
            continue
        seen_header = False
        for fields in lines:
            text = ";".join(f for f in fields if f is not None)
            if text.strip(" ") == "" or text.startswith("#"):
                continue
            if not seen_header:
                seen_header = True
                continue
            parts = text.split(";") + [None] * 8
            parts = [None if p == "" else p for p in parts[:8]]
            out.append(
                (path, parts[0], parts[1], iso_date(parts[2]), plain_int(parts[3]), plain_int(parts[4]),
                 parts[5], plain_int(parts[6]), parts[7])
            )
    return Counter(out)


def as_line_table(spark, files):
    data = [(path, no, *fields) for path, lines in files.items() for no, fields in enumerate(lines, 1)]
    schema = "file_path string, line_no int, " + ", ".join(f"{c} string" for c in FEED_FIELDS)
    return spark.createDataFrame(data, schema)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=FILES)
def test_scan_matches_the_rules_read_literally(spark, files):
    got = scan_feed(as_line_table(spark, files)).select("file_path", *FEED_FIELDS).collect()
    assert Counter(tuple(r) for r in got) == brute_force_scan(files)


KEYED = st.lists(
    st.tuples(st.sampled_from(["001", "002", "003", "01"]), st.sampled_from(["A", "B", None]), st.sampled_from(["x", None])),
    min_size=1,
    max_size=12,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=KEYED)
def test_one_row_per_key_keeps_whole_rows(spark, rows):
    df = spark.createDataFrame(rows, "id string, name string, account_id string")
    kept = [tuple(r) for r in one_row_per_key(df, ["id"]).collect()]
    assert sorted(k[0] for k in kept) == sorted({r[0] for r in rows})
    assert all(k in rows for k in kept)
    again = [tuple(r) for r in one_row_per_key(df, ["id"]).collect()]
    assert sorted(again) == sorted(kept)
    assert Counter(tuple(r) for r in distinct_rows(df).collect()) == Counter(set(rows))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=KEYED, ids=st.lists(st.sampled_from(["001", "002", "009", None]), min_size=1, max_size=10))
def test_linking_keeps_the_row_count_when_ids_are_unique(spark, rows, ids):
    clients = one_row_per_key(spark.createDataFrame(rows, "id string, name string, account_id string"), ["id"])
    feed = spark.createDataFrame([(i,) for i in ids], "client_id string")
    linked = link_accounts(feed, clients).collect()
    assert len(linked) == len(ids)
    accounts = {r[0]: r[2] for r in clients.collect()}
    assert sorted((r.client_id or "", r.account_id or "") for r in linked) == sorted(
        (i or "", (accounts.get(i) if i is not None else None) or "") for i in ids
    )
