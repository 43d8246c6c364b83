"""Groups, suggestions, nearest places and incomplete hours equal plain comparisons of all rows.

Ids, addresses, positions and counts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

from tillflow.operators.completeness import incomplete_hours
from tillflow.operators.matching import client_groups, suggest_ids
from tillflow.operators.places import nearest_places, store_positions


def test_a_chain_of_clients_is_one_group(spark):
    chain = [(f"c{i:02}", f"A{i // 2}", f"m{(i + 1) // 2}@x.org") for i in range(40)]
    random.Random(1).shuffle(chain)
    rows = chain + [
        ("x1", "", "Jo at X.org "), ("x2", None, "jo@x.org"), ("x2", "B1", ""), ("x3", "B1", None),
        ("y1", "", ""), ("y2", None, " "), ("y2", None, " "),
    ]
    table = spark.createDataFrame(rows, "id string, account_id string, email string")
    found = {row.id: tuple(row)[1:] for row in client_groups(table).collect()}
    assert found == {f"c{i:02}": ("c00", 40, 20) for i in range(40)} | {
        **dict.fromkeys(["x1", "x2", "x3"], ("x1", 3, 1)), "y1": ("y1", 1, 0), "y2": ("y2", 1, 0)
    }


def test_suggestions_match_all_pairs(spark):
    chance = random.Random(2)
    ids = {"".join(chance.choices("01é", k=chance.randint(1, 5))) for _ in range(120)} | {" 01", "0", "00"}
    known = set(chance.sample(sorted(ids), 50))
    unknown = ids - known
    tables = [spark.createDataFrame([("k", x) for x in some], f"kind string, {name} string")
              for some, name in ((unknown, "unknown_id"), (known, "known_id"))]
    found = {(row.unknown_id, row.known_id): row.reason for row in suggest_ids(*tables).collect()}

    def near(one, two):
        one, two = sorted((one, two), key=len)
        if len(one) == len(two):
            return sum(a != b for a, b in zip(one, two)) == 1
        return any(two[:i] + two[i + 1 :] == one for i in range(len(two)))

    expected = {}
    for one in unknown:
        for two in known:
            bare = one.strip(" ").lstrip("0")
            if bare and bare == two.strip(" ").lstrip("0"):
                expected[one, two] = "padding"
            elif near(one, two):
                expected[one, two] = "one_character"
    assert found == expected


def test_nearest_places_match_all_pairs(spark):
    chance = random.Random(3)
    points = [(chance.uniform(-90, 90), chance.uniform(-180, 180)) for _ in range(40)]
    points += [(48 + chance.random() / 50, 2 + chance.random() / 50) for _ in range(40)]
    points += [(0.0, 179.9999), (0.0, -179.9999), (90.0, 0.0), (89.999, 120.0), (48.5, 2.5), (48.5, 2.5)]
    rows = [(f"s{i}", *point) for i, point in enumerate(points)]
    odd = [("n", None, 2.0), ("n", 95.0, 2.0), ("n", float("nan"), 1.0), ("s0", 90.0, 180.0)]
    table = spark.createDataFrame(rows + odd, "id string, lat float, lng float")
    positions = {row.id: (math.radians(row.lat), math.radians(row.lng)) for row in store_positions(table).collect()}
    assert len(positions) == len(rows)

    def metres(one, two):
        (a, b), (c, d) = one, two
        h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
        return round(2 * 6_371_000 * math.asin(min(1, math.sqrt(h))))

    for row in nearest_places(store_positions(table)).collect():
        best = min((metres(positions[row.id], at), other) for other, at in positions.items() if other != row.id)
        assert (row.distance_m, row.nearest_id) == best
    alone = nearest_places(spark.createDataFrame([("a", 1.0, 1.0)], "id string, lat float, lng float"))
    assert [tuple(row) for row in alone.collect()] == [("a", None, None)]


def test_an_hour_with_few_lines_is_found(spark):
    files, rows = [], []
    for week in range(5):
        date = dt.date(2025, 3, 3) + dt.timedelta(weeks=week)
        for path in ("f", "retry/f") if week == 2 else ("f",):
            files.append((f"{path}{week}", date, 8))
            for i in range(20 if week == 3 else 100):
                rows.append((date, 8, f"t{i}", "s1" if i % 2 else "s2"))
    names = "file_path string, file_date date, file_hour int"
    found = incomplete_hours(
        spark.createDataFrame(files + [("none", None, None)], names),
        spark.createDataFrame(rows, "file_date date, file_hour int, transaction_id string, store_id string"),
    )
    found = {(row.date, row.hour): row for row in found.collect()}
    assert len(found) == 29 * 24
    hours = [tuple(found[dt.date(2025, 3, 3) + dt.timedelta(weeks=week), 8])[2:] for week in range(5)]
    full = (1, 100, 100.0, False, [])
    assert hours == [full, full, (2, *full[1:]), (1, 20, 100.0, True, ["s1", "s2"]), full]
    assert tuple(found[dt.date(2025, 3, 4), 8])[2:] == (0, 0, 0.0, False, [])
