"""As-of joins, histories, edits between deliveries, keys and references, against plain Python."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

from sqlcheck import as_multiset
from tally.operators.asof import latest_before
from tally.operators.edits import match_edits
from tally.operators.history import value_periods
from tally.operators.keys import contained_columns, minimal_keys

START = datetime(2014, 6, 1)


def test_latest_before_with_a_hot_key_over_many_slots(spark):
    rng = random.Random(4)
    keys = ["hot"] * 8 + ["a", "b", None]
    versions = [(rng.choice(keys), START + timedelta(minutes=rng.randrange(600)), n, f"v{n}") for n in range(300)]
    requests = [(n, rng.choice([*keys, "unknown"]), rng.choice([None, *[START + timedelta(minutes=rng.randrange(700)) for _ in range(9)]]))
                for n in range(300)]
    found = latest_before(spark.createDataFrame(requests, "request int, key string, at timestamp"),
                          spark.createDataFrame(versions, "key string, at timestamp, number int, value string"),
                          ["key"], "at", "number", ["number", "value"], slot_seconds=1800)
    expected = []
    for n, key, at in requests:
        seen = [(t, k, v) for other, t, k, v in versions if key is not None and at is not None and other == key and t <= at]
        expected.append((n, key, at, *(max(seen)[1:] if seen else (None, None))))
    assert as_multiset(found.collect()) == as_multiset(expected)


def test_value_periods(spark):
    def at(day: int) -> datetime:
        return START + timedelta(days=day)
    lines = [(1, at(0), 1, 10), (1, at(1), 2, 10), (1, at(2), 4, 20), (1, at(2), 3, 99), (1, at(5), 5, 20), (2, at(3), 6, 1)]
    removals = [(1, at(4)), (2, at(3)), (2, at(4)), (3, at(0))]
    found = value_periods(spark.createDataFrame(lines, "id int, at timestamp, line_id long, days int"),
                          spark.createDataFrame(removals, "id int, at timestamp"), "id", "at", "line_id")
    assert as_multiset(found.collect()) == Counter([(1, 10, at(0), at(2)), (1, 20, at(2), at(4)), (1, 20, at(5), None)])


def _edits(old: list[tuple], new: list[tuple]) -> Counter:
    """Pairs taken one after another, as the rule says."""
    lost, gained = list((Counter(old) - Counter(new)).elements()), list((Counter(new) - Counter(old)).elements())
    pairs = [(a[0] != b[0], a, b, i, j) for i, a in enumerate(lost) for j, b in enumerate(gained)
             if sum(x != y for x, y in zip(a, b, strict=True)) == 1]
    used_old, used_new, out = set(), set(), Counter()
    for _, a, b, i, j in sorted(pairs):
        if i not in used_old and j not in used_new:
            used_old.add(i)
            used_new.add(j)
            k = next(k for k in range(3) if a[k] != b[k])
            out[(*a, "xyz"[k], b[k])] += 1
    return out


def test_edits_equal_one_by_one_matching(spark):
    for seed in range(3):
        rng = random.Random(seed)
        old, new = ([tuple(rng.randrange(4) for _ in range(3)) for _ in range(60)] for _ in range(2))
        found = match_edits(*[spark.createDataFrame(rows, "x int, y int, z int") for rows in (old, new)], "x")
        assert as_multiset(found.collect()) == _edits(old, new)
    none = spark.createDataFrame([], "x int, y int, z int")
    assert match_edits(none, none, "x").collect() == []


def test_minimal_keys(spark):
    rng = random.Random(1)
    rows = [(n // 2, n % 2, rng.randrange(40), None if n % 3 else "s") for n in range(400)] + [(0, 0, 1, "s")] * 3
    names = ["a", "b", "c", "d"]
    share = {s: len(rows) - len({tuple(r[names.index(c)] for c in s) for r in rows})
             for size in range(1, 5) for s in combinations(names, size)}
    keys = {s: n for s, n in share.items() if n <= 0.01 * len(rows)}
    expected = {s: n for s, n in keys.items() if not any(set(other) < set(s) for other in keys)}
    assert dict(minimal_keys(spark.createDataFrame(rows, "a int, b int, c int, d string"))) == expected
    assert minimal_keys(spark.createDataFrame([], "a int")) == []


def test_contained_columns(spark):
    owners = spark.createDataFrame([(n, str(n)) for n in range(100)], "id int, label string")
    items = spark.createDataFrame([(n % 50, n, "7") for n in range(98)] + [(500, 1, None), (500, 2, "7")], "owner int, number int, label string")
    found = contained_columns({"owners": owners, "items": items}, {"owners": ["id"], "items": []}).collect()
    assert as_multiset(found) == Counter([("items", "owner", "owners", "id", 51, 1, 2), ("items", "number", "owners", "id", 98, 0, 0)])
