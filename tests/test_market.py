"""Questions about sales, streets and prices against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from resaleflow.operators.look_alikes import coded_views, least_lowered, safe_rows, split_by_look_alikes
from resaleflow.operators.pairing import pair_in_order
from resaleflow.operators.spellings import similar_names


def month(number):
    return dt.date(number // 12, number % 12 + 1, 1)


def test_pairs_equal_a_plain_assignment(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["x", "y", None]), rng.random() < 0.5, month(24150 + rng.randrange(14)), float(rng.randrange(5))) for _ in range(60)]
    rows += rows[:20] + [("x", True, None, 1.0)]
    found = pair_in_order(spark.createDataFrame(rows, "item string, early boolean, month date, price double"), ["item"], F.col("early"), "month", "price", 3)
    highest = defaultdict(float)
    for item, early, day, price in rows:
        if day:
            highest[item, early, day.year * 12 + day.month] = max(price, highest[item, early, day.year * 12 + day.month])
    expected = set()
    for item in {r[0] for r in rows}:
        free = sorted(k[2] for k in highest if k[:2] == (item, False))
        for first in sorted(k[2] for k in highest if k[:2] == (item, True)):
            if partner := next((m for m in free if first <= m <= first + 3), None):
                free.remove(partner)
                expected.add((item, first, partner, highest[item, True, first], highest[item, False, partner]))
    got = [(r["item"], r["first"]["number"], r["second"]["number"], r["first"]["value"], r["second"]["value"]) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def edits_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_spellings_equal_all_pairs(spark, edits):
    rng = random.Random(edits)
    names = {"", "A", "AB", "1", "12", "É 🙂", "É", "LONG " * 80, "LONG " * 80 + "X", "٣ ST", "3 ST"}
    for _ in range(25):
        name = "".join(rng.choices("AB 1", k=rng.randrange(3, 12)))
        names.add(name)
        for _ in range(4):
            at = rng.randrange(len(name))
            name = name[:at] + rng.choice(["", "A", "B1", " "]) + name[at + rng.randrange(2):]
            names.add(name)
            if not name:
                break
    digits = {n: [c for c in n if c.isdecimal()] for n in names}
    expected = {(a, b, edits_between(a, b)) for a in names for b in names if a.encode() < b.encode() and digits[a] == digits[b] and abs(len(a) - len(b)) <= edits}
    frame = spark.createDataFrame([(n,) for n in [*names, None, "A"]], "street string")
    assert {tuple(r) for r in similar_names(frame, "street", edits).collect()} == {e for e in expected if e[2] <= edits}


def test_fewest_steps_that_leave_look_alikes(spark):
    rng = random.Random(3)
    rows = [(rng.choice("AB"), rng.randrange(6), rng.choice([None, "x", "y"])) for _ in range(200)]
    frame = spark.createDataFrame(rows, "town string, size int, kind string")
    levels = {"size": [{"size": F.col("size")}, {"size": F.floor(F.col("size") / 3).cast("int")}, {"size": F.lit(None).cast("int")}],
              "kind": [{"kind": F.col("kind")}, {"kind": F.lit(None).cast("string")}]}
    views = [lambda n: n, lambda n: n // 3, lambda n: None], [lambda k: k, lambda k: None]

    def plain(setting):
        seen = Counter((t, views[0][setting[0]](n), views[1][setting[1]](k)) for t, n, k in rows)
        return Counter({v: n for v, n in seen.items() if n >= 9})

    settings = [(a, b) for a in range(3) for b in range(2)]
    safe = {s: sum(plain(s).values()) for s in settings}
    assert safe_rows(frame, ["town"], levels, settings, 9) == safe
    for share in (0.1, 0.5, 0.95, 1.0):
        best = min((s for s in settings if safe[s] >= share * len(rows)), key=lambda s: (sum(s), -safe[s], s))
        assert least_lowered(frame, ["town"], levels, 9, share, prefer=lambda s: s) == best
        released, withheld = split_by_look_alikes(frame, ["town"], levels, best, 9)
        assert Counter(tuple(r) for r in released.collect()) == plain(best)
        assert withheld.count() == len(rows) - safe[best]
    assert least_lowered(frame, ["town"], levels, 500, 0.5, prefer=lambda s: s) == (2, 1)


def test_rows_are_counted_under_each_setting_by_hash(spark):
    frame = spark.createDataFrame([("A", None, "x"), ("A", "x", None), ("A", "x", None)], "town string, block string, street string")
    shown = {"block": F.col("block"), "street": F.col("street")}
    views = coded_views(frame, ["town"], {"place": [shown, {c: F.lit(None).cast("string") for c in shown}]}, [(0,), (1,)])
    # No text is shuffled, whatever a row holds.
    assert views.dtypes == [("setting", "int"), ("view", "bigint")]
    assert sorted(Counter(tuple(r) for r in views.collect()).values()) == [1, 2, 3]
