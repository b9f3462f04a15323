"""Returned scheme names matched to the fund master against comparing every pair letter by letter."""

from __future__ import annotations

import random
import re
import unicodedata

from fundmart.plans.names import match_returned_names

FETCHES = "fetch_id long, scheme_code string, fetch_status string, payload struct<meta struct<scheme_name string>>"


def plain(name: str) -> str:
    kept = [c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in unicodedata.normalize("NFC", name).lower()]
    return re.sub(" +", " ", "".join(kept)).strip()


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_name_of_all(spark):
    draw = random.Random(6)
    parts = ["Alpha", "Brook", "Cedar", "Équité", "Mid Cap", "Large Cap", "Fund", "Plan", "Growth", "Direct", "of", "A"]
    names = [" ".join(draw.choices(parts, k=draw.randint(1, 6))) for _ in range(120)] + ["aaaa aaaa", "ababab", "x", "--", "aaaaaaaaaa"]
    funds = [(1000 - n, name) for n, name in enumerate(names)]
    returned = [None, "", "- -", "aaaabaaaaa", "bababa", "X", "Équité FUND", "nothing like it at all"]
    for name in names * 3:
        letters = list(name)
        for _ in range(draw.randint(0, 1 + len(name) // 5)):
            at = draw.randrange(len(letters) + 1)
            letters[at : at + draw.randint(0, 1)] = draw.choice(["", "q", "e", " - "])
        returned.append("".join(letters))
    rows = [(n, f" {1000 - n % 130}", "ok", ((name,),)) for n, name in enumerate(returned)]
    rows += [(5000, "7", "failed", None), (5001, "7", "ok", (None,)), (5002, "7", "empty", (("Alpha",),))]
    expected = {}
    for n, name in enumerate(returned):
        if name is None:
            continue
        own, code = plain(name), 1000 - n % 130
        near = [(edits(own, plain(other)), c) for c, other in funds if own and plain(other)]
        sized = {c: max(len(own), len(plain(other))) for c, other in funds}
        distance, best = min(((d, c) for d, c in near if 100 * d <= 20 * sized[c]), default=(None, None))
        expected[n] = (code, name, best, distance, best == code)
    found = match_returned_names(spark.createDataFrame(rows, FETCHES), spark.createDataFrame(funds, "amfi_code long, scheme_name string")).collect()
    assert {row.fetch_id: tuple(row)[1:] for row in found} == expected
