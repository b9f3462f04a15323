"""Benchmark search, quality rules, license, URL and secret scans, and page texts on small made-up inputs."""

from __future__ import annotations

import hashlib
import random
import textwrap

from pyspark.sql import Observation
from pyspark.sql import functions as F

from fundmart.llm import decontamination, licenses, quality, secrets, simhash, urls
from fundmart.llm.main_text import main_text, page_texts
from tests.llm.rows import documents, odd_texts, prose


def test_benchmark_windows_are_found_word_by_word(spark):
    items = [(1, prose(20, 30)), (2, "Short item."), (3, None), (10, prose(20, 30)), (None, prose(21, 12))]
    long_item, unnamed = prose(20, 30).split(), prose(21, 12)
    texts = [
        (1, "start " + " ".join(long_item[5:16]).upper().replace("É", "é").replace("Ü", "ü") + " end"),
        (2, " ".join(long_item[:9])),
        (3, "a short, ITEM of two"),
        (4, "x " + unnamed + " short item"),
        (5, None),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    none = hashlib.sha256(b"").hexdigest()
    expected = {
        1: (13, 11, 2, hashlib.sha256(b"1,10").hexdigest(), True),
        2: (9, 0, 0, none, False),
        3: (5, 2, 1, hashlib.sha256(b"2").hexdigest(), True),
        4: (15, 14, 1, hashlib.sha256(b"2").hexdigest(), True),
        5: (0, 0, 0, none, False),
    }
    docs = documents(spark, texts).withColumnRenamed("lang", "benchmark_hits")
    assert {r[0]: tuple(r[1:]) for r in decontamination.contamination_report(docs, benchmark).collect()} == expected
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 5}
    split, name = decontamination.benchmark_hits(docs, benchmark, chars_per_table=60)
    assert {r.doc_id for r in split.collect() if r[name]["spans"]} == {1, 3, 4}


def test_benchmark_search_equals_comparing_every_place():
    draw = random.Random(5)
    for _ in range(300):
        window = draw.randint(1, 5)
        items = [" ".join(draw.choices("abc", k=draw.randint(0, 8))) for _ in range(draw.randint(0, 6))] + [None]
        words = draw.choices("abc", k=draw.randint(0, 40))
        hit, expected = set(), set()
        for n, item in enumerate(items):
            own = (item or "").split()
            size = min(window, len(own))
            for start in range(len(own) - size + 1 if own else 0):
                for place in range(len(words) - size + 1):
                    if words[place : place + size] == own[start : start + size]:
                        hit |= set(range(place, place + size))
                        expected.add(str(n))
        tables = decontamination.build_tables(items, window)
        n_words, runs, found = decontamination.find_hits(" ".join(words), tables, [str(n) for n in range(len(items))])
        assert (n_words, found) == (len(words), sorted(expected))
        assert {place for run in runs for place in range(run["start"], run["end"])} == hit


def test_empty_tables_give_empty_results(spark):
    docs, items = documents(spark, []), spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        quality.quality_report(docs), quality.keep_good(docs), licenses.license_report(docs), secrets.secret_report(docs), secrets.redact(docs),
        decontamination.contamination_report(docs, items), urls.judge_urls(pages), page_texts(pages), simhash.near_duplicate_report(docs),
        simhash.keep_one_of_each(docs),
    ]
    assert [result.count() for result in results] == [0] * len(results)
    clean = decontamination.contamination_report(documents(spark, odd_texts()), items).collect()
    assert len(clean) == len(odd_texts()) and not any(row.contaminated for row in clean)


def test_quality_measures_and_policies(spark):
    texts = [(1, prose(30, 60)), (2, "a b c a b c"), (3, "x # *\nx # *\n\n"), (4, None), (5, prose(31, 80).upper())]
    found = {r.doc_id: r for r in quality.quality_report(documents(spark, texts)).collect()}
    assert found[2][1:6] == (6, 6, 0, 0, 6)
    assert found[3][1:6] == (6, 6, 4, 1, 6)
    assert found[4][1:6] == (0, 0, 0, 0, 0)
    assert {d: (r.base_failed, r.kept) for d, r in found.items()} == {1: (False, True), 2: (True, False), 3: (True, False), 4: (True, False), 5: (False, False)}
    ledger, name = quality.quality_ledger(documents(spark, texts).withColumnRenamed("lang", "ledger"))
    counts = {r.rule: (r.n_failed, r.n_only) for r in quality.ablation(ledger, name, "prose").collect()}
    assert counts["too_short"] == (3, 1) and counts["shouting"] == (1, 1)


def test_effects_of_rules_equal_a_count_by_hand(spark):
    texts = [(1, prose(30, 60)), (2, "a b c a b c"), (3, "x # *\nx # *\n\n"), (4, None), (5, prose(31, 80).upper())]
    texts += [(6, " ".join(f"{chr(97 + n % 26)}{n // 26}" for n in range(60))), (7, " ".join(f"{n:012d}" for n in range(60))), *texts[:2]]
    fails = {
        "too_short": lambda m: m["n_words"] < 50,
        "repeated_phrases": lambda m: 2 * m["n_repeat_words"] > m["n_words"],
        "too_many_symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
        "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
        "shouting": lambda m: 2 * m["n_upper_words"] > m["n_words"],
        "short_words": lambda m: m["word_chars"] < 3 * m["n_words"],
        "long_words": lambda m: m["word_chars"] > 10 * m["n_words"],
    }
    expected = set()
    measured = [dict(zip(quality.MEASURES, quality.measure_text(text), strict=True)) for _, text in texts]
    for policy, rules in quality.POLICIES.items():
        failed = [{rule for rule in rules if fails[rule](m)} for m in measured]
        expected |= {(policy, rule, sum(rule in own for own in failed), sum(own == {rule} for own in failed)) for rule in rules}
    assert {tuple(row) for row in quality.rule_effects(documents(spark, texts)).collect()} == expected
    assert {("prose", "short_words", 4, 1), ("prose", "long_words", 1, 1)} <= expected
    nothing = quality.rule_effects(documents(spark, texts).limit(0)).collect()
    assert {tuple(row)[2:] for row in nothing} == {(0, 0)} and len(nothing) == len(expected)


def test_license_phrases_and_notices(spark):
    texts = [
        (1, "See the MIT-License and the Apache license."),
        (2, "Intro\nThis work is licensed under the GNU General Public License, version 3.\nEnd"),
        (3, "Licensed under CC BY-NC 4.0."),
        (4, None),
        (5, "emit license"),
    ]
    found = {r[0]: tuple(r[1:]) for r in licenses.license_report(documents(spark, texts)).collect()}
    assert found[1] == (8, 2, 2, 6, "apache,mit", "apache,mit", 0.0)
    assert found[2] == (14, 1, 8, 8, "gpl", "gpl", 1.0)
    assert found[3][1:6] == (0, None, None, "", "cc-by-nc") and found[4] == (0, 0, None, None, "", "", 0.0)
    assert found[5][1] == 0


def test_other_licenses_are_not_mistaken(spark):
    others = [
        "Licensed under the ISC License", "Released under the GPL license", "Licensed under the same license",
        "Human rights groups said all seats were reserved", "Er fuhr mit dem Rad. Licensed under the ISC License",
    ]
    named = {
        "apache": next(text for label, text in licenses.NOTICES if label == "apache" and len(text) > 400),
        "gpl": licenses._GNU_TERMS.format("program", "General Public License", "3"),
        "lgpl": licenses._GNU_TERMS.format("library", "Lesser General Public License", "3"),
        "mit": "Released under the MIT license",
        "proprietary": "(c) All rights reserved.",
    }
    texts = [*enumerate(others), *((100 + n, f"{prose(80, 30)}\n{text}\n{prose(81, 30)}") for n, text in enumerate(named.values()))]
    found = {row.doc_id: row for row in licenses.license_report(documents(spark, texts)).collect()}
    assert {found[n].labels for n in range(len(others))} == {""}
    for n, label in enumerate(named):
        assert set(found[100 + n].labels.split(",")) - set(found[100 + n].base_labels.split(",")) <= {label} and label in found[100 + n].labels


def test_license_notices_are_found_across_lines(spark):
    mpl = "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed"
    bsd = next(text for label, text in licenses.NOTICES if label == "bsd" and len(text) > 1000)
    texts = [
        (1, mpl),
        (2, prose(40, 50) + "\n(c) 2020 Someone. All rights reserved.\n" + prose(41, 50)),
        (3, prose(42, 300) + "\n" + "\n".join(textwrap.wrap(bsd, 70)) + "\n" + prose(43, 300)),
        (4, "Licensed under the MIT License\nLicensed under CC BY 4.0"),
        (5, "All of them reserved a table."),
    ]
    texts += [(10 + n, "word " * n + "Licensed under the\nApache License, Version 2.0") for n in range(16)]
    found = {r.doc_id: r.labels for r in licenses.license_report(documents(spark, texts)).collect()}
    assert [found[n] for n in range(1, 6)] == ["mpl", "proprietary", "bsd", "cc-by,mit", ""]
    assert {found[10 + n] for n in range(16)} == {"apache"}


def test_longest_site_rule_decides(spark):
    cases = {
        "http://a.example.net/en/1?x": ("net/", "example.net/en/", "allow"),
        "http://EXAMPLE.net/english": (None, "net/", "block"),
        "http://notnet/": (None, None, "allow"),
        "http://example.net": (None, None, "allow"),
        "https://x.org/fr/#a": (None, "org/fr/", "allow"),
        "https://www.cheap-pills.example.com/en/1": (None, None, "block"),
        "http://spamfarm.example/": (None, None, "block"),
        "http://www.onlinecasino.example": (None, None, "block"),
        "http://sports.betting.example/a": (None, None, "block"),
        "http://ad-server.example/a": (None, None, "block"),
        "http://essex-alphabet.example/casino": (None, None, "allow"),
        "no scheme": (None, None, "allow"),
        None: (None, None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    found = {row.page_id: (row.rule, row.verdict) for row in urls.judge_urls(pages).collect()}
    assert [found[n] for n in range(len(cases))] == [case[1:] for case in cases.values()]


def test_secrets_are_redacted_and_numbers_stay(spark):
    # Made-up tokens and account numbers.
    token = [hashlib.sha1(str(n).encode()).hexdigest() for n in range(30)]
    texts = [(n, f'some words token = "{key}" more words') for n, key in enumerate(token)]
    texts += [(100 + n, f"account {4000_0000_0000_0000 + 7919 * n} was used") for n in range(30)] + [(200, None)]
    clean = {r.doc_id: r.text for r in secrets.redact(documents(spark, texts)).collect()}
    assert all(clean[n] == 'some words token = "<secret>" more words' for n in range(30))
    assert all(clean[doc] == text for doc, text in texts[30:])
    assert secrets.secret_report(documents(spark, odd_texts()[:3])).count() == 0


def test_secrets_of_every_written_form_are_found(spark):
    # Made-up secrets: quoted ones to learn from, then the same kind unquoted, short, and of letters only.
    key = [hashlib.sha1(str(n).encode()).hexdigest()[: 20 + n % 20] for n in range(60)]
    texts = [(n, f'password = "{value}" and so on') for n, value in enumerate(key[:50])]
    texts += [(100 + n, f"see invoice {4000_0000_0000_0000 + 7919 * n} or path/to/some/file_{n}_of_many.txt") for n in range(50)]
    forms = {200: "API_KEY={}", 201: "token: {}", 202: 'passwd="{}"', 203: "DB_PASSWORD={}\nUSER=someone"}
    texts += [(doc, form.format(value)) for (doc, form), value in zip(forms.items(), key[50:], strict=False)]
    texts += [(300, 'password = "Xk29fj3kd8"'), (301, "The secret: nobody knows it."), (302, "token ring networks = old")]
    clean = {row.doc_id: row.text for row in secrets.redact(documents(spark, texts)).collect()}
    assert {doc: clean[doc] for doc in forms} == {doc: form.format("<secret>") for doc, form in forms.items()}
    assert clean[300] == 'password = "<secret>"' and clean[301] == texts[-2][1] and clean[302] == texts[-1][1]
    assert all(clean[doc] == text for doc, text in texts[50:100])


def test_article_is_kept_and_its_surroundings_are_not(spark):
    page = (
        '<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy'
        "</div><article><header><h1>Title &amp; more</h1></header><p>First <b>part<br>goes</b> on.<p>Second.</article>"
        '<section id="comments"><p>Nice!</p></section><footer>&copy; us</footer>'
    )
    assert main_text(page) == "Title & more\n\nFirst part goes on.\n\nSecond."
    plain = '<ul><li><a href="a">One</a><li><a href="b">Two</a></ul><div>A long line of prose stands here.</div><p>And one more.</p>'
    assert main_text(plain) == "A long line of prose stands here.\n\nAnd one more."
    pages = spark.createDataFrame([(1, "u", page), (2, None, None)], "page_id long, url string, html string")
    assert [r.n_chars for r in page_texts(pages).orderBy("page_id").collect()] == [len(main_text(page)), 0]


def test_articles_in_unusual_markup():
    story = [f"{prose(60 + n, 30).capitalize()}." for n in range(6)]
    blocks, whole = "".join(f"<p>{text}</p>" for text in story), "\n\n".join(story)
    links = "".join(f'<p><a href="{n}">See part {n}</a></p>' for n in range(3))
    menu = "".join(f'<li><a href="{n}">Topic {n}</a>' for n in range(9))
    pages = {
        f"<ul>{menu}</ul><div>{blocks}</div><article><h2>Next</h2><p>A short teaser.</p></article>": whole,
        f'<form action="/"><div>{menu}</div><div>{blocks}</div><input name="state"></form>': whole,
        f'<p class="notice">We use cookies.{blocks}': whole,
        f'<ul><li class="share">Share this<li>{story[0]}</ul>{blocks}': story[0] + "\n\n" + whole,
        f'<article class="ad-free">{blocks}</article>': whole,
        f"<div>{blocks}{links}{blocks}</div>": "\n\n".join([whole, "See part 0", "See part 1", "See part 2", whole]),
        f'<article>{blocks}<form><label>Your mail</label><input></form></article><article class="comment"><p>{story[0]}</article>': whole,
        f'<div>{blocks}</div><div class="comments">{blocks}{blocks}</div><form><p>Search</form>': whole,
        '<form><label>Name</label><input><label>Password</label><input></form>': "",
        "<p></p>": "",
    }
    for page, text in pages.items():
        assert main_text(page) == text, page[:80]


def test_secrets_are_found_after_a_job_that_observed_metrics(spark):
    seen = Observation("rows_seen")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    # Made-up tokens and account numbers.
    texts = [(n, f'token = "{hashlib.sha1(str(n).encode()).hexdigest()}"') for n in range(20)]
    texts += [(100 + n, f"account {4000_0000_0000_0000 + 7919 * n} was used") for n in range(20)]
    found = secrets.secret_report(documents(spark, texts)).collect()
    assert {r.doc_id for r in found if r.is_secret} == set(range(20))
