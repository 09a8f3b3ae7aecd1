"""URL filter: parts and rules by hand, smoothing against a plain model, accuracy on unruled URLs."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from strandworks.llm import url_filter as u

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]


def test_parts_and_rules(spark):
    cases = {
        "http://WWW.Example.com/en/1?q#x": ("www.example.com", "/en/1", "www.example.com/en/"), "x://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/"),
        "http://example.com": ("example.com", "", None), "https://notexample.com/en/": ("notexample.com", "/en/", "com/"), "http://b.net?/es/": ("b.net", "", None),
        "a://b.NET/es/x://y": ("b.net", "/es/x://y", "net/es/"), "no host": ("", "", None), None: ("", "", None), "": ("", "", None), "://É.com/É#": ("É.com", "/É", "com/")}
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(cases)], "page_id long, url string")
    got = sorted(u.filter_urls(rows, RULES).collect(), key=lambda r: r.page_id)
    assert [(r.host, r.path, r.rule) for r in got] == list(cases.values())
    assert {r.rule: r.verdict for r in got if r.rule} == dict(RULES)


def test_smoothing(spark):
    texts = {"a": ["\x02\x02ab", "\x02\x02abab", "\x02\x02b"], "b": ["\x02\x02ba"]}
    grams = [(t[i:i + 3], int(x == "a"), int(x == "b")) for x, own in texts.items() for t in own for i in range(len(t) - 2)]
    level = None
    for order in range(3):
        level = u._level(spark.createDataFrame(grams, "gram string, a int, b int"), order, level, 2)

    def p(gram, x, order=2):
        if order < 0:
            return 1 / 256
        own = Counter(g[2 - order:] for g, *n in grams if n["ab".index(x)])
        after = {g: n for g, n in own.items() if g[:order] == gram[2 - order:2]}
        total, low = sum(after.values()), p(gram, x, order - 1)
        return (after.get(gram[2 - order:], 0) + len(after) * low) / (total + len(after)) if total >= 2 else low

    for r in level.collect():
        assert math.isclose(r.p, p(r.gram, "a")) and math.isclose(r.q, p(r.gram, "b"))


def test_held_out_urls(spark):
    """Made-up hosts: the models must tell the two kinds apart where no rule fits."""
    rng = random.Random(1)
    name = lambda kind: "".join(rng.choice(["lorem", "ipsum", "dolor"] if kind else ["casi", "bett", "pill"]) for _ in range(2))
    rows = []
    for i in range(1500):
        kind = rng.random() < 0.6
        rows.append((i, f"http://{name(kind)}.{rng.choice(['good' if kind else 'bad', 'org'])}/{rng.randrange(99)}", kind))
    df = spark.createDataFrame(rows, "page_id long, url string, rule boolean")
    got = {r.page_id: r for r in u.filter_urls(df, [("good/", "allow"), ("bad/", "block")]).collect()}
    open_ = [(got[i].verdict == "allow") == kind for i, _, kind in rows if got[i].rule is None]
    assert len(open_) > 500 and sum(open_) / len(open_) > 0.98
    assert u.filter_urls(df.where(F.lit(False)), RULES).collect() == []


def test_tables_of_grams_are_not_broadcast(spark, capsys):
    grams = spark.createDataFrame([("\x02ab", 1, 0), ("abc", 1, 1), ("bcd", 0, 2)], "gram string, a int, b int")
    lower = u._level(grams, 0, None, 2)
    u._level(grams, 1, lower, 2).explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
