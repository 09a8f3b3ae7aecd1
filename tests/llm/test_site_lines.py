"""Site-relative line frequencies against a plain count."""

from collections import defaultdict

from strandworks.llm.site_lines import drop_site_lines


def expected(rows, share, least):
    pages = defaultdict(set)
    for site, text in rows:
        if site is not None and text is not None:
            pages[site].add(text)
    bad = {}
    for site, texts in pages.items():
        count = defaultdict(int)
        for text in texts:
            for line in {x.strip() for x in text.split("\n")} - {""}:
                count[line] += 1
        bad[site] = {line for line, n in count.items() if n >= least and n > share * len(texts)}
    return [None if t is None else "\n".join(x for x in t.split("\n") if x.strip() not in bad.get(s, ())) for s, t in rows]


def test_drops_what_a_site_repeats(spark):
    rows = [("a", f"own line {i}\n  accept cookies \n\nmore {i % 7}\ntail {i}") for i in range(40)]
    rows += [("b", f"line {i}\naccept cookies" if i == 3 else f"line {i}") for i in range(40)]
    rows += [("c", "one page\nfetched often")] * 30 + [("c", f"text {i}") for i in range(30)]
    rows += [(None, "accept cookies\nx"), ("a", None), ("a", ""), ("a", "accept cookies"), ("d", "single\npage")]
    df = spark.createDataFrame([(i, s, t, "kept", 9) for i, (s, t) in enumerate(rows)],
                               "doc_id long, source string, text string, keys string, dropped_lines int")
    got = sorted(drop_site_lines(df, "source", 0.1, 5).collect(), key=lambda r: r.doc_id)
    assert [r.text for r in got] == expected(rows, 0.1, 5)
    assert got[0].text == "own line 0\n\ntail 0" and got[0].dropped_lines == 2 and got[0]["keys"] == "kept"
    assert got[80].text == "one page\nfetched often"


def test_blank_lines_of_carriage_return_texts_stay(spark):
    rows = [("a", f"own {i}\r\n\r\nshare this\r\n\t\r\nend {i}") for i in range(20)]
    got = drop_site_lines(spark.createDataFrame(rows, "source string, text string"), "source", 0.1, 5).collect()
    assert sorted(r.text for r in got) == sorted(f"own {i}\r\n\r\n\t\r\nend {i}" for i in range(20))


def test_empty_table(spark):
    assert drop_site_lines(spark.createDataFrame([], "source string, text string")).collect() == []
