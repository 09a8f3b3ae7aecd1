"""URL filter: site rules, and character language models for what the rules don't decide.

The URLs that rules allow and block train two models of the characters of host and path. Both are
variable-order Markov models with Witten-Bell smoothing: a context that was seen too rarely is
skipped for the next shorter one. The difference of the log-likelihoods per character is compared
with a threshold, which is calibrated on URLs that the models weren't trained on.
All of it is built from DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandworks.llm.tables import Workspace

START, END = "\x02", "\x03"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both are empty without "://"."""
    split = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    part = lambda i: F.coalesce(F.regexp_extract(url, split, i), F.lit(""))
    return F.translate(part(1), upper, upper.lower()), part(2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does.

    A rule is a host and the start of a path, like example.com/en/; it fits its host and all
    subdomains. Of equal rules with different verdicts, block wins.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[1] == "block", r[0])):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | F.endswith(host, F.lit("." + site))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _level(grams: DataFrame, order: int, lower: DataFrame | None, least_seen: int) -> DataFrame:
    """(gram, p, q): probability of a gram's last character behind the others, in either model.

    The tables of grams grow with the URLs, so joins sort both sides: a broadcast would hold them in the driver.
    """
    rows = grams.groupBy(F.right("gram", F.lit(order + 1)).alias("gram")).agg(F.sum("a").alias("a"), F.sum("b").alias("b")).withColumn("context", F.expr(f"left(gram, {order})"))
    # A context has a row for each character that follows it, so no window grows beyond the alphabet.
    context = Window.partitionBy("context")
    rows = rows.withColumns({n + x: f(x).over(context) for x in "ab" for n, f in (("all_", F.sum), ("kinds_", lambda c: F.count(F.when(F.col(c) > 0, 1))))})
    if lower is None:
        rows = rows.withColumns({"low_p": F.lit(1 / 256), "low_q": F.lit(1 / 256)})
    else:
        rows = rows.join(lower.select(F.col("gram").alias("end"), F.col("p").alias("low_p"), F.col("q").alias("low_q")).hint("merge"), F.expr(f"right(gram, {order})") == F.col("end"))
    smooth = lambda x, low: F.when(F.col("all_" + x) >= least_seen, (F.col(x) + F.col("kinds_" + x) * F.col(low)) / (F.col("all_" + x) + F.col("kinds_" + x))).otherwise(F.col(low))
    return rows.select("gram", smooth("a", "low_p").alias("p"), smooth("b", "low_q").alias("q"))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]], order: int = 5, least_seen: int = 2) -> DataFrame:
    """Judge every URL: page_id, host, path, rule (or null), verdict (allow or block), score.

    pages needs page_id and url; other columns are ignored. score is the mean log-likelihood
    difference per character, above 0 if the URL looks more like allowed ones; verdict compares it with
    the calibrated threshold where no rule fits. If the rules allow or block no URL of the table, the
    models say nothing: scores are 0 and URLs without a rule are allowed. Null URLs and those without
    "://" have an empty host and path, which the models judge like any other text.
    """
    space = Workspace(pages.sparkSession)
    host, path = url_parts(F.col("url"))
    urls = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    urls = urls.select("page_id", "host", "path", "found.rule", F.col("found.verdict").alias("ruled"), F.xxhash64("host", "path").alias("text"))
    urls = space.save(urls, "urls")
    # One row for each different text. A look-ahead gives the overlapping grams in one pass.
    padded = F.concat(F.lit(START * order), "host", "path", F.lit(END))
    texts = urls.groupBy("text").agg(F.first("host").alias("host"), F.first("path").alias("path"), F.first("ruled").alias("ruled"), F.count("*").alias("n"))
    texts = texts.select("text", "ruled", "n", F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))"), F.lit(1)).alias("grams"))
    tested = F.pmod(F.col("text"), F.lit(5)) == 0
    count = lambda verdict: F.sum(F.when(~tested & (F.col("ruled") == verdict), F.col("n")).otherwise(0))
    grams = texts.select("text", "ruled", "n", F.explode("grams").alias("gram")).groupBy("gram").agg(count("allow").alias("a"), count("block").alias("b"))
    grams, model = space.save(grams, "url-grams"), None
    for n in range(order + 1):
        model = space.save(_level(grams, n, model, least_seen), "url-model")
    scores = (texts.select("text", F.explode("grams").alias("gram")).join(model.hint("merge"), "gram")
              .groupBy("text").agg(F.avg(F.log("p") - F.log("q")).alias("score")))
    scored = space.save(urls.join(scores.hint("merge"), "text", "left"), "url-scores")
    threshold = _calibrate(scored.where(tested & F.col("ruled").isNotNull()))
    known = threshold is not None
    judged = F.when(F.col("score") >= F.lit(threshold or 0.0), "allow").otherwise("block") if known else F.lit("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", judged).alias("verdict"), F.when(F.lit(known), F.col("score")).otherwise(0.0).alias("score"))


def _calibrate(tested: DataFrame) -> float | None:
    """The threshold with the best mean of the two verdicts' accuracies, over a histogram of scores."""
    cell = F.round(F.greatest(F.lit(-10.0), F.least(F.lit(10.0), F.col("score"))), 2)
    of = lambda verdict: F.sum(F.when(F.col("ruled") == verdict, 1).otherwise(0))
    cells = sorted(tuple(r) for r in tested.groupBy(cell.alias("cell")).agg(of("allow"), of("block")).collect())
    allowed, blocked = (sum(r[i] for r in cells) for i in (1, 2))
    if not allowed or not blocked:
        return None
    best, below_a, below_b = (0.0, 0.0), 0, 0
    for i, (score, a, b) in enumerate(cells):
        before = cells[i - 1][0] if i else score
        best = max(best, ((allowed - below_a) / allowed + below_b / blocked, (score + before) / 2), key=lambda x: x[0])
        below_a, below_b = below_a + a, below_b + b
    return best[1]
