"""Accepts or blocks web addresses by rules first and by two character language models otherwise.

One Markov model learns the characters of accepted addresses, one those of rejected ones. Each mixes
contexts of five characters down to none, a longer context counting more the more often it was seen
relative to the variety after it (Witten-Bell smoothing). An address is blocked if the rejected model
explains it better by more than a threshold per character; the threshold is calibrated on the examples.

Examples are the addresses whose host has a listed word (rejected, as are the words themselves) and
those that a rule allows (accepted). Nothing else counts as accepted at first. The models made of these
examples judge every site without a listed word, those that a rule allows too, as it may allow a folder
on any site; second models learn from what the first ones found, and decide. Only where rules allow no
address do all those without a listed word stand in for accepted examples.

Hosts are dealt into folds, those that differ only in their last part into the same one, and an address
is always judged by models that saw no host of its fold, so no label confirms itself. Rules pick by the
ends of hosts and the first folders of paths, which says nothing about the sites behind them; the models
therefore leave out the host's last part and the first folder.

Everything is DataFrame expressions. Runs of characters are counted in a table that grows with the
corpus and is joined by the run. Runs and hosts that hold at least one in ``COMMON`` of all rows are at
most ``COMMON`` many, so they are broadcast; no other has enough rows to burden one task.

Defined results: an address that is null or has no ``://`` has empty host and path; where no host has a
listed word, everything without a rule is allowed; repeated rows get the same verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.texts import saved
from shelfspark.tables import read_table

# (verdict, host, start of the path); a rule holds for the host and its subdomains.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# Words that mark a host as an example of unwanted sites.
REJECTED_WORDS = ("ads", "adult", "bet", "casino", "gambling", "poker", "porn", "sex", "track", "tracker", "viagra", "xxx")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CONTEXT = 5  # characters before the one that is predicted
FOLDS = 5
COMMON = 10_000
START, END = "\x02", "\x03"


def host_and_path(url: Column) -> tuple[Column, Column]:
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, part), F.lit("")) for part in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def rule_for(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest fitting rule as text, and its verdict; both null where none fits."""
    text = verdict = F.lit(None).cast("string")
    for kind, domain, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[1])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        text, verdict = F.when(fits, domain + start).otherwise(text), F.when(fits, kind).otherwise(verdict)
    return text, verdict


def judged_parts(host: Column, path: Column) -> tuple[Column, Column]:
    """What the models read: the host without its last part and the path without its first folder."""
    return F.regexp_replace(host, r"\.[^.]*$", ""), F.regexp_replace(path, r"^/[^/]*(?=/)", "")


def runs(addresses: DataFrame) -> DataFrame:
    """``addresses`` (name and more) with one row for each character of the name: the ``run`` that ends with it."""
    characters = F.split(F.concat(F.lit(START * CONTEXT), "name", F.lit(END)), "")
    listed = addresses.withColumn("characters", characters).drop("name")
    ends = F.sequence(F.lit(CONTEXT), F.size("characters") - 1)
    run = F.transform(ends, lambda end: F.concat(*[F.get("characters", end - back) for back in range(CONTEXT, -1, -1)]))
    return listed.withColumn("run", F.explode(run)).drop("characters")


def log_ratios(counts: DataFrame) -> DataFrame:
    """(fold, run, ratio): how much likelier the accepted model finds a run's last character, as a logarithm.

    ``counts`` has (fold, run, good, bad), the occurrences in examples that the fold's models may learn
    from; runs without any get their ratio from shorter contexts. A key of these joins and windows has at
    most one row for each character of the alphabet, however often its runs occur.
    """
    kinds = ("good", "bad")
    endings = F.transform(F.sequence(F.lit(1), F.lit(CONTEXT + 1)), lambda size: F.struct(size.alias("size"), F.right("run", size).alias("run")))
    levels = counts.select("fold", *kinds, F.inline(endings)).groupBy("fold", "size", "run").agg(*[F.sum(n).alias(n) for n in kinds])
    after = Window.partitionBy("fold", "size", F.expr("left(run, size - 1)"))
    levels = levels.withColumn("letters", F.count("*").over(after))
    levels = levels.withColumns({f"{n}_all": F.sum(n).over(after) for n in kinds} | {f"{n}_next": F.count_if(F.col(n) > 0).over(after) for n in kinds})
    levels = saved(levels)

    def chance(n: str, shorter: Column) -> Column:
        return F.coalesce(F.try_divide(F.col(n) + F.col(f"{n}_next") * shorter, F.col(f"{n}_all") + F.col(f"{n}_next")), shorter)

    # Without any context, each character counts once more, so that those no example has keep a chance.
    model = levels.where("size = 1").select("fold", "run", *[((F.col(n) + 1) / (F.col(f"{n}_all") + F.col("letters"))).alias(n) for n in kinds])
    for size in range(2, CONTEXT + 2):
        shorter = model.select("fold", F.col("run").alias("ending"), *[F.col(n).alias(f"{n}_shorter") for n in kinds])
        level = levels.where(F.col("size") == size).withColumn("ending", F.right("run", F.lit(size - 1))).join(shorter, ["fold", "ending"])
        model = level.select("fold", "run", *[chance(n, F.col(f"{n}_shorter")).alias(n) for n in kinds])
    return model.select("fold", "run", (F.log("good") - F.log("bad")).alias("ratio"))


def with_values(rows: DataFrame, values: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined with their key's row of ``values``, whose column n says how many rows have that key.

    The keys of at least one in ``COMMON`` rows are broadcast, so that no key's rows meet in one task.
    """
    least = (values.agg(F.sum("n")).first()[0] or 0) / COMMON
    common, rare = F.broadcast(values.where(F.col("n") >= least).drop("n")), values.where(F.col("n") < least).drop("n")
    return rows.join(common, keys).unionByName(rows.join(common, keys, "left_anti").join(rare, keys))


def scores(addresses: DataFrame, examples: DataFrame, words=REJECTED_WORDS) -> DataFrame:
    """(address, score): mean log ratio per character of each address, by models that saw no host of its fold.

    ``addresses`` has (address, fold, name), ``examples`` (address, rejected).
    """
    spark = addresses.sparkSession
    listed = runs(spark.createDataFrame([(word,) for word in words], "name string")).select("run", F.lit(-1).alias("fold"), F.lit(True).alias("rejected"))
    known = addresses.join(examples, "address", "left").select("fold", "name", "rejected")
    seen = runs(known).select("run", "fold", "rejected").union(listed).groupBy("run", "fold")
    seen = seen.agg(F.count("*").alias("n"), F.count_if(~F.col("rejected")).alias("good"), F.count_if("rejected").alias("bad"))
    each = seen.withColumnRenamed("fold", "own").withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1))))
    others = [F.sum(F.when(F.col("own") != F.col("fold"), F.col(n)).otherwise(0)).alias(n) for n in ("good", "bad")]
    counts = each.groupBy("fold", "run").agg(*others, F.sum(F.when(F.col("own") == F.col("fold"), F.col("n")).otherwise(0)).alias("n"))
    counts = saved(counts)
    ratios = saved(log_ratios(counts.drop("n")).join(counts.where("n > 0").select("fold", "run", "n"), ["fold", "run"]))
    found = with_values(runs(addresses), ratios, ["fold", "run"])
    return found.groupBy("address").agg(F.avg("ratio").alias("score"))


def threshold(scored: DataFrame) -> float | None:
    """The score below which addresses are blocked: halfway between what 95% of accepted examples reach and 95% of rejected ones stay below.

    So a few wrong examples don't move it. Without accepted examples it is 0, where both models explain
    an address alike; without rejected ones there is none.
    """
    score, rejected = F.col("score"), F.col("rejected")
    good, bad = scored.agg(F.percentile_approx(F.when(~rejected, score), 0.05), F.percentile_approx(F.when(rejected, score), 0.95)).first()
    return None if bad is None else 0.0 if good is None else (good + bad) / 2


def url_verdicts(pages: DataFrame, rules=RULES, rejected_words=REJECTED_WORDS) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every page; score is null where a rule decides."""
    host, path = host_and_path(F.col("url").cast("string"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, by_rule = rule_for(F.col("host"), F.col("path"), rules)
    parts = parts.withColumns({"rule": rule, "by_rule": by_rule})
    listed = F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, rejected_words)))
    site, rest = judged_parts(F.col("host"), F.col("path"))
    fold = F.pmod(F.xxhash64(site), F.lit(FOLDS)).cast("int")
    addresses = parts.where("host != ''").select("host", "path", "by_rule").distinct().withColumns({"listed": listed, "name": F.concat(site, rest), "fold": fold})
    addresses = saved(addresses.withColumn("address", F.monotonically_increasing_id()))
    names = addresses.select("address", "fold", "name")
    allowed = F.col("by_rule") == "allow"
    if addresses.where(allowed & ~F.col("listed")).isEmpty():
        allowed = F.lit(True)
    sure = addresses.where(F.col("listed") | allowed).select("address", F.col("listed").alias("rejected"))
    first = saved(scores(names, sure, rejected_words))
    limit = F.lit(threshold(first.join(sure, "address"))).cast("double")
    # A site is of one kind, so its addresses get one label, by their mean score.
    sites = addresses.join(first, "address").groupBy("host").agg((F.avg("score") < limit).alias("below"), F.count("*").alias("n"))
    rejected = F.col("listed") | F.coalesce("below", F.lit(False))
    examples = saved(with_values(addresses, saved(sites), ["host"]).select("address", rejected.alias("rejected")))
    final = saved(scores(names, examples, rejected_words))
    limit = threshold(final.join(examples, "address"))
    decided = addresses.where("by_rule is null").join(final, "address").select("host", "path", "score")
    verdict = F.coalesce("by_rule", F.when(F.col("score") < F.lit(limit).cast("double"), "block").otherwise("allow"))
    return parts.join(decided, ["host", "path"], "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def query_url_filter(spark: SparkSession, root: str) -> DataFrame:
    """Judge the addresses of all stored pages."""
    return url_verdicts(read_table(spark, root, "pages"))
