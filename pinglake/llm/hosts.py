"""URL filtering by rules and by the reputation of hosts, learnt from labelled pages.

A host's share of good pages is a beta-binomial posterior.  Its prior comes from the
registered domain, whose prior comes from the suffix, whose prior is the share of good
pages overall; so a host with few labels is judged mostly by what stands above it.  The
strength of the prior at each level is estimated from the spread of the shares there.
A host is blocked only when even an upper bound of its posterior is well below that share.
"""

from __future__ import annotations

import zipfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinglake.llm.common import column, small
from pinglake.session import land

#: A host is blocked when its share of good pages lies below this part of the overall share, by BOUND standard deviations.
WORSE = 0.85
BOUND = 1.645
#: Bounds of a prior's strength, in pages.
STRENGTH = (2.0, 1000.0)
LEVELS = ("suffix", "domain", "host")

Rule = tuple[str, str, str]


def host_of(url: Column) -> Column:
    """What stands after the first ``://``, up to a slash, question mark or hash sign; A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash sign."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule (host, path, verdict) that fits, as ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for own_host, own_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(own_path)
        found = F.when(fits, F.struct(F.lit(own_host + own_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def public_suffixes(spark: SparkSession) -> list[str]:
    """The rules of the public suffix list that comes with the Java runtime, such as ``co.uk``, ``*.ck`` and ``!www.ck``."""
    home = spark.sparkContext._jvm.java.lang.System.getProperty("java.home")
    with zipfile.ZipFile(f"{home}/lib/security/public_suffix_list.dat") as entries:
        lines = b"".join(entries.read(name) for name in entries.namelist()).decode().split("\n")
    return [line[1:] for line in lines if line]  # a mark precedes each rule


def with_levels(hosts: DataFrame, suffixes: list[str]) -> DataFrame:
    """Add ``domain`` (the registered one) and ``suffix`` to distinct ``host``s.

    The longest rule of ``suffixes`` that fits is the suffix; ``*`` stands for any one label,
    and a rule with ``!`` is an exception, whose suffix is one label shorter.  Without a rule
    the last label is the suffix.  A host that is a suffix itself is its own domain.
    """
    def end(labels: Column) -> Column:
        return F.call_function("substring_index", F.col("host"), F.lit("."), -labels)

    def form(rule: Column, exception: bool, labels: Column) -> Column:
        return F.struct(rule.alias("rule"), F.lit(exception).alias("exception"), labels.alias("labels"))

    n = F.col("n")
    each = hosts.select("host", F.explode(F.sequence(F.lit(1), F.size(F.split("host", r"\.")))).alias("n"))
    any_label = F.concat(F.lit("*"), F.substring(end(n), F.instr(end(n), "."), F.length(end(n))))
    forms = F.array(form(end(n), False, n), form(F.when(n > 1, any_label), False, n), form(F.concat(F.lit("!"), end(n)), True, n - 1))
    rules = hosts.sparkSession.range(1).select(F.explode(F.split(F.lit("\n".join(suffixes)), "\n")).alias("rule")).distinct()
    fits = each.select("host", F.inline(forms)).join(F.broadcast(rules), "rule").groupBy("host").agg(F.max(F.struct("exception", "labels"))["labels"].alias("labels"))
    count = F.coalesce("labels", F.lit(1))
    return hosts.join(fits, "host", "left").withColumn("suffix", end(count)).withColumn("domain", end(count + 1)).drop("labels")


def reputations(labelled: DataFrame, suffixes: list[str]) -> tuple[DataFrame, float]:
    """From ``host``, ``good`` (0 or 1): the posterior ``mean`` and ``strength`` of every host,
    domain and suffix (``level``, ``name``), and the share of good pages overall (1 without labels)."""
    counts = land(with_levels(labelled.groupBy("host").agg(F.sum("good").alias("good"), F.count("*").alias("n")), suffixes), "host-counts")
    overall = counts.agg(F.coalesce(F.sum("good") / F.sum("n"), F.lit(1.0))).first()[0]
    above = None
    found = None
    for i, level in enumerate(LEVELS):
        names = list(LEVELS[: i + 1])
        own = counts.groupBy(*names).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
        own = own.withColumn("prior", F.lit(overall)) if above is None else own.join(above, names[:-1])
        own = land(own, f"host-{level}")
        strength = prior_strength(own)
        mean = (F.col("good") + F.col("prior") * strength) / (F.col("n") + strength)
        own = own.withColumn("mean", mean).withColumn("strength", F.col("n") + strength)
        above = own.select(*names, F.col("mean").alias("prior"))
        rows = own.select(F.lit(level).alias("level"), F.col(level).alias("name"), "mean", "strength")
        found = rows if found is None else found.union(rows)
    return land(found, "host-reputations"), overall


def prior_strength(level: DataFrame) -> float:
    """The beta prior's strength by the method of moments: how much more the shares spread
    around their priors than chance alone would have them."""
    share, chance = F.col("good") / F.col("n"), F.col("prior") * (1 - F.col("prior"))
    row = level.where("n > 1").agg(
        F.sum(F.col("n") * F.pow(share - F.col("prior"), 2)).alias("spread"), F.sum(chance).alias("chance"), F.sum(chance * (F.col("n") - 1)).alias("room")
    ).first()
    if not row["room"]:
        return STRENGTH[0]
    between = (row["spread"] - row["chance"]) / row["room"]  # 1 / (strength + 1)
    return min(STRENGTH[1], max(STRENGTH[0], 1 / between - 1)) if between > 0 else STRENGTH[1]


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], page_id: str = "page_id", url: str = "url", suffixes: list[str] | None = None) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``good_share``.

    ``outcomes`` has ``page_id`` and ``good`` (0, 1 or null) for some pages.  A page that a
    rule fits gets the rule's verdict.  Otherwise the nearest known level above it (host,
    domain, suffix, all) is judged.  Urls that are null or have no ``://`` have an empty
    host and path, and are judged like a host of that name.  Repeated pages are judged each;
    if their outcomes differ, the worst counts.  Of rules of equal length the last one given
    wins.  ``suffixes`` are rules of public suffixes; without them, ``public_suffixes``.
    """
    suffixes = public_suffixes(pages.sparkSession) if suffixes is None else suffixes
    split = pages.select(column(page_id).alias("page_id"), host_of(column(url)).alias("host"), path_of(column(url)).alias("path"))
    labels = outcomes.where("page_id is not null and good is not null").groupBy("page_id").agg(F.min("good").alias("good"))
    known, overall = reputations(split.join(labels, "page_id"), suffixes)
    hosts = with_levels(split.select("host").distinct(), suffixes)
    for level in LEVELS:
        own = known.where(F.col("level") == level).select(F.col("name").alias(level), F.struct("mean", "strength").alias(f"of_{level}"))
        hosts = hosts.join(own, level, "left")
    best = F.coalesce("of_host", "of_domain", "of_suffix", F.struct(F.lit(overall).alias("mean"), F.lit(STRENGTH[1]).alias("strength")))
    upper = F.col("best.mean") + BOUND * F.sqrt(F.col("best.mean") * (1 - F.col("best.mean")) / (F.col("best.strength") + 1))
    judged = hosts.select("host", best.alias("best")).select("host", F.col("best.mean").alias("good_share"), F.when(upper < WORSE * overall, "block").otherwise("allow").alias("judged"))
    ruled = split.join(small(land(judged, "host-verdicts")), "host").withColumn("fit", rule_for(F.col("host"), F.col("path"), rules))
    return ruled.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", "judged").alias("verdict"), "good_share")
