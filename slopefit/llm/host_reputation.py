"""Judging urls by curated rules and, where none fits, by the reputation of their host."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopefit.llm.exact_duplicates import lower_ascii
from slopefit.llm.tables import cut

#: Labels under which a country's registry gives out names: ``co.uk`` and ``com.tr`` are suffixes, not domains.
COUNTRY_SUFFIX = r"(^|\.)(ac|co|com|edu|gob|gov|go|mil|ne|net|nom|or|org|sch)\.[a-z]{2}$"
IP_ADDRESS = r"^(\d+\.\d+\.\d+\.\d+|\[.*\])$"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path of a url; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return lower_ascii(host), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as ``struct<size, rule, verdict>``, or null.

    A rule ``host/path`` fits its host and the host's subdomains where the url's path starts with its own.
    """
    fits = []
    for rule, verdict in rules.items():
        name, slash, rest = rule.partition("/")
        there = (host == name) | host.endswith("." + name)
        found = F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(there & path.startswith(slash + rest), found))
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size: int, rule: string, verdict: string>")


def site_name(host: Column) -> Column:
    """The host without login, port and final dot: what its reputation is kept under."""
    return F.regexp_replace(F.regexp_replace(host, r"^.*@|:\d*$", ""), r"\.$", "")


def site_levels(name: Column, suffixes: Collection[str] = ()) -> tuple[Column, Column]:
    """The registered domain and the suffix of a site name.

    The suffix is the longest of ``suffixes`` that fits, of up to three labels; else two labels as in ``co.uk``; else the last label.
    An IP address is its own domain, and all addresses share the suffix ``ip``.
    """
    labels = F.split(name, r"\.")
    last = {n: F.concat_ws(".", F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), F.lit(n))) for n in (1, 2, 3, 4)}
    listed = {n: last[n].isin(*suffixes) if suffixes else F.lit(False) for n in (2, 3)}
    size = F.when(listed[3], 3).when(listed[2] | name.rlike(COUNTRY_SUFFIX), 2).otherwise(1)
    pick = lambda extra: F.when(size == 3, last[3 + extra]).when(size == 2, last[2 + extra]).otherwise(last[1 + extra])
    address = name.rlike(IP_ADDRESS)
    return F.when(address, name).otherwise(pick(1)), F.when(address, "ip").otherwise(pick(0))


def _shrunk(counts: DataFrame, level: str, parent: DataFrame | None, above: str | None) -> DataFrame:
    """Posterior mean of the bad share for each ``level``, with the parent's mean as the prior's mean.

    The prior's strength is the one at which beta-binomial counts would scatter about the parents' means
    as much as the observed ones do (method of moments), between 1 and 10,000 pages.
    """
    if parent is None:
        total = counts.agg((F.coalesce(F.sum("bad"), F.lit(0)) + 1).alias("b"), (F.coalesce(F.sum("pages"), F.lit(0)) + 2).alias("n"))
        joined = counts.crossJoin(total.select((F.col("b") / F.col("n")).alias("prior")))  # one row
    else:
        joined = counts.join(parent.select(above, F.col("mean").alias("prior")), above)
    spread = F.col("prior") * (1 - F.col("prior"))
    # E[(bad - n m)^2] = n m (1 - m) (1 + (n - 1) / (strength + 1))
    extra = F.sum(F.pow(F.col("bad") - F.col("pages") * F.col("prior"), 2) - F.col("pages") * spread)
    most = F.sum(F.col("pages") * (F.col("pages") - 1) * spread)
    strength = joined.agg((most / F.greatest(extra, F.lit(1e-9)) - 1).alias("s")).select(F.greatest(F.lit(1.0), F.least(F.lit(10000.0), F.coalesce("s", F.lit(10000.0)))).alias("strength"))
    post = joined.crossJoin(strength)  # one row
    a = F.col("bad") + F.col("strength") * F.col("prior")
    n = F.col("pages") + F.col("strength")
    mean = a / n
    return post.select(*counts.columns, mean.alias("mean"), F.sqrt(mean * (1 - mean) / (n + 1)).alias("deviation"))


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], worst: float = 0.5, deviations: float = 1.645, suffixes: Collection[str] = ()
) -> DataFrame:
    """``allow`` or ``block`` for every page.

    ``pages`` needs ``page_id`` and ``url``; ``outcomes`` has ``page_id`` and ``bad`` (0 or 1; null is no outcome). Returns one
    row per page: ``page_id, host, path, rule, verdict, bad_share, bad_bound``. The longest fitting rule decides.
    Else the host's share of bad pages does, shrunk towards its registered domain's, which is shrunk
    towards its suffix's, and that towards all pages'. A host is blocked when the share is above ``worst`` even at the
    lower bound, ``deviations`` posterior standard deviations below the mean. Hosts without outcomes have the
    estimate of the nearest level that has some. A url that is null or has no ``://`` has an empty host and
    path, and is allowed unless the empty host is itself known to be bad. Repeated pages are judged each.
    Ports, logins and final dots don't divide a host's reputation. ``suffixes`` adds names under which domains are registered, such as
    those of a public suffix list.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("site", site_name(F.col("host")))
    marks = outcomes.where("bad is not null").groupBy("page_id").agg(F.max("bad").alias("bad"))
    domain, suffix = site_levels(F.col("site"), suffixes)
    levels = urls.select("site").distinct().select("site", domain.alias("domain"), suffix.alias("suffix"))
    marked = urls.join(marks, "page_id").groupBy("site").agg(F.count("*").alias("pages"), F.sum("bad").alias("bad"))
    sites = levels.join(marked, "site", "left").withColumns({"pages": F.coalesce("pages", F.lit(0)), "bad": F.coalesce("bad", F.lit(0))})
    sites = cut(sites, "sites")
    sums = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    # Each level is written once: the next one reads it several times.
    known = cut(_shrunk(sites.groupBy("suffix").agg(*sums), "suffix", None, None), "suffixes")
    known = cut(_shrunk(sites.groupBy("domain", "suffix").agg(*sums), "domain", known, "suffix"), "domains")
    known = _shrunk(sites, "site", known, "domain")
    known = cut(known.select("site", F.col("mean").alias("bad_share"), (F.col("mean") - deviations * F.col("deviation")).alias("bad_bound")), "reputations")
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = urls.join(known, "site").withColumn("fit", rule)
    verdict = F.coalesce("fit.verdict", F.when(F.col("bad_bound") > worst, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"), "bad_share", "bad_bound")
