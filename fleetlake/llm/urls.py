"""Block web addresses by the path templates of their site.

The paths of each host form a tree. Segments that vary, such as numbers and names that are rare
below their parent, become wildcards, and sibling branches in which rejected addresses are about
equally common are judged together. The share of rejected addresses of every branch is smoothed
towards that of its parent, from all addresses down to the domain, the host and its paths, so a
template without labels is judged by what surrounds it. Labels come from a list of rules or from
the caller.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.columns import lower_ascii
from fleetlake.session import materialize

#: Rule (host and path prefix) and its verdict. A rule holds for its host and all subdomains.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
RARE = 0.02  # share of its parent below which a segment is a wildcard
LEAST_URLS = 5  # addresses below which a segment is a wildcard and a branch is not split further
PRIOR = 4.0  # addresses of the parent's share added to each branch
REJECT = 0.8  # smoothed share of blocked addresses from which a template is rejected
MERGE_STEPS = 10  # siblings whose smoothed shares round to the same tenth are judged together
ANY = "?"  # the wildcard, which no path contains
COUNTS = ("urls", "labelled", "blocked")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (in lower case) and path; both empty for a null url or one without ://."""
    part = lambda k: F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", k)
    return lower_ascii(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the address's or a parent of it and whose path it starts with."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        rule_host, _, rest = rule.partition("/")
        found.append(F.when((F.concat(F.lit("."), host).endswith(f".{rule_host}")) & path.startswith(f"/{rest}"), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def smoothed(branch: Callable[[str], Column], parent: Callable[[str], Column]) -> tuple[Column, Column]:
    """Purity, the share of blocked addresses of a branch, and prior, the share it hands on.

    Labels on a few sections say little about the rest, so a branch hands on its own share only as
    far as its addresses are labelled, and for the others what it was handed itself. A branch with
    all addresses of its parent tells nothing new."""
    purity = (branch("blocked") + PRIOR * parent("prior")) / (branch("labelled") + PRIOR)
    known = branch("labelled") / branch("urls")
    whole = branch("urls") == parent("urls")
    return F.when(whole, parent("purity")).otherwise(purity), F.when(whole, parent("prior")).otherwise(known * purity + (1 - known) * parent("prior"))


def host_shares(paths: DataFrame) -> DataFrame:
    """site (a host), purity and prior. An address without a label counts as allowed in the share
    handed on by all addresses together."""
    sums = [F.sum(c).alias(c) for c in COUNTS]
    hosts = paths.groupBy(F.col("host").alias("site")).agg(*sums).withColumn("domain", F.regexp_extract("site", r"[^.]*\.?[^.]*$", 0))
    domains = hosts.groupBy("domain").agg(*sums)
    everything = domains.agg(*sums).withColumn("prior", F.try_divide("blocked", "urls"))  # one row
    everything = everything.select("urls", "prior", ((F.col("blocked") + PRIOR * F.col("prior")) / (F.col("labelled") + PRIOR)).alias("purity"))

    def below(branches: DataFrame, parents: DataFrame, on: str | None) -> DataFrame:
        above = parents.select(*([on] if on else []), *(F.col(c).alias(f"above_{c}") for c in ("urls", "purity", "prior")))
        joined = branches.join(above, on) if on else branches.join(F.broadcast(above))
        purity, prior = smoothed(F.col, lambda c: F.col(f"above_{c}"))
        return joined.select(*branches.columns, purity.alias("purity"), prior.alias("prior"))

    return below(hosts, below(domains, everything, None), "domain").select("site", "purity", "prior")


def grow(paths: DataFrame, level: int) -> DataFrame:
    """``paths`` one level further down the tree: template, purity and prior are those of the
    branch that holds the path's segment number ``level``, and growing tells whether to go on."""
    branch, sums = ["host", "template"], [F.sum(c).alias(c) for c in COUNTS]
    segments = F.split("place", "/")
    paths = paths.withColumn("segment", F.get(segments, F.lit(level)))
    parents = paths.groupBy(*branch).agg(*sums, F.max("purity").alias("purity"), F.max("prior").alias("prior"))
    often = paths.groupBy(*branch, "segment").agg(*sums).where(F.col("urls") >= LEAST_URLS)
    # A branch has at most 1 / RARE segments that are not rare, so its list of children is short.
    often = often.join(parents.select(*branch, F.col("urls").alias("all_urls")), branch).where(F.col("urls") >= RARE * F.col("all_urls"))
    named = often.groupBy(*branch).agg(F.collect_list(F.struct("segment", *COUNTS)).alias("named"))
    parents = parents.join(named, branch, "left").withColumn("named", F.coalesce("named", F.array().cast(named.schema["named"].dataType)))

    def total(children: Column, count: str) -> Column:
        return F.aggregate(children, F.lit(0).cast("long"), lambda n, child: n + child[count])

    rest = F.struct(F.lit(ANY).alias("segment"), *((F.col(c) - total(F.col("named"), c)).alias(c) for c in COUNTS))
    parents = parents.withColumn("children", F.filter(F.concat("named", F.array(rest)), lambda child: child["urls"] > 0))
    step = lambda child: F.round(smoothed(lambda c: child[c], F.col)[0] * MERGE_STEPS)

    def judged(child: Column) -> Column:
        alike = F.filter("children", lambda other: step(other) == step(child))
        purity, prior = smoothed(lambda c: total(alike, c), F.col)
        return F.struct(child["segment"], F.struct(purity.alias("purity"), prior.alias("prior"), child["urls"].alias("urls")))

    children = parents.select(*branch, F.map_from_entries(F.transform("children", judged)).alias("children"))
    name = F.when(F.map_contains_key("children", F.col("segment")), F.col("segment")).otherwise(ANY)
    paths = paths.drop("purity", "prior").join(children, branch).withColumn("name", name).withColumn("child", F.element_at("children", F.col("name")))
    growing = (F.size(segments) > level + 1) & (F.col("child.urls") >= LEAST_URLS)
    return paths.select("host", "place", *COUNTS, F.concat("template", F.lit("/"), "name").alias("template"), "child.purity", "child.prior", growing.alias("growing"))


def path_templates(paths: DataFrame) -> DataFrame:
    """The template and purity of each of ``paths`` (host, place, urls, labelled, blocked).

    The tree grows level by level until no branch has enough addresses to be split."""
    paths = paths.join(host_shares(paths), F.col("host") == F.col("site")).select("host", "place", *COUNTS, F.lit("").alias("template"), "purity", "prior", F.lit(True).alias("growing"))
    grown, level = [materialize(paths, "url-branches")], 1
    while not (growing := grown[-1].where("growing")).isEmpty():
        grown.append(materialize(grow(growing, level), "url-branches"))
        level += 1
    return reduce(DataFrame.unionByName, (g.where("NOT growing") for g in grown)).select("host", "place", "template", "purity")


def judge(pages: DataFrame, rules: dict[str, str] = RULES, blocked: str | None = None) -> DataFrame:
    """page_id, host, path, rule, template, purity and verdict (allow or block) of every row.

    A rule decides the addresses it fits. The others go by their template's smoothed share of
    blocked ones, learned from the addresses with a rule and, if named, the boolean column
    ``blocked`` of ``pages`` (null: no label). A null url has an empty host and path.
    """
    host, path = split_url(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), (F.col(blocked) if blocked else F.lit(None).cast("boolean")).alias("label"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = reduce(lambda e, r: e.when(F.col("rule") == r, rules[r]), rules, F.when(F.lit(False), "")) if rules else F.lit(None).cast("string")
    rows = rows.withColumn("by_rule", by_rule).withColumn("label", F.coalesce("label", F.col("by_rule") == "block"))
    # A segment with a digit is an id, a date or a page number; its ending stays.
    general = lambda s: F.when(s.rlike("[0-9]"), F.concat(F.lit("#"), F.regexp_extract(s, r"\.[a-z]+$", 0))).otherwise(s)
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    # The empty segment at the end keeps a page apart from the pages below it.
    rows = rows.withColumn("place", F.array_join(F.concat(F.array(F.lit("")), F.transform(segments, general), F.array(F.lit(""))), "/"))
    paths = rows.groupBy("host", "place").agg(F.count("*").alias("urls"), F.count("label").alias("labelled"), F.count_if("label").alias("blocked"))
    verdicts = materialize(path_templates(paths), "url-verdicts")
    learned = F.when(F.col("purity") >= REJECT, "block").otherwise("allow")
    return rows.join(verdicts, ["host", "place"], "left").select("page_id", "host", "path", "rule", "template", "purity", F.coalesce("by_rule", learned).alias("verdict"))
