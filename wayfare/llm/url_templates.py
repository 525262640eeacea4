"""URL filtering by path templates, in DataFrame operations only.

The paths of each host form a tree. Segments that vary from page to page become
wildcards: numbers and hashes by their form, others where a branch has many children and
the child is rare among them. Branches that differ in one segment and have similar
shares of blocked pages among their labelled ones are merged. A template is then blocked
if the smoothed share of blocked pages is at least one half.

Fixed rules come first: they decide the urls they fit, and the urls they decide are the
labels that the templates learn from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wayfare.session import cut_lineage

# Verdict, host and path of each rule.
RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/"))

MANY_CHILDREN = 20
RARE_SHARE = 0.05
PRIOR_BLOCKED, PRIOR_ALLOWED = 1.0, 3.0
SIMILAR_Z = 2.0
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, in small letters; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple) -> Column:
    """The longest rule that fits, as a struct of ``verdict`` and ``rule``; null if none does.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule_host + rule_path).alias("rule"))
                       ).otherwise(found)
    return found


def segment_shape(segment: Column) -> Column:
    """A path segment with numbers, hashes and long ids replaced by their kind; a file ending stays."""
    name = F.regexp_extract(segment, r"^(.*?)(\.[A-Za-z]{1,5})?$", 1)
    ending = F.regexp_extract(segment, r"^(.*?)(\.[A-Za-z]{1,5})?$", 2)
    kind = (F.when(name.rlike("^[0-9]+$"), "{number}").when(name.rlike("^[0-9-]{6,}$"), "{date}")
            .when(name.rlike("^[0-9a-fA-F-]{8,}$") & name.rlike("[0-9]"), "{hash}")
            .when((F.length(name) >= 16) & name.rlike("[0-9]"), "{id}").otherwise(name))
    return F.concat(kind, ending)


def _grow_tree(paths: DataFrame) -> DataFrame:
    """``paths (host, shapes, n, ...)``, all different, with a ``template``, level by level from the root.

    A branch with too few paths for a wildcard keeps the rest of them as they are, so the
    tree ends where branches get thin, however long single paths are.
    """
    growing, grown, level = paths.withColumn("template", F.array().cast("array<string>")), [], 0
    while not grown or not growing.isEmpty():
        here = growing.withColumn("segment", F.coalesce(F.get("shapes", F.lit(level)), F.lit("")))
        children = here.groupBy("host", "template", "segment").agg(F.sum("n").alias("own"), F.count("*").alias("paths"))
        parents = children.groupBy("host", "template").agg(F.count("*").alias("children"), F.sum("own").alias("all"),
                                                           (F.sum("paths") < MANY_CHILDREN).alias("thin"))
        general = (children.join(parents, ["host", "template"])
                   .select("host", "template", "segment", "thin",
                           F.when((F.col("children") >= MANY_CHILDREN) & (F.col("own") < RARE_SHARE * F.col("all"))
                                  & (F.col("segment") != ""), "*").otherwise(F.col("segment")).alias("general")))
        ended = F.size("shapes") <= level
        rest = F.slice("shapes", F.lit(level + 1), F.greatest(F.size("shapes"), F.lit(1)))
        added = F.when(F.col("thin"), rest).when(ended, F.array().cast("array<string>")).otherwise(F.array("general"))
        step = cut_lineage(here.join(general, ["host", "template", "segment"])
                           .select(*paths.columns, F.concat("template", added).alias("template"),
                                   (ended | F.col("thin")).alias("done")))
        grown.append(step.where("done").drop("done"))
        growing, level = step.where("not done").drop("done"), level + 1
    return reduce(DataFrame.union, grown)


def _judge(templates: DataFrame) -> DataFrame:
    """``templates (host, template, blocked, allowed)`` with the ``block_share`` of its merged branches."""
    fixed = F.filter(F.sequence(F.lit(1), F.greatest(F.size("template"), F.lit(1))),
                     lambda i: ~F.coalesce(F.try_element_at("template", i), F.lit("*")).rlike(r"^(\*|\{)"))
    fork = F.coalesce(F.array_max(fixed), F.lit(0))
    branch = F.transform("template", lambda part, i: F.when(i + 1 == F.col("fork"), "?").otherwise(part))
    labelled = F.col("blocked") + F.col("allowed")
    known = (templates.where(labelled > 0).withColumn("fork", fork).withColumn("branch", branch)
             .withColumns({"rate": F.col("blocked") / labelled, "labelled": labelled}))
    side = Window.partitionBy("host", "branch").orderBy("rate", "template")
    pooled = (F.col("blocked") + F.lag("blocked").over(side)) / (F.col("labelled") + F.lag("labelled").over(side))
    error = F.sqrt(F.greatest(pooled * (1 - pooled), F.lit(1e-9))
                   * (1 / F.col("labelled") + 1 / F.lag("labelled").over(side)))
    apart = F.coalesce((F.col("rate") - F.lag("rate").over(side)) / error > SIMILAR_Z, F.lit(False))
    runs = known.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(side))
    merged = Window.partitionBy("host", "branch", "run")
    blocked, allowed = F.sum("blocked").over(merged), F.sum("allowed").over(merged)
    share = (blocked + PRIOR_BLOCKED) / (blocked + allowed + PRIOR_BLOCKED + PRIOR_ALLOWED)
    return runs.select("host", "template", share.alias("block_share"))


def filter_urls(pages: DataFrame, rules: tuple = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """A verdict on every url.

    One row per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` (the one that
    decided, else null), ``verdict`` (``allow`` or ``block``), ``template`` and
    ``block_share``. A null url, or one without ``://``, has an empty host and path and is
    allowed; so is a template without labelled pages. Repeated rows and null ids are judged like any others; other columns are
    not read. ``rules`` become part of the query plan, so they should number hundreds at most.
    """
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    urls = (pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
            .withColumn("by_rule", longest_rule(F.col("host"), F.col("path"), rules))
            .withColumn("shapes", F.transform(F.filter(F.split("path", "/"), lambda s: s != ""), segment_shape)))
    verdict = F.col("by_rule.verdict")
    paths = urls.groupBy("host", "shapes").agg(F.count("*").alias("n"), F.count_if(verdict == "block").alias("blocked"),
                                               F.count_if(verdict == "allow").alias("allowed"))
    tree = _grow_tree(cut_lineage(paths))
    templates = tree.groupBy("host", "template").agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed"))
    judged = tree.select("host", "shapes", "template").join(_judge(templates), ["host", "template"], "left")
    share = F.coalesce("block_share", F.lit(PRIOR_BLOCKED / (PRIOR_BLOCKED + PRIOR_ALLOWED)))
    return (urls.join(judged, ["host", "shapes"])
            .select("page_id", "host", "path", "by_rule.rule",
                    F.coalesce(verdict, F.when(share >= 0.5, "block").otherwise("allow")).alias("verdict"),
                    F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), share.alias("block_share")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every url of the ``pages`` table."""
    return filter_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))


PAGE_VERDICTS_BY_RULE_SQL = r"""
WITH split AS (
    SELECT page_id, coalesce(regexp_extract(url, '://([^/?#]*)', 1), '') AS raw_host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages),
urls AS (
    SELECT page_id, translate(raw_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, path
    FROM split),
rules (verdict, rule_host, rule_path) AS (VALUES
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
fits AS (
    SELECT page_id, arg_max({'rule': rule_host || rule_path, 'verdict': verdict}, length(rule_host || rule_path)) AS best
    FROM urls JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
    GROUP BY page_id)
SELECT page_id, host, path, best.rule AS rule, best.verdict AS verdict
FROM urls LEFT JOIN fits USING (page_id)
"""
