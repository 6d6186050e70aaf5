"""Allow and block pages by address, following redirects and canonical links.

Rules name a host and the beginning of a path.  A blocked site often serves the
same page under other addresses, which no rule names; those addresses redirect
to it, or declare it as their canonical page.  All addresses that such links
connect form a group (a connected component), and a block spreads over the
group's pages that no rule fits.  An allow rule that fits any address of the
group takes precedence over blocks there, and a page's own rule always decides
it.  Linked addresses count whether or not they are among the pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeflow.llm.exchange import quoted
from lifeflow.operators.components import connected_components
from lifeflow.session import work_root

RESULTS = ("host", "path", "rule", "verdict")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Addresses in a page's head that stand for the same page, each as (tag, address).
ALIAS_TAGS = (
    (r"(?i)<link\s[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)"),
    (r"(?i)<meta\s[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)"),
)
#: The address that a page's relative links start from, if it isn't the page's own.
BASE_TAG = (r"(?i)<base\s[^>]*>", ALIAS_TAGS[0][1])
#: (verdict, host, path prefix)
CORPUS_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_key(url: Column) -> Column:
    """One key for an address with or without scheme, fragment and last slash."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.xxhash64(host_of(url), F.regexp_replace(rest, "/$", ""))


def resolved(link: Column, base: Column) -> Column:
    """The whole address that a link stands for on a page at ``base``, or null
    if it is no web address (such as ``mailto:``)."""
    site = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_extract(path_of(base), r"(?s)^.*/", 0)
    return (F.when(link.rlike(r"^[a-zA-Z][a-zA-Z0-9+.-]*://"), link)
            .when(link.rlike(r"^[a-zA-Z][a-zA-Z0-9+.-]*:"), F.lit(None))
            .when(link.startswith("//"), F.concat(F.regexp_extract(base, r"(?s)^.*?:(?=//)", 0), link))
            .when(link.startswith("/"), F.concat(site, link))
            .when(link.startswith("?"), F.concat(site, path_of(base), link))
            .when(link.startswith("#"), F.concat(F.regexp_extract(base, r"(?s)^[^#]*", 0), link))
            .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), link)))


def without_dots(url: Column) -> Column:
    """The address with the steps ``.`` and ``..`` of its path taken."""
    path = path_of(url)
    steps = F.aggregate(
        F.split(path, "/"), F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step))))
    walked = F.concat(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0), F.array_join(steps, "/"),
                      F.when(path.rlike(r"/\.\.?$"), "/").otherwise(""),
                      F.regexp_extract(url, r"(?s)^.*?://[^?#]*(.*)$", 1))
    return F.when(path.contains("/."), walked).otherwise(url)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]], part: int) -> Column:
    """The verdict (part 0) or the text (part 1) of the longest rule that fits."""
    chosen = F.lit(None).cast("string")
    for verdict, site, prefix in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[0] == "allow")):
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(prefix)
        chosen = F.when(fits, (verdict, site + prefix)[part]).otherwise(chosen)
    return chosen


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], id_column: str = "page_id",
                url_column: str = "url", html_column: str = "html", keep: Sequence[str] = ()) -> DataFrame:
    """Judge every page's address.

    Returns the id, the columns in ``keep``, host, path, rule (of the page
    itself, or null) and verdict: that of the page's longest fitting rule, or
    else ``block`` if an address that it is linked with is blocked and none is
    explicitly allowed, or else ``allow``.

    A null address, or one without ``://``, has an empty host and path, fits no
    rule and has no aliases.  Pages without HTML declare no aliases; relative
    ones start from the page's address, or from its ``<base>``.  Repeated rows are judged alike.  An empty table gives an
    empty table.
    """
    work_root(pages.sparkSession)  # components are checkpointed
    url = quoted(url_column).cast("string")
    keep = [c for c in keep if c.lower() not in {id_column.lower(), *RESULTS}]
    has_address = F.coalesce(url.contains("://"), F.lit(False))
    own = pages.select(quoted(id_column).alias("id"), *[quoted(c).alias(f"k{i}") for i, c in enumerate(keep)],
                       host_of(url).alias("host"), path_of(url).alias("path"),
                       F.when(has_address, address_key(url)).alias("address"))
    own = own.select("*", fitting_rule(F.col("host"), F.col("path"), rules, 1).alias("rule"),
                     fitting_rule(F.col("host"), F.col("path"), rules, 0).alias("ruled"))

    html = quoted(html_column).cast("string")
    base, *aliases = [F.regexp_replace(F.regexp_extract(F.regexp_extract(html, tag, 0), address, 1), "&amp;", "&")
                      for tag, address in (BASE_TAG, *ALIAS_TAGS)]
    links = (pages.where(has_address).select(url.alias("url"), base.alias("base"), F.explode(F.array(*aliases)).alias("to"))
             .where("to <> ''")
             .withColumn("base", F.when(F.col("base") != "", resolved(F.col("base"), F.col("url"))))
             .select(address_key(F.col("url")).alias("address"),
                     without_dots(resolved(F.col("to"), F.coalesce("base", "url"))).alias("to"))
             .where("to is not null")
             .select("address", address_key(F.col("to")).alias("target"),
                     fitting_rule(host_of(F.col("to")), path_of(F.col("to")), rules, 0).alias("ruled"))
             .where("address <> target").distinct().checkpoint())
    # A target is linked with itself, so that it is in its group too.
    edges = links.select("address", "target").unionByName(links.select(F.col("target").alias("address"), "target"))
    groups = connected_components(edges, "address", "target")
    ruled = (own.select("address", "ruled").unionByName(links.select(F.col("target").alias("address"), "ruled"))
             .where("ruled is not null and address is not null").distinct())
    spread = (groups.join(ruled, "address").groupBy("component")
              .agg(F.min("ruled").alias("spread")))  # "allow" sorts before "block"
    by_address = groups.join(spread, "component").select("address", "spread")
    judged = own.join(by_address, "address", "left")
    return judged.select(F.col("id").alias(id_column), *[F.col(f"k{i}").alias(c) for i, c in enumerate(keep)],
                         "host", "path", "rule",
                         F.coalesce("ruled", "spread", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge all pages by the corpus's site rules."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), CORPUS_RULES)
