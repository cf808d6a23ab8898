"""Allow or block pages by rules on their URLs, and by the link graph where no rule fits.

Only built-in functions are used.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    translate,
    when,
)

from gridtally.llm.groups import join_annotations
from gridtally.llm.link_graph import propagate_trust

ALLOW, BLOCK = "allow", "block"

# Words that mark a host name as one of gambling, pornography, drug spam or advertising.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """A verdict on the paths that start with `path`, on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, with A to Z lower-cased; else empty."""
    return _lower_ascii(coalesce(regexp_extract(url, _HOST_AND_PATH, 1), lit("")))


def extract_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`; empty for a URL that is null or has no `://`."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    *,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    more_seeds: DataFrame | None = None,
    min_distrust: float = 0.05,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Judge every page. Adds `host`, `path`, `rule`, `verdict`, `trust` and `distrust`.

    The longest rule that fits decides; of equally long ones, one that blocks. Where none fits, a
    page is blocked if its host's distrust is at least `min_distrust` and no less than its trust.

    Both scores spread over the pages' links from seed hosts. A host is a blocked seed if its name
    holds one of `blocked_words`, and otherwise a seed of the kind that the rules give to most of
    its pages. Long lists of hosts go in `more_seeds`, with the columns `host` and `trusted`.

    A URL that is null or has no `://` has an empty host and path, and is allowed. Null HTML has no
    links. Repeated rows are judged alike, and their links count once.
    """
    url = col(url_column)
    host, path = extract_host(url), extract_path(url)
    seeds = _build_seed_hosts(
        pages.select(host.alias("host"), path.alias("path")), rules, blocked_words
    )
    if more_seeds is not None:
        seeds = seeds.unionByName(more_seeds.select("host", "trusted"))
    scores = propagate_trust(extract_host_links(pages, url_column, html_column), seeds)

    located = pages.withColumns({"host": host, "path": path})
    scored, score = join_annotations(located, scores, {"host": col("host")})
    trust, distrust = (
        coalesce(col(score)[name], lit(0.0)) for name in ("trust", "distrust")
    )
    by_links = when((distrust >= min_distrust) & (distrust >= trust), BLOCK).otherwise(
        ALLOW
    )
    rule = _match_longest_rule(rules)
    results = {
        "rule": rule["name"],
        "verdict": coalesce(rule["verdict"], by_links),
        "trust": trust,
        "distrust": distrust,
    }
    return scored.withColumns(results).drop(score)


def extract_host_links(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """The `source` and `target` host of the hyperlinks that name a host."""
    targets = array_distinct(regexp_extract_all(html_column, lit(_LINKED_HOST), 1))
    return (
        pages.select(
            extract_host(col(url_column)).alias("source"),
            explode(targets).alias("target"),
        )
        .filter(col("source") != "")
        .withColumn("target", _lower_ascii(col("target")))
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """The name and verdict of the rule that decides on the columns `host` and `path`, or null."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is {ALLOW} or {BLOCK}.")
    dotted_host = concat(lit("."), "host")
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict == ALLOW)
    )
    outcomes = [
        when(
            dotted_host.endswith(f".{host}") & col("path").startswith(path),
            struct(lit(host + path).alias("name"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in ranked
    ]
    return coalesce(*outcomes, lit(None).cast("struct<name: string, verdict: string>"))


def _build_seed_hosts(
    located: DataFrame, rules: Sequence[Rule], blocked_words: Sequence[str]
) -> DataFrame:
    verdict = _match_longest_rule(rules)["verdict"]
    most = [
        (2 * count_if(verdict == kind) > count("*")).alias(kind)
        for kind in (ALLOW, BLOCK)
    ]
    hosts = located.filter(col("host") != "").groupBy("host").agg(*most)
    words = lit(list(blocked_words)).cast("array<string>")
    blocked = col(BLOCK) | arrays_overlap(split("host", "[^a-z]+"), words)
    return hosts.filter(blocked | col(ALLOW)).select(
        "host", (~blocked).alias("trusted")
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
