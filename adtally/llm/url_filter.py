"""Filter URLs with allow and block rules, and propagate blocks to URL aliases.

Redirects and canonical links indicate that two URLs serve the same page. Their connected components form alias groups,
and a block on any member propagates to every member that matches no rule. An explicitly allowed URL stays allowed.
"""

import re
import string
from collections.abc import Iterator, Sequence
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm import markup
from adtally.llm.components import connected_components
from adtally.llm.frames import join_salted, materialize
from adtally.llm.words import chunks
from adtally.scaling.joins import Lookup, join_lookup

_LINKS_SCHEMA = pa.schema({"url": "string", "target": "string"})
_REFRESH_TARGET_PATTERN = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)""", re.IGNORECASE
)
# In an attribute, a character reference requires its semicolon: "&copy=1" is a query parameter.
_CHAR_REF_PATTERN = re.compile(r"&#?\w+;")


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from ``(verdict, host, path)`` tuples."""
    schema = pa.schema({"verdict": "string", "host": "string", "path": "string"})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, rule)) for rule in rules], schema)
    )


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column | str) -> Column:
    """Extract the path, excluding the query string and fragment. Empty if absent."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign each page the verdict of the longest rule matching its URL, falling back to its aliases.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. A rule matches URLs on its host or any subdomain
    by path prefix. Allow rules win ties in length, and rules containing nulls are ignored. Aliases come from the pages'
    canonical links and meta refresh tags, and from ``redirects`` with ``url`` and ``target``.

    Returns one row per input row, including null and duplicate ids, with ``page_id``, ``host``, ``path``, ``rule``,
    ``verdict`` and ``blocked_alias`` (the URL a block was inherited from, if any). A URL that is null or lacks ``://``
    has an empty host and path and is allowed. Null HTML has no links, other columns are ignored, and empty input
    produces an empty result.
    """
    links = extract_page_links(pages)
    links = materialize(
        links if redirects is None else links.union(redirects.select("url", "target")),
        "url-links",
    )
    components = connected_components(
        links.select(_normalize_url("url"), _normalize_url("target"))
    ).toDF("address", "class")

    urls = (
        pages.select("url")
        .union(links.select(F.explode(F.array("url", "target"))))
        .distinct()
    )
    urls = materialize(
        _match_rules(materialize(urls, "urls"), rules).withColumn(
            "address", _normalize_url("url")
        ),
        "ruled-urls",
    )
    aliases = materialize(
        join_salted(urls, components, ["address"], ["url"]), "aliases"
    )
    blocked = (
        aliases.filter("verdict = 'block'")
        .groupBy("class")
        .agg(F.min("url").alias("blocked_alias"))
    )
    inherited_blocks = join_salted(
        aliases.filter("rule IS NULL"), blocked, ["class"], ["url"]
    )

    verdicts = urls.filter("rule IS NOT NULL").select("url", "rule", "verdict")
    verdicts = verdicts.unionByName(
        inherited_blocks.selectExpr("url", "'block' AS verdict", "blocked_alias"), True
    )
    joined = join_salted(
        pages.select("page_id", "url"), verdicts, ["url"], ["page_id"], "left"
    )
    url_parts = [url_host("url").alias("host"), url_path("url").alias("path")]
    return joined.select(
        "page_id", *url_parts, "rule", "verdict", "blocked_alias"
    ).fillna({"verdict": "allow"})


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return ``url`` and ``target`` for each page's first canonical link before the body and first meta refresh tag."""

    def extract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, "html"):
                links = [
                    {"url": page["url"], "target": target}
                    for page in chunk.to_pylist()
                    for target in _iter_link_targets(**page)
                ]
                yield pa.RecordBatch.from_pylist(links, _LINKS_SCHEMA)

    candidates = pages.filter(
        F.col("url").isNotNull() & F.col("html").rlike("(?i)canonical|refresh")
    )
    return candidates.select("url", "html").mapInArrow(
        extract_links, "url string, target string"
    )


def _iter_link_targets(url: str, html: str) -> Iterator[str]:
    targets_by_tag: dict[str, str] = {}
    in_body = False
    for _, tag, is_closing, raw_attrs in markup.iter_tags(html):
        in_body = in_body or tag == "body"
        if is_closing or tag not in ("base", "link", "meta"):
            continue
        attrs = markup.parse_attributes(
            _CHAR_REF_PATTERN.sub(
                lambda match: markup.decode_entities(match[0]), raw_attrs
            )
        )
        is_canonical = (
            not in_body and "canonical" in attrs.get("rel", "").lower().split()
        )
        if "href" in attrs and (tag == "base" or is_canonical):
            targets_by_tag.setdefault(tag, attrs["href"])
        elif tag == "meta" and attrs.get("http-equiv", "").lower() == "refresh":
            if refresh_match := _REFRESH_TARGET_PATTERN.match(attrs.get("content", "")):
                targets_by_tag.setdefault(tag, refresh_match[1])
    base_href = targets_by_tag.pop("base", "")
    for target in targets_by_tag.values():
        try:
            yield urljoin(urljoin(url, base_href), target.strip())
        except ValueError:
            continue


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``verdict`` to distinct URLs, looking up only the hosts and prefix lengths used by the rules."""
    rules = rules.select(
        _ascii_lower("host").alias("domain"), F.col("path").alias("prefix"), "verdict"
    ).dropna()
    max_depth, n_invalid = rules.agg(
        F.max(_count_host_labels("domain")),
        F.count_if(~F.col("verdict").isin("allow", "block")),
    ).first()
    if n_invalid:
        raise ValueError("a rule's verdict is either allow or block")
    verdicts = Lookup.of_query(
        rules.groupBy("domain", "prefix").agg(F.min("verdict").alias("verdict"))
    )
    lengths = Lookup.of_query(
        verdicts.table.groupBy("domain").agg(
            F.collect_set(F.length("prefix")).alias("lengths")
        )
    )

    url_parts = urls.select(
        "url", url_host("url").alias("host"), url_path("url").alias("path")
    )
    domains = url_parts.withColumn(
        "labels",
        F.explode(
            F.sequence(
                F.lit(1), F.least(_count_host_labels("host"), F.lit(max_depth or 1))
            )
        ),
    )
    domains = domains.selectExpr(
        "url", "path", "substring_index(host, '.', -labels) AS domain"
    )
    prefixes = join_lookup(domains, lengths, ["domain"], spread_by=["url"]).withColumn(
        "length", F.explode("lengths")
    )
    prefixes = prefixes.selectExpr("url", "domain", "left(path, length) AS prefix")
    matches = join_lookup(prefixes, verdicts, ["domain", "prefix"], spread_by=["url"])

    rule = F.concat("domain", "prefix")
    best_rule = F.max(
        F.struct(
            F.length(rule), F.col("verdict") == "allow", rule.alias("rule"), "verdict"
        )
    )
    best_matches = (
        matches.groupBy("url")
        .agg(best_rule.alias("best"))
        .select("url", "best.rule", "best.verdict")
    )
    return urls.join(best_matches, "url", "left")


def _normalize_url(url: str) -> Column:
    """Normalize a URL to its host, path and query, dropping the scheme and fragment. Null if it has no host."""
    host, path, query = (
        url_host(url),
        url_path(url),
        F.regexp_extract(url, r"://[^?#]*(\?[^#]*)", 1),
    )
    return F.when(
        host != "", F.concat(host, F.when(path == "", "/").otherwise(path), query)
    )


def _count_host_labels(host: str) -> Column:
    return F.regexp_count(host, F.lit(r"\.")) + 1


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
