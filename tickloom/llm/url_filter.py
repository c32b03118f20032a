"""URL filtering with allow and block rules on hosts and paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import ascii_lower
from tickloom.llm.prefix_join import with_prefix_matches
from tickloom.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_PAGE_COLUMNS = ["page_id", "host", "path"]


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)


def _reverse_host_key(host: Column) -> Column:
    """Convert ``www.example.org`` to ``org.example.www.``, so that every parent domain's key is a prefix of it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _prepare_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(
        F.col("host").rlike("^[^/?#]+$") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    deduplicated = valid_rules.groupBy(host.alias("host"), path.alias("path")).agg(
        F.max("verdict").alias("verdict")
    )
    return deduplicated.select(
        _reverse_host_key(F.col("host")).alias("domain"),
        "path",
        F.concat("host", "path").alias("rule"),
        "verdict",
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the winning ``rule`` and its ``verdict`` for each page's ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, is ASCII-lowercased, and includes any
    port. The path follows it, up to a ``?`` or ``#``. ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches
    its host and all subdomains if its path is a prefix of the page's path. The longest rule wins, with ties broken
    by the longer host. If no rule matches, the verdict is ``default``.

    One range join finds all enclosing domains with rules for each reversed host. A second finds the longest matching
    path under each of those. Neither broadcasts the rules nor compares a page with every rule for its host.

    Every input row produces one output row, including duplicates and null ids. A URL that is null or has no ``://``
    has an empty host and path. A null rule path is treated as empty. Rules without a valid host or verdict are
    ignored, and a rule listed with both verdicts blocks. Either table may be empty.
    """
    rules = materialize(_prepare_rules(rules))
    urls = materialize(
        pages.select(
            "page_id",
            ascii_lower(_extract_url_part(1)).alias("host"),
            _extract_url_part(2).alias("path"),
        )
    )
    domains = rules.select(F.col("domain").alias("prefix")).distinct()
    domain_matches = materialize(
        with_prefix_matches(urls, _reverse_host_key(F.col("host")), domains)
    )

    join_key = F.concat("domain", F.lit("/"), "path")
    page_domains = domain_matches.select(
        *_PAGE_COLUMNS, F.posexplode("matches.prefix").alias("depth", "domain")
    )
    rule_matches = with_prefix_matches(
        page_domains,
        join_key,
        rules.select(join_key.alias("prefix"), "rule", "verdict"),
    )
    longest_match = F.try_element_at("matches", F.lit(-1))
    ranked_match = F.struct(
        F.length(longest_match["rule"]),
        "depth",
        longest_match["rule"].alias("rule"),
        longest_match["verdict"].alias("verdict"),
    )
    best_matches = rule_matches.groupBy(*_PAGE_COLUMNS).agg(
        F.max(ranked_match).alias("best"), F.count_if(F.col("depth") == 0).alias("rows")
    )
    matched_pages = best_matches.select(
        *_PAGE_COLUMNS, F.inline(F.array_repeat("best", F.col("rows").cast("int")))
    )

    all_pages = matched_pages.unionByName(
        domain_matches.filter(F.size("matches") == 0).select(*_PAGE_COLUMNS),
        allowMissingColumns=True,
    )
    return all_pages.select(
        *_PAGE_COLUMNS, "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )
