"""URL-based allow and block filtering of pages, in pure Spark SQL.

Rules and blocklisted URLs are keyed into one lookup table, and each page generates a few candidate join keys.
A blocked Bloom filter (Putze et al. 2007) drops most candidates on the map side. Only the possible hits are
shuffled to an exact hash join, which removes the false positives.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    flatten,
    greatest,
    least,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    startswith,
    struct,
    transform,
    translate,
    when,
)

from voxcohort.llm.bloom import BlockedBloomFilter
from voxcohort.llm.tables import join_results, join_skewed, row_key
from voxcohort.runtime import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_REGEX = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_REGEX = r"^(utm_[a-z]+|gclid|fbclid|ref)(=|$)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form; empty if there is no ``://``.

    Drops the scheme, user info, default port, ``www.``, repeated and trailing slashes, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"^([^@]*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = regexp_replace(url_path(url), r"/(?=/|\z)", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_REGEX),
    )
    return concat_ws(
        "?",
        concat(host, path),
        nullif(array_join(sort_array(parameters), "&"), lit("")),
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    id_col: str = "page_id",
) -> DataFrame:
    """Add ``host``, ``path``, the winning ``rule`` and the ``verdict`` (allow or block) based on each row's ``url``.

    A row of ``rules`` (``host``, ``path``, ``verdict``) matches its host and all subdomains when its path is a prefix
    of the URL's path. The longest rule wins; ties go to the longer host, then to block. If no rule matches, a page is
    blocked when its canonical URL equals that of a ``url`` in ``blocklist``, and allowed otherwise. A null URL or one
    without ``://`` has an empty host and is allowed. Entries without a host are ignored, a null path is treated as
    empty, and any verdict other than block allows. Entries are deduplicated. Each row is evaluated on its own full
    URL, regardless of its id. Existing columns with the output names are replaced. With no entries, all pages are
    allowed. Empty input gives empty output.
    """
    lookup = materialize(_build_rule_lookup(rules, blocklist))
    count, max_labels, max_depth = (
        value or 0
        for value in lookup.agg(F.count("*"), F.max("labels"), F.max("depth")).first()
    )
    url, key = col("url"), row_key(id_col, "url")
    parsed = pages.select(
        key.alias("key"), url, url_host(url).alias("host"), url_path(url).alias("path")
    )
    join_keys = (
        _candidate_rule_keys(max_labels, max_depth)
        if blocklist is None
        else array_append(
            _candidate_rule_keys(max_labels, max_depth), _listed_url_key(url)
        )
    )
    probes = parsed.select("key", "path", explode_outer(join_keys).alias("entry"))
    candidates = materialize(
        BlockedBloomFilter.of(lookup, "entry", count).possible_hits(probes, "entry")
    )
    matches = join_skewed(candidates, lookup, "entry", spread_by="key").where(
        startswith("path", "prefix")
    )
    best_match = F.max(struct(length("rule"), -length("prefix"), "blocks", "rule"))
    decisions = matches.groupBy("key").agg(
        best_match["rule"].alias("rule"), best_match["blocks"].alias("verdict")
    )
    verdict = when(col("verdict"), BLOCK).otherwise(ALLOW)
    return join_results(pages, key, decisions).withColumns(
        {"host": url_host(url), "path": url_path(url), "verdict": verdict}
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_REGEX, group)


def _count_occurrences(text: Column, char: str) -> Column:
    return length(text) - length(replace(text, lit(char)))


def _rule_key(host: Column, n_labels: Column, path: Column, depth: Column) -> Column:
    """Build a join key from the host's last ``n_labels`` labels and the path before its ``depth``-th slash."""
    domain = call_function("substring_index", host, lit("."), -n_labels)
    return concat(domain, call_function("substring_index", path, lit("/"), depth))


def _candidate_rule_keys(max_labels: int, max_depth: int) -> Column:
    """Return the join keys of all rules that could match a page, bounded by the rules' maximum labels and depth."""
    host, path = col("host"), col("path")

    def bounded_sequence(limit: int, count: Column) -> Column:
        return sequence(lit(1), greatest(lit(1), least(lit(limit), count)))

    def build_domain_keys(n_labels: Column) -> Column:
        return transform(
            bounded_sequence(max_depth, _count_occurrences(path, "/")),
            lambda depth: _rule_key(host, n_labels, path, depth),
        )

    return flatten(
        transform(
            bounded_sequence(max_labels, _count_occurrences(host, ".") + 1),
            build_domain_keys,
        )
    )


def _listed_url_key(url: Column) -> Column:
    """Build the join key of a blocklisted URL. Rule keys contain no ``#``, so the two kinds never collide."""
    return concat(lit("#"), canonical_url(url))


def _build_rule_lookup(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    host = translate("host", string.ascii_uppercase, string.ascii_lowercase)
    path = coalesce("path", lit(""))
    n_labels = _count_occurrences(host, ".") + 1
    depth = _count_occurrences(path, "/")
    entries = rules.where(host != "").select(
        _rule_key(host, n_labels, path, depth).alias("entry"),
        path.alias("prefix"),
        col("verdict").eqNullSafe(BLOCK).alias("blocks"),
        concat(host, path).alias("rule"),
        n_labels.alias("labels"),
        depth.alias("depth"),
    )
    if blocklist is not None:
        urls = blocklist.where(url_host(col("url")) != "").select(
            _listed_url_key(col("url")).alias("entry")
        )
        entries = entries.unionByName(
            urls.withColumns({"prefix": lit(""), "blocks": lit(True)}), True
        )
    return entries.distinct()
