"""Detect personal data (PII) by bootstrapping from easily recognized formats, using only Spark SQL.

Email addresses, IP addresses, card numbers and phone numbers are the seeds. The tokens around each mention of a seed
or other identifier-like token form context patterns, such as ``reach me _``. Patterns and the values they match form
a bipartite graph, and confidence is propagated alternately between the two sides (after Agichtein and Gravano 2000).
Values matched by high-confidence patterns are also labeled as personal data and in turn support further patterns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    inline,
    inline_outer,
    length,
    lit,
    lower,
    lpad,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    when,
)

from voxcohort.llm.bloom import BlockedBloomFilter
from voxcohort.llm.tables import join_results, join_skewed, row_key
from voxcohort.runtime import materialize

# The lookbehinds and possessive quantifiers don't affect the matches. They ensure linear time and bounded stack depth.
SEED_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# The kind assigned to all values discovered through context patterns.
DISCOVERED_KIND = "identifier"
PII_KINDS = (*SEED_REGEXES, DISCOVERED_KIND)

# Candidate identifiers: six or more username-style characters, including a digit, an underscore or an at sign.
_CANDIDATE_REGEX = r"(?<![\w.@+-])(?=[A-Za-z.+-]*+[0-9_@])[\w.@+-]{5,}\w"
_PREFILTER_REGEX = "[0-9_@]"
_OCTET_REGEX = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})"
# Each digit's contribution to the Luhn checksum when it is doubled.
_LUHN_DOUBLED_DIGITS = "0246813579"
_CONTEXT_CHARACTERS = 60
_CONTEXT_TOKENS = (("before", -2), ("before", -1), ("after", 1))
_SPAN_TYPE = "array<struct<start: bigint, end: bigint, kind: string, value: string, confidence: double>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Iteration count and thresholds for discovering identifiers beyond the seeds."""

    iterations: int = 3
    min_support: int = 3
    """Minimum number of known values that a pattern must match."""
    min_confidence: float = 0.7
    """Minimum fraction of a pattern's distinct values that are known. It must also beat the rate for other values."""
    min_selectivity: float = 0.25
    """Minimum fraction of a pattern's occurrences in which the slot holds a seed or candidate.

    This filters out common words, which precede many seeds by chance but precede far more ordinary words.
    """


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add a ``spans`` column with the ``start``, ``end``, ``kind``, ``value`` and ``confidence`` of each detection.

    Offsets are in code points, with an exclusive end. Spans are sorted by start and then in ``PII_KINDS`` order. The
    spans of each seed kind are its leftmost non-overlapping matches that pass validation: octets up to 255 for IPs,
    12 to 19 digits with a valid Luhn checksum for cards, and 9 to 15 digits for phones. Seed spans have confidence 1,
    and discovered spans never overlap them. ``seeds`` may supply more known identifiers, such as customer numbers, in
    a ``value`` column.

    Null and empty texts have no spans, and matching is linear in text length. Each distinct value counts once per
    pattern, regardless of repeated mentions or duplicate rows. Null ids are allowed, an existing ``spans`` column is
    replaced, and empty input returns no rows.
    """
    mentions = materialize(_extract_mentions(docs))
    is_seed = col("rank") < len(SEED_REGEXES)
    seed_values = mentions.where(is_seed).select("value")
    if seeds is not None:
        seed_values = seed_values.unionByName(seeds.select("value"))
    confidences = seed_values.distinct().withColumn("confidence", lit(1.0))
    if bootstrap.iterations:
        values = materialize(mentions.select("value").distinct())
        confidences = _propagate_confidence(
            _build_pattern_graph(docs, mentions, bootstrap),
            values,
            confidences,
            bootstrap,
        )
    detections = join_skewed(
        mentions.drop("patterns"), confidences, "value", spread_by="key"
    )
    span = struct(
        "start",
        "end",
        lit(list(PII_KINDS))[col("rank")].alias("kind"),
        "value",
        "confidence",
    )
    sorted_spans = sort_array(
        collect_list(struct("start", "rank", span.alias("span")))
    )["span"]
    annotated = join_results(
        docs, row_key(), detections.groupBy("key").agg(sorted_spans.alias("spans"))
    )
    return annotated.withColumn("spans", coalesce("spans", array().cast(_SPAN_TYPE)))


def _propagate_confidence(
    graph: DataFrame,
    values: DataFrame,
    known_values: DataFrame,
    bootstrap: BootstrapConfig,
) -> DataFrame:
    """Return the ``confidence`` of each seed or discovered ``value``. Confidence never decreases across iterations."""
    for _ in range(bootstrap.iterations):
        known_values = materialize(known_values)
        n_values, n_known = (
            values.join(known_values, "value", "left")
            .agg(count("*"), count("confidence"))
            .first()
        )
        # Smooth both rates by adding one unknown value to each denominator.
        support, size = col("support"), col("size")
        precision = support / (size + 1)
        background_rate = (n_known - support) / (n_values - size + 1)
        patterns = (
            join_skewed(graph, known_values, "value", spread_by="pattern", how="left")
            .groupBy("pattern")
            .agg(
                count("confidence").alias("support"),
                count("*").alias("size"),
                F.sum("confidence").alias("sum"),
            )
            .where(
                (support >= bootstrap.min_support)
                & (precision >= bootstrap.min_confidence)
                & (precision > background_rate)
            )
            .select("pattern", (col("sum") / (size + 1)).alias("confidence"))
        )
        # A mention's patterns are nested and so are not independent evidence; use only the highest confidence.
        matched_values = join_skewed(
            graph, patterns, "pattern", spread_by="value"
        ).drop("pattern")
        known_values = (
            known_values.unionByName(matched_values)
            .groupBy("value")
            .agg(F.max("confidence").alias("confidence"))
        )
    return known_values


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract seeds and candidates with their document ``key``, kind ``rank``, offsets, ``value`` and ``patterns``."""
    texts = docs.where(col("text").rlike(_PREFILTER_REGEX)).select(
        row_key().alias("key"), "text"
    )
    # Splitting on the matches gives their context, along with the lengths needed to compute their offsets.
    regex_splits = [
        struct(
            regexp_extract_all("text", lit(regex), 0).alias("values"),
            split("text", regex).alias("gaps"),
        )
        for regex in (*SEED_REGEXES.values(), _CANDIDATE_REGEX)
    ]

    def with_context(value: Column, index: Column) -> Column:
        before = col("cut.gaps")[index]
        after = col("cut.gaps")[index + 1]
        return struct(
            index.alias("place"),
            value.alias("value"),
            (length(before) + length(value)).alias("advance"),
            substring(before, -_CONTEXT_CHARACTERS, _CONTEXT_CHARACTERS).alias(
                "before"
            ),
            substring(after, 1, _CONTEXT_CHARACTERS).alias("after"),
        )

    matches = (
        texts.select("key", posexplode_outer(array(*regex_splits)).alias("rank", "cut"))
        .select("key", "rank", inline(transform("cut.values", with_context)))
        .select(
            "key",
            "rank",
            "place",
            "value",
            "advance",
            _mention_patterns().alias("patterns"),
        )
        .repartition("key")
        .distinct()
        .withColumn(
            "end",
            F.sum("advance").over(Window.partitionBy("key", "rank").orderBy("place")),
        )
        .withColumn("start", col("end") - length("value"))
        .where(_passes_validation())
    )
    is_seed = col("rank") < len(SEED_REGEXES)
    doc_window = Window.partitionBy("key")
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    prev_seed_end = F.max(when(is_seed, col("end"))).over(
        doc_window.orderBy("start", "rank").rowsBetween(*running_frame)
    )
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start")).rowsBetween(*running_frame)
    )
    overlaps_seed = (
        (prev_seed_end > col("start")) | (next_seed_start < col("end"))
    ).eqNullSafe(True)
    mentions = matches.withColumn("stays", is_seed | ~overlaps_seed).where(col("stays"))
    return mentions.select("key", "rank", "start", "end", "value", "patterns")


def _tokenize(col_name: str) -> Column:
    return regexp_extract_all(
        lower(col_name), lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"), 0
    )


def _context_patterns(
    second_prev_token: Column, prev_token: Column, next_token: Column
) -> list[Column]:
    """Build a slot's context patterns: the previous token, the previous two tokens, and one token on each side."""
    base_pattern = concat(prev_token, lit(" _"))
    return [
        base_pattern,
        concat(second_prev_token, lit(" "), base_pattern),
        concat(base_pattern, lit(" "), next_token),
    ]


def _mention_patterns() -> Column:
    """Return the array of non-null context patterns for a mention."""
    context_tokens = [
        try_element_at(_tokenize(side), lit(index)) for side, index in _CONTEXT_TOKENS
    ]
    return array_compact(array(*_context_patterns(*context_tokens)))


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return the distinct (``pattern``, ``value``) edges for patterns that are selective enough in the corpus."""
    edges = materialize(
        mentions.withColumn("pattern", explode("patterns"))
        .groupBy("pattern", "value")
        .count()
    )
    pattern_stats = edges.groupBy("pattern").agg(
        count("*").alias("size"), F.sum("count").alias("mentions")
    )
    frequent_patterns = materialize(
        pattern_stats.where(col("size") >= bootstrap.min_support)
    )
    # Pad with one null before the tokens and two after, so the position after every token can be treated as a slot.
    null_token = lit(None).cast("string")
    padded = docs.select(
        explode(
            array(
                concat(
                    array(null_token), _tokenize("text"), array(null_token, null_token)
                )
            )
        ).alias("all")
    )
    shifted = [F.slice("all", start, F.size("all") - 3) for start in (1, 2, 4)]
    slots = padded.select(inline_outer(arrays_zip(*shifted))).toDF(
        "second", "first", "following"
    )
    contexts = slots.select(
        explode_outer(array(*_context_patterns(*map(col, slots.columns)))).alias(
            "pattern"
        )
    )
    bloom_hits = BlockedBloomFilter.of(
        frequent_patterns, "pattern", frequent_patterns.count()
    ).possible_hits(contexts, "pattern")
    corpus_counts = bloom_hits.groupBy("pattern").count()
    is_selective = col("mentions") >= bootstrap.min_selectivity * coalesce(
        "count", lit(0)
    )
    selective_patterns = (
        frequent_patterns.join(corpus_counts, "pattern", "left")
        .where(is_selective)
        .select("pattern")
    )
    return materialize(
        join_skewed(
            edges.drop("count"), selective_patterns, "pattern", spread_by="value"
        )
    )


def _passes_validation() -> Column:
    digits = regexp_replace("value", "[^0-9]", "")
    # After left-padding to 20 digits, the digits to double are at the even zero-based indices.
    luhn_terms = transform(
        split(lpad(digits, 20, "0"), ""),
        lambda digit, index: when(
            index % 2 == 0, translate(digit, "0123456789", _LUHN_DOUBLED_DIGITS)
        ).otherwise(digit),
    )
    passes_luhn = (
        aggregate(luhn_terms, lit(0), lambda acc, term: acc + term.cast("int")) % 10
        == 0
    )
    checks = {
        "ip": col("value").rlike(rf"^{_OCTET_REGEX}(?:\.{_OCTET_REGEX}){{3}}$"),
        "card": length(digits).between(12, 19) & passes_luhn,
        "phone": length(digits).between(9, 15),
    }
    kind_checks = [
        when(col("rank") == PII_KINDS.index(kind), check)
        for kind, check in checks.items()
    ]
    return coalesce(*kind_checks, lit(True))
