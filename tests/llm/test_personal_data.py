"""Personal data. All addresses, numbers and handles here are made up for the tests."""

import hashlib
import random
import re
import string
from collections import Counter

from pyspark.sql.functions import inline

from tests.llm.texts import EDGE_CASE_ROWS, documents
from tests.support import assert_rows, table
from voxcohort.llm.personal_data import PII_KINDS, BootstrapConfig, find_personal_data
from voxcohort.llm.queries import personal_data_spans


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn_check(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn_check(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (kind, match.start(), match.end())
        for kind, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))


def collect_detected_identifiers(df):
    return {
        span.value
        for row in df.collect()
        for span in row.spans
        if span.kind == "identifier"
    }


def test_seed_spans_match_reference_regexes(spark):
    fragments = [
        "a@b.c",
        "_x@",
        "1.2.3.",
        "0255",
        "256",
        "4111 1111-1111 1111",
        "+49 (30) ",
        "123456",
        *". 😀-\n",
    ]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    rows = find_personal_data(
        documents(spark, texts), bootstrap=BootstrapConfig(iterations=0)
    ).collect()
    for row in rows:
        seeds = [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind in REFERENCE_PII_PATTERNS
        ]
        assert seeds == reference_pii_spans(row.text)
        assert all(row.text[span.start : span.end] == span.value for span in row.spans)
    assert {span.kind for row in rows for span in row.spans} >= set(
        REFERENCE_PII_PATTERNS
    )


def test_bootstrap_learns_new_patterns_from_discovered_identifiers(spark, any_size):
    handles = [f"night_owl{i}" for i in range(8)]
    texts = [
        *[f"Please reach me: user{i}@mail.test today" for i in range(40)],
        *[
            f"You can reach me: {handle} today. My login {handle} expired."
            for handle in handles
        ],
        "My login quiet_fox77 expired.",
        *[f"We shipped release v10.{i}-beta yesterday" for i in range(20)],
        *[f"We shipped release 10.0.0.{i} yesterday" for i in range(4)],
        *["One hot seed hot@mail.test again"] * 50,
        "One hot seed harmless_99 again",
    ]
    docs = documents(spark, texts)
    assert collect_detected_identifiers(
        find_personal_data(docs, bootstrap=BootstrapConfig(iterations=1))
    ) == set(handles)
    assert collect_detected_identifiers(
        find_personal_data(docs, bootstrap=BootstrapConfig(iterations=2))
    ) == {*handles, "quiet_fox77"}


def test_context_with_no_lift_over_base_rate_detects_no_identifiers(spark):
    values = [f"user{i}@mail.test" if i % 5 else f"part_{i:04d}" for i in range(300)]
    docs = documents(
        spark,
        [
            f"{['of the', 'so .', 'and ,'][i % 3]} {value}"
            for i, value in enumerate(values)
        ],
    )
    assert collect_detected_identifiers(find_personal_data(docs)) == set()


def test_common_word_context_is_ignored_regardless_of_seed_count(spark):
    texts = [
        *[f"the user{i}@mail.test" for i in range(20)],
        "the part_0001",
        *[f"see figure_{i}" for i in range(20)],
    ]
    config = BootstrapConfig(iterations=1)
    assert collect_detected_identifiers(
        find_personal_data(documents(spark, texts), bootstrap=config)
    ) == {"part_0001"}
    assert (
        collect_detected_identifiers(
            find_personal_data(
                documents(spark, [*texts, "The cat " * 70]), bootstrap=config
            )
        )
        == set()
    )


def test_bootstrap_matches_reference_graph_propagation(spark):
    rng = random.Random(4)
    values = [f"user{i}@mail.test" for i in range(40)] + [
        f"handle_{i}" for i in range(160)
    ]
    graph = {
        context: set(rng.sample(values[4 * i : 4 * i + 32], 24))
        for i, context in enumerate(string.ascii_lowercase)
    }
    all_values = set().union(*graph.values())
    confidences, counts_by_iteration = {
        value: 1.0 for value in all_values if "@" in value
    }, []
    for _ in range(3):
        previous = dict(confidences)
        for neighbours in graph.values():
            precision, base_rate = (
                len(group & set(previous)) / (len(group) + 1)
                for group in (neighbours, all_values - neighbours)
            )
            if precision >= 0.6 and precision > base_rate:
                confidence = sum(previous.get(value, 0) for value in neighbours) / (
                    len(neighbours) + 1
                )
                confidences |= {
                    value: max(confidences.get(value, 0), confidence)
                    for value in neighbours
                }
        counts_by_iteration.append(len(confidences))
    docs = documents(
        spark,
        [
            f"{context} {value}"
            for context, neighbours in graph.items()
            for value in neighbours
        ],
    )
    spans = find_personal_data(
        docs, bootstrap=BootstrapConfig(min_confidence=0.6)
    ).select(inline("spans"))
    assert_rows(spans.select("value", "confidence").distinct(), confidences.items())
    assert counts_by_iteration[0] < counts_by_iteration[-1] < len(all_values)


def test_custom_seeds_detect_identifiers_in_same_context(spark):
    customer_numbers = [f"KD-{i:05d}" for i in range(10)]
    docs = documents(
        spark,
        [
            *[f"customer number {number}." for number in customer_numbers],
            "part number KD-99999.",
        ],
    )
    seeds = table(spark, "value string", *zip(customer_numbers[:8]))
    assert collect_detected_identifiers(
        find_personal_data(docs, seeds, BootstrapConfig(1))
    ) == set(customer_numbers)


def test_long_runs_and_many_matches_take_linear_time(spark):
    texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " 1",
        "x@" + "a." * 100_000,
        "é ab@cd.ef" * 20_000,
    ]
    spans = dict(
        find_personal_data(documents(spark, texts), bootstrap=BootstrapConfig(1))
        .drop("text")
        .collect()
    )
    assert [len(spans[doc_id]) for doc_id in range(5)] == [0, 0, 0, 1, 20_000]
    assert spans[4][-1][:3] == (199_992, 200_000, "email")


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    pii_rows = [
        (9, "at a@b.cd"),
        (9, "at a@b.cd"),
        (9, "or 1.2.3.4"),
        (None, "é@b.cd x@y.zz"),
    ]
    docs = odd_docs.unionByName(
        table(spark, "doc_id bigint, text string", *pii_rows), allowMissingColumns=True
    )
    result_df = find_personal_data(docs, bootstrap=BootstrapConfig(1)).select(
        "doc_id", "key", "spans.start"
    )
    expected = [(9, None, [3]), (9, None, [3]), (9, None, [3]), (None, None, [7])]
    assert_rows(result_df, [(row[0], "mine", []) for row in EDGE_CASE_ROWS] + expected)
    assert find_personal_data(no_docs, bootstrap=BootstrapConfig(1)).collect() == []


def test_report_counts_and_hashes_seed_spans(spark, study_folder, corpus):
    rows = personal_data_spans(spark, study_folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus)
    for row in rows:
        spans = reference_pii_spans(corpus[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert Counter(
            {kind: row[f"n_{kind}"] for kind in REFERENCE_PII_PATTERNS}
        ) == Counter(span[0] for span in spans)
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9]", corpus[row.doc_id]) or not row.spans
