"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq

from shoptrail.llm.identifiers import IDENTIFIERS, Identifier
from shoptrail.llm.personal_data import (
    find_personal_data,
    personal_data_report,
    redact_personal_data,
)
from tests.llm.samples import collect_by_id, documents, edge_case_rows, collect_records


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    digits = extract_digits(value)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_expected_identifiers(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def brute_force(texts, threshold=0.9):
    """Return the expected PII spans for each text: identifiers first, then terms that disclose one of them."""
    identifier_spans = [find_expected_identifiers(text) for text in texts]
    entities = [
        {text[start:end] for _, start, end in spans}
        for text, spans in zip(texts, identifier_spans)
    ]
    terms = [set(re.findall(r"[^\W_]+", text)) for text in texts]
    entity_counts, term_counts = (
        Counter(item for doc_items in sets for item in doc_items)
        for sets in (entities, terms)
    )
    pair_counts = Counter(
        (entity, term)
        for doc_entities, doc_terms in zip(entities, terms)
        for entity in doc_entities
        for term in doc_terms
    )

    def is_disclosed_by(entity, term):
        information_content = math.log(len(texts) / entity_counts[entity])
        pmi = math.log(
            len(texts)
            * pair_counts[entity, term]
            / entity_counts[entity]
            / term_counts[term]
        )
        parts = re.findall(r"[^\W_]+", entity.casefold()) + re.findall(
            r"[^\W\d_]+|\d+", entity.casefold()
        )
        return (
            pair_counts[entity, term] >= 2 or term.casefold() in parts
        ) and pmi >= threshold * information_content > 0

    return [
        spans
        + [
            ("term", *match.span())
            for match in re.finditer(r"[^\W_]+", text)
            if any(is_disclosed_by(entity, match[0]) for entity in doc_entities)
            and not any(
                start < match.end() and match.start() < end for _, start, end in spans
            )
        ]
        for text, spans, doc_entities in zip(texts, identifier_spans, entities)
    ]


def test_spans_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "@",
        ".",
        "b.c",
        "_",
        "+",
        "1",
        "25",
        "256",
        "007",
        *" -()😀",
        "4111111111111111",
        "x@y.z",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8 999.1.1.1.1 0000001.2.3.4",
        "+1 (555) 010-0199.",
        "4111-1111 1111-1111 1",
    ]
    rows = list(enumerate(texts)) + edge_case_rows()
    result = collect_by_id(find_personal_data(documents(spark, rows)))
    for (doc_id, _), expected in zip(
        rows, brute_force([text or "" for _, text in rows])
    ):
        assert [
            (span["kind"], span["start"], span["end"])
            for span in result[doc_id]["spans"]
        ] == expected


def test_handles_long_character_runs_and_many_identifiers(spark):
    addresses = " ".join(f"user{n}@example.com" for n in range(3000))
    texts = [
        "7" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + " @",
        "x@y" + ".z" * 100_000,
        addresses,
        addresses,
    ]
    result = collect_by_id(
        redact_personal_data(documents(spark, list(enumerate(texts))))
    )
    assert [result[n]["n_spans"] for n in range(6)] == [0, 0, 0, 1, 3000, 3000]
    assert result[4]["text"] == " ".join(["[EMAIL]"] * 3000)


def test_redacts_terms_between_identifiers_in_long_text(spark):
    gaps = ["😀\n" * (n % 300 if n % 50 == 7 else n % 3) for n in range(8000)]
    contact_list = "".join(
        f"Quenby {gap}user{n}@example.com " for n, gap in enumerate(gaps)
    )
    result = collect_by_id(
        redact_personal_data(
            documents(
                spark, list(enumerate([contact_list, contact_list, *["nobody"] * 8]))
            )
        )
    )
    assert (
        result[0]["text"]
        == result[1]["text"]
        == "".join(f"[REDACTED] {gap}[EMAIL] " for gap in gaps)
    )


def test_identifying_terms_are_generalised_or_redacted(spark):
    texts = [
        "Marlowe of Quenby reads ann@example.com daily",
        "Write to ann@example.com, Quenby; ask for Marlowe",
        "Once only: Zedekiah at 10.0.0.1 or +4111111111119 now",
        *["Market of reads to for"] * 40,
    ]
    rows = [*enumerate(texts), (None, "bo@example.org"), (None, None)]
    result = collect_records(
        redact_personal_data(documents(spark, rows), carry=["lang"])
    )
    assert Counter(row["text"] for row in result) == {
        "Mar… of [REDACTED] reads [EMAIL] daily": 1,
        "Write to [EMAIL], [REDACTED]; ask for Mar…": 1,
        "Once only: Zedekiah at [IP] or [PHONE] now": 1,
        "Market of reads to for": 40,
        "[EMAIL]": 1,
        "": 1,
    }
    assert {row["lang"] for row in result} == {"en"}


def test_redacts_terms_matching_parts_of_single_document_identifier(spark):
    expected = {
        "Quenby or QUENBY, idly, at quenby.27@example.com": "[REDACTED] or [REDACTED], idly, at [EMAIL]",
        "Marlowe Strauß is Marlowe_strauss84@example.com": "Mar… [REDACTED] is [EMAIL]",
        "+1 (555) 010-0199 ends in 0199": "[PHONE] ends in [REDACTED]",
        "Market mail: market@example.com": "Market mail: [EMAIL]",
        "Ibbot wrote from bo@example.org": "Ibbot wrote from [EMAIL]",
        "ibbot@example.org": "[EMAIL]",
        "Zedekiah has zedekiah@example.org": "[REDACTED] has [EMAIL]",
        "cc zedekiah@example.org": "cc [EMAIL]",
    }
    result = collect_by_id(
        redact_personal_data(
            documents(spark, list(enumerate([*expected, *["Market"] * 40])))
        )
    )
    assert [result[n]["text"] for n in range(len(expected))] == list(expected.values())


def test_handles_custom_identifiers_and_duplicate_rows(spark):
    rows = [
        (1, "Ibbot has P-123"),
        (1, "Ibbot has P-123"),
        *[(n, "nobody has") for n in range(2, 20)],
    ]
    result_df = redact_personal_data(
        documents(spark, rows),
        identifiers=[*IDENTIFIERS, Identifier("passport", r"P-\d+")],
    )
    assert [row["text"] for row in collect_records(result_df.filter("doc_id = 1"))] == [
        "[REDACTED] has [PASSPORT]"
    ] * 2


def test_empty_table(spark):
    assert redact_personal_data(documents(spark, [])).isEmpty()


def test_report_on_sample_corpus(spark, sample_dir, no_broadcast):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    result = collect_by_id(personal_data_report(spark, sample_dir))
    for doc_id, spans in zip(table["doc_id"], brute_force(table["text"])):
        row, formatted_spans = result[doc_id], [
            ":".join(map(str, span)) for span in spans
        ]
        identifier_spans = ",".join(
            span for span in formatted_spans if not span.startswith("term")
        )
        assert (row["spans"], row["base_sha256"]) == (
            ",".join(formatted_spans),
            hashlib.sha256(identifier_spans.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{kind}"] == identifier_spans.count(kind)
            for kind in REFERENCE_PII_RULES
        )
