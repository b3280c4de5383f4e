"""All addresses, numbers and passwords in these tests are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tastetape.llm.bootstrapping import BootstrapConfig
from tastetape.llm.personal_data import (
    find_personal_data,
    personal_data_spans,
    redact_spans,
)
from tests.llm.corpus import documents, generate_random_text, with_conflicting_columns
from tests.support import collect_rows, read_table_rows, write_tables


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 14 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_PII_FORMATS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


def detect_identifiers(spark, texts: list[str], **options) -> set[str]:
    rows = collect_rows(
        find_personal_data(
            documents(spark, enumerate(texts)), keep_text=True, **options
        )
    )
    spans = ((row["text"], span) for row in rows for span in row["spans"])
    return {
        text[span["start"] : span["end"]]
        for text, span in spans
        if span["kind"] == "identifier"
    }


def test_known_pii_formats_match_reference_regex_scan(spark, data_dir, tmp_path):
    rng = random.Random(10)
    fragments = [
        *"0123 ..-+@_a()\n🙂é",
        "4111 1111 1111 1111",
        "0255",
        "256",
        "10.0.0.1",
        "x@y.z",
        "+1 (555) 010-0199",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(1_500)
    ]
    texts += [
        None,
        "a@b.c_d@e.f",
        *(row["text"] for row in read_table_rows(data_dir, "documents")),
    ]
    input_dir = write_tables(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
        ],
    )
    rows = collect_rows(personal_data_spans(spark, input_dir))
    assert sorted(row["doc_id"] for row in rows) == list(range(len(texts)))
    for row in rows:
        expected = reference_pii_spans(texts[row["doc_id"]])
        assert [
            span
            for span in row["spans"].split(",")
            if span.split(":")[0] in REFERENCE_PII_FORMATS
        ] == expected
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_PII_FORMATS
        )


def test_bootstrapping_expands_patterns_from_seeds_on_each_pass(spark):
    rng = random.Random(11)
    seeds = [f"+1 555 010 01{number:02}" for number in range(8)]
    local_numbers = [f"555-02{number:02}" for number in range(8)]
    codes = ["QX77-A1B2", "ZT09-C3D4"]
    lines = [f"hotline: {value}" for value in seeds + local_numbers] + [
        f"{value} (pager)" for value in local_numbers + codes
    ]
    # "the" also precedes every seed, but mostly occurs with other words, so it is not a predictive context.
    lines += [f"the {value}" for value in [*seeds, "7654321"]] + ["the end"] * 60
    lines += ["hotline: 2018-03-05", "order 1234567", f"elsewhere {codes[0]}"]
    texts = [
        f"{generate_random_text(rng, 5)} {line} {generate_random_text(rng, 5)}"
        for line in lines
    ]
    assert detect_identifiers(spark, texts, settings=BootstrapConfig(passes=1)) == {
        *local_numbers
    }
    assert detect_identifiers(spark, texts) == {*local_numbers, *codes}


def test_uses_labelled_values_and_custom_seeds_and_ignores_duplicate_support(spark):
    texts = [
        "my password=hunter2x9",
        *(f"badge E-{number}000" for number in range(5)),
        "locker 555000",
    ]
    texts += ["locker E-0000"] * 20
    seeds_df = documents(
        spark, [(f"E-{number}000",) for number in range(4)] + [(None,)], "value string"
    )
    assert detect_identifiers(spark, texts, seeds=seeds_df) == {
        "hunter2x9",
        *(f"E-{number}000" for number in range(5)),
    }


def test_redaction_handles_edge_case_rows(spark):
    expected = {
        "🙂 mail a@10.0.0.1 or +1 555 010 0199!": "🙂 mail <email> or <phone>!",
        "7" * 300_000
        + " @ "
        + "a" * 300_000
        + " "
        + "1-" * 100_000
        + "a." * 100_000: None,
        "a@b.c " * 20_000: "<email> " * 20_000,
        "": None,
        None: None,
    }
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in expected] * 2)
    )
    actual = find_personal_data(docs_df, keep_text=True)
    actual = actual.select(
        "text", redact_spans(F.col("text"), F.col("spans")), "place"
    ).collect()
    assert len(actual) == 10 and set(actual) == {
        (text, redacted or text, "extra") for text, redacted in expected.items()
    }
    assert find_personal_data(docs_df.limit(0)).isEmpty()
