"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import re
import time
from collections import Counter
from random import Random

import pytest

from flatledger.llm import pii_patterns, queries
from flatledger.llm.pii import detect_pii, fit_span_model, redact
from flatledger.llm.pii_examples import (
    generate_synthetic_examples,
    generate_synthetic_text,
)
from flatledger.llm.pii_patterns import BASE_KINDS, find_base_spans, candidate_spans
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    read_sample_rows,
    words,
)


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def find_reference_spans(text):
    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (*m.span(), kind)
        for kind, (pattern, is_valid) in detectors.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[0])


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(
        generate_synthetic_examples(make_documents_df(spark, make_edge_case_rows()))
    )


def test_base_spans_match_reference_patterns():
    rng, kind_counts = Random(0), Counter()
    fragments = [
        *"@@..- +(é\n",
        "a",
        "b.c",
        "0",
        "1.",
        "25.",
        "256",
        "007.",
        "4242",
        "4242 ",
        "+49",
        "a@b.c",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        assert sorted(spans := find_base_spans(text)) == sorted(
            find_reference_spans(text)
        )
        kind_counts.update(kind for _, _, kind in spans)
    assert min(kind_counts[kind] for kind in BASE_KINDS) > 20


def test_scans_adversarial_input_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "a@", "a.", "1.", "+1(", "A1", ":", "=", "a at ", "("):
        text = fragment * 100_000 + " @ 1 dot "
        assert find_base_spans(text) is not None and candidate_spans(text) is not None
    assert time.process_time() - start_time < 10


def test_detects_unseen_synthetic_spans_with_high_precision_and_recall(spark, model):
    examples = [
        generate_synthetic_text(Random(seed), words(Random(seed), 50))
        for seed in range(10_000, 11_000)
    ]
    expected = {
        (doc_id, *span) for doc_id, (_, spans) in enumerate(examples) for span in spans
    }
    rows = detect_pii(
        make_documents_df(spark, [(n, text) for n, (text, _) in enumerate(examples)]),
        model,
    ).collect()
    detected = {
        (row.doc_id, *span[:3]): span.base for row in rows for span in row.spans
    }
    model_spans = {span for span, is_base in detected.items() if not is_base}
    assert len(detected.keys() & expected) / len(expected) > 0.95
    assert len(model_spans & expected) / len(model_spans) > 0.97


def test_redaction_depends_on_context_and_format(spark, model):
    cases = {
        "write to ann@example.org or bob [at] example [dot] org today": "write to [EMAIL] or [EMAIL] today",
        "please call 4155550132 soon": "please call [PHONE] soon",
        "your order 4155550132 has left": None,
        "we are on (415) 555-0132 all day": "we are on [PHONE] all day",
        "from 192.0.2.41 4242424242424242 was used": "from [IP] [CARD] was used",
        "use password=3da3a2ce706927ddf6 there": "use password=[SECRET] there",
        "see commit 3da3a2ce706927ddf6 there": None,
        "pay to DE89 3704 0044 0532 0130 00 now": "pay to [IBAN] now",
        "on 2024-03-15 it cost 1 250 000 under CC BY-NC 4.0.": None,
    }
    redacted_df = redact(
        detect_pii(make_documents_df(spark, list(enumerate(cases))), model)
    )
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == [
        redacted or original for original, redacted in cases.items()
    ]
    assert "Exchange" not in get_executed_plan(redacted_df)


def test_sample_documents_include_base_spans_without_false_positives(
    spark, sample_folder
):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, sample_folder).collect()
    }
    for doc_id, text in read_sample_rows(sample_folder, "documents", "doc_id", "text"):
        spans, row = find_reference_spans(text), rows_by_id.pop(doc_id)
        serialized_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert row[1:5] == tuple(
            sum(span[2] == kind for span in spans) for kind in BASE_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert row.n_spans == len(spans) or re.search("[0-9]{12}|=|AKIA", text)
    assert not rows_by_id


def test_handles_edge_case_rows_and_empty_tables(spark, model):
    rows = [*make_edge_case_rows(), (6, "😀 " * 100_000 + "a@b.cd")]
    docs_df = make_documents_df(spark, rows, clashing=True)
    redacted_rows = redact(detect_pii(docs_df, model)).collect()
    assert Counter(row[:2] for row in redacted_rows if not row.spans) == Counter(
        make_edge_case_rows()
    )
    assert [row.spans for row in redacted_rows if row.spans] == [
        [(200_000, 200_006, "email", 1.0, True)]
    ]
    assert detect_pii(docs_df.limit(0), model).collect() == []

    untrained_model = fit_span_model(
        generate_synthetic_examples(docs_df.limit(0), count=0)
    )
    assert redact(
        detect_pii(
            make_documents_df(spark, [(1, "a@b.cd 415-555-0132")]), untrained_model
        )
    ).first().text == ("[EMAIL] 415-555-0132")


@pytest.mark.parametrize("at", ["@", " @ ", "[at]", " [at] ", "(at)", " (at) ", " at "])
def test_email_prefilter_keeps_obfuscated_addresses(monkeypatch, at):
    texts = [
        f"jane{at}example{dot}com"
        for dot in (".", "[dot]", " [dot] ", "(dot)", " (dot) ", " dot ")
    ]
    prefiltered_spans = list(map(candidate_spans, texts))
    monkeypatch.setattr(pii_patterns, "_MAIL_HINTS", ("",))
    assert (
        prefiltered_spans
        == list(map(candidate_spans, texts))
        == [[(0, len(text), "email")] for text in texts]
    )
