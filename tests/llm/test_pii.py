"""Test base spans against reference regexes, the label model against known reliabilities, and the
classifier on synthetic PII. All names, numbers and keys in this module are fictitious.
"""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from frostline.llm.pii import (
    fit_label_model,
    fit_pii_model,
    personal_data,
    redact_corpus,
)
from frostline.llm.pii_labelers import LABELERS
from frostline.llm.pii_spans import BASE_KINDS, scan
from tests.helpers import assert_same_rows, read_rows, collect_tuples
from tests.llm.corpora import write_corpus, documents, edge_case_texts, random_text
from tests.llm.planted_pii import generate_pii_texts

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_.@ -+(é😀",
    *"b.c 1 255 256 0007 1.2 11111111".split(),
    "4111 1111",
    "+49 ",
]
REDACTION_CASES = {
    "Write to ana.lopez [at] example [dot] org today": "Write to [EMAIL] today",
    "Please call (202) 555-0143 soon": "Please call [PHONE] soon",
    'set token = "3f9a1c7e5b2d4f60a8c3e1b7d9f2a4c6" there': 'set token = "[SECRET]" there',
    "his password: tr0ub4dor&3 leaked": "his password: [SECRET] leaked",
    "pay to DE89 3704 0044 0532 0130 00 now": "pay to [IBAN] now",
    "her SSN is 219-09-9999.": "her SSN is [NATIONAL_ID].",
    "she was born 14.03.1981 there": "she was born [BIRTH_DATE] there",
    "he lives at 42 Maple Street since": "he lives at [ADDRESS] since",
    "ask Dr. Okonkwo or Maria Garcia first": "ask Dr. [NAME] or [NAME] first",
    "😀 bob@example.com, 10.0.0.1 and +1 202 555 0143": "😀 [EMAIL], [IP] and [PHONE]",
    "4111111111111111@example.com overlaps": "[EMAIL] overlaps",
}
NON_PII_TEXTS = [
    "order 1234567812345678 has shipped",
    "version 300.1.2.3 was published 2021-04-05",
    "commit 3f9a1c7e5b2d4f60a8c3e1b7d9f2a4c6 fixed it",
    "under the General Public License of the United States",
    "Ment Ment Ment Ment and 1234567812345678",
    "at 12:30:45:10 it took 100 200 300 steps",
]


def reference_base_spans(text):
    def is_valid(kind, candidate):
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        luhn = sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits[::-1])
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (k, m)
        for k, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text or "")
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], BASE_KINDS.index(span[0])))


def detect_base_spans(text):
    scanned = scan(pa.array([text.encode()]))
    return [
        (s.kind, s.start, s.end) for _, _, spans in scanned for s in spans if s.base
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert detect_base_spans(text) == reference_base_spans(text)


@pytest.mark.parametrize("run", ["a", "7", "1.", "+1", "Aa ", "a@", "a:", "a-"])
def test_long_runs_are_scanned_in_linear_time(run):
    text = run * 100_000 + " [at] bob@example.com 1"
    assert detect_base_spans(text)[-1] == ("email", len(text) - 17, len(text) - 2)


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(8)
    reliability = np.array([0.95, 0.85, 0.75, 0.6, 0.9])
    true_labels = rng.choice([-1, 1], size=(40_000, 1))
    votes = np.where(rng.random((40_000, 5)) < reliability, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.6
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimate, _ = fit_label_model(patterns, np.zeros(len(counts), int), counts)
    assert estimate == pytest.approx(reliability, abs=0.02)


def test_random_labeler_gets_low_reliability(spark):
    def guessing(span):
        return zlib.crc32((span.lead + span.text).encode()) % 2 * 2 - 1

    docs = documents(spark, [row[:2] for row in generate_pii_texts(seed=1)])
    reliability = fit_pii_model(docs, labelers=(*LABELERS, guessing)).reliability
    assert (
        reliability.pop("guessing") < 0.6
        and np.median(list(reliability.values())) > 0.85
    )


def test_precision_and_recall_on_held_out_texts_with_unlisted_names(spark):
    model = fit_pii_model(
        documents(spark, [row[:2] for row in generate_pii_texts(seed=1)])
    )
    held_out = generate_pii_texts(seed=2)
    docs = documents(spark, [row[:2] for row in held_out])
    spans = docs.select("doc_id", F.inline(model.spans(F.col("text")))).drop("base")
    predicted = set(collect_tuples(spans))
    expected = {(row[0], *row[2]) for row in held_out if row[2]}
    tp, n_pred, n_true = (
        Counter(s[1] for s in group)
        for group in (predicted & expected, predicted, expected)
    )
    scores = {
        kind: (tp[kind] / n_pred[kind], tp[kind] / n_true[kind]) for kind in n_true
    }
    assert len(scores) == 5
    assert all(
        precision >= 0.9 and recall >= 0.7 for precision, recall in scores.values()
    ), scores


def test_redacts_pii_and_preserves_other_text(spark):
    non_pii = edge_case_texts() + list(
        enumerate(NON_PII_TEXTS + [random_text(i, 100) for i in range(20)], 100)
    )
    docs = documents(spark, [*enumerate(REDACTION_CASES), *non_pii])
    redacted = fit_pii_model(docs).redact(docs)
    assert redacted.columns == docs.columns
    assert_same_rows(
        redacted.select("doc_id", "text"),
        [*enumerate(REDACTION_CASES.values()), *non_pii],
    )
    assert_same_rows(redact_corpus(docs), collect_tuples(redacted))


def test_job_reports_all_base_spans_and_additional_spans(spark, tmp_path, sample_dirs):
    sample = [row[:2] for row in read_rows(str(sample_dirs / "sf0.01"), "documents")]
    texts = sample + list(enumerate(REDACTION_CASES, 5_000))
    rows = {
        row[0]: row
        for row in collect_tuples(personal_data(spark, write_corpus(tmp_path, texts)))
    }
    for doc_id, text in texts:
        spans = reference_base_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = tuple(sum(span[0] == kind for span in spans) for kind in BASE_KINDS)
        digest = hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert rows[doc_id][1:6] == (*counts, digest)
        added = [
            span
            for span in rows[doc_id][6].split(",")
            if span and span not in serialized_spans
        ]
        assert len(rows[doc_id][6].split(",")) == max(
            1, len(serialized_spans) + len(added)
        )
        if doc_id < 5_000:
            assert [span.split(":")[0] for span in added] == ["secret"] * text.count(
                'token = "'
            )


@pytest.mark.parametrize("texts", [[], [(1, None), (None, "")]])
def test_job_handles_empty_table_and_empty_texts(spark, tmp_path, texts):
    expected = [
        (doc_id, 0, 0, 0, 0, hashlib.sha256().hexdigest(), "") for doc_id, _ in texts
    ]
    assert_same_rows(personal_data(spark, write_corpus(tmp_path, texts)), expected)
