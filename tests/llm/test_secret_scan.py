import base64
import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import samples
from tillmark.llm import queries
from tillmark.llm.secret_scan import (
    BASE_KINDS,
    SecretScanner,
    find_secrets,
    redacted_text,
)

# All credentials in this file are synthetic test data.
FRAGMENTS = [
    *"=: \"'\né",
    *"ToKeN api_key paſſword AKIA A1B2C3D4 0a1b2c3d4e5f abc".split(),
]
SCANNER = SecretScanner()


def make_fake_secret(seed: int, num_bytes: int = 24) -> str:
    return "a1" + base64.b64encode(random.Random(seed).randbytes(num_bytes)).decode()


def base_findings_by_brute_force(
    text: str, *, whole_match: bool = False
) -> list[tuple[str, int, int]]:
    keywords = "(password|passwd|secret|token|api_?key)"
    rules = [
        ("assign", rf"""(?ai){keywords}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_novel_secrets(text: str) -> list[str]:
    return [
        text[finding.start : finding.end]
        for finding in SCANNER.scan(text)
        if finding.kind == "novel"
    ]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
@settings(deadline=None, database=None, max_examples=300)
def test_base_spans_match_brute_force(text):
    base_spans = [
        finding[:3] for finding in SCANNER.scan(text) if finding.kind in BASE_KINDS
    ]
    assert base_spans == base_findings_by_brute_force(text)


@pytest.mark.parametrize(
    "template",
    [
        "curl -H 'Authorization: Bearer {}' example.org",
        'SIGNING_KEY = "{}"',
        "the password is {} for now",
        "credentials.put(user, '{0}'); log('{0}')",
        "-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----",
    ],
)
@pytest.mark.parametrize("padding", [0, 200])
def test_reports_random_strings_in_sensitive_contexts(template, padding):
    for seed in range(30):
        secret = make_fake_secret(seed)
        padding_text = samples.generate_text(seed, padding)
        assert secret in find_novel_secrets(
            f"{padding_text}\n{template.format(secret)}\n{padding_text}"
        )


@pytest.mark.parametrize(
    "text",
    [
        "auth = default_credentials_provider_v2",
        "key = getUserAccountIdentifierFromRequest()",
        "signature: a1a1a1a1a1a1a1a1a1a1a1",
        "The author wrote of Donaudampfschifffahrtsgesellschaft in a session.",
        f"image = {make_fake_secret(1)}",
        f"A key point: {samples.generate_text(1, 30)} in video {make_fake_secret(1)}",
    ],
)
def test_ignores_identifiers_placeholders_and_benign_contexts(text):
    assert find_novel_secrets(text) == []


def test_dictionary_and_context_matches_lower_novelty():
    identifier = "zorbQuixVlemTrag"
    text = f"key = {identifier}"
    baseline = SCANNER.novelty(text, 6, len(text))
    assert (
        SecretScanner(["zorb", "quix", "vlem", "trag"]).novelty(text, 6, len(text))
        < baseline - 0.3
    )
    assert (
        SCANNER.novelty(f"{text}\nnew ZorbQuixVlemTrag()", 6, len(text))
        < baseline - 0.3
    )


def test_secret_findings_query_matches_brute_force_including_clean_documents(
    spark, medium_data
):
    corpus = (
        queries.read_table(spark, medium_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = {
        row.doc_id: row for row in queries.secret_findings(spark, medium_data).collect()
    }
    assert len(actual) == len(corpus) and any(row.spans for row in actual.values())
    for doc_id, text in corpus:
        spans = base_findings_by_brute_force(text, whole_match=True)
        serialized, counts = ",".join("%s:%d:%d" % span for span in spans), Counter(
            s[0] for s in spans
        )
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        assert actual[doc_id][1:] == (
            *(counts[kind] for kind in BASE_KINDS),
            digest,
            serialized,
        )


def test_secret_findings_query_starts_assignment_spans_at_keyword(spark, tmp_path):
    expected = {
        f"😀 ToKen = '{'0a1b' * 6}'": (1, 0, 1, "assign:2:35,hex:11:35"),
        f"secret:AKIA{'X' * 16}": (1, 1, 0, "assign:0:27,access:7:27"),
        f"{'0a1b' * 6}api_key=sesame": (1, 0, 1, "hex:0:25,assign:24:38"),
        "secret=token:sesame": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    samples.documents(spark, enumerate(expected)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    assert [row[1:] for row in actual] == [
        (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for *counts, spans in expected.values()
    ]


def test_detects_and_redacts_secrets_among_edge_case_rows(spark):
    secret_suffix = f"😀 token='{'0a1b' * 8}' db://me:{make_fake_secret(3, 12)}@host"
    rows = [
        *samples.edge_case_rows(),
        (30, f"{samples.generate_text(1, 20_000)} {secret_suffix}"),
    ]
    documents = samples.documents(spark, rows)
    actual = find_secrets(documents).collect()
    assert len(actual) == len(rows)
    assert [
        (row.doc_id, [f.kind for f in row.findings]) for row in actual if row.findings
    ] == [(30, ["assign", "hex", "novel"])]
    redacted = f"{samples.generate_text(1, 20_000)} 😀 token='<redacted>' db://me:<redacted>@host"
    expected = Counter([*samples.edge_case_rows(), (30, redacted)])
    assert samples.row_multiset(documents.select("doc_id", redacted_text())) == expected


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(samples.documents(spark, [])).isEmpty()
