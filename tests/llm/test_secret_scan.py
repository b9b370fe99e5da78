"""Tests for secret scanning. All credentials are fake: random characters that grant no access."""

import random
import re
import string

from pyspark.sql import functions as F

from cartlake.llm.secret_scan import NOVEL, find_secrets, learn_identifiers
from cartlake.llm.spans import replace_spans
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

RNG = random.Random(0)
FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "secret",
        "TOKEN",
        "api_key",
        "apikey",
        "to\N{KELVIN SIGN}en",
        "AKIA",
        "akia",
    ),
    *(" ", " ", "=", " = ", ":", '"', "'", "\n", "é", "\N{GRINNING FACE}", "-"),
    *("1234567", "ABCDEF", "0123456789abcdef"),
]
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
CODE_TEMPLATE = """
def connect(warehouse):
    session = open_session(warehouse.shipmentRegion)
    {}
    return session.invoice
"""
SECRET_TEMPLATES = [
    "Authorization: Bearer {}",
    'private_key = "{}"',
    "export SIGNING_KEY={}",
    "the passphrase is {} for now",
]
IDENTIFIERS = [
    "getAccessTokenFromRequestHeader",
    "DefaultCredentialsProvider2",
    "warehouse.shipmentRegion",
    "invoiceWarehouseShipment2",
    "YOUR_PRIVATE_TOKEN_HERE_1",
    "/config/production/certificate1",
    "xxxxxxxxxxxxxxxxxxxxxxx1",
    "abc123abc123abc123abc123",
    "replaceWithYourPassword",
]


def reference_base_spans(text: str) -> list[tuple]:
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def run_secret_scan(spark, rows) -> list[tuple]:
    results = collect_rows(
        find_secrets(documents(spark, rows)).select("doc_id", "text", "secrets")
    )
    return [
        (*row, [(span["kind"], span["start"], span["end"]) for span in spans])
        for *row, spans in results
    ]


def test_known_secret_formats_match_reference_regexes(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, "".join(RNG.choices(FRAGMENTS, k=80))) for doc_id in range(600)),
    ]
    rows.append((601, f"{generate_text(0, 200_000)} token={'a1' * 50_000}"))
    expected = [(doc_id, reference_base_spans(text or "")) for doc_id, text in rows]
    assert {kind for _, spans in expected for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }
    actual = [
        (doc_id, [span for span in spans if span[0] != NOVEL])
        for doc_id, _, spans in run_secret_scan(spark, rows)
    ]
    assert_same_rows(actual, expected)


def test_flags_random_strings_after_sensitive_keywords_but_not_identifiers(spark):
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ]
    secrets = [
        "".join(RNG.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in (20, 28, 40, 64, 600) * 4
    ]
    secret_lines = [RNG.choice(SECRET_TEMPLATES).format(secret) for secret in secrets]
    benign_lines = [
        template.format(name) for template in SECRET_TEMPLATES for name in IDENTIFIERS
    ]
    texts = [
        *map(CODE_TEMPLATE.format, secret_lines + benign_lines),
        f"{generate_text(1, 40)} {secrets[0]}",
        f"key {secrets[1]}, key {secrets[1]}",
    ]
    rows = run_secret_scan(spark, enumerate(texts))
    detected = {
        doc_id: [text[start:end] for kind, start, end in spans if kind == NOVEL]
        for doc_id, text, spans in rows
    }
    assert sum(
        detected[doc_id] == [secret] for doc_id, secret in enumerate(secrets)
    ) >= 0.95 * len(secrets)
    assert [
        detected[doc_id]
        for doc_id in range(len(secrets), len(texts))
        if detected[doc_id]
    ] == [[secrets[1]] * 2]


def test_repeated_secret_is_not_learned_as_identifier(spark):
    docs_df = documents(
        spark, enumerate([CODE_TEMPLATE.format("auth = 'q7Zk2xWp9LmB4vTc8RhY'")] * 20)
    )
    identifiers = learn_identifiers(docs_df)
    assert {"warehouse", "shipment", "region", "invoice"} <= set(identifiers) and all(
        map(str.isalpha, identifiers)
    )
    assert collect_rows(
        find_secrets(docs_df, identifiers).select(F.size("secrets")).distinct()
    ) == [(1,)]


def test_redaction_merges_overlapping_spans(spark):
    scanned_df = find_secrets(
        documents(spark, [(1, f"é token = {'0a' * 20}!"), (2, None)]), identifiers=[]
    )
    assert_same_rows(
        replace_spans(scanned_df, "secrets", "<secret>").select("text"),
        [("é <secret>!",), (None,)],
    )


def test_empty_input_returns_no_rows(spark):
    assert run_secret_scan(spark, []) == []
