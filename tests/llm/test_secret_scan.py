"""Test secret detection, classification and redaction. All credentials are synthetic."""

import hashlib
import random
import re

from sellthrough.llm import queries, secret_scan
from sellthrough.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpora import documents, with_clashing_columns
from tests.support import assert_same_rows, get_physical_plan

HEX = "0123456789abcdef01"
ACCESS = "AKIA" + "Q7ZK" * 4
OPAQUE = "xY3" * 9
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
TEXT_FRAGMENTS = [
    HEX,
    ACCESS,
    "AKIA12",
    "abc123",
    "Token",
    "API_KEY'",
    "paſſword",
    "=",
    " : ",
    '"',
    " ",
    "\n",
    "é\U0001f600",
]


def base_spans(text: str) -> list[tuple]:
    rules = [
        ("assign", f"(?ai){ASSIGNMENT_PATTERN}", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference(spark, tmp_path, as_on_a_cluster):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(300)
    ]
    texts += [None, "", f"token=secret = {HEX}", f"é {HEX}" * 20_000, "f" * 300_000]
    rows = [*enumerate(texts), (0, texts[0]), (1, HEX), (None, ACCESS, None)]
    with_clashing_columns(documents(rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = []
    for doc_id, text, *_ in rows:
        spans = base_spans(text or "")
        digest = hashlib.sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(
                    sum(span[0] == kind for span in spans)
                    for kind in secret_scan.BASE_KINDS
                ),
                digest,
            )
        )
    report = queries.run_secret_report(spark, str(tmp_path)).collect()
    assert_same_rows([row[:5] for row in report], expected)
    for row in report:
        serialized_spans = ",".join(
            span
            for span in row.spans.split(",")
            if span.startswith(secret_scan.BASE_KINDS)
        )
        assert hashlib.sha256(serialized_spans.encode()).hexdigest() == row.base_sha256


def test_owner_count_distinguishes_examples_from_live_credentials():
    rows = [(n, f"{ACCESS} {OPAQUE}", f"owner {n % 3}") for n in range(6)]
    rows += [(n, f"{HEX} z{OPAQUE}", "one owner") for n in range(10, 18)] * 2
    rows += [
        (20, "password=changeme-changeme", None),
        (21, "db://admin:s3cr3t-w0rd@host", None),
    ]
    secrets_by_doc = {
        row.doc_id: row.secrets for row in find_secrets(documents(rows)).collect()
    }
    actual = {
        n: [(s.kind, s.repositories, s.owners, s.live) for s in secrets_by_doc[n]]
        for n in (0, 10, 20, 21)
    }
    assert actual == {
        0: [("access", 6, 3, False)],
        10: [("hex", 8, 1, True), ("opaque", 8, 1, True)],
        20: [("assign", 1, 1, False)],
        21: [("login", 1, 1, True)],
    }


def test_redaction_replaces_only_matched_spans():
    cases = {
        f'é\U0001f600 token = "{HEX}" and {ACCESS}.': 'é\U0001f600 [SECRET]" and [SECRET].',
        f"{HEX}.{ACCESS}": "[SECRET].[SECRET]",
        f"{HEX}{ACCESS} is one opaque token": "[SECRET] is one opaque token",
        "secret: your_secret_here!": "[EXAMPLE]!",
        "a clean text": "a clean text",
        "": "",
        None: None,
    }
    docs = with_clashing_columns(documents([*enumerate(cases)] * 2))
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    assert_same_rows(
        redacted_df.select("doc_id", "text"), [*enumerate(cases.values())] * 2
    )


def test_empty_input_returns_no_rows_and_plans_have_no_python_udfs(monkeypatch):
    plans, materialize = [], secret_scan.materialize
    monkeypatch.setattr(
        secret_scan,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    assert find_secrets(documents([])).collect() == []
    plans.append(
        get_physical_plan(redact_secrets(documents([(1, HEX)]).repartition(2)))
    )
    assert not re.search("Python|Pandas|Arrow", "".join(plans))
