"""Tests for secret detection and redaction. All credentials are fake."""

import re
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from shoptide.llm import queries
from shoptide.llm.assignments import Value, parse_assignments
from shoptide.llm.secret_scan import redacted, score, with_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents

ASSIGNMENTS = {
    'seed = "k7#Qz!p0"\nalias = seed\ndb_password = alias': ["k7#Qz!p0"],
    'a = "Zx9!"; b = "Lm#4"; unused = "Pq7%rs"; apiKey := a + b': ["Zx9!", "Lm#4"],
    'x = "old#9Value"\nx = "new#7Value"\npwd = x': ["new#7Value"],
    'PART=9f!Kq2\nexport DB_PASS="${PART}#tail7"': ["9f!Kq2", "#tail7"],
    '{"client": {"private_key": "n0t a r3al key!", "colour": "bl4ck!ish"}}': [
        "n0t a r3al key!"
    ],
    "env:\n  - name: SMTP_PASS\n    value: 'c0rrect h0rse'\n  - name: HOST\n    value: 'm41l!host'": [
        "c0rrect h0rse"
    ],
    "<user>ann</user><passphrase> t0p s3cret </passphrase>": ["t0p s3cret"],
    'conn.setPassword("h!dden99"); print("h!dden98")': ["h!dden99"],
    'os.getenv("SIGNING_KEY", "f4ll#back")': ["f4ll#back"],
    "$config['pwd'] => 'gu3ss m3!'": ["gu3ss m3!"],
    'credential: str = """mul7i\nl!ne"""': ["mul7i\nl!ne"],
    'url = "https://example.com/?user=ann&pwd=Zq9!x7Lp&x=1"': ["Zq9!x7Lp"],
    'pwd = None; pwd = "<your password>"; pwd = "xxxxxx"; pwd = settings.pwd; pwd = "${MISSING}"': [],
    'if pwd == "n0t#assigned": pwd = input(); bypass = "Zq9!x7Lp"; key = "name"': [],
    "The passphrase: nobody knows it.": [],
}


def base_findings(text: str | None) -> list[tuple[str, int, int]]:
    pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    findings = [
        ("assign", *m.span())
        for m in re.finditer(pattern, text or "", re.I | re.A)
        if len(m[2]) >= 6
    ]
    findings += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(m[0]) >= 20
    ]
    findings += [
        ("hex", *m.span())
        for m in re.finditer("[0-9a-f]+", text or "")
        if len(m[0]) >= 24
    ]
    return sorted(findings, key=lambda finding: finding[1])


@pytest.fixture(scope="module")
def scanned(spark):
    return {
        row.text: row.secrets
        for row in with_secrets(documents(spark, list(ASSIGNMENTS))).collect()
    }


@pytest.mark.parametrize("text", ASSIGNMENTS)
def test_detects_literals_propagated_to_sensitive_names(scanned, text):
    assert [
        text[finding.start : finding.end]
        for finding in scanned[text]
        if finding.kind == "literal"
    ] == ASSIGNMENTS[text]


def test_non_literal_report_spans_match_reference_regexes(spark, tmp_path):
    rng = Random(7)
    fragments = [
        "password",
        "PassWd",
        "ſecret",
        "toKen",
        "API_KEY",
        "apikey",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "😀",
        "ab",
    ]
    fragments += [
        "AKIA",
        "Z" * 15,
        "0123456789ab",
        "x+/._-",
        "${a}",
        "(",
        "<a>",
        "</a>",
        "\\",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(500)),
        "x " * 10**6 + "token=abcdef",
    ]
    extra_columns = {"lang": F.lit("en"), "source": F.lit("web"), "n_chars": F.lit(0)}
    documents(spark, texts).withColumns(extra_columns).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = collect_by_doc_id(queries.secret_scan(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        row, base_spans = rows[doc_id], [
            ":".join(map(str, finding)) for finding in base_findings(text)
        ]
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("literal")
        ] == base_spans
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in base_spans)
            for kind in ("assign", "access", "hex")
        )


def test_reports_full_assignment_span_but_redacts_only_the_value(spark, tmp_path):
    # These credentials are fake.
    texts = [
        '😀 Token = "abcdef"',
        "api_key:AKIA" + "Z" * 16,
        "0" * 23 + "apikey=abcdef",
        'pwd = "token=abcdef!"',
    ]
    base_spans = [
        "assign:2:17",
        "assign:0:28,access:8:28",
        "hex:0:24,assign:23:36",
        "assign:7:19",
    ]
    docs = documents(spark, texts).withColumns(
        {"lang": F.lit("en"), "source": F.lit("web"), "n_chars": F.lit(0)}
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(queries.secret_scan(spark, str(tmp_path)).collect())
    assert [row.spans for row in rows] == [*base_spans[:3], "assign:7:19,literal:7:20"]
    assert [row.base_sha256 for row in rows] == [
        sha256(spans.encode()).hexdigest() for spans in base_spans
    ]
    first_row = collect_by_doc_id(
        with_secrets(docs).withColumn("masked", redacted(F.col("text")))
    )[0]
    assert [
        (finding.match_start, finding.start, finding.end)
        for finding in first_row.secrets
    ] == [(2, 11, 17)]
    assert first_row.masked == '😀 Token = "[REDACTED]"'


def test_redacts_secret_after_long_benign_prefix(spark):
    # This credential is fake.
    secret = "Zq9!x7Lp#4Kd"
    texts = [
        f'pwd = "{"x" * 300}{secret}"',
        f"<secret>{'plain words ' * 30}{secret}</secret>",
    ]
    rows = collect_by_doc_id(
        documents(spark, texts).withColumn("text", redacted(F.col("text")))
    )
    assert [rows[0].text, rows[1].text] == [
        'pwd = "[REDACTED]"',
        "<secret>[REDACTED]</secret>",
    ]


def test_long_concatenation_scores_same_as_equivalent_literal():
    rng = Random(9)
    fragments = [
        "x",
        "X",
        "ab.",
        ".",
        "..",
        "<",
        ">",
        "%",
        "\n",
        "your ",
        "7",
        "é",
        "ü",
        "😀",
        "٣",
        "_",
        "plain words ",
    ]
    for _ in range(3000):
        subset = rng.sample(fragments, 3)
        a, b, c = (
            "".join(rng.choice(subset) * rng.choice([0, 1, 1, 150]) for _ in range(3))
            for _ in range(3)
        )
        *_, (name, value) = parse_assignments(
            f'a = """{a}"""; b = a + """{b}"""; pwd = b + """{c}""" + a'
        )
        assert score(name, value) == pytest.approx(
            score("pwd", Value(a + b + c + a, [], [], True))
        )


def test_adversarial_inputs_do_not_hang_or_exhaust_memory(spark):
    exponential_concat = (
        'v0 = "Zq9!x7Lp"\n'
        + "".join(f"v{n + 1} = v{n} + v{n}\n" for n in range(5000))
        + "pwd = v5000"
    )
    repetitive_texts = [
        fragment * 100_000 + "="
        for fragment in ("a", "a-", "a=", 'a="', "a = b + ", "<a>", "a(", "a='''", "${")
    ]
    rows = collect_by_doc_id(
        with_secrets(documents(spark, [exponential_concat, *repetitive_texts]))
    )
    assert [(finding.start, finding.end) for finding in rows[0].secrets] == [(6, 14)]


def test_redaction_merges_overlapping_findings_and_rescan_finds_no_secrets(spark):
    texts = [
        f'token = "{"ab12" * 8}" and pwd = "k7#Qz!p0".',
        "AKIA" + "Z" * 16,
        "a = 1",
        *EDGE_CASE_TEXTS,
    ]
    redacted_df = documents(spark, texts).withColumn("text", redacted(F.col("text")))
    rows = collect_by_doc_id(with_secrets(redacted_df))
    expected = [
        'token = "[REDACTED]" and pwd = "[REDACTED]".',
        "[REDACTED]",
        *texts[2:],
    ]
    assert [(rows[doc_id].text, rows[doc_id].secrets) for doc_id in sorted(rows)] == [
        (text, []) for text in expected
    ]
