"""Test pattern-based and assignment-based secret detection. All credentials here are fake."""

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm import jobs
from tagtide.llm.secret_scan import find_secrets, redact_secrets, secret_spans
from tests.llm.corpus import make_documents, make_edge_case_rows, rows_of

HEX = "0123456789abcdef" * 2
ACCESS_KEY = "AKIA" + "MADEUP" * 3
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
PATTERNS = (
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)


def reference_secret_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_literal_secrets(text: str) -> list[str]:
    return [
        text[span.start : span.end]
        for span in secret_spans(text)
        if span.kind == "literal"
    ]


TEXT_FRAGMENTS = [
    *" =:\"'\n😀+(${}\\",
    "Token",
    "toKen",
    "api_key",
    "x1",
    "abcdefg",
    HEX[1:],
    ACCESS_KEY,
    '"""',
]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_pattern_spans_match_brute_force(text):
    assert [
        span[:3] for span in secret_spans(text) if span.kind != "literal"
    ] == reference_secret_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('a = "q7!Lm#zz"\nb = a\ndbPass = b', ["q7!Lm#zz"]),
        (
            'a = "Zx81"; b = "Qp07"\nconst authToken = a + "-" + b;',
            ["Zx81", "Qp07", "-"],
        ),
        ('pwd = "Zx8"\npwd += "Qp07"', ["Zx8", "Qp07"]),
        ('PART=k3Jd92m\nexport DB_PWD="${PART}!x"', ["k3Jd92m", "!x"]),
        ('key_part = "k3Jd92m"\nh = {"Authorization": f"{key_part}"}', ["k3Jd92m"]),
        ('SIGNING_KEY = (\n  "k3Jd92m"\n  "77aBc"\n)', ["k3Jd92m", "77aBc"]),
        ('private_key: str = """k3Jd\n92mAA"""', ["k3Jd\n92mAA"]),
        ("db:\n  passphrase: k3Jd92m#x\n  port: 5432", ["k3Jd92m#x"]),
        ("env['CLIENT_SECRET'] = 'sword&fish'", ["sword&fish"]),
        (
            '<pwd>k3Jd92mQ</pwd><add key="AccessKey" value="Zx81Qp07"/>',
            ["k3Jd92mQ", "Zx81Qp07"],
        ),
        (
            'user.setPassword("k3Jd92m"); define("DB_PASS", "Zx81Qp")',
            ["k3Jd92m", "Zx81Qp"],
        ),
        ('dsn := "Server=db;Pwd=k3Jd92mQ;"', ["k3Jd92mQ"]),
        ("see postgres://app:k3Jd92m@db.example/x", ["k3Jd92m"]),
        ('def login():\n  connect(pwd=LATER)\nLATER = "q7!Lm#zz"', ["q7!Lm#zz"]),
        ("db.pass=${shared.pwd}\nshared.pwd=k3Jd92m", ["k3Jd92m"]),
        (
            "- name: DB_PASS\n  value: k3Jd92m\n- name: HOST\n  value: db01east",
            ["k3Jd92m"],
        ),
        ('[{"Key": "api-key", "Value": "Zx81Qp07"}]', ["Zx81Qp07"]),
        (
            "tls:\n  private_key: |\n    k3Jd92m\n    77aBc\n  port: 1",
            ["k3Jd92m\n    77aBc"],
        ),
        (
            '#define WIFI_PASS "k3Jd92m"\nENV API_TOKEN Zx81Qp07',
            ["k3Jd92m", "Zx81Qp07"],
        ),
        ("tool --user adm1n42 --password k3Jd92m --token --v3rbose", ["k3Jd92m"]),
        ("Authorization: Bearer k3Jd92m.Zx81", ["k3Jd92m.Zx81"]),
        ("Give the --password option -- or the --token instead.", []),
        ('a = "q7!Lm#zz"\na = load()\npwd = a', []),
        (
            'title = "q7!Lm#zz"; password_file = "/etc/p4ss!"; compass = "n0rth-e4st"',
            [],
        ),
        ('pwd = getpass("Pr0mpt!!"); pwd = config["k3Jd92m"]', []),
        ('pwd = "${UNSET_1}"; pwd=$UNSET_22', []),
        ('pwd = "changeme1"; pwd = "Enter a password"; if pwd == "": pass', []),
        ("The secret: nobody knows. Credentials: unbelievable! Pass: 2024-03-04", []),
    ],
)
def test_detects_literals_only_when_assigned_to_sensitive_names(text, expected):
    assert find_literal_secrets(text) == expected


# These credentials are made up for the test.
@pytest.mark.parametrize(
    ("setting", "secret"),
    [
        ("SECRET_KEY=%s", "qwertyasdfghzxcvb"),
        ("run with SECRET_KEY=%s and wait", "correctHorseBattery"),
        ("db_pass: %s", "84927361"),
        ('passphrase = "%s"', "correct horse battery staple"),
        ('passphrase: "%s"', "correct horse battery staple"),
        ('words = "%s"\npassphrase = words', "correct horse battery staple"),
        ('{"passphrase": "%s"}', "my secret horse staple"),
        ("db:\n  pwd: %s # main\n  port: 5432", "qwertyasdfgh"),
        ("- name: DB_PASS\n  value: %s", "84927361"),
        ("[db]\npass = %s\r\n", "qwertyasdfgh"),
        ("db.pass=%s", "correct_horse_battery"),
        ("<pwd>%s</pwd>", "84927361"),
        ("tool --password %s --verbose", "qwertyasdfgh"),
    ],
)
def test_detects_plain_literals_in_sensitive_settings(setting, secret):
    assert find_literal_secrets(setting % secret) == [secret]


@pytest.mark.parametrize(
    "text",
    [
        "Secret: friendship\ncredentials: unbelievable\nThe pass: 84927361",
        'Her secret: "nobody will ever know"',
        "The mountain-pass: beautiful in winter. Use --password whenever asked.",
        "db_pass = user_input\nself.pwd = args.phrase\nconnect(pwd=storedValue)",
        'SECRET_KEY=changemeplease\npwd = "Type it again: "\ndb_pass: required',
        "private_key: /etc/ssl/server.pem\nfirst_pass: 2024-03-04\nsort_key=lastname",
    ],
)
def test_ignores_prose_variables_and_placeholders(text):
    assert find_literal_secrets(text) == []


def test_redacts_plain_secrets(spark):
    text = 'SECRET_KEY=qwertyasdfghzxcvb\ndb_pass: 84927361\npassphrase = "correct horse staple"'
    expected = 'SECRET_KEY=[REDACTED]\ndb_pass: [REDACTED]\npassphrase = "[REDACTED]"'
    assert redact_secrets(make_documents(spark, [(1, text)])).first().text == expected


@pytest.mark.parametrize(
    "unit",
    [
        "a=",
        'a="',
        "x",
        "pwd = pwd + pwd\n",
        'pwd += "a1"\n',
        "token ",
        "<a>",
        " a: |\n",
        "--a ",
    ],
)
def test_scans_long_adversarial_inputs_in_linear_time(unit):
    assert secret_spans(f'pwd = "k3Jd92m"\n{unit * 30_000}:')[0][:3] == (
        "literal",
        7,
        14,
    )


def test_redaction_keeps_names_and_merges_overlaps(spark):
    texts = [
        f'😀 token = "{HEX}" and {ACCESS_KEY}.',
        'a = "q7!Lm#zz"; pwd = a',
        "nothing here",
    ]
    expected = [
        '😀 token = "[REDACTED]" and [REDACTED].',
        'a = "[REDACTED]"; pwd = a',
        "nothing here",
    ]
    redacted_df = redact_secrets(make_documents(spark, enumerate(texts)))
    assert rows_of(redacted_df, "*") == rows_of(
        make_documents(spark, enumerate(expected)), "*"
    )
    assert not any(map(secret_spans, expected))


def test_edge_case_rows_have_no_findings_and_are_unchanged(odd_docs, no_docs):
    span_counts_df = find_secrets(odd_docs).selectExpr("doc_id", "size(spans)")
    assert rows_of(span_counts_df, "*") == Counter(
        (row[0], 0) for row in make_edge_case_rows()
    )
    assert rows_of(redact_secrets(odd_docs), "*") == rows_of(odd_docs, "*")
    assert find_secrets(no_docs).collect() == []


def test_secret_scan_job_matches_brute_force(spark, sample_dir, sample_texts):
    expected = Counter()
    for doc_id, text in sample_texts.items():
        spans = reference_secret_spans(text or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in PATTERNS]
        expected[
            doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized
        ] += 1
    assert rows_of(jobs.secret_findings(spark, sample_dir), "*") == expected
