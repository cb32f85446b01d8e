"""Check detected secret spans against a Python regex reference. All credentials are fake."""

import random
import re
from hashlib import sha256

from barmill.llm import queries
from barmill.llm.secret_scan import find_secrets
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    collect_sorted_tuples,
    with_ids,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
FRAGMENTS = [
    *"  \n=:'\"😀é.",
    *("token=", "SECRET: ", "Api_Key", "apikey = '", "toKen=", "passwd", "short"),
    *("AKIA", "Q7RT2M", "0123456789abcdef", "0123456789abcdef", "f"),
]


def reference_scan(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(span[2] for span in spans)
    counts = [
        sum(span[1] == rule_index for span in spans)
        for rule_index in range(len(SECRET_RULES))
    ]
    return (
        doc_id,
        *counts,
        sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_base_spans_match_reference_scan(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        *make_edge_case_rows(),
        (-1, "token=secret: abcdefghij"),
        (-2, "😀 AKIAQ7RT2MQ7RT2M AKIAQ7RT2MQ7RT2 " * 3000),
        *[(-3, "é token=k2J9x0Qp and token=k2J9x0Qp")] * 2,
        *(
            (-4, text)
            for text in ("token=k2J9x0Qp1z", "the token=k2J9x0Qp1z", "nothing")
        ),
        (-4, "token=k2J9x0Qp1z", "another source"),
        *((n, "".join(rng.choices(FRAGMENTS, k=80))) for n in range(300)),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    secrets_df = queries.secrets_per_document(spark, str(tmp_path))
    assert [row[:6] for row in collect_sorted_tuples(secrets_df)] == sorted(
        {reference_scan(*r) for r in with_ids(rows)}
    )


def test_assignment_span_starts_at_name_and_secret_span_covers_value(spark, tmp_path):
    # These credentials are fake.
    text = f'😀 token = "{"9f3c07be" * 4}" password=short db://app:Tr0ub4dor@host'
    docs = documents(spark, [(1, text)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    base_spans = "assign:2:43,hex:11:43"
    assert [
        row[:6]
        for row in collect_sorted_tuples(
            queries.secrets_per_document(spark, str(tmp_path))
        )
    ] == [
        (1, 1, 0, 1, sha256(base_spans.encode()).hexdigest(), f"{base_spans},url:69:78")
    ]
    secrets_df = find_secrets(docs, repository="doc_id", owner="source")
    assert collect_sorted_tuples(
        secrets_df.select("kind", "match_start", "start", "end")
    ) == [
        ("assign", 2, 11, 43),
        ("hex", 11, 11, 43),
        ("url", 62, 69, 78),
    ]


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_token = "ghp_" + "Zq81mNc04Lw7Rt5Yb2Kd"
    live_token = "ghp_" + "Hs3Vx96Pe0Ua4Jf8Tn1G"
    rows = [
        (n, f"{example_token} token=Mk4t9Qw2Lp", f"owner{n % 3}") for n in range(600)
    ]
    rows += [(1000 + n, f"use {live_token}", "single") for n in range(12)]
    rows += [
        (2000, "password = your_password_here", None),
        (2001, "db://app:Tr0ub4dor@host", None),
    ]
    secrets_df = find_secrets(
        documents(spark, rows), repository="doc_id", owner="source"
    )
    summary_df = secrets_df.groupBy(
        "kind", "verdict", "n_owners", "n_repositories", "start"
    ).count()
    assert collect_sorted_tuples(summary_df) == [
        ("assign", "example", 3, 600, 31, 600),
        ("assign", "placeholder", 1, 1, 11, 1),
        ("url", "live", 1, 1, 9, 1),
        ("vendor", "live", 1, 12, 4, 12),
    ]


def test_detects_arbitrarily_long_url_credentials(spark):
    credentials = [
        ("app", "Zq81mNw7Rt" * 20),
        ("u" * 65, "Tr0ub4dor"),
        ("u" * 9000, "Hs3Vx9P" * 9000),
    ]
    rows = [
        (n, f"db://{user}:{password}@host")
        for n, (user, password) in enumerate(credentials)
    ]
    rows += [(10, "db://app:" + "Zq81mNw7Rt" * 9000), (11, "db://app:Zq81m@host")]
    secrets_df = find_secrets(
        documents(spark, rows), repository="doc_id", owner="source"
    )
    assert collect_sorted_tuples(
        secrets_df.select("doc_id", "kind", "start", "end", "value_hash")
    ) == [
        (
            n,
            "url",
            6 + len(user),
            6 + len(user + password),
            sha256(password.encode()).hexdigest(),
        )
        for n, (user, password) in enumerate(credentials)
    ]


def test_empty_input(spark):
    assert find_secrets(documents(spark, []), "doc_id", "source").collect() == []
