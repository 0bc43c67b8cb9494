import random
import re
import string
from hashlib import sha256
from operator import itemgetter

from clicktide.llm import queries
from clicktide.llm.secret_scan import scan_secrets
from tests.llm.corpus import (
    make_docs,
    make_edge_case_rows,
    collect_dicts,
    with_clashing_columns,
)
from tests.support import assert_rows

BASE_PATTERNS = {
    "assign": (
        r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def make_fake_secret(seed, alphabet=string.ascii_letters + string.digits, length=32):
    """Return a deterministic fake secret. None of the credentials in these tests are real."""
    return "".join(random.Random(seed).choices(alphabet, k=length - 1)) + "7"


def base_scan_by_brute_force(text):
    spans = sorted(
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            BASE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return (
        *(sum(span[2] == kind for span in spans) for kind in BASE_PATTERNS),
        sha256(serialized.encode()).hexdigest(),
    )


def test_base_spans_match_brute_force(spark, tmp_path):
    digest = make_fake_secret(1, "0123456789abcdef")
    fragments = [
        *"token PassWD api_key ſecret AKIA ABCDEF \U0001f600".split(),
        "=",
        ": ",
        '"',
        " ",
        "\n",
        digest[:16],
    ]
    rows = make_edge_case_rows() + [
        (1, f'\U0001f600 é Token\' = "{digest}" {digest[1:]} x{digest}x', "web"),
        (
            2,
            "token=token: abcdefghij secret=1234567 APIKEY:12345678 password=password",
            "web",
        ),
        (3, f"AKIA{'B' * 11} AKIA{'B' * 12} AKIAAKIA{'B' * 12}", None),
        (4, f"{digest} token=short " * 5000, "web"),
        *(
            (seed, "".join(random.Random(seed).choices(fragments, k=200)), "web")
            for seed in range(10, 200)
        ),
    ]
    with_clashing_columns(make_docs(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.secret_ownership(spark, str(tmp_path)).toArrow()
    base_results = actual.select(
        ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256"]
    )
    assert_rows(
        base_results,
        [(doc_id, *base_scan_by_brute_force(text)) for doc_id, text, _ in rows],
    )
    spans = {row["doc_id"]: row["spans"] for row in actual.to_pylist()}
    assert spans[1] == "assign:4:46,hex:14:46,opaque:48:79,opaque:80:114,hex:81:113"


def test_assignment_span_starts_at_key_and_records_value_offsets(spark, tmp_path):
    docs = make_docs(spark, [(1, f"é secret = 'AKIA{'B' * 12}' token=short", "web")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    (row,) = collect_dicts(queries.secret_ownership(spark, str(tmp_path)))
    assert row["spans"] == "assign:2:28,access:12:28"
    assert row["base_sha256"] == sha256(row["spans"].encode()).hexdigest()
    (row,) = collect_dicts(scan_secrets(docs, "doc_id", "source"))
    assert list(map(itemgetter("match_start", "start", "end"), row["secrets"])) == [
        (2, 12, 28),
        (12, 12, 28),
    ]


def test_ownership_separates_examples_from_live_credentials(spark):
    example, leaked, shared, opaque, opaque_example = (
        make_fake_secret(seed) for seed in range(5)
    )
    rows = [
        *(
            (doc_id, f"token={example} {opaque_example}", f"owner {doc_id % 3}")
            for doc_id in range(100, 400)
        ),
        *((doc_id, f"secret: {leaked}", None) for doc_id in (1, 2, 3, 4, 4)),
        (5, f"token={shared}", "a"),
        (6, f"token={shared}", "b"),
        (7, "password=your_password_here token=aaaaaaaaaaaa", "a"),
        (
            8,
            f"Bearer {opaque} /archive/2024/a-long-title-of-a-post AbstractSingletonFactory2",
            "a",
        ),
        (9, f"db://me:{opaque[:12]}@host", "a"),
    ]
    secrets_by_doc = {
        row["doc_id"]: row["secrets"]
        for row in collect_dicts(
            scan_secrets(make_docs(spark, rows), "doc_id", "source")
        )
    }

    def summarize_secrets(doc_id):
        return list(
            map(
                itemgetter("kind", "verdict", "n_repositories", "n_owners"),
                secrets_by_doc[doc_id],
            )
        )

    assert summarize_secrets(100) == [("assign", "example", 300, 3)]
    assert summarize_secrets(4) == [("assign", "live", 4, 1)]
    assert summarize_secrets(5) == [("assign", "shared", 2, 2)]
    assert summarize_secrets(7) == [("assign", "placeholder", 1, 1)] * 2
    assert summarize_secrets(8) + summarize_secrets(9) == [
        ("opaque", "live", 1, 1),
        ("url", "live", 1, 1),
    ]
    assert [
        (secret["start"], secret["end"])
        for secret in secrets_by_doc[8] + secrets_by_doc[9]
    ] == [(7, 39), (8, 20)]
    assert secrets_by_doc[8][0]["digest"] == sha256(opaque.encode()).hexdigest()


def test_empty_input_returns_no_secrets(spark):
    assert collect_dicts(scan_secrets(make_docs(spark, []), "doc_id", "source")) == []
