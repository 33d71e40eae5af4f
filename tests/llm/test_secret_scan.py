"""Test secret scanning against Python regular expressions and a reference entropy calculation."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from shelfcast.llm.queries import find_secrets
from shelfcast.llm.secret_scan import CHARACTER_CLASSES, AllowList, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    physical_plan,
    generate_text,
)

# All credentials in this file are fake test data.
RANDOM_KEY = "q7Zp2Lx9Vb4Nt6Rk1Wm8Hs3Jd5Fg0YcUaE"
FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "passwd'",
        'API_key"',
        "apikey",
        "secret",
        "ſecret",
        "toKen",
    ),
    *(
        "=",
        " : ",
        ":'",
        " ",
        "\n",
        "😀",
        "é",
        "abc",
        "abcdef",
        "AKIA",
        "QWERTY12",
        "0f1e2d3c4b5a",
        RANDOM_KEY,
    ),
    *("AKIAQWERTY12ZXCVBNM", "9d04c7e1b8a35f62c0e7d19b4a8f"),
]
BASE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def entropy(window):
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def expected_spans(text):
    spans = [
        (kind, *match.span(), None)
        for kind, pattern, group, min_length in BASE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    for char_class in CHARACTER_CLASSES:
        for run in re.finditer(
            f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}", text or ""
        ):
            if not re.search(char_class.required, run[0]):
                continue
            max_entropy = max(
                entropy(run[0][i : i + char_class.window])
                for i in range(len(run[0]) - char_class.window + 1)
            )
            if round(max_entropy, 9) >= char_class.min_bits and not any(
                re.search(p, run[0]) for p in AllowList().patterns
            ):
                spans.append((char_class.kind, *run.span(), pytest.approx(max_entropy)))
    return sorted(spans, key=lambda span: span[1])


def detect_spans(spark, texts, **options):
    rows = collect_by_id(
        scan_secrets(make_documents(spark, enumerate(texts)), **options).select(
            "doc_id", "secrets"
        )
    )
    return [
        [tuple(span.values()) for span in rows[doc_id]["secrets"]]
        for doc_id in range(len(texts))
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    random_texts = ["".join(rng.choices(FRAGMENTS, k=25)) for _ in range(150)]
    many_secrets_text = " 😀 ".join(f"token={i:08d}" for i in range(700))
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        many_secrets_text,
        "token=token : abcdefgh",
        "AKIA" + "Q" * 15,
        f"{generate_text(0, 40_000)} {RANDOM_KEY}",
    ]


def test_spans_and_entropies_match_brute_force(spark, texts):
    actual = detect_spans(spark, texts)
    assert actual == [expected_spans(text) for text in texts]
    assert len({span[0] for spans in actual for span in spans}) == 9


def test_sliding_window_detects_key_in_low_entropy_string(spark):
    padded = "A" * 200 + RANDOM_KEY + "A" * 200
    assert entropy(padded) < 1
    assert "entropy_base64" in [span[0] for span in detect_spans(spark, [padded])[0]]


def test_detects_full_span_of_short_single_case_and_alphabetic_keys(spark):
    lower = string.ascii_lowercase
    upper = string.ascii_uppercase
    digits = string.digits
    alphabets = [
        lower + upper + digits,
        lower + upper + digits + "+/",
        lower + digits,
        upper + digits,
    ]
    min_detections = dict.fromkeys(alphabets, 196) | dict.fromkeys(
        [lower + upper, lower, upper], 188
    )
    rng = random.Random(0)
    # These keys are fake test data.
    keys = [
        "".join(rng.choices(alphabet, k=20))
        for alphabet in min_detections
        for _ in range(200)
    ]
    is_detected = [
        any(span[1:3] == (0, 20) for span in spans)
        for spans in detect_spans(spark, keys)
    ]
    for i, (alphabet, min_count) in enumerate(min_detections.items()):
        assert sum(is_detected[200 * i : 200 * (i + 1)]) >= min_count, alphabet


def test_words_and_identifiers_are_not_flagged(spark):
    non_secrets = [
        *(
            "internationalization",
            "getDefaultBackgroundColorById",
            "MAXIMUM_NUMBER_OF_WORKER_THREADS",
        ),
        *(
            "docs/getting-started/quick-overview",
            "user_account_settings_v2",
            "news/2021/05/weather",
            "la" * 50_000,
        ),
    ]
    assert detect_spans(spark, non_secrets) == [[] for _ in non_secrets]


def test_allow_list_suppresses_only_entropy_findings(spark):
    allow_list = AllowList(
        patterns=("^x",), sha256=(hashlib.sha256(RANDOM_KEY.encode()).hexdigest(),)
    )
    allowed_by_hash, allowed_by_pattern, assignment, unlisted = detect_spans(
        spark,
        [RANDOM_KEY, f"x{RANDOM_KEY}", f"secret: {RANDOM_KEY}", RANDOM_KEY[::-1]],
        allowed=allow_list,
    )
    assert (allowed_by_hash, allowed_by_pattern, assignment) == (
        [],
        [],
        [("assign", 0, 42, None)],
    ) and unlisted


def test_query_returns_spans_digests_and_counts(spark, texts, tmp_path):
    make_documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for doc_id, row in collect_by_id(find_secrets(spark, str(tmp_path))).items():
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end, _ in expected_spans(texts[doc_id])
        ]
        base_spans = ",".join(span for span in spans if not span.startswith("entropy"))
        assert (row["spans"], row["base_sha256"]) == (
            ",".join(spans),
            hashlib.sha256(base_spans.encode()).hexdigest(),
        )
        assert [row[f"n_{kind}"] for kind, *_ in BASE_PATTERNS] == [
            base_spans.count(kind) for kind, *_ in BASE_PATTERNS
        ]


def test_scan_preserves_rows_and_handles_empty_input(spark):
    assert (
        scan_secrets(
            make_documents(spark, [(1, RANDOM_KEY), (1, RANDOM_KEY), (None, None)])
        ).count()
        == 3
    )
    assert scan_secrets(make_documents(spark, [])).collect() == []


def test_scan_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    plan = physical_plan(
        scan_secrets(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Exchange|Python|Arrow", plan)
