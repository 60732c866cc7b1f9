import hashlib
import random
import re
import string

from riskpair.llm.secrets import document_secrets, mask_secrets, randomness, scan_secrets
from tests.llm.helpers import documents, with_clashing_columns

PATTERNS = {
    "assign": r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def expected(text):
    """Pattern spans by a plain search of one text."""
    spans = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            if len(m[2] if kind == "assign" else m[0]) >= {"assign": 6, "access": 20, "hex": 24}[kind]:
                spans.append((m.start(), k, f"{kind}:{m.start()}:{m.end()}"))
    return [x[2] for x in sorted(spans)]


def check(rows, texts):
    for row in rows:
        base = expected(texts[row.doc_id])
        assert [x for x in row.spans.split(",") if x and not x.startswith("random")] == base
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(x.startswith(k) for x in base) for k in PATTERNS]


# All credentials here are made up for the test.
ODD = [
    None, "", " ", "é token = 'abc123' ü", "TOKEN:abcdef", "apiKey=abcde", "api_key : \"a/b+c=d\"", "ſecret=abcdef", "toKen=abcdef",
    "AKIA", "AKIA" + "B" * 16, "xAKIA" + "7" * 16 + "é", "a" * 23, "b" * 24, "password" * 3 + "=password=secret:123456",
    "token=" + "0123456789abcdef" * 2, "x" * 5000 + " secret=zzzzzz", "token   =   \n abcdef",
]


def test_patterns_match_a_plain_search(spark):
    texts = ODD + ODD
    rows = scan_secrets(with_clashing_columns(documents(spark, texts))).collect()
    assert len(rows) == len(texts)
    check(rows, texts)


def test_patterns_on_the_documents_table(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = document_secrets(spark, sf0001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    check(rows, texts)


def test_tests_tell_random_strings_from_words():
    draw = random.Random(1)
    strings = ["".join(draw.choices(string.ascii_letters + string.digits, k=40)).encode() for _ in range(300)]
    passed = sum(randomness(x) > 0.05 for x in strings)
    assert passed > 270
    assert randomness(b"internationalisationundvereinigung") < 0.01
    assert randomness(b"a1" * 20) < 0.01


def test_random_strings_stand_out_from_many_words(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choices(["tion", "the", "er", "and", "ing", "ver", "ein"], k=10))
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=44)) + "7" for _ in range(40)]
    texts = [" ".join(word() for _ in range(20)) + (f" {keys[i]} ." if i < 40 else "") for i in range(200)]
    rows = {r.doc_id: r.spans for r in scan_secrets(documents(spark, texts)).collect()}
    assert sum("random" in rows[i] for i in range(40)) > 30
    assert not any(rows[i] for i in range(40, 200))


def test_a_random_string_is_found_in_a_single_short_text(spark):
    key = "".join(random.Random(3).choices(string.ascii_letters + string.digits, k=44))
    docs = documents(spark, [f"the value is {key} for now", "internationalisation2vereinigungundverwaltung stays"])
    assert sorted(r.text for r in mask_secrets(docs).collect()) == ["internationalisation2vereinigungundverwaltung stays", "the value is [SECRET] for now"]


def test_mask_keeps_rows_and_clean_texts(spark):
    docs = with_clashing_columns(documents(spark, ODD))
    out = mask_secrets(docs)
    assert out.schema == docs.schema
    got = {r.doc_id: r.text for r in out.collect()}
    for i, text in enumerate(ODD):
        if not expected(text):
            assert got[i] == text
        else:
            assert "[SECRET]" in got[i] and not expected(got[i])
    assert mask_secrets(docs.limit(0)).count() == 0 == scan_secrets(docs.limit(0)).count()
