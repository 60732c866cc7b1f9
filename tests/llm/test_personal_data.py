import hashlib
import re

from riskpair.llm.personal_data import document_personal_data, find_personal_data, reliabilities
from tests.llm.helpers import documents, with_clashing_columns

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def fulfilled(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in value.split(".")),
        "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15,
    }[kind]


def expected(text):
    return [f"{kind}:{m.start()}:{m.end()}" for kind, p in PATTERNS.items() for m in re.finditer(p, text or "") if fulfilled(kind, m[0])]


def check(rows, texts):
    for r in rows:
        base = expected(texts[r.doc_id])
        assert [x for x in r.spans.split(",") if x.split(":")[0] in PATTERNS] == base, (r, texts[r.doc_id][:200])
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(x.startswith(k) for x in base) for k in PATTERNS]


# All personal data here is made up for the test.
CARD = "4000000000000002"
ODD = [
    None, "", "😀 é a@b.cd+x@y.zz..q@r.s a@b @c.d a@@b.c é", "1.2.3.4.5.6.7.8 256.1.1.1 000255.1.1.001 1.2.3 9.9.9.9é", f"{CARD} {CARD}", f"x{CARD}-", "4000 0000-0000 0002",
    "+1 (555) 010-9999 +12345678 + 1 +1234567 +1 2+3 4 5 6 7 8 9 0", "a." * 4000 + "@b.c", "x@" + "a." * 6000 + "b", "7" * 30_000, "7 " * 9_000, "1." * 9_000,
    " ".join(f"u{i}@mail.example.com 10.0.0.{i % 300}" for i in range(1500)), "+" * 500 + "1" * 9, "٣٤٥ +٣٤٥٦٧٨٩٠١٢",
]


def test_patterns_match_a_plain_search(spark):
    rows = find_personal_data(with_clashing_columns(documents(spark, ODD * 2))).collect()
    assert len(rows) == 2 * len(ODD)
    check(rows, ODD * 2)
    assert find_personal_data(documents(spark, [None]).limit(0)).count() == 0


def test_patterns_on_the_documents_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_personal_data(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    check(rows, texts)


def test_votes_add_spans_that_the_patterns_miss(spark):
    good = [f"paid by card {CARD} {CARD}", "call 212-555-0199 now", "write to jo.doe (at) mail.example.com"]
    bad = ["order 1234567890123456 1111111111111111", "version 012-055-0199"]
    rows = {r.doc_id: r.spans for r in find_personal_data(documents(spark, good * 20 + bad * 20)).collect()}
    assert rows[0] == "joined_card:13:29,joined_card:30:46" and rows[1] == "local_phone:5:17" and rows[2] == "hidden_email:9:37"
    assert rows[60] == rows[61] == ""


def test_reliable_labelers_outweigh_a_random_one():
    counts = {(a, a, c): 100 for a in (1, -1) for c in (1, -1)}
    chance = reliabilities(counts)
    assert all((chance[v] > 0.9) == (v[0] == 1) for v in counts)
