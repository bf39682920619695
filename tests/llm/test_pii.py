import hashlib
import re

import pytest

from postscope.llm.pii import KINDS, LOOSE, find_spans, fit_scores, personal_spans, redact, spans_text
from postscope.llm.queries import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))]
    return sum(doubled) % 10 == 0


def expected(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else 0, "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


# Addresses and numbers made up for this test.
ODD = [
    None, "", "no data", "a@b.c", "x a.b+c@d-e.f.g. y", "a@b.c_d@e.f @@ a@b a@b.", "a@b.c@d.e", "é a@b.co ü\U0001f600 1.2.3.4 z", "1.2.3.4.5.6.7.8.9", "256.1.1.1 1.1.1.256 0001.02.3.000255",
    "4111 1111 1111 1111", "4111-1111-1111-1111 5", "4111  1111", "+1 (415) 555-0100", "+1 (415) 555-0100) +", "+49 30 123456 +49 30 1234567", "+1+2 345 678 901", "4111111111111111." * 300,
    "a" * 50_000 + "@", "a@b.c" * 50, "9" * 30_000, "1.2.3.4" + " " * 10 + "\n1.2.3.4", "٣" * 14 + " 1",
]


def test_odd_texts(make_docs):
    docs = make_docs(list(enumerate(ODD + ODD))).selectExpr("*", "1 sure", "2 spans", "3 gap")
    got = {r[0]: r[1] for r in find_spans(docs).select("doc_id", spans_text("sure")).collect()}
    assert got == {i: expected(t) for i, t in enumerate(ODD + ODD)}
    assert personal_spans(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_document(docs_in, folder):
    docs = docs_in(folder)
    got = sorted(map(tuple, find_spans(docs).select("doc_id", spans_text("sure")).collect()))
    assert got == sorted((r["doc_id"], expected(r["text"])) for r in docs.collect())


def test_query_columns(spark, data_root, docs_in):
    texts = {r["doc_id"]: expected(r["text"]) for r in docs_in("sf0.01").collect()}
    for r in personal_data(spark, f"{data_root}/sf0.01").collect():
        base = texts[r["doc_id"]]
        assert tuple(r[1:5]) == tuple(base.count(kind + ":") for kind in KINDS)
        assert r["base_sha256"] == hashlib.sha256(base.encode()).hexdigest() and r["spans"].startswith(base)


def test_unconfirmed_lookalikes_are_added_and_clean_texts_left(make_docs):
    # Random digits: a tenth passes the checksum, and the rest looks just the same.
    digits = [str(int(hashlib.sha256(str(i).encode()).hexdigest(), 16))[:16] for i in range(1500)]
    rows = [(i, f"paid with {d} today") for i, d in enumerate(digits)] + [(5000 + i, f"in {1900 + i} about {i} of 12,000 came") for i in range(100)]
    got = personal_spans(make_docs(rows)).collect()
    assert sum(len(r["sure"]) + len(r["added"]) for r in got if r["doc_id"] < 5000) > 1400
    assert not any(r["sure"] or r["added"] for r in got if r["doc_id"] >= 5000)


def test_rare_kinds_are_selected_too(make_docs):
    # Tokens and numbers made up for this test.
    digest = lambda i: hashlib.sha256(str(i).encode()).hexdigest()
    rows = [(i, f"paid with {str(int(digest(i), 16))[:16]} today") for i in range(1500)] + [(5000 + i, f"api_key = {digest(i)[:32]} ok") for i in range(6)]
    docs = make_docs(rows)
    found = {r["doc_id"]: [tuple(s) for s in r["added"]] for r in personal_spans(docs).where("doc_id >= 5000").collect()}
    assert found == {5000 + i: [("secret", 10, 42)] for i in range(6)}
    alone = personal_spans(docs.where("doc_id >= 5000")).collect()
    assert len(alone) == 6 and all(len(r["added"]) == 1 for r in alone)


def test_every_kind_has_a_threshold_beside_a_common_one(make_docs):
    # Tokens and numbers made up for this test.
    digest = lambda i: hashlib.sha256(str(i).encode()).hexdigest()
    rows = [(i, f"paid with {str(int(digest(i), 16))[:16]} today") for i in range(3000)] + [(5000 + i, f"api_key = {digest(i)[:32]} ok") for i in range(40)]
    _, means = fit_scores(find_spans(make_docs(rows)).selectExpr("doc_id", "text_hash", "inline(proposed)"), sample=200)
    assert set(means) == set(LOOSE) and means["secret"] > 0.7 > 0.3 > means["like_card"]


def test_redact(make_docs):
    rows = [(1, "é mail a@b.co or 1.2.3.4!", "en", "s", 24), (1, "é mail a@b.co or 1.2.3.4!", "en", "s", 24), (2, None, None, None, None), (3, "clean", "en", "s", 5)]
    got = sorted(map(tuple, redact(make_docs(rows)).collect()), key=str)
    marked = "é mail [EMAIL] or [IP]!"
    assert got == sorted([(1, marked, "en", "s", len(marked))] * 2 + [(2, None, None, None, None), (3, "clean", "en", "s", 5)], key=str)


def test_spans_that_reach_past_strict_ones_are_redacted_whole(make_docs):
    # Addresses and tokens made up for this test; 4111111111111111 is a card number for tests.
    texts = {
        "an jörg.müller@firma.de.": "an [EMAIL].",
        "to o'brien@example.com!": "to [EMAIL]!",
        "'a.b@example.com'### ok": "'[EMAIL]'### ok",
        "mail=a.b@example.com&&& ok": "mail=[EMAIL]&&& ok",
        "token: abcd-4111111111111111-wxyz ok": "token: [SECRET] ok",
    }
    got = {r["doc_id"]: r["text"] for r in redact(make_docs(list(enumerate(texts)))).collect()}
    assert got == dict(enumerate(texts.values()))


def test_thousands_of_matches_in_one_text(make_docs):
    # Addresses made up for this test.
    mails = [f"n{i}@mail{i % 7}.example" for i in range(3000)]
    numbers = [f"10.{i % 256}.0.{i % 250}" for i in range(1500)]
    text = " é ".join(mails) + " | " + ", ".join(numbers) + " end"
    docs = make_docs([(1, text)])
    found = personal_spans(docs).select(spans_text("sure"), "added").first()
    assert found[0] == expected(text) and found[1] == []
    assert redact(docs).first()["text"] == " é ".join(["[EMAIL]"] * 3000) + " | " + ", ".join(["[IP]"] * 1500) + " end"


def test_kinds():
    assert tuple(PLAIN) == KINDS
