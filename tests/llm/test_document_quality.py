import re
from collections import Counter

import pytest

from postscope.llm.quality import MEASURES, judge_documents


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n = len(words)
    failed = n < 50 or 100 * len(covered) > 50 * n
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), failed


ODD = ["", None, " \t\r\n\x0b\x0c ", "one", "a b c a b c", "a a a a a", "a b c d a b c\n\na b c d a b c\n", "\u00a0x\u2028y \U0001f600 é ###|<>", "x" * 100_000, "a b c " * 20_000, "x y\n" * 3]


def test_measures(make_docs):
    docs = make_docs([(i, t, None, "s", 0) for i, t in enumerate(ODD + ODD)])
    got = {r["doc_id"]: tuple(r[c] for c in (*MEASURES, "base_failed")) for r in judge_documents(docs.selectExpr("*", "1 words", "2 n_words", "3 host_rate")).collect()}
    assert got == {i: expected(t) for i, t in enumerate(ODD + ODD)}
    assert judge_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_document(docs_in, folder):
    docs = docs_in(folder)
    got = sorted(tuple(r[c] for c in ("doc_id", *MEASURES, "base_failed")) for r in judge_documents(docs).collect())
    assert got == sorted((r["doc_id"], *expected(r["text"])) for r in docs.collect())


def test_bad_hosts_go_and_small_ones_are_shrunk(make_docs):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(i, good, None, f"good{i % 9}", 0) for i in range(900)]
    rows += [(1000 + i, good if i % 10 == 0 else "# " * 60, None, "bad", 0) for i in range(200)]
    rows += [(2000, "short", None, "tiny", 0), (2001, good, None, None, 0)]
    got = {r["doc_id"]: r for r in judge_documents(make_docs(rows)).collect()}
    assert all(got[i]["kept"] for i in range(900)) and not any(got[1000 + i]["kept"] for i in range(200))
    assert got[2000]["host_rate"] < 1 and got[2001]["kept"] and got[2001]["host_rate"] is None


def test_failing_documents_go_unless_their_host_speaks_for_them(make_docs):
    good, symbols = " ".join(f"word{i}" for i in range(80)), " ".join(f"word{i}###" for i in range(80))
    rows = [(i, symbols if i % 5 == 0 else good, None, f"mixed{i % 7}", 0) for i in range(1400)]
    rows += [(10_000 + i, symbols if i == 0 else good, None, "clean", 0) for i in range(3000)]
    rows += [(20_000, symbols, None, None, 0), (20_001, good, None, None, 0)]
    kept = {r["doc_id"]: r["kept"] for r in judge_documents(make_docs(rows)).collect()}
    assert all(kept[i] == (i % 5 != 0) for i in range(1400))
    assert all(kept[10_000 + i] for i in range(3000)) and not kept[20_000] and kept[20_001]


def test_labelled_junk_goes_and_good_documents_stay(spark, data_root, docs_in):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    judged = judge_documents(docs_in("sf0.1")).join(labels, "doc_id").where("quality is not null").collect()
    junk = [r for r in judged if r["n_symbols"] > 0.1 * r["word_chars"]]
    assert len(junk) > 200 and not any(r["kept"] for r in junk)
    assert all(r["kept"] for r in judged if r["quality"] == 1 and not r["base_failed"])
    assert sum(r["kept"] for r in judged if r["quality"] == 0) < 0.05 * sum(r["quality"] == 0 for r in judged)
