"""Jobs over whole document and page tables, with all the columns they return, on rows made up for the tests."""

import hashlib
import re
import time
from collections import Counter

import pytest

from blockwatch.llm import pages, pii, quality, repeats

CHINESE = "这是一个关于河流和房子的长篇故事" * 20


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    prose = [" ".join(f"{w}{chr(97 + i % 26)}" for w in "the river ran past old stone houses".split()) for i in range(60)]
    rows = [("ten words " * 5, None), (CHINESE, None), ("two words", None), (None, None), ("", None),
            ("call (555) 234-5678 or mail ann@example.org, then +1 555 234 9999; password=winter2024", None),
            (" ".join(prose[:12]), None), (" ".join(prose[:12]), None), ("again and again " * 40, None), ("$ # same line\n" * 3 + " ".join(prose), None)]
    spark.createDataFrame([(i, t, s) for i, (t, s) in enumerate(rows)], "doc_id long, text string, n_words string").write.parquet(f"{path}/documents.parquet")
    return path, {i: t or "" for i, (t, _) in enumerate(rows)}


def test_base_limits_follow_the_words_between_spaces(spark, folder):
    path, texts = folder
    for r in quality.document_quality(spark, path).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = len({i + k for i, w in enumerate(windows) if w in often for k in range(3)})
        lines = [line for line in texts[r.doc_id].split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines, r.n_symbols, r.base_failed) == (
            len(words), sum(map(len, words)), repeated, len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", texts[r.doc_id])), failed)
        assert not (failed and r.kept)


def test_spans_go_by_kind_and_start(spark, folder):
    path, texts = folder
    got = {r.doc_id: r for r in pii.document_personal_data(spark, path).collect()}
    base = "email:28:43,phone:50:65"
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in (got[5], got[3])] == [(1, 0, 0, 1), (0, 0, 0, 0)]
    assert got[5].base_sha256 == hashlib.sha256(base.encode()).hexdigest() and got[3].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[5].spans == "email:28:43,phone:5:19,phone:50:65,secret:76:86"


def test_texts_with_very_many_numbers_and_late_digits(spark):
    long = "1234567 " * 300_000 + "ann@example.org"
    key = "kQzXvBtRwPsLmNcJhGfDdKqZxVbTrWpSlMnCjHgFaYeU7b2C9d4E5f6"  # made up; its first digit comes late
    rows = spark.createDataFrame([(1, long), (2, f"token = {key}")], "id long, text string")
    began = time.time()
    got = {r.id: [tuple(s) for s in r.spans] for r in pii.find_personal_data(rows).select("id", "spans").collect()}
    assert got[1][0] == ("email", 2_400_000, 2_400_015) and ("secret", 8, 8 + len(key)) in got[2]
    assert time.time() - began < 120


def test_repeated_passages_of_documents(spark, folder):
    path, texts = folder
    data = {i: t.encode() for i, t in texts.items()}
    count = Counter(d[i : i + 200] for d in data.values() for i in range(len(d) - 199))
    for r in repeats.documents_without_repeats(spark, path).collect():
        d = data[r.doc_id]
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if count[d[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(d, gone) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (
            len(d), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("inner", [
    "<title-card>Story</title-card>", "<style-guide>Story</style-guide>", '<p>Story</p><div class="user-comments">Nice</div>',
    '<p>Story</p><section class="reader-comments"><p>Nice</p></section>', '<p>Story</p><article class="comment"><p>Nice</p></article>',
    '<div id="site-header">Home</div><p>Story</p>', '<div class="header">Home</div><p>Story</p>',
])
def test_headers_comments_and_elements_with_long_names(spark, tmp_path, inner):
    html = f"<html><head><title>Site</title><style>p {{}}</style></head><body><main>{inner}<p>ends</p></main></body></html>"
    spark.createDataFrame([(1, "http://a.example/x", html), (2, None, None)], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = sorted(tuple(r) for r in pages.page_texts(spark, str(tmp_path)).collect())
    assert got == [(1, "http://a.example/x", "Story\nends", 10), (2, None, "", 0)]
