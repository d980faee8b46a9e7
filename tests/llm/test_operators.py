"""Corpus operators against plain versions, on small rows made up for the tests.

Every table has a null id, a null text, an empty text and a repeated row.
"""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from blockwatch.llm import contamination, language, licences, packing, pages, pii, quality, repeats, simhash, tokens
from blockwatch.session import materialize

SCHEMA = "id long, text string"
WORDS = "the of and river house stone light garden winter paper music table bread".split()


def made_up_text(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "er", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    rows = [(i, made_up_text(rng, rng.randint(1, 120))) for i in range(40)]
    rows += [(40, rows[1][1]), (41, rows[1][1] + " more"), (None, rows[2][1]), (42, None), (43, ""), (44, " \n "), (3, rows[3][1])]
    return rows


def test_languages_of_mixed_and_odd_texts(spark):
    labelled = [(i, f"{a} {b} {a}", lang) for i, (a, b, lang) in enumerate(
        [("the house and the river", "with the winter light", "en"), ("das haus und der fluss", "mit dem winterlicht", "de")] * 20)]
    train = spark.createDataFrame(labelled + [(90, None, "en"), (91, "the", None)], "id long, text string, lang string")
    model = language.fit(train)
    assert model.langs == ["de", "en"]
    odd = [(1, "the river and the house"), (2, "der fluss und das haus"), (3, None), (4, ""), (5, "12 !?"), (6, "дом и река")]
    docs = spark.createDataFrame(odd, SCHEMA).withColumn("lang", F.lit("clash"))
    got = {r.id: r.f for r in docs.select("id", language.identify(F.col("text"), model).alias("f")).collect()}
    assert [got[i].lang for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert got[6].lang in model.langs and got[6].score == 0
    mixed = "the river and the house with the winter light " * 5 + "das haus und der fluss mit dem winterlicht " * 3
    lang, score, spans = model.label([mixed])[0]
    assert lang == "en" and 0.5 < score < 0.8 and [s.split(":")[0] for s in spans.split(",")] == ["en", "de"]
    assert language.fit(train.limit(0)).label(["text"]) == [("und", 0.0, "")]


def test_viterbi_equals_search_over_all_paths():
    rng = np.random.default_rng(1)
    score = rng.normal(size=(6, 2)).astype(np.float32)
    got = language.viterbi(score, np.array([0, 5]), np.array([5, 1]), 0.7)

    def value(path):
        return sum(score[t, s] for t, s in enumerate(path)) - 0.7 * sum(a != b for a, b in zip(path, path[1:]))

    paths = [[n >> t & 1 for t in range(5)] for n in range(32)]
    assert list(got[:5]) == max(paths, key=value) and got[5] == score[5].argmax()


def test_token_counts_equal_longest_match(spark, texts):
    vocabulary = ["▁", "▁the", "▁ri", "ver", "v", "e", "r", "er", "ing", "in", "▁ho", "use", "u", "s", "o", "h", "g", "n", "i", "▁stone"]

    def greedy(word):
        word, n = "▁" + word, 0
        while word:
            piece = max((p for p in vocabulary if word.startswith(p)), key=len, default=None)
            word, n = word[len(piece or word[0]) :], n + (1 if piece else len(word[0].encode()))
        return n

    counter = tokens.TokenCounter(vocabulary)
    assert all(counter.count(w) == greedy(w) for w in {w for _, t in texts if t for w in t.split()} | {"riving", "hove", "x"})
    rows = spark.createDataFrame(texts, SCHEMA).select("text", tokens.token_counts(F.col("text"), vocabulary).alias("n")).collect()
    assert all(r.n == ((len((r.text or "").split()), sum(map(greedy, (r.text or "").split())))) for r in rows)


def test_notices_and_paragraphs_that_only_mention_licences(spark):
    rows = [(1, "Some text.\nReleased under the MIT License."), (2, "Her driving license was renewed."), (3, None), (4, ""), (5, "plain"),
            (6, "All rights reserved.\nLicensed under the Apache License, Version 2.0."), (6, "plain")]
    got = [(r.id, [n.family for n in r.notices]) for r in licences.find_notices(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == [(1, ["mit"]), (2, ["unknown"]), (3, []), (4, []), (5, []), (6, ["proprietary", "apache"]), (6, [])]


@pytest.mark.parametrize("seed", range(30))
def test_plans_use_every_piece_once_within_the_limit(seed):
    rng = np.random.default_rng(seed)
    size = int(rng.integers(8, 60))
    counts = np.bincount(rng.integers(1, size + 1, int(rng.integers(0, 80))), minlength=size + 1)
    used = np.zeros_like(counts)
    for pattern, copies in packing.plan_patterns(counts):
        assert copies > 0 and sum(length * n for length, n in pattern.items()) <= size
        for length, n in pattern.items():
            used[length] += n * copies
    assert (used == counts).all()


def test_exact_complements_are_found():
    plan = packing.plan_patterns(np.bincount([60, 40, 70, 20, 10, 55, 25, 12, 8], minlength=101))
    assert sum(copies for _, copies in plan) == 3


def test_packed_pieces_lie_side_by_side(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("length", F.lit("clash"))
    rows = packing.pack(packing.tokenized_pieces(docs, size=64), 64).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    assert len([r for r in rows if r.piece == 0]) == len(texts)


def test_remembered_words_give_the_tokenizer_s_ids():
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    odd = ["It's THE end, isn't it? #1 a_b x²", "Ça va, naïve café Å ΟΔΟΣ İstanbul", "a\x1cb \x85 c　d", "中文 テスト 🙂🙂 12,345", "<|endoftext|> done", "", "!!a!! 'tis 's", "ǅ ß ﬁ Ⅻ ½ ＡＢ"]
    for text, ids in zip(odd * 2, encoder.encode(odd * 2)):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_main_text_of_articles_and_of_pages_without_one(spark):
    article = ("<head><title>T</title></head><nav>Menu</nav><article><h1>News &amp; more</h1><p>First<b> bold<br>line<p>Second&nbsp;one"
               "<div class='comments'>Nice!</div><script>var a='<p>';</script></article><footer>&copy; Us</footer>")
    plain = "<div id=menu>Home</div><p>%s<p>A legal line of ten words that every page here has.</div>"
    rows = [(1, "http://a.b/1", article), (2, "http://A.b/2", plain % "Words that only the second page has"), (3, "http://a.b/3", plain % "Something else entirely"),
            (4, None, None), (5, "x", ""), (1, "http://a.b/1", article)]
    got = pages.main_text(spark.createDataFrame(rows, "id long, url string, html string")).collect()
    assert sorted((r.id, r.text) for r in got) == [
        (1, "News & more\nFirst bold line\nSecond one"), (1, "News & more\nFirst bold line\nSecond one"), (2, "Words that only the second page has"),
        (3, "Something else entirely"), (4, ""), (5, "")]


def test_personal_data_equals_plain_patterns(spark):
    # Addresses, numbers and keys are made up.
    rows = [(1, "Write to a.b@c.example.com or +d@e.fr, +1 (555) 555-0100."), (2, "é 10.0.0.1 and 1.2.3.456 and 1.2.3.4.5.6.7.8"), (3, None), (4, ""),
            (5, "card 4111 1111 1111 1111 or 4111111111111112"), (6, "password=6eaa3019d54b407dfe then nothing"), (6, "a@b no"), (None, "x@y.z@w.v")]
    got = pii.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()

    def luhn(digits):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    digits = lambda v: re.sub("[^0-9]", "", v)
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
             ("card", r"[0-9]([ -]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
             ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15)]
    for r in got:
        expected = [(kind, m.start(), m.end()) for kind, pattern, valid in kinds for m in re.finditer(pattern, r.text or "") if valid(m.group())]
        assert [tuple(s) for s in r.base_spans] == expected
    secret = next(r for r in got if r.text and r.text.startswith("password"))
    assert [s.kind for s in secret.spans] == ["secret"]
    redacted = pii.find_personal_data(spark.createDataFrame(rows[:4], SCHEMA)).select(pii.redact(F.col("text"), F.col("spans"))).collect()
    assert redacted[0][0] == "Write to [EMAIL] or [EMAIL], [PHONE]." and redacted[2][0] is None and redacted[3][0] == ""


def test_long_repeats_equal_a_count_of_all_strings(spark):
    rng = random.Random(5)
    base = ["".join(rng.choice("abc ") for _ in range(200)) for _ in range(15)]
    texts = ["".join(b[i : i + rng.randint(0, 90)] for b, i in ((rng.choice(base), rng.randint(0, 150)) for _ in range(rng.randint(0, 5)))) for _ in range(40)]
    texts += ["a" * 100, "xyz" * 30, texts[3], texts[3], ""]
    length, count = 30, Counter(t[i : i + 30] for t in texts for i in range(len(t) - 29))
    got = {r.id: r for r in repeats.without_repeats(spark.createDataFrame([*enumerate(texts), (None, None)], SCHEMA), length, 8).collect()}
    for i, text in enumerate(texts):
        gone = [any(count[text[j : j + length]] > 1 for j in range(max(0, k - length + 1), min(k, len(text) - length) + 1)) for k in range(len(text))]
        assert got[i].kept.decode() == "".join(c for c, g in zip(text, gone) if not g)
        assert got[i].n_removed == sum(gone) and got[i].n_spans == sum(g and not b for g, b in zip(gone, [False, *gone]))
    assert got[None].n_bytes == 0


def test_merged_runs_are_sorted_with_their_shared_prefixes():
    rng = random.Random(1)
    for _ in range(100):
        runs = [sorted(bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 7))) for _ in range(rng.randint(0, 9))) for _ in range(rng.randint(1, 6))]
        coded = [(run, repeats.shared_prefixes(run).tolist()) for run in runs]
        merged = [(runs[r][i], n) for r, i, n in repeats.merge_runs(coded)]
        assert [s for s, _ in merged] == sorted(s for run in runs for s in run)
        for (a, _), (b, n) in zip(merged, merged[1:]):
            assert a[:n] == b[:n] and (a[n : n + 1] != b[n : n + 1] or n == len(a) == len(b))


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, texts):
    def simhash_of(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = spark.createDataFrame(texts, SCHEMA)
    prints = {(i, t): simhash_of(t) for i, t in texts}
    groups = {p: {p} for p in prints.values()}
    for a in groups:
        for b in list(groups):
            if (a ^ b).bit_count() <= 3 and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for p in groups[b]:
                    groups[p] = groups[a]
    got = simhash.near_duplicates(rows).collect()
    assert len(got) == len(texts)
    for r in got:
        assert r.group == min(i for (i, _), p in prints.items() if i is not None and p in groups[r.print % 2**64])
    assert rows.limit(0).transform(simhash.near_duplicates).count() == 0


def test_links_join_what_all_close_pairs_join():
    rng = np.random.default_rng(2)
    prints = np.unique(rng.integers(0, 1 << 12, 60))
    links = simhash.group_links(prints, 2)
    assert all(int(a ^ b).bit_count() <= 2 for a, b in links) and len(links) < len(prints)
    root = {int(p): int(p) for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        root[find(int(a))] = find(int(b))
    assert all(find(int(a)) == find(int(b)) for a in prints for b in prints if int(a ^ b).bit_count() <= 2)


def test_quality_measures_and_verdicts(spark, texts):
    words = " ".join(f"word{i}" for i in range(80))
    rows = [(i, words + f" number {i}") for i in range(60)] + [(100 + i, " ".join(f"w{i}x{j}###" for j in range(80))) for i in range(6)]
    rows += [(200, "a b c a b c d\nx y\nx y\n\n"), (201, None), (202, "")]
    got = {r.id: r for r in spark.createDataFrame(rows, SCHEMA).select("id", quality.measures(F.col("text")).alias("m")).select("id", "m.*")
           .transform(quality.score_quality).collect()}
    assert (got[200].n_words, got[200].n_dup_lines, got[200].n_repeat_words, got[200].word_chars) == (11, 1, 6, 11)
    assert got[201].n_words == got[202].n_words == 0
    assert all(got[i].quality > 0.5 for i in range(60)) and all(got[100 + i].quality < 0.5 for i in range(6))


def test_benchmark_passages_equal_a_search_for_every_window(spark, texts):
    items = [("b", " ".join(texts[0][1].split()[:12]).upper()), ("a", texts[5][1]), ("c", "river, stone"), (None, "garden"), ("d", ""), ("e", None), ("b", "unseen words")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = [(name, w[i : i + 10]) for name, t in items if (w := split(t)) for i in range(max(1, len(w) - 9))]
    named, docs = spark.createDataFrame(items, "id string, text string"), spark.createDataFrame(texts, SCHEMA)
    found = contamination.find_items(F.col("text"), named)
    stored = materialize(contamination.index_documents(docs))
    rows = contamination.search_index(stored, named).collect()
    searched = {r.id: r for r in rows}
    assert Counter(r.id for r in rows) == Counter(i for i, _ in texts)
    for r in docs.select("id", "text", found.alias("f")).collect():
        words, hit, names = split(r.text), set(), set()
        for name, window in windows:
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    names.add(name)
        assert (r.f.n_words, r.f.n_hit, r.f.items) == (len(words), len(hit), sorted(names - {None}))
        other = searched[r.id]
        assert (other.n_words, other.n_hit, other.items, other.near_items) == (len(words), len(hit), r.f.items, r.f.near_items)
        assert {i for h in other.hits for i in range(h.start, h.end)} == hit
    nothing = contamination.search_index(stored, named.limit(0)).agg(F.count("*"), F.sum("n_hit")).first()
    assert tuple(nothing) == (len(texts), 0)
    assert contamination.search_index(materialize(contamination.index_documents(docs.limit(0))), named).count() == 0


def test_blocks_of_benchmark_items_add_up(spark, texts, monkeypatch):
    items = spark.createDataFrame([(str(i), t) for i, t in enumerate(t for _, t in texts[:8])], "id string, text string")
    docs = spark.createDataFrame(texts, SCHEMA)
    read = lambda: [tuple(r.f)[:4] for r in docs.select(contamination.find_items(F.col("text"), items).alias("f")).collect()]
    stored = materialize(contamination.index_documents(docs))
    search = lambda: sorted(map(str, contamination.search_index(stored, items).select("id", "n_words", "n_hit", "items", "near_items").collect()))
    whole, searched = read(), search()
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 1500)
    assert read() == whole and search() == searched
    monkeypatch.setattr(contamination, "SEGMENT_BYTES", 700)
    stored = materialize(contamination.index_documents(docs))
    assert stored.count() > 1 and read() == whole and search() == searched


def test_any_number_of_training_documents_is_found(spark, monkeypatch):
    monkeypatch.setattr(language, "RANKED_PARTS", 2)
    monkeypatch.setattr(language, "RANKED_ROWS", 100)
    labelled = spark.range(5000).select("id", F.lit("en").alias("lang"))
    want = {r.id for r in labelled.orderBy(F.xxhash64("id"), "id").limit(2000).collect()}
    assert {r.id for r in language.first_documents(labelled, 2000).collect()} == want


def test_hash_is_sparks(spark):
    assert spark.range(1).select(F.xxhash64(F.lit("a b c"))).first()[0] % 2**64 == xxhash.xxh64_intdigest(b"a b c", 42)
    assert hashlib.md5(b"").hexdigest() == spark.range(1).select(F.md5(F.lit(b""))).first()[0]


def test_columns_with_clashing_names_are_kept_or_replaced(spark):
    # Made-up rows for the test.
    docs = spark.createDataFrame([("a@b.org, licensed under the MIT license", 1, 2, 3, 4, 5)],
                                 "text string, _base int, _email int, spans int, notices int, _lines int")
    found = pii.find_personal_data(docs)
    assert found.columns == ["text", "_base", "_email", "notices", "_lines", "base_spans", "spans"]
    row = found.first()
    assert (row._base, row._email, row.notices) == (1, 2, 4)
    assert [tuple(s) for s in row.base_spans] == [("email", 0, 7)]
    row = licences.find_notices(docs).first()
    assert (row._lines, row.spans, [n.family for n in row.notices]) == (5, 3, ["mit"])
    pieces = spark.createDataFrame([(i, 40, 7, 8, 9) for i in range(5)], "id int, length long, _part int, offset int, count int")
    rows = packing.pack(pieces, 100).collect()
    assert sorted((r.id, r._part, r["count"]) for r in rows) == [(i, 7, 9) for i in range(5)]
    assert len({(r.sequence_id, r.offset) for r in rows}) == 5 and {r.offset for r in rows} == {0, 40}


def test_copies_beyond_what_a_task_holds_are_counted_apart(spark, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON_PLACES", 5)
    rng = random.Random(6)
    part = lambda n: "".join(rng.choice("abcdef ") for _ in range(n))
    passage, copy = part(90), part(120)
    texts = [part(rng.randint(0, 60)) + passage + part(rng.randint(0, 60)) for _ in range(20)] + [copy] * 20 + [part(80) for _ in range(5)]
    length, count = 30, Counter(t[i : i + 30] for t in texts for i in range(len(t) - 29))
    docs = spark.createDataFrame([*enumerate(texts)], SCHEMA).repartition(4)
    for r in repeats.without_repeats(docs, length, 8).collect():
        text = texts[r.id]
        gone = [any(count[text[j : j + length]] > 1 for j in range(max(0, k - length + 1), min(k, len(text) - length) + 1)) for k in range(len(text))]
        assert r.kept.decode() == "".join(c for c, g in zip(text, gone) if not g)
    data = docs.select(F.unhex(F.md5("text")).alias("key"), F.col("text").cast("binary").alias("data"))
    counts = repeats._anchor_counts(data, length, 8)
    runs = repeats.sorted_runs(data, 1, repeats._filter(counts), repeats.common_anchors(counts), length, 8).toPandas()
    merged = [s[:8] for r in repeats._unpacked_runs(runs).itertuples() for s in repeats._decoded(r.prefix, r.size, r.rest)[0]]
    assert max(Counter(merged).values(), default=0) <= 5


def test_capitalised_passwords_and_national_phone_numbers(spark):
    # Passwords and numbers are made up.
    rows = [(1, "Password: Winter2024 is set"), (2, "export DB_PASSWORD=hunter22"), (3, "Call (555) 234-4567 now"), (4, "or 555-234-4567."), (5, "Tel. 030 1234567"),
            (6, "order 555-234-4567"), (7, "on 2024-05-12 1030 people"), (8, "about 123 456 789 people")]
    got = {r.id: [(s.kind, r.text[s.start : s.end]) for s in r.spans] for r in pii.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: [("secret", "Winter2024")], 2: [("secret", "hunter22")], 3: [("phone", "(555) 234-4567")], 4: [("phone", "555-234-4567")],
                   5: [("phone", "030 1234567")], 6: [], 7: [], 8: []}


def test_names_that_mention_furniture_don_t_remove_text():
    page = ("<html><body class='has-sidebar'><article class='post category-social'><h2 id='social-impact'>Impact</h2><section id='related-work'>Work</section>"
            "<h3 class='notice'>Note</h3><div class='share-buttons'>Share</div><div class='big sidebar'>Side</div></article></body></html>")
    assert pages.page_blocks(page) == (["Impact", "Work", "Note"], [("Share", True), ("Side", True)])


def test_copies_of_a_page_under_other_urls_keep_their_text(spark):
    plain = "<div id=menu>%s</div><p>%s<p>A legal line of ten words that every page here has.</div>"
    story = "One story of more than eight words which only this page tells"
    rows = [(1, "http://a.b/1", plain % ("Home", story)), (2, "http://a.b/1?print=1", plain % ("Print", story)), (3, "http://a.b/2", plain % ("Home", "Something else"))]
    got = pages.main_text(spark.createDataFrame(rows, "id long, url string, html string")).collect()
    assert sorted((r.id, r.text) for r in got) == [(1, story), (2, story), (3, "Something else")]


def test_repeated_passages_decide_beside_an_article_too(spark):
    page = "<nav>Home</nav><h1>%s</h1><div>This site belongs to a group of papers from all over the country</div><article><p>One<p>Two</article><p>%s<footer>Us</footer>"
    rows = [(1, "http://a.b/1", page % ("First headline", "Written by Ann")), (2, "http://a.b/2", page % ("Second headline", "Written by Bo")),
            (3, "http://c.d/1", page % ("Third", ""))]
    got = pages.main_text(spark.createDataFrame(rows, "id long, url string, html string")).collect()
    assert sorted((r.id, r.text) for r in got) == [
        (1, "First headline\nOne\nTwo\nWritten by Ann"), (2, "Second headline\nOne\nTwo\nWritten by Bo"),
        (3, "Third\nThis site belongs to a group of papers from all over the country\nOne\nTwo")]


def test_characters_without_a_token_count_as_bytes():
    counter = tokens.TokenCounter(["▁", "今天", "天", "abc"])
    assert [counter.count(w) for w in ("今天昨天", "昨", "abx", "ababc", "今")] == [1 + 1 + 3 + 1, 1 + 3, 1 + 3, 1 + 3, 1 + 3]


def test_wrapped_notices_and_licence_tags(spark):
    header = ("    This program is free software: you can redistribute it and/or modify\n    it under the terms of the GNU General Public License as published by\n"
              "    the Free Software Foundation, either version 3 of the License, or\n    (at your option) any later version.\n")
    rows = [(1, header), (2, "// SPDX-License-Identifier: MIT"), (3, "SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR Apache-2.0 */"), (4, "SPDX-License-Identifier: Zlib"),
            (5, "Released under the MIT License.\nHer driving license was renewed.")]
    got = {r.id: [n.family for n in r.notices] for r in licences.find_notices(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: ["gpl"], 2: ["mit"], 3: ["gpl", "apache"], 4: ["unknown"], 5: ["mit", "unknown"]}


def test_clean_texts_in_other_scripts_are_good(spark):
    rng = random.Random(4)
    run = lambda first, n: "".join(chr(first + rng.randrange(40)) for _ in range(n))
    rows = [(i, " ".join(f"word{i}x{j}" for j in range(80))) for i in range(60)]
    rows += [(100, "。".join(run(0x4E00, 25) for _ in range(20)) + " 5%"), (101, " ".join(run(0x0E01, 40) for _ in range(20))), (102, " ".join(run(0x0430, 7) for _ in range(78)) + " " + run(0x0430, 18))]
    measured = spark.createDataFrame(rows, SCHEMA).select("id", quality.measures(F.col("text")).alias("m")).select("id", "m.*")
    got = {r.id: r for r in measured.withColumn("words", quality.word_count()).transform(quality.score_quality).collect()}
    assert got[102].n_long == 0
    assert all(got[i].quality > 0.5 and got[i].words >= quality.MIN_WORDS for i in (100, 101, 102))


def test_training_documents_are_cut_before_the_exchange(spark, capsys):
    rows = spark.range(3000).select("id", F.lit("the river").alias("text"), F.lit("en").alias("lang"))
    language.first_documents(rows, 1500).explain()
    assert "WindowGroupLimit" in capsys.readouterr().out
    ids = [r.id for r in rows.orderBy(F.xxhash64("id")).limit(1500).collect()]
    assert sorted(r.id for r in language.first_documents(rows, 1500).collect()) == sorted(ids)


def test_a_full_memory_learns_only_new_words(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 3)
    encoder.encode(["one two three"])
    learned, learn = [], encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: (learned.append(set(words)), learn(words)))
    text = "one, two one four"
    assert encoder.encode([text]) == [np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()]
    assert learned == [{"one,", "four"}]
