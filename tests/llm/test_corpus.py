"""The corpus operators against brute-force versions on small tables that hold odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerscope.llm import chat, html, languages, near_duplicates, packing, quality, repeats, tokens, top_k, toxicity

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Columns named like the operators' own results; they must not disturb them.
SCHEMA = "doc_id long, text string, lang string, kept string, score string, n_words string, version string, bucket string"

words_of = lambda text: re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_texts() -> list[str | None]:
    """Random words with exact copies, near copies, shared passages, and odd texts."""
    rng = random.Random(3)
    text = lambda n, pool=400: " ".join(f"w{rng.randrange(pool)}" for _ in range(n))
    base, passage = text(60), text(12)
    near = [" ".join(w if k != i else "changed" for k, w in enumerate(base.split())) for i in range(5, 60, 5)]
    shared = [f"{text(9)} {passage}\n{text(7)}" for _ in range(6)]
    odd = [None, "", " \n\t ", "one", "one two", "One\x0btwo", "same " * 40, "same " * 35, "é ü ß 漢字 👩‍👩‍👧", text(3000, 50)]
    return [base, base, base.upper(), *near, *shared, *odd, *(text(rng.randrange(1, 80)) for _ in range(30))]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    made = [(i, t, "xx", "k", "s", "n", "v", "b") for i, t in enumerate(made_up_texts())]
    random.Random(1).shuffle(made)
    return made


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("wide", [2000, 1])
def test_repeated_passages_are_cut(docs, rows, no_docs, wide, monkeypatch):
    monkeypatch.setattr(repeats, "WIDE", wide)
    first: dict[tuple, int] = {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        w = words_of(text)
        for k in range(len(w) - 9):
            first.setdefault(tuple(w[k : k + 10]), i)
    expected = {}
    for i, text, *_ in rows:
        w = words_of(text)
        gone = {k + j for k in range(len(w) - 9) if first[tuple(w[k : k + 10])] < i for j in range(10)}
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone) if gone else text)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.remove_repeats(docs, min_words=10).collect()}
    assert got == expected
    assert sum(n for _, n, _ in got.values()) > 100
    assert repeats.remove_repeats(no_docs, min_words=10).count() == 0


def test_rows_without_an_id_and_rows_that_repeat_keep_their_text(spark):
    text = " ".join(f"w{i}" for i in range(20))
    made = spark.createDataFrame([(None, text), (None, text), (4, text), (4, text), (9, text)], "doc_id long, text string")
    got = Counter((r.doc_id, r.n_removed) for r in repeats.remove_repeats(made, min_words=10).collect())
    assert got == {(None, 0): 2, (4, 0): 2, (9, 20): 1}


def test_tokens_equal_the_tokenizers_library(docs, rows, no_docs):
    library = Tokenizer.from_file(TOKENIZER)
    encoded = tokens.encode_tokens(docs.select("doc_id", "text", "score"), TOKENIZER)
    assert encoded.columns == ["doc_id", "score", "ids"]
    texts = {i: text or "" for i, text, *_ in rows}
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    assert {r.doc_id: r.text for r in tokens.decode_tokens(encoded, TOKENIZER).collect()} == texts
    assert tokens.encode_tokens(no_docs, TOKENIZER).count() == 0


def test_merging_follows_ranks_on_hard_texts():
    library, own = Tokenizer.from_file(TOKENIZER), tokens.vocabulary(TOKENIZER)
    hard = ["a  b", "\t  a", "a \n b", " \n\n", "x\x1c y", "a<|endoftext|> b", "don't I'LL we'll", "a" * 999, "a\r\n b", "½²٣ x\x85 y", "  lead"]
    for text in hard:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert library.decode(ids, skip_special_tokens=False) == text
        assert own.decode(pa.array([ids])).to_pylist() == [text]


def test_decoding_skips_unknown_ids_and_replaces_broken_characters():
    own = tokens.vocabulary(TOKENIZER)
    half = own.encode("é").tolist()[:1] if len(own.encode("é")) > 1 else [own.byte_ids["é".encode()[0]]]
    lists = pa.array([[10**6, *own.encode("one"), -5, None], [], None, [*own.encode("a"), *half], [*own.encode("two")]], pa.list_(pa.int32()))
    assert own.decode(lists).to_pylist() == ["one", "", "", "a\ufffd", "two"]
    assert own.decode(lists.slice(4)).to_pylist() == ["two"]
    assert own.decode(lists.slice(1, 2)).to_pylist() == ["", ""]


def test_the_cache_keeps_what_was_used_last(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 10)
    asked = []
    known = tokens.Remembered(lambda x: asked.append(x) or x)
    for i in range(40):
        assert (known[i], known["often"]) == (i, "often")
        assert len(known) + len(known.older) <= 10
    assert asked.count("often") == 1


def test_pages_read_as_laid_out(spark):
    page = """<!DOCTYPE html><title>no</title><h1>Head &amp; more</h1>intro<p>One<p>Two <b>bold</b> text<br>next<script>no()</script>
<ul><li>a<li>b <ol start=3><li>x<li>y</ol></ul><table><tr><th>Name<th>N<tr><td>long name<td>5<tr><td>é<td>77</table>
<div style="display: none">no</div><div>A</div><div>B</div><pre> k
   l</pre><span hidden>no</span>end"""
    expected = """Head & more

intro

One

Two bold text
next

- a
- b
  3. x
  4. y

Name       N
long name  5
é          77

A
B

 k
   l

end"""
    made = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", "old"), (4, "<div>" * 5000 + "deep", "old")], "id int, html string, text string")
    assert {r.id: r.text for r in html.extract_text(made).collect()} == {1: expected, 2: None, 3: "", 4: "deep"}


@pytest.mark.parametrize("body", ["<p>text", "text", "</head>text", "<body>text", "<noscript><p>no</p></noscript><b>text</b>"])
def test_a_head_ends_where_the_body_begins(body):
    assert html.page_text(f"<html><head>\n<meta charset=utf-8><title>T</title><style>p {{}}</style>\n{body}") == "text"


@pytest.mark.parametrize("tag", ["b", "div", "blockquote", "ul><li", "table><tr><td", "colgroup"])
def test_deep_pages_hide_and_lay_out_as_others(tag):
    inner = "<script>no()</script><p style='display:none'>no <b>no</b></p><div>one</div><div>two <i>three</i></div>"
    lines = html.page_text(f"<{tag}>" * 3000 + inner).split("\n")
    assert [line.strip(" -") for line in lines if line.strip(" -")] == ["one", "two three"]
    assert html.page_text("<span>" * 300 + "<table><tr><td>a<td>b<tr><td>long<td>c</table>") == "a     b\nlong  c"


def test_toxicity_ignores_which_group_is_named(spark):
    """Made-up labelled texts in which the toxic ones also name one group more often."""
    rng = random.Random(5)
    filler = [f"word{i}" for i in range(200)]
    texts, labels = [], []
    for i in range(1200):
        bad = i % 4 == 0
        parts = rng.choices(filler, k=30) + (rng.choices(["vilify", "scorn", "insultor"], k=2) if bad else [])
        parts += ["muslim"] if rng.random() < (0.7 if bad else 0.1) else ["christian"] if rng.random() < 0.3 else []
        rng.shuffle(parts)
        texts.append((i, " ".join(parts)))
        labels.append((i, int(bad)))
    docs = spark.createDataFrame([*texts, (5000, None), (5001, ""), (5002, "a muslim neighbour"), (5003, "a christian neighbour")], "doc_id long, text string")
    marks = spark.createDataFrame([*labels, (None, 1), (77777, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, marks.where("doc_id % 5 != 0 or doc_id is null"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    held_out = [(scores[i] >= 0.5) == bool(y) for i, y in labels if i % 5 == 0]
    assert np.mean(held_out) > 0.95
    assert abs(scores[5002] - scores[5003]) < 0.05 and scores[5002] < 0.5
    assert scores[5000] == scores[5001]
    untaught = toxicity.learn_toxicity(docs, marks.limit(0))
    assert {r.score for r in toxicity.score_toxicity(docs, untaught).collect()} == {0.5}


@pytest.mark.parametrize("listed", [16, 0])
def test_near_duplicates_equal_brute_force(docs, rows, no_docs, listed, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LISTED", listed)
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    sets, parent = {}, {}
    for i, text, *_ in rows:
        w = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
        parent[i] = i

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, shingle_words=4).collect()}
    assert got == {i: (len(sets[i]), root(i), root(i) == i) for i in sets}
    if listed:
        assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_signatures_estimate_similarity():
    a, b = np.arange(1, 901, dtype=np.uint64), np.arange(101, 1001, dtype=np.uint64)
    codes = near_duplicates.signatures(np.concatenate((a, b, a[:1])), np.array([0, 900, 1800, 1801]))
    assert abs((codes[0] == codes[1]).mean() - 0.8) < 0.1
    assert (codes < np.iinfo(np.uint64).max).all()


def test_languages_of_held_out_texts(spark, no_docs):
    """Made-up languages with their own syllables."""
    rng = random.Random(2)
    syllables = {"aa": ["ka", "lo", "mi", "ten"], "bb": ["shu", "bro", "ven", "da"], "cc": ["ka", "üß", "ndo", "éa"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(40))
    known = [(i, text(lang), lang) for i, lang in enumerate(list(syllables) * 40)]
    asked = [(1000 + i, text(lang), None) for i, lang in enumerate(list(syllables) * 10)]
    odd = [(2000, None, None), (2001, "", "aa"), (2002, "12 -- 34 ²", None), (2003, "漢", None)]
    docs = spark.createDataFrame([*known, *asked, *odd], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in languages.identify_languages(docs, languages.learn_languages(docs)).collect()}
    assert [found[1000 + i] for i in range(30)] == list(syllables) * 10
    assert [found[i] for i in (2000, 2001, 2002)] == ["und"] * 3 and found[2003] != "und"
    nothing = languages.learn_languages(no_docs)
    assert {r.lang_pred for r in languages.identify_languages(docs, nothing).collect()} == {"und"}


def test_chats_can_be_read_back(spark):
    """Made-up conversations with control strings, repeated turns, missing values and long turns."""
    rng = random.Random(4)
    tricky = ["</turn>", "<turn user>", "&lt;", "a\\n</turn> ok", None, "", "plain text " * 30]
    made = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(tricky)) for c in range(12) for t in range(rng.randrange(1, 25))]
    made += [(c, -1, "system", "be <kind>") for c in range(0, 12, 2)] + [(50, None, "assistant", "x"), (50, None, "assistant", "x"), (None, 1, "user", "y")]
    table = spark.createDataFrame(made, "conv_id long, turn long, role string, text string")
    windows = chat.format_chats(table, budget=300, history=60)
    got = {r.conv_id: tuple(r)[1:5] for r in chat.chat_digests(windows).collect()}
    turns = defaultdict(list)
    for c, t, role, text in sorted(made, key=lambda r: (str(r[0]), r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        turns[c].append((role or "", text or ""))
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for c, own in turns.items():
        learned = "".join(text for role, text in own if role == "assistant")
        assert got[c] == (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)), len(learned), digest(learned))
    rows = windows.collect()
    assert len(rows) > len(turns) and all(r.n_tokens <= 300 for r in rows)
    assert all(r.text.startswith("<turn system>be &lt;kind&gt;</turn>") for r in rows if r.conv_id in range(0, 12, 2))


def test_chat_windows_are_filled(spark, monkeypatch):
    """Made-up conversations: equal turns, one turn that leaves little room for history, and a system turn alone."""
    made = [(1, t, "assistant", "x" * 100) for t in range(400)]
    made += [(2, 0, "user", "a" * 400), (2, 1, "assistant", "b" * 1800), (2, 2, "user", "c" * 100), (3, 0, "system", "alone")]
    table = spark.createDataFrame(made, "conv_id long, turn long, role string, text string")
    for stretch in (64, 2):
        monkeypatch.setattr(chat, "STRETCH", stretch)
        found = defaultdict(list)
        for r in chat.format_chats(table, tokens=F.length).orderBy("conv_id", "window").collect():
            found[r.conv_id].append((r.window, r.n_tokens, r.n_repeated))
        assert [w for w, *_ in found[1]] == list(range(len(found[1])))
        assert len(found[1]) <= (28 if stretch == 64 else 41)
        assert found[1][0][1:] == (1500, 0) and found[1][1][1:] == (2000, 5)
        assert found[2] == [(0, 400, 0), (1, 1800, 0), (2, 100, 0)] and found[3] == [(0, 5, 0)]


@pytest.mark.parametrize(("page", "text"), [
    ("<table><td>a<td>b</table>", "a  b"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<td>d</table>", "a  b\n   c  d"),
    ("<table><tr><td rowspan=0>a<td>b<tr><td>c<tbody><tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    ("<table><tr><td colspan=500>wide<td>b<tr><td>1<td>2</table>", "wide    b\n1     2"),
    ("<p>x<svg><title>no</title><text>one</text><text>two</text></svg>", "x\none\ntwo"),
    ("<details><summary>Seen</summary>no<p>no</details><details open><summary>A</summary>b</details>", "Seen\nA\nb"),
])
def test_tables_drawings_and_details_read_as_shown(page, text):
    assert html.page_text(page) == text


def test_packing_is_gapless_and_tight(docs, rows, no_docs):
    capacity, library = 64, Tokenizer.from_file(TOKENIZER)
    placed = packing.pack_documents(docs, TOKENIZER, capacity=capacity).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= capacity
    for i, text, *_ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        first = len(ids) % capacity or capacity
        cuts = [0, *range(first, len(ids) + 1, capacity)]
        crc = lambda part: zlib.crc32(np.array(part, dtype="<u4").tobytes())
        assert sorted(pieces[i]) == [(k, a, b - a, crc(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
    assert len(sequences) <= 1.05 * sum(r.length for r in placed) / capacity + 1
    assert packing.pack_documents(no_docs, TOKENIZER).count() == 0


@pytest.mark.parametrize("text", [" " * 2_000_000 + "x", "=" * 1_000_000, "a" * 1_000_000, "\n" * 1_000_001 + "b"])
def test_packing_takes_endless_runs_of_one_character(spark, text):
    placed = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), TOKENIZER).collect()
    assert sum(r.length for r in placed) == len(tokens.vocabulary(TOKENIZER).encode(text)) + 1


def test_the_fullest_sequence_closes_first():
    bins = packing.OpenSequences(10, limit=2)
    assert [bins.place(n) for n in (5, 7, 8, 2, 3, 5)] == [(0, 0), (1, 0), (2, 0), (1, 7), (0, 5), (3, 0)]
    assert bins.open == 2


def test_top_inner_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "TREE_VECTORS", 150)
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", 20)
    rng = np.random.default_rng(1)
    vectors = {i: v.tolist() for i, v in enumerate(rng.integers(-9, 9, (400, 6)))}
    vectors |= {i: vectors[0] for i in range(400, 800)}  # many equal vectors
    vectors[800] = [3, 2]  # counts as padded with zeros
    odd = [(900, None), (901, [1, None, 2, 3, 4, 5]), (None, [9] * 6)]
    table = spark.createDataFrame([*vectors.items(), *list(vectors.items())[:50], *odd], "vec_id long, vector array<long>")  # some rows twice
    got = defaultdict(list)
    for r in top_k.top_inner_products(table, table.where("vec_id % 20 = 0"), k=7).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.rank, r.vec_id, r.score))
    score = lambda a, b: sum(x * y for x, y in zip(a, b, strict=False))
    for q in range(0, 801, 20):
        best = sorted((-score(vectors[q], v), i) for i, v in vectors.items() if i != q)[:7]
        assert got[q] == [(k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert len(got) == 41
    assert top_k.top_inner_products(table.limit(0), table.limit(0)).count() == 0


def test_queries_skip_trees_that_are_too_far_away():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 8))
    centres *= 100 / np.linalg.norm(centres, axis=1)[:, None]
    groups = [c + rng.normal(size=(50, 8)) for c in centres]
    reach = max(np.linalg.norm(g, axis=1).max() for g in groups)
    longer = [np.column_stack((g, np.sqrt(np.maximum(0, reach**2 - (g**2).sum(axis=1))))) for g in groups]
    pivots = np.array([g[0] for g in longer])
    radii = np.array([top_k.distances_to(g, g[0]).max() for g in longer])
    queries = np.array([g[1] for g in groups])
    worst = np.array([np.sort(g @ q)[-5] for g, q in zip(groups, queries, strict=True)])
    left = top_k.open_trees(queries, worst, pivots, radii, reach)
    for i, q in enumerate(queries):
        assert all(left[i, j] or (g @ q).max() < worst[i] for j, g in enumerate(groups) if j != i)
    assert left.mean() < 0.2
    assert top_k.open_trees(queries, np.full(40, -np.inf), pivots, radii, reach).sum() == 40 * 39


def test_quality_counts_equal_brute_force(docs, rows, no_docs):
    got = {r.doc_id: r for r in quality.judge_quality(docs, lang_col="lang").collect()}
    for i, text, *_ in rows:
        w = words_of(text)
        windows = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        repeated = len({k + j for k in range(len(w) - 7) if windows[tuple(w[k : k + 8])] > 1 for j in range(8)})
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), repeated)
        assert (r.n_dup_lines, r.n_symbols) == (len(lines) - len(set(lines)), sum(c in "#*$%&|<>" for c in text or ""))
        assert r.base_failed == (len(w) < 20 or 100 * repeated > 30 * len(w))
        assert r.kept == (not r.base_failed)  # no text here names a language, so only the fixed limits decide
    assert quality.judge_quality(no_docs).count() == 0


def test_quality_rejects_texts_unlike_their_language(spark):
    """Made-up English, once as prose and once with signs after every word."""
    rng = random.Random(6)
    word = lambda: rng.choice(["the", "of", "and", "house", "river", "green", "walks", "to", "in", "small", "a", "table"])
    prose = [(i, " ".join(word() for _ in range(150)) + ".", "en") for i in range(60)]
    noise = [(100 + i, " ".join(word() + rng.choice(["###", "$$$", "%%%"]) for _ in range(150)), "en") for i in range(3)]
    kept = {r.doc_id: r.kept for r in quality.judge_quality(spark.createDataFrame([*prose, *noise], "doc_id long, text string, lang string")).collect()}
    assert all(kept[i] for i in range(60)) and not any(kept[100 + i] for i in range(3))


def test_quality_knows_every_labelled_language(spark):
    """Made-up Russian beside more English, and a language whose words don't repeat."""
    rng = random.Random(8)
    text = lambda words: " ".join(rng.choice(words.split()) for _ in range(150))
    english = [(i, text("the of and house river green walks to in small a table"), "en") for i in range(60)]
    russian = [(100 + i, text("и в не на что дом река он с как это стол"), "ru") for i in range(20)]
    unique = [(200 + i, " ".join("".join(rng.choices("天地人山水火木金土日月", k=9)) for _ in range(150)), "zh") for i in range(20)]
    made = spark.createDataFrame([*english, *russian, *unique], "doc_id long, text string, lang string")
    got = quality.judge_quality(made).collect()
    assert len(got) == 100 and all(r.kept for r in got)
    assert all((r.word_distance is None) == (r.doc_id >= 200) for r in got)


def test_quality_limit_falls_with_length(spark):
    """Made-up English, and long texts in which one common word stands for most others."""
    rng = random.Random(9)
    text = lambda words, n: " ".join(rng.choice(words.split()) for _ in range(n))
    prose = [(i, text("the of and house river green walks to in small a table", 100 + 20 * i), "en") for i in range(60)]
    skewed = [(100 + i, text("the house the river of green walks small table", 1000), "en") for i in range(3)]
    got = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame([*prose, *skewed], "doc_id long, text string, lang string")).collect()}
    assert all(got[i].kept for i in range(60))
    assert all(got[100 + i].word_distance < 0.7 and not got[100 + i].kept for i in range(3))


def test_pipeline_keeps_clean_documents(spark, data_dir):
    import corpus_pipeline

    folder = f"{data_dir}/sf0.001"
    packed = corpus_pipeline.run(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert 0.7 * docs.count() < packed.select("doc_id").distinct().count() < docs.count()
    stage = dict(corpus_pipeline.STAGES)["language"]
    assert stage(spark, docs, folder).columns == docs.columns


def test_pipeline_stages_judge_rows_without_an_id_and_rows_that_share_one(spark):
    """Made-up texts: a good one without an id, repeated rows, and a good and a bad text under one id."""
    import corpus_pipeline

    rng = random.Random(10)
    text = lambda: " ".join(f"{rng.choice('abcdefgh')}{rng.choice('aeiou')}{rng.choice('klmnrst')}" for _ in range(60))
    lone, twice, good, copied = text(), text(), text(), text()
    rows = [(None, lone), (None, lone), (1, twice), (1, twice), (2, good), (2, "too short"), (3, copied), (None, copied), (9, copied)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    stages = dict(corpus_pipeline.STAGES)
    passed = stages["quality"](spark, docs, "")
    assert Counter((r.doc_id, r.text) for r in passed.collect()) == Counter(r for r in rows if r[1] != "too short")
    single = stages["near duplicates"](spark, passed, "")
    assert single.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in single.collect()) == Counter([(None, lone), (1, twice), (2, good), (3, copied)])
