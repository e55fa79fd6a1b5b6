"""Corpus operators against brute force and exact round trips, on small tables that hold odd rows."""

import os
import random
import re
import textwrap
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from foldwise.llm import encoding, license_scan, main_text, near_duplicates, packing, quality, token_counts, top_matches, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = ["", None, "a", "Hello  world's 12 cats\n\n x", "été 日本語 <|endoftext|>", " lead", "x" * 300, "ab " * 3000, "one two", "one two"]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, i) for i, text in enumerate(TEXTS)], "doc_id long, text string, n_words int")


def test_encoding_equals_the_library_and_decodes(docs, ranks):
    library = tiktoken.Encoding("test", pat_str=encoding.SPLIT_PATTERN, mergeable_ranks=encoding.read_ranks(ranks), special_tokens={})
    for row in encoding.decode_ids(encoding.encode_texts(docs, ranks), ranks).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text) and bytes(row.decoded) == text.encode()


@pytest.mark.parametrize("remembered", [0, encoding.REMEMBERED])
def test_encoding_and_decoding_in_one_step(docs, remembered, monkeypatch):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("multi", pat_str=encoding.SPLIT_PATTERN, mergeable_ranks=encoding.read_ranks(ranks), special_tokens={})
    for row in encoding.encode_texts(docs, ranks, decode=True).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text) and bytes(row.decoded) == text.encode()
    monkeypatch.setattr(encoding, "REMEMBERED", remembered)
    cache = encoding.PartCache(encoding.bpe_encoder(encoding.read_ranks(ranks)))
    for texts in (TEXTS, TEXTS[::-1], ["a b c", "x  y"]):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in cache.texts(texts)] == [library.encode_ordinary(text or "") for text in texts]


def test_random_texts_encode_as_the_library_does(ranks):
    table = encoding.read_ranks(ranks)
    library = tiktoken.Encoding("test", pat_str=encoding.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    random.seed(1)
    texts = ["".join(random.choice("ab  \n\t'sé日1\x1c\x85.eioun") for _ in range(random.randrange(90))) for _ in range(3000)]
    for text, ids in zip(texts, encoding.PartCache(encoding.bpe_encoder(table)).texts(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)


def test_packing_keeps_every_token_once(docs, ranks):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = packing.pack_documents(docs, ranks, end_id=1, length=64, n_open=3).collect()
    for i, text in enumerate(TEXTS):
        pieces = sorted((row.start, bytes(row.tokens)) for row in rows if row.doc_id == i)
        ids = np.frombuffer(b"".join(piece for _, piece in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for name in {row.sequence_id for row in rows}:
        own = sorted((row.offset, row.length) for row in rows if row.sequence_id == name)
        assert [offset for offset, _ in own] == [sum(size for _, size in own[:i]) for i in range(len(own))]
        total = sum(size for _, size in own)
        assert total == 64 or total & (total - 1) == 0


def test_length_totals(spark):
    lengths = [0, 0, 3, 5, 5, 5000, 9000, None]
    got = token_counts.length_totals(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()
    plain = [n or 0 for n in lengths]
    assert {row.length for row in got} == set(plain)
    for row in got:
        assert row.kept_tokens == sum(min(n, row.length) for n in plain) and row.cut_tokens == sum(plain) - row.kept_tokens
        assert row.n_longer == sum(n > row.length for n in plain)


def test_quality_counts(spark):
    good = " ".join(f"word{i}" for i in range(80))
    texts = [*TEXTS, "a b c a b c", "a\n\na\n a\na", "# ## é |", good, good + " ##" * 40, "\n".join(["same old line"] * 40)]
    for row in quality.score_quality(spark.createDataFrame([(t, 1) for t in texts], "text string, kept int")).collect():
        words = WORD.findall(row.text or "")
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 3)}
        lines = [line for line in (row.text or "").split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert row.kept == (row.text == good)


def test_near_duplicates_match_brute_force(spark):
    random.seed(2)
    base = [[random.choice("abcdef") + str(random.randrange(40)) for _ in range(60)] for _ in range(12)]
    rows = []
    for i in range(120):
        words = list(random.choice(base))
        for _ in range(random.randrange(4)):
            words[random.randrange(len(words))] = "new" + str(random.randrange(99))
        rows.append((i, " ".join(words).upper() if i % 5 else " ".join(words)))
    rows += [(200, None), (201, ""), (202, "a b"), (203, "A  b"), (204, "b a"), rows[3], (None, "x y z")]
    sets = {}
    for key, text in rows:
        words = WORD.findall((text or "").lower())
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    name = {key: key for key in sets}
    for a, b in combinations([key for key in sets if key is not None], 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and name[a] != name[b]:
            low, high = sorted((name[a], name[b]))
            name = {key: low if value == high else value for key, value in name.items()}
    for row in near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), name[row.doc_id])
        assert row.kept == (row.doc_id == row.component_id)


def test_top_matches(spark):
    random.seed(3)
    rows = [(i, [random.choice([0, 0, 1, -2, 3]) for _ in range(random.choice([4, 6]))]) for i in range(40)] + [(50, None), (None, [1])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    got = top_matches.top_matches(table.where("id % 5 = 0"), table, 3).collect()
    known = [row for row in rows if None not in row]
    want = []
    for i, vector in known:
        if i % 5 == 0:
            scored = sorted((-sum(a * b for a, b in zip(vector, other)), j) for j, other in known if j != i)[:3]
            want += [(i, rank, j, -score) for rank, (score, j) in enumerate(scored, 1)]
    assert sorted(map(tuple, got)) == want


def test_every_query_meets_every_row_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(top_matches, "QUERY_BLOCK", 3)
    monkeypatch.setattr(top_matches, "ROW_BLOCK", 16)
    table = spark.range(0, 90, 1, 3).selectExpr("id", "array(id * 37 % 91, id * 53 % 89) vector")
    got = top_matches.top_matches(table.where("id % 5 = 0"), table, 90).collect()
    assert sorted((row.query_id, row.id) for row in got) == [(i, j) for i in range(0, 90, 5) for j in range(90) if i != j]


def test_main_text(spark):
    page = "<html><head><title>t</title></head><body><nav>menu</nav><div id=x1>Terms of use</div>{}<footer>f</footer></body></html>"
    rows = [(i, f"http://a.example/{i}", page.format(f"<div class=story><p>Story&nbsp;{i} <b>b</b>old<p>end &lt;{i}&gt;</div>")) for i in range(10)]
    rows += [(20, "http://b.example/", page.format("<article><h1>T</h1> x<div class='comment'>no</div></article>")), (21, None, None), (22, "", "<p>a")]
    got = {row.page_id: row.text for row in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i} bold\nend <{i}>" for i in range(10)} | {20: "T\nx", 21: "", 22: "a"}


def test_copies_of_a_page_keep_their_text(spark):
    page = "<html><body><div>Terms of use</div>{}</body></html>"
    rows = [(i, f"http://a.example/?from={i}", page.format("<article><h1>T</h1><p>one article</article>")) for i in range(10)]
    rows += [(i, f"http://b.example/?from={i}", page.format("<table><tr><td>one story</table>")) for i in range(10, 20)]
    rows += [(i, f"http://b.example/{i}", page.format(f"<p>story {i}")) for i in range(20, 30)]
    got = {row.page_id: row.text for row in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "T\none article" if i < 10 else "one story" if i < 20 else f"story {i}" for i in range(30)}


def test_templates_in_marked_articles(spark):
    page = "<html><body><article><h1>T{0}</h1><p>{1}</p>{2}<p>Share this</p></article></body></html>"
    story = "A long story that no other page tells, number {0} of all. " * 3
    rows = [(i, "http://a.example/", page.format(i, story.format(i), "<h2>Conclusion</h2>" if i < 10 else "")) for i in range(20)]
    # Variants of one article: what they share is not a template.
    rows += [(i, "http://b.example/", page.format("", story.format(0), f"<p>{i} views</p>")) for i in range(20, 30)]
    got = {row.page_id: row.text for row in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"T{i}\n{story.format(i).strip()}" + "\nConclusion" * (i < 10) for i in range(20)} | {
        i: f"T\n{story.format(0).strip()}\n{i} views\nShare this" for i in range(20, 30)}


@pytest.mark.parametrize("page, text", [
    ('<html class="no-footer"><body class="has-sidebar fixed-header"><div class="sidebar">no</div><p>a</body></html>', ["a"]),
    ('<body class="has-sidebar"><article class="post comments-open"><p>a<div class="comments">no</div></article></body>', ["a"]),
    ('<div class="page has-sidebar">no<main class="with-sidebar"><p>a</main></div>', ["a"]),
    ('<main><h1>T</h1><div class="row has-sidebar">no<article><p>long text</article></div></main>', ["long text"]),
    ('<article><p>a</article><div class="comments"><article>a long comment</article></div>', ["a"]),
    ('<main><p>long text</main><div class="related"><article>teaser</article></div>', ["long text"]),
    ('<p>long text<div class="related"><article>teaser</article></div>', ["long text"]),
    ('<div class="has-sidebar"><article><p>a<div class="comments"><article>no</article></div></article></div>', ["a"]),
    ('<aside><article>no</article></aside><p>a', ["a"]),
])
def test_names_of_elements_that_hold_the_article(page, text):
    assert [block for _, block in main_text.read_blocks(page)[0]] == text


def test_licenses(spark):
    known = spark.createDataFrame([("L", "The Licence\nCopyright 2000 A\nYou may organise it."), ("N", "Under the L licence.")], "license_id string, text string")
    rows = [(1, "the license; (c) \n\nCopyright (c) 1999 B, C\nYOU may organize it"), (2, "text\nunder the L LICENSE"), (3, None), (4, ""), (5, "the license")]
    got = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()
    assert sorted(map(tuple, got)) == [(2, "N", 2)]
    exact = license_scan.find_licenses(spark.createDataFrame([(1, "the license\nCopyright (c) 1999 B\nYOU may organize it")], "doc_id long, text string"), known)
    assert [tuple(row) for row in exact.collect()] == [(1, "L", 0)]


def test_whole_licence_texts_are_known(spark):
    folder = Path(license_scan.__file__).with_name("licenses")
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "BSD-3-Clause"]
    texts = [(folder / f"{name}.txt").read_text("utf-8") for name in names]
    rows = [(name, text.upper()) for name, text in zip(names, texts)]
    rows.append(("Apache-2.0", texts[0].split("   END OF TERMS")[0]))
    rows.append(("BSD-3-Clause", re.sub(r"(?m)^\d\.", "*", texts[-1]).replace("name of the copyright holder", "name of A. Company")))
    got = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id string, text string"), license_scan.known_licenses(spark))
    assert sorted(map(tuple, got.collect())) == sorted((name, name, 0) for name, _ in rows)


def test_licences_are_known_at_every_width(spark):
    rows = []
    for path in Path(license_scan.__file__).with_name("licenses").glob("*.txt"):
        # Copyright lines stay lines of their own, all other paragraphs are wrapped anew.
        parts = [part for part in re.split(r"(?im)(^[ \t]*copyright [(\[].*$)|\n\s*\n", path.read_text("utf-8")) if part]
        for width in (*range(50, 100), 10**6):
            rows.append((path.stem.split("_")[0], "\n\n".join(
                part if re.match(r"(?i)\s*copyright [(\[]", part) else textwrap.fill(part.strip(), width, break_on_hyphens=False) for part in parts)))
    rows += [("ISC", text.replace("(c) <year> <copyright holders>", name)) for key, text in rows[:] if key == "ISC" for name in ("A. Company", "2020 A", "© A", "A\nCopyright B" * 9999)]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {row.doc_id: row.license_id for row in license_scan.find_licenses(docs, license_scan.known_licenses(spark)).where("line = 0").collect()}
    assert [(name, text) for i, (name, text) in enumerate(rows) if got.get(i) != name] == []


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(4)
    names = np.sort(rng.integers(0, 2**63, 30, dtype=np.uint64))
    example, values, counts = toxicity.count_pairs(np.repeat(np.arange(300), 5), names[rng.integers(0, 30, 1500)])
    index = toxicity.ExampleIndex(names, rng.random(30) + 0.1, np.zeros(300), np.ones(300), np.arange(300), 0.0)
    index.build(example, values, counts)
    dense = np.zeros((300, 30))
    text, number, weight = index.vectors(example, values, counts)
    dense[text, number] = weight
    for row in dense[:40]:
        at = np.flatnonzero(row)
        _, near = index.nearest(at, row[at])
        assert np.allclose(near, np.sort(dense @ row)[::-1][: len(near)]) and len(near) == toxicity.NEIGHBOURS


def test_toxicity_of_unseen_texts(spark):
    random.seed(5)
    rows = []  # made up for the test: the marking word stands for an insult
    for i in range(400):
        words = [random.choice("abcdefghij") * 3 + str(random.randrange(50)) for _ in range(30)]
        rows.append((i, " ".join([*words, "zzinsult"] if i % 4 == 0 else words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows + [(900, None, 0), (901, "", 0)], "doc_id long, text string, toxic int")
    index = toxicity.fit_examples(docs.drop("toxic"), docs.where("doc_id < 300").select("doc_id", "toxic"))
    for row in toxicity.score_toxicity(docs.withColumnRenamed("toxic", "score_wanted"), index).collect():
        assert (row.score >= 0.3) == (row.score_wanted == 1)


def test_empty_tables(spark, ranks):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(empty).count() == quality.score_quality(empty).count() == 0
    assert packing.pack_documents(empty, ranks, 1).count() == encoding.encode_texts(empty, ranks).count() == 0
    assert token_counts.length_totals(token_counts.count_tokens(empty, ranks)).count() == 0
    index = toxicity.fit_examples(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(empty, index).count() == 0 and index.score(pa.array(["x", None]))[0].tolist() == [0, 0]
    assert top_matches.top_matches(*[spark.createDataFrame([], "id long, vector array<long>")] * 2).count() == 0
    assert main_text.extract_main_text(spark.createDataFrame([], "url string, html string")).count() == 0


@pytest.mark.parametrize("page", [
    "<body><form id=aspnetForm class='search'><nav>Menu</nav><h1>Title</h1><p>First.</p><p>Second.</p></form></body>",
    "<body><form><input><article><h1>Title</h1><p>First.</p><p>Second.</p></article></form><form><p>Subscribe now</p></form></body>",
    "<article><h1>Title</h1><svg width='1'/><p>First.</p><svg><title>x</title></svg><svg/><p>Second.</p></article>",
    "<article><object-card>Title</object-card><div></div><p>First.</p><title-bar></title-bar><p>Second.</p></article>",
])
def test_wrapping_forms_and_odd_elements_keep_the_article(page):
    assert [text for _, text in main_text.read_blocks(page)[0]] == ["Title", "First.", "Second."]
