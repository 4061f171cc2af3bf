"""Token ids, the token store, page texts and web archives: equal to the libraries, and exact round trips."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from touchline.llm import html_text, token_store, warc, word_pieces

random.seed(1)
CHARS = "abc ABC's 'T ''re!!' \n\t 09٣é ΣΑΣ ς İI ß ﬁ 中文　<>|&#🙂"
TEXTS = ["".join(random.choices(CHARS, k=random.randint(0, 60))) for _ in range(500)]
ROWS = list(enumerate([*TEXTS, None, "", "x<|endoftext|>Y z", "   ", "a" * 30_000, " " * 1_500_000 + "x"]))


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, 0) for i, t in ROWS], "doc_id long, text string, ids int").repartition(3)


def test_word_pieces_equal_the_library(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for r in word_pieces.decode(word_pieces.encode(documents, path), path).collect():
        ids = library.encode(dict(ROWS)[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_store_round_trip(spark, documents, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, start = Tokenizer.from_file(path), 0
    token_store.write_tokens(documents, path, str(tmp_path / "store"))
    got = token_store.read_tokens(spark, str(tmp_path / "store")).orderBy("doc_id").collect()
    for r, (i, text) in zip(got, ROWS, strict=True):
        assert (r.doc_id, r.start, r.ids) == (i, start, library.encode(text or "", add_special_tokens=False).ids + [0])
        start += len(r.ids)


@pytest.mark.parametrize("symbols", [1, 2, 700, 4000])
def test_codes_are_limited_and_decode(symbols):
    ids = (np.random.default_rng(symbols).zipf(1.1, 5000) % symbols).astype(np.int32)
    lengths = token_store.code_lengths(np.bincount(ids, minlength=symbols), 12)
    codes, table = token_store.canonical_codes(lengths, 12)
    bits, marks = token_store.pack(ids, codes, lengths, 64)
    assert lengths.max() <= 12 and (token_store.unpack(bits, marks, len(ids), table, lengths, 64, 12) == ids).all()


def test_archives_keep_payloads_and_revisits(spark, tmp_path):
    rows = [(1, "http://a/1", "<p>x\r\n\r\nWARC/1.1\r\n é"), (2, None, None), (3, "http://a/3\r\nX: y", "same"), (4, "http://a/4", "same"), (5, "u", "")]
    path = str(tmp_path / "warc")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path, min_bytes=1)
    got = {int(r.metadata[0]["fields"]["page-id"]): r for r in warc.captures(warc.read_archives(spark, path)).collect()}
    assert {i: (r.response.type, r.response.payload and bytes(r.response.payload).decode()) for i, r in got.items()} == {
        1: ("response", rows[0][2]), 2: ("response", b""), 3: ("revisit", None), 4: ("response", "same"), 5: ("response", b"")}
    assert got[3].response.refers_to == "<urn:page:4>" and got[3].response.payload_bytes == 4 and len(got[3].requests) == 1


def test_main_text(spark):
    page = ('<body><nav>menu</nav><div class="cookie-notice">x</div><header>h</header><main><p class="ad">no<p>yes &amp; a<br>b'
            '<ul><li>1<li>2</ul></main><div class="comments"><div>c</div>d</div>z')
    plain = "<html><body><div>Home About Contact Products Services News Blog Help</div><div>%d own text</div></body>"
    rows = [(-1, "http://h/", page), (-2, None, None), (-3, "x", ""), *((i, f"http://h/{i}", plain % i) for i in range(5))]
    got = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == {-1: "yes & a b\n1\n2", -2: "", -3: ""} | {i: f"{i} own text" for i in range(5)}


def test_passages_on_few_pages_of_a_busy_host_are_found(spark):
    shared = "<div>Sign up today for our weekly letter about club %d and its players</div>"
    page = "<html><body>%s<div>%d own text</div></body>"
    rows = [(i, f"http://h/{i}", page % (shared % (i % 20), i)) for i in range(40)]
    got = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), pages_per_group=2)
    assert {r.page_id: r.text for r in got.collect()} == {i: f"{i} own text" for i in range(40)}


@pytest.mark.parametrize("pages_per_group", [5, 2_000])
def test_a_line_of_nearly_all_articles_is_no_part_of_them(spark, pages_per_group):
    own = "Report %d tells at some length how the match went, who scored, and what both coaches said after it"
    letter, quote = "Subscribe to our weekly letter and never miss a match report", "He said that it was the best match of his life"
    texts = {i: [own % i, quote if i % 3 else "No quote", letter if i else "Bye"] for i in range(30)}
    texts |= {100 + i: [own % 7, letter, f"Version {i}"] for i in range(12)}  # on their own host
    rows = [(i, f"http://{i // 100}/{i}", f"<article><p>{'<p>'.join(lines)}</article>") for i, lines in texts.items()]
    got = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), pages_per_group=pages_per_group)
    assert {r.page_id: r.text for r in got.collect()} == {
        i: "\n".join(x for x in lines if i >= 100 or x != letter) for i, lines in texts.items()}


@pytest.mark.parametrize("html, text", [
    ('<div class="content has-sidebar"><article><p>Own text</p></article><div class="sidebar">x</div></div>', "Own text"),
    ('<form runat="server"><div class="site-header">x</div><main>Own text</main><form>search</form></form>', "Own text"),
    ('<article><p class="share-price">Up by 3</p><p class="share-buttons">x</p></article>', "Up by 3"),
    ('<main>Own text</main><div id="comments"><article class="comment">x</article></div>', "Own text"),
    ('<div class="page-header">x<article>Own<script>if (a<b) "</p>"</script> text</article></div>', "Own\ntext"),
    ('<article>Own text</article><ul class="menu"><li>x<li>y</ul><div class="comment-list"><div>x</div>y</div>', "Own text"),
])
def test_layouts_around_an_article(html, text):
    assert "\n".join(html_text.blocks_of(html)) == text


def test_every_character_is_encoded_as_the_library_does():
    table = word_pieces.WordTable(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    characters = [chr(c) for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(characters), 20_000):
        texts = [f"a{c}b 1{c} {c}x" for c in characters[start:start + 20_000]]
        ids, offsets = table.encode(texts)
        expected = [e.ids for e in table.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == expected
