"""Quality rules, token counts, packing, token files, page texts and languages on small texts."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from loanlens.llm import html_text, language_id, packing, quality_rules, tables, token_counts, token_files
from loanlens.llm.encoder import TextEncoder

WORDS = ("the of and plant river stone don't 42 3.5 naïve Straße łódź 東京 😀 e\u0301tude ### well-known U.S.A. "
         "aaaaaaaaaa İstanbul ΣΑΣ").split()


def made_up_texts(n=60, seed=3):
    """Invented texts with odd white space, special strings, repeats and long runs."""
    rnd = random.Random(seed)
    texts = ["".join(rnd.choice(WORDS) + rnd.choice([" ", " ", " ", "\n", "  ", "\n\n ", "\t", ". ", "\u00a0"])
                     for _ in range(rnd.randint(1, 400))) for _ in range(n)]
    return [None, "", " ", "\n", "x", "<|endoftext|>", "a <|endoftext|> b<|startoftext|>", " lead", "trail  \n", "a" * 5000,
            "\x1c\x85 a\u2028b", *texts, *texts[:3]]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_library_ids(name):
    library, texts = Tokenizer.from_file(path(name)), made_up_texts()
    for found, text in zip(TextEncoder(path(name)).encode(texts), texts):
        assert np.frombuffer(found, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_token_counts(documents):
    texts = made_up_texts()
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    rows = token_counts.with_token_counts(documents(texts), path("word_bpe_49k.json"), limit=50).select(
        "row.doc_id", "n_bytes", "n_tokens", "over_limit").collect()
    want = {i + 1: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in rows} == want
    assert all(r.over_limit == (r.n_tokens > 50) and r.n_bytes == len((texts[r.doc_id - 1] or "").encode()) for r in rows)


def test_packed_pieces_join_to_the_documents(documents):
    texts = made_up_texts()
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    rows = packing.pack(documents(texts), path("byte_bpe_50k.json"), length=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts, 1):
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [0]
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        total = sum(p.length for p in pieces)
        assert total <= 64 and total & (total - 1) == 0


def test_rests_go_where_squared_counts_grow_least():
    rnd = random.Random(1)
    packer, sizes = packing.Packer(16), [rnd.randint(1, 15) for _ in range(3000)]
    for i, size in enumerate(sizes):
        counts = packer.counts.copy()
        cost = {h: (0 if h + size == 16 else 2 * counts[h + size] + 1) - (2 * counts[h] - 1 if h else 0)
                for h in range(17 - size) if h == 0 or counts[h]}
        assert cost[packer._level(size)] == min(cost.values())
        packer.add(i, b"\0\0\0\0" * size)
    assert packer.counts.sum() < 4 * len(sizes) ** 0.5  # open sequences don't pile up


def test_token_files_round_trip(spark, documents):
    texts = made_up_texts()
    ids = random.Random(2).sample(range(10_000), len(texts))
    library, folder = Tokenizer.from_file(path("word_bpe_49k.json")), tables.new_folder(spark, "test")
    token_files.write(documents(texts, ids).repartition(5), folder, path("word_bpe_49k.json"))
    start = 0
    rows = sorted(token_files.read(spark, folder, tokens_per_batch=100).collect(), key=lambda r: r.doc_id)
    assert len(rows) == len(texts)
    for row, (doc_id, text) in zip(rows, sorted(zip(ids, texts), key=lambda x: x[0])):
        want = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(want))
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        start += len(want)


def test_quality_counts(documents):
    rnd = random.Random(5)
    texts = made_up_texts() + [" ".join(rnd.choice("abc") for _ in range(n)) for n in range(1, 80)]
    texts += ["one two three four five\n" * 4, "same line\n \nsame line\n\n", "#*$%&|<> x"]
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for r in quality_rules.judge(documents(texts)).select("*", "row.doc_id").collect():
        text = texts[r.doc_id - 1] or ""
        words = word.findall(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if word.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_quality_keeps_prose_and_drops_symbols(documents):
    prose = "The river runs through the valley and turns to the north near a village that was built of stone."
    rows = quality_rules.judge(documents([prose, prose.replace(" ", "### ")])).where("kept").select("row.*").collect()
    assert [r.text for r in rows] == [prose]


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="home">
<header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad"><div>Buy</div> now</div>
<article><header><h1>A &amp; B</h1></header><p>First   line<br>goes
on with <b>bold</b> text that is long enough to be an article of its own.</p><script>if (a < b) {"</p>"}</script>
<form><p>Sign up</p></form><p>Short.</p><section class="comments"><p>Nice!</p></section></article>
<aside><p>More</p></aside><footer>&copy; us</footer></body></html>"""


def test_main_text():
    body = "First line goes on with bold text that is long enough to be an article of its own."
    assert html_text.main_text(PAGE) == f"A & B\n{body}\nShort."
    for page in (None, "", "<p", "<nav>menu</nav>", "<!-- open", "<script>x"):
        assert html_text.main_text(page) == ("<p" if page == "<p" else "")
    # Without an article element, the dense stretch of lines is taken.
    long = "".join(f"<p>{body} {i}</p>" for i in range(6))
    found = html_text.main_text("".join(f"<div>x{i}</div>" for i in range(20)) + long + "".join(f"<div>y{i}</div>" for i in range(20)))
    assert found == "\n".join(f"{body} {i}" for i in range(6))


def test_elements_around_the_article_stay_and_comments_go():
    text = "Long words of an article that goes on. " * 6
    p, kept = f"<p>{text}</p>", text.strip()
    for page, blocks in (
            (f"<form id=page><h1>Title</h1>{p * 3}</form>", ["Title", kept, kept, kept]),
            (f"<form><article>{p}</article></form><form>Your name <input></form>", [kept]),
            (f"<div class='page has-sidebar no-comments'><article>{p}</article></div><div class=sidebar>Older posts</div>", [kept]),
            (f"<div class=widget><main>{p * 2}</main></div>", [kept, kept]),
            (f"<article>{p}</article><article class='comment'>{p * 4}</article>", [kept]),
            (f"<div class=comments>{p * 9}</div><div>{p}</div>", [kept]),
            (f"<form>{p[:40]}</p></form>{p * 2}", [kept, kept])):
        assert html_text.main_text(page) == "\n".join(blocks), page


def test_main_text_without_an_article_element_is_whole():
    long = [f"{i} " + "word " * 40 + "end." for i in range(6)]
    p = lambda texts: "".join(f"<p>{t}</p>" for t in texts)
    items = [f"Item no. {i}" for i in range(10)]
    listed = "<ul>" + "".join(f"<li>{t}</li>" for t in items) + "</ul>"
    links = "".join(f'<li><a href="/{i}">Page {i}</a></li>' for i in range(10))
    page = f"<ul>{links}</ul><h1><a href='/a'>Short title</a></h1><div>By A</div>{p(long[:3])}{listed}{p(long[3:])}<p>The end.</p><ul>{links}</ul>"
    whole = ["Short title", "By A", *long[:3], *items, *long[3:], "The end."]
    assert html_text.main_text(page) == "\n".join(whole)
    assert html_text.main_text(f"<h1>Short title</h1>{p(long)}{listed}") == "\n".join(["Short title", *long, *items])
    assert html_text.main_text(f"<div>Title</div>{p(long)}<div>Bye.</div>") == "\n".join(["Title", *long, "Bye."])


def test_page_texts_of_a_table(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None)], "text long, url string, html string")
    rows = {r.id: (r.text, r.n_chars) for r in html_text.with_main_text(pages).selectExpr("row.text id", "text", "n_chars").collect()}
    assert rows[2] == ("", 0) and rows[1][1] == len(rows[1][0])


SYLLABLES = {"en": "the ing tion er and wh".split(), "de": "sch ung ein ich keit tz".split(), "es": "ción os ado ll que ñ".split()}


def invented(lang, rnd, words=60):
    return " ".join("".join(rnd.choice(SYLLABLES[lang]) for _ in range(rnd.randint(1, 3))) for _ in range(words))


def test_languages_of_held_out_texts(documents):
    rnd = random.Random(4)
    langs = [lang for lang in SYLLABLES for _ in range(40)]
    samples = language_id.learn(documents([invented(x, rnd) for x in langs] + [None, "x"], langs=[*langs, "en", None]))
    assert set(samples) == set(SYLLABLES)
    texts = [invented(x, rnd) for x in langs] + [None, "", "12 34 !", invented("de", rnd, 30_000)]
    found = language_id.with_language(documents(texts), samples).select("row.doc_id", "found.*").collect()
    right = sum(r.lang == want for r, want in zip(sorted(found), langs))
    assert right >= 0.95 * len(langs)
    assert [r.lang for r in sorted(found)[-4:]] == ["und", "und", "und", "de"]
    assert all(0 <= r.score <= 1 and (r.lang != "und" or r.rejected) for r in found)


def test_copies_do_not_fill_a_language_sample(documents):
    texts = [invented("en", random.Random(i)) for i in range(8)]
    for copied in texts:  # one of them has the smallest hash
        docs = documents(texts + [copied] * 20, langs=["en"] * 28)
        assert language_id.learn(docs, per_language=8)["en"].count(b" ") > 7 * 60


def test_no_labels_and_no_rows(documents):
    nothing = documents(["text"]).limit(0)
    assert language_id.learn(nothing) == {}
    assert language_id.with_language(documents(["text"]), {}).first().found.lang == "und"
    assert quality_rules.judge(nothing).count() == 0
    assert packing.pack(nothing, path("byte_bpe_50k.json")).count() == 0
