"""Corpus operators against brute force, round trips and held-out labels, on rows built here.

All texts, credentials and insults in this file are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from math import exp

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from emberline.llm import (leaks, pages, pieces, ranking, repeats, rules, secrets, simhash, textstats, token_files,
                           toxicity)

DOCS = "doc_id long, text string, node string, root string, fingerprint string, block long, words string"
WORDS = [a + b for a in "ka lo mi nu re so ta vi we zu".split() for b in "ban dor fel gim hus jar kep lin mot".split()]


def prose(seed: int, n: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n)) + "."


def docs_of(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None, "y", 1, "z") for i, t in texts], DOCS)


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, prose(1)), (6, prose(1)), (7, prose(2, 9000)),
       (8, "é ü 😀 " * 40), (None, prose(1)), (9, "a" * 400)]


@pytest.fixture(params=["odd", "empty"])
def odd_docs(request, spark):
    return docs_of(spark, ODD if request.param == "odd" else [])


def vocabulary(name):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_repeats_match_brute_force(spark):
    shared = prose(3, 12)
    texts = ODD[:-2] + [(20 + i, prose(30 + i, 20) + shared + prose(60 + i, 15)) for i in range(12)]
    for frequent in (1000, 2):
        rows = repeats.remove_repeats(docs_of(spark, texts), block_bytes=4000, frequent=frequent).collect()
        got = {r.doc_id: r for r in rows}
        first: dict[bytes, int] = {}
        for i, t in sorted((i, (t or "").encode()) for i, t in texts):
            gone = bytearray(len(t))
            own = [t[p: p + 50] for p in range(len(t) - 49)]
            for p, w in enumerate(own):
                if first.get(w, i) < i:
                    gone[p: p + 50] = b"\1" * 50
            for w in own:
                first.setdefault(w, i)
            assert bytes(got[i].kept) == bytes(c for c, g in zip(t, gone) if not g)
            assert sum(s.stop - s.start for s in got[i].removed) == sum(gone)
        assert len(rows) == len(texts)


def test_only_windows_with_a_shared_hash_are_sorted(monkeypatch):
    sorted_windows, nearest = [], repeats._smaller_before
    monkeypatch.setattr(repeats, "_smaller_before", lambda rank, low: (sorted_windows.append(len(rank)), nearest(rank, low))[1])
    draw = random.Random(8)
    strings = [draw.randbytes(300) for _ in range(40)]
    strings[7] = strings[7][:100] + strings[30][:60] + strings[7][160:]
    found = repeats.repeated_windows(strings, np.arange(40), 50)
    assert np.flatnonzero(found).tolist() == list(range(30 * 251, 30 * 251 + 11))
    assert sorted_windows == [22, 22]


def test_text_stats_and_rules(spark, odd_docs):
    got = {r.doc_id: r for r in textstats.text_stats(odd_docs).collect()}
    judged = rules.judge_quality(odd_docs).collect()
    assert len(judged) == odd_docs.count()
    for i, t in (ODD if got else []):
        words = re.findall("[^\x20\x09-\x0D]+", t or "")
        grams = [tuple(words[k: k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(3)} if len(words) < 500 else None
        assert got[i].n_words == len(words) and got[i].word_chars == sum(map(len, words))
        assert repeated is None or got[i].n_repeat_words == len(repeated)
    for r in judged:
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert not (r.kept and r.base_failed)


def junk(seed: int) -> str:
    text = prose(seed)
    return [text.upper().replace(" ", "!! "), text.replace(" ", "$$$ "), text.replace(" ", " | ")][seed % 3]


def test_rules_and_ranking_tell_junk_from_prose(spark):
    docs = docs_of(spark, [(i, junk(i) if i % 6 == 0 else prose(i)) for i in range(300)])
    kept = {r.doc_id: r.kept for r in rules.judge_quality(docs).collect()}
    assert all(k == (i % 6 != 0) for i, k in kept.items())
    labels = spark.range(300).selectExpr("id AS doc_id", "CAST(id % 6 <> 0 AS int) AS quality", "'x' AS n_words")
    scored = ranking.score_quality(docs, labels).collect()
    assert all(r.predicted == (r.doc_id % 6 != 0) and (r.score >= 0.3) == bool(r.predicted) for r in scored if r.held_out)


def test_ranking_learns_from_every_labelled_text(spark, monkeypatch):
    monkeypatch.setattr(ranking, "GROUP", 50)
    known = spark.range(1000).selectExpr("id AS doc_id", "CAST(id % 100 <> 0 AS int) AS quality", *(f"CAST(id AS double) AS {f}" for f in ranking.FEATURES))
    groups = ranking.grouped(known, n_good=990, n_bad=10).collect()
    assert sorted(x for g in groups for x in g.good[::len(ranking.FEATURES)]) == [i for i in range(1000) if i % 100]
    assert {x for g in groups for x in g.bad} == set(range(0, 1000, 100)) and all(g.bad for g in groups)
    weights = np.zeros(len(ranking.FEATURES))
    weights[0] = 1
    assert ranking.cut_between(known, weights, n_good=990, n_bad=10) == 9.5  # as many texts lie below as are bad


def test_scores_of_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(5, 1, 0), (7, None, None)], "doc_id long, quality int, toxic int")
    for own in (labels, labels.limit(0)):
        for found in (ranking.score_quality(odd_docs, own), toxicity.score_toxicity(odd_docs, own)):
            rows = found.collect()
            assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)


def test_toxicity(spark):
    texts = [(i, prose(i, 60) + (" you grobnik smurdle, " if i % 5 == 0 else " ") + prose(i + 999, 60)) for i in range(400)]
    labels = spark.range(400).selectExpr("id AS doc_id", "CAST(id % 5 = 0 AS int) AS toxic")
    rows = [r for r in toxicity.score_toxicity(docs_of(spark, texts), labels).collect() if r.held_out]
    assert rows and all(r.predicted == (r.doc_id % 5 == 0) for r in rows)


def test_maximal_segments_match_definition():
    draw = np.random.default_rng(5)
    for _ in range(200):
        scores = draw.integers(-4, 5, draw.integers(0, 14)).astype(float)

        def segments(a, b):  # the best segment, shortest first, then the same on either side
            options = [(-scores[i:j].sum(), j - i, i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
            if not options or min(options)[0] >= 0:
                return []
            low, _, i, j = min(options)
            return [*segments(a, i), -low, *segments(j, b)]

        assert sorted(s for *_, s in toxicity.maximal_segments(scores)) == sorted(segments(0, len(scores)))


def test_leaks(spark, odd_docs):
    item = prose(70, 20)
    words = item.split()
    changed = " ".join("other" if k in (4, 9) else w.upper() for k, w in enumerate(words[:13]))
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (1, item)], "item_id long, text string")
    texts = [(100, prose(71) + " " + item), (101, prose(72, 33) + "\n" + changed + " " + prose(73)), (102, prose(74)),
             (103, " ".join(words[:8]))]
    found = leaks.benchmark_leaks(odd_docs.unionByName(docs_of(spark, texts)), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(100, 1), (101, 1)]
    assert leaks.benchmark_leaks(odd_docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found_whole(spark):
    items = {n: prose(200 + n, n) for n in range(9, 13)}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    texts = [(10 * n + k, f"{prose(n, 30 + k)} {item} {prose(n + 50, 20)}") for n, item in items.items() for k in (0, 1)]
    near = [(1000 + n, f"{prose(n)} {item.replace(item.split()[4], 'other')} {prose(n + 50)}") for n, item in items.items()]
    found = leaks.benchmark_leaks(docs_of(spark, texts + near), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.start, r.n_equal) for r in found) == [
        (10 * n + k, n, 30 + k, n) for n in items for k in (0, 1)]


def test_secrets(spark, odd_docs):
    draw = random.Random(4)
    key = "".join(draw.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOP0123456789") for _ in range(40))
    text = f"é Password: 'hunter22x' token=abc AKIA{'A1B2' * 4} {'0a1b' * 8} and {key} in {'word' * 9} end"
    rows = {r.doc_id: r.secrets for r in secrets.scan_secrets(odd_docs.unionByName(docs_of(spark, [(50, text)]))).collect()}
    assert [(s.kind, text[s.start: s.stop]) for s in rows[50]] == [
        ("assign", "Password: 'hunter22x"), ("access", "AKIA" + "A1B2" * 4), ("hex", "0a1b" * 8), ("entropy", key)]
    assert not any(s for i, s in rows.items() if i not in (9, 50))  # 400 times "a" is a hexadecimal number
    masked = secrets.redact(docs_of(spark, [(50, text), (51, None)])).collect()
    assert key not in masked[0].text and masked[0].text.count("[secret]") == 4 and masked[1].text is None


@pytest.mark.parametrize("joint", "/_-+=")
def test_joined_credentials_are_both_found(joint):
    draw = random.Random(6)
    fine = re.compile("|".join(f"(?:{x})" for x in secrets.ALLOWED))
    for _ in range(50):  # made-up keys
        key_id = "AKIA" + "".join(draw.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") for _ in range(16))
        key = "".join(draw.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(40))
        alone = [key[a:b] for a, b, _ in secrets.find_secrets(key, fine)]
        for text in (f"use {key_id}{joint}{key} here", f"use {key}{joint}{key_id} here"):
            found = [(kind, text[a:b]) for a, b, kind in secrets.find_secrets(text, fine)]
            assert ("access", key_id) in found and alone
            assert all(any(kind == "entropy" and own in x for kind, x in found) for own in alone)


def test_token_files_round_trip(spark, odd_docs, tmp_path):
    from tokenizers import Tokenizer

    file = vocabulary("byte_bpe_50k.json")
    docs = odd_docs.unionByName(docs_of(spark, [(60, "a  b\n c <|endoftext|> d ")]))
    token_files.write_tokens(docs, file, str(tmp_path / "tokens"))
    rows = token_files.read_tokens(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(file), 0
    texts = sorted(((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in docs.collect()))
    assert len(rows) == len(texts)
    for (_, _, text), row in zip(texts, rows):
        want = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert np.frombuffer(row.ids, "<u4").tolist() == want and row.start == start
        start += len(want)


def test_letters_are_encoded_once_whatever_symbols_follow(monkeypatch):
    from pathlib import Path

    model = Path(vocabulary("byte_bpe_50k.json")).read_text(encoding="utf-8")
    encoder, encoded = token_files.Encoder(model), []
    monkeypatch.setattr(token_files, "CACHED_WORDS", 20)
    encode_words = encoder.encode_words
    monkeypatch.setattr(encoder, "encode_words", lambda words: encoded.extend(words) or encode_words(words))
    symbols = [".", ",", "...", "$$$", "?!", "_", "<|", "`~", "'s", "'S.", "'", "1", ".b"]
    texts = ["so " + " ".join("Zubanité" + x for x in ["", *symbols]) + "\nnew," + x for x in symbols]
    texts += ["", "a", ".", "a ", "\n", "it's we'll\nthey're, x'd.", "two  blanks", "<|endoftext|> a", "ªb, ×c, ŉd, ẞe, 中文。 ١٢,"]
    for run in (texts, ["two  blanks"], [], [""], texts[::-1]):
        found = [np.frombuffer(x, encoder.type).tolist() for x in encoder.ids(pa.array(run, pa.string()))]
        assert found == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in run]
        if run is texts:
            assert encoded.count(" Zubanité") == 1 and " Zubanité," not in encoded


def test_pieces_round_trip_and_distribution(spark, odd_docs):
    from pyspark.sql import functions as F

    file = vocabulary("piece_bpe_32k.model")
    encoded = pieces.sample_pieces(odd_docs, file, k=3)
    rows = pieces.decode_pieces(encoded.select("doc_id", F.explode("samples").alias("s")).select("doc_id", "s.*"), file)
    texts = {i: t or "" for i, t in ODD}
    assert all(r.text == texts[r.doc_id] for r in rows.collect())
    assert all(len({tuple(s.ids) for s in r.samples}) == len(r.samples) for r in encoded.collect())
    with open(file, "rb") as f:
        known = pieces.Pieces(f.read(), 1.0)
    lattice = pieces.Lattice(known, ["▁the", "▁cat"])
    found = pieces.run(lattice, [pieces.search(lattice, lattice.nodes(["▁the", "▁cat"]), k * 2654435761, 2) for k in range(4000)])
    first: dict[tuple, list] = {}
    for best, _ in found:
        first.setdefault(tuple(best["ids"].tolist()), []).append(best["log_prob"])
    for own in first.values():
        assert abs(len(own) / 4000 - exp(own[0])) < 0.04


def test_words_of_normalized_texts_match_a_plain_split():
    texts = ["▁the▁cat▁the", "", "the▁cat", "▁", "cat▁▁the", "▁the"]
    words, which, ends = pieces.split_words(texts)
    own = [[words[i] for i in which[a:b]] for a, b in zip([0, *ends], ends)]
    assert own == [["▁the", "▁cat", "▁the"], [], ["the", "▁cat"], ["▁"], ["cat", "▁", "▁the"], ["▁the"]]
    assert sorted(words) == sorted({w for x in own for w in x})


def test_samples_are_decoded_beside_their_ids(spark, tmp_path):
    import corpus_pipeline
    from emberline.llm.jobs import sampled_pieces

    vocabulary("piece_bpe_32k.model")
    docs = docs_of(spark, ODD[:-2])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    texts = {i: t or "" for i, t in ODD}
    for found in (sampled_pieces(spark, str(tmp_path)), corpus_pipeline.encode(spark, docs, str(tmp_path))):
        rows = found.collect()
        assert len(rows) == len(ODD) - 2
        assert all(r.texts == [texts[r.doc_id]] * len(r.samples) for r in rows)


def test_pages(spark):
    html = """<html><head><title>T</title></head><body><nav><a href=a>Menu</a></nav><div class="side-bar sidebar">x</div>
        <article><h1>Head &amp; tail</h1><p>First  <b>bold</b>\n text.<p>Second.<script>var a = "</p>";</script></article>
        <div class="comments"><p>A comment</p></div><footer>Foot</footer></body></html>"""
    rows = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    got = [r.text for r in pages.extract_text(rows).orderBy("page_id").collect()]
    assert got == ["Head & tail\n\nFirst bold text.\n\nSecond.", "", ""]
    assert pages.extract_text(rows.limit(0)).count() == 0


@pytest.mark.parametrize("wrapper", [
    "<div class='content has-sidebar'>{}</div>", "<div class=elementor-widget-container>{}</div>", "<form id=page-form>{}</form>"])
@pytest.mark.parametrize("inner", ["<article>{}</article>", "<main>{}</main>", "<div>{}</div>"])
def test_wrappers_named_like_asides_keep_the_article(wrapper, inner):
    text = f"<h2 id=notice-period>Notice period</h2><p id=share-price>{prose(80)}</p><p>{prose(81)}</p>"
    html = "<body>" + wrapper.format(inner.format(text)) + "<div class=sidebar><p>More to read</p></div></body>"
    assert pages.main_text(html) == f"Notice period\n\n{prose(80)}\n\n{prose(81)}"


def test_headers_within_an_article_keep_its_heading():
    html = f"""<body><header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>{prose(80)}</p></article>
        <div id=comments><article class=comment><p>{prose(81, 200)}</p></article></div></body>"""
    assert pages.main_text(html) == f"Title\n\n{prose(80)}"


PLAIN_PARTS = """<div>We use small files to remember you.</div>{}<div><p>Buy two lamps, pay for one.</p></div>
    <div><b>Ann</b><p>I liked this one.</p></div>"""


@pytest.mark.parametrize("article", ["<article>{}</article>", "<div>{}</div>", "<div><div>{}</div></div>"])
@pytest.mark.parametrize("page", ["<body>{}</body>", "<body><div><div><a href=a>Home</a> <a href=b>News</a></div>{}</div></body>"])
def test_plain_boilerplate_beside_the_article_is_left_out(page, article):
    parts = ["Title", prose(80), "Short one.", prose(81), prose(82, 40)]
    text = f"<h1>{parts[0]}</h1>" + "".join(f"<p>{x}</p>" for x in parts[1:])
    assert pages.main_text(page.format(PLAIN_PARTS.format(article.format(text)))) == "\n\n".join(parts)


@pytest.mark.parametrize("page", [
    "<h1>{}</h1><p>{}</p><p>{}</p><p>{}</p>", "<div><h1>{}</h1></div><div><p>{}</p></div><div><p>{}</p><p>{}</p></div>",
    "<div><h1>{}</h1><div>{}</div><h2>{}</h2><div>{}</div></div>", "<h1>{}</h1><div>{}<br><br>{}<p>{}</div>"])
def test_articles_in_several_parts_stay_whole(page):
    parts = ["Title", prose(80), "Short one.", prose(82, 40)]
    assert pages.main_text(f"<body>{page.format(*parts)}</body>").split() == " ".join(parts).split()


@pytest.mark.parametrize("article", ["<article>{}</article>", "<main>{}</main>", "<div>{}</div>", "{}"])
def test_lists_of_links_stay_within_the_article_only(article):
    links = [f"<a href={k}>{prose(k, 3)}</a>" for k in range(90, 94)]
    text = (f"<h1>Title</h1><p>{prose(80)}</p><p>{prose(81)}</p><p>{', '.join(links)}</p>"
            f"<table>{''.join(f'<tr><td>{x}' for x in links)}</table><ul>{''.join(f'<li>{x}' for x in links)}</ul>")
    names = [prose(k, 3) for k in range(90, 94)]
    want = ["Title", prose(80), prose(81), ", ".join(names), *names, *names]
    menu = "<ul><li><a href=a>Home</a><li><a href=b>News</a><li><a href=c>Sport</a></ul>"
    assert pages.main_text(f"<body>{menu}{article.format(text)}</body>") == "\n\n".join(want)


def test_near_duplicates(spark, odd_docs, monkeypatch):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.doc_id: r.component_id for r in rows if r.doc_id in (1, 2, 3, 5, 6)} in ({}, {1: 1, 2: 1, 3: 1, 5: 5, 6: 5})
    text = b"One two THREE four"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"one two three", b"two three four")]
    assert simhash.fingerprint(text, 3) % 2**64 == hashes[0] & hashes[1]


def test_links_within_two_bits_match_brute_force(spark):
    from emberline.llm.components import components

    draw = random.Random(9)
    values = {draw.getrandbits(63) for _ in range(60)}
    for v in list(values):
        for _ in range(4):
            v ^= (1 << draw.randrange(63)) | (1 << draw.randrange(63))
            values.add(v)
    values = sorted(values)
    root = {v: v for v in values}
    for _ in values:
        new = {v: min(root[w] for w in values if (v ^ w).bit_count() <= 2) for v in values}
        if new == root:
            break
        root = new
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2)
    got = {r.node: r.root for r in components(links).collect()}
    assert {v: got.get(v, v) for v in values} == root


def test_checksums_are_of_the_kept_bytes(spark, tmp_path):
    from emberline.llm.jobs import long_repeats

    docs_of(spark, [(1, prose(1)), (2, prose(1) + "tail"), (3, None)]).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in long_repeats(spark, str(tmp_path)).collect()}
    assert got[1].kept_sha256 == hashlib.sha256(prose(1).encode()).hexdigest() and got[2].n_spans == 1
    assert got[3].kept_sha256 == hashlib.sha256(b"").hexdigest()


def test_only_the_selected_article_is_kept_and_whole():
    """The page is made up, with broken attributes and words in classes that name parts of the article."""
    inner = """<h1>Head</h1><p data-x=it's>One two three four.</p><p class="a"">Five six.</p>
        <div class="related-work"><p>Work done before.</p></div><p>About <span class="share">5 %</span> of it.</p>"""
    text = "Head\n\nOne two three four.\n\nFive six.\n\nWork done before.\n\nAbout 5 % of it."
    others = "<article class=reply><p>A reply.</p></article><article><h2>Another story</h2><p>Its teaser.</p></article>"
    for page in ("<body><article>{}<div class=ad>Buy this</div></article>{}</body>", "<body><main><article>{}</article>{}</main></body>"):
        assert pages.main_text(page.format(inner, others)) == text
        assert pages.main_text(page.format(inner, "")) == text


def test_deeply_nested_and_very_long_pages():
    for tag in ("div", "span", "p", "li", "b"):
        page = f"<body><article><p>First.</p>{f'<{tag}>' * 20_000}deep{f'</{tag}>' * 20_000}</article></body>"
        start = time.process_time()
        assert "deep" in pages.main_text(page) and time.process_time() - start < 5
    long = "<p>" + "word " * 400_000 + "</p>"
    assert len(pages.main_text(f"<article>{long}</article>")) == 5 * 400_000 - 1


def test_pages_with_extra_columns_and_repeated_rows(spark):
    rows = [(1, "u", "<p>a text</p>", "x", 1)] * 3 + [(None, None, "<p>a text</p>", None, None)]
    got = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string, kept int"))
    assert [r.text for r in got.collect()] == ["a text"] * 4


@pytest.mark.parametrize("n", [3, 5, 8, 9, 12, 13, 16, 30])
def test_leaks_of_every_length_match_brute_force(spark, n):
    draw = random.Random(n)
    word = lambda: draw.choice(WORDS)
    items = [(i, [word() for _ in range(n)]) for i in range(6)] + [(6, list("秘魯的首都是哪一座城市請回答問題並說明原因謝謝你們大家好朋友")[:n])]
    texts = []
    for i in range(150):
        own = list(draw.choice(items)[1])
        for _ in range(draw.choice([0, 0, 1, 2, 3])):
            own[draw.randrange(n)] = word()
        cut = own[draw.choice([0, 0, 1]):]
        texts.append((i, [word() for _ in range(draw.randrange(9))] + cut + [word() for _ in range(draw.randrange(9))]))
    span, free = min(n, 13), 2 if n >= 13 else 0
    expected = {(i, j) for i, t in texts for j, item in items for a in range(n - span + 1) for b in range(len(t) - span + 1)
                if sum(x != y for x, y in zip(item[a: a + span], t[b: b + span])) <= free}
    plain = lambda words: re.sub(r"(?<=[^\x00-\x7f]) (?=[^\x00-\x7f])", "", " ".join(words))
    found = leaks.benchmark_leaks(docs_of(spark, [(i, plain(t).upper()) for i, t in texts]),
                                  spark.createDataFrame([(j, plain(t) + "?") for j, t in items], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and expected


def test_pipeline_stages_judge_rows_without_an_id(spark, tmp_path):
    import corpus_pipeline

    good, leak = prose(1, 120), "What is the capital city of Peru?"
    texts = [(1, good), (None, good), (None, "$$$ ||| !!! " * 40), (None, ""), (None, None), (2, prose(2, 120) + " " + leak), (3, prose(3, 120))]
    docs = docs_of(spark, texts)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == docs_of(spark, []).columns
        kept.append(sorted((r.doc_id or 0, r.text) for r in docs.collect()))
    everything = sorted((i or 0, t) for i, t in texts if t and "$" not in t)
    assert kept[0] == everything and kept[1] == everything[1:]
    assert kept[2] == kept[3] == [(1, good), (3, prose(3, 120))]
