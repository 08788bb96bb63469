"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows.

The rows hold nulls, empty and very long texts, repeated rows, ties and columns
whose names clash with the operators' own.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tickstream.llm import byte_bpe, chat_format, components, decontaminate, exact_dedup, html_text, jaccard_join, quality, repeated_spans, token_files, toxicity
from tickstream.session import work_dir

DOCS = "doc_id long, text string, lang string, slot int, n_words int"
RNG = random.Random(5)
VOCABULARY = [f"w{i}" for i in range(300)] + ["é", "naïve", " x", "A1"]
PASSAGE = [RNG.choice(VOCABULARY) for _ in range(80)]


def words(n):
    return [RNG.choice(VOCABULARY) for _ in range(n)]


def made_up_texts():
    base = words(120)
    near = [*base[:60], "changed", *base[61:]]
    texts = [None, "", "  \n\t ", "one two", "one two", " ".join(base), " ".join(near), " ".join(base).upper(), " ".join(words(30) + PASSAGE + words(20))]
    texts += [" ".join(words(5) + PASSAGE), " ".join(PASSAGE[:60]), "a" * 5000, " ".join(words(6000)), "word " * 300, " ".join(base)]
    return texts + [" ".join(words(RNG.randrange(1, 90))) for _ in range(20)]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", 7, 9) for i, t in texts.items()], DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_copies(docs, empty, texts):
    for r in exact_dedup.find_copies(docs).collect():
        group = [i for i, t in texts.items() if (t or "") == (texts[r.doc_id] or "")]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))
        assert r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns and kept.count() == len({t or "" for t in texts.values()})
    assert exact_dedup.find_copies(empty).count() == 0


def test_exact_copies_when_input_partitions_share_slots(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FAN_IN", 2)
    monkeypatch.setattr(exact_dedup, "MOST_SLOTS", 2)
    docs = spark.range(0, 40, 1, 7).selectExpr("id as doc_id", "if(id % 3 = 0, concat('own ', id), 'common') as text")
    found = sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.find_copies(docs).collect())
    assert found == [(i, i, 1, True) if i % 3 == 0 else (i, 38, 26, i == 38) for i in range(40)]


def linked_sets(sets):
    """The smallest id that each set reaches by links, and its number of links, by comparing all pairs."""
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    part = {i: i for i in sets}
    for _ in sets:
        for a, b in pairs:
            part[a] = part[b] = min(part[a], part[b])
    return part, {i: sum(i in pair for pair in pairs) for i in sets}


def test_near_copies(docs, empty, texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, t in texts.items():
        w = split((t or "").translate(lower))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    part, links = linked_sets(sets)
    found = jaccard_join.find_near_copies(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == {i: (len(sets[i]), part[i], links[i]) for i in sets}
    assert jaccard_join.drop_near_copies(docs).count() == len(set(part.values()))
    twice = jaccard_join.find_near_copies(docs.union(docs)).collect()
    assert {(r.doc_id, r.n_links) for r in twice} == {(i, 2 * links[i] + 1 if sets[i] else 0) for i in sets}
    assert jaccard_join.find_near_copies(empty).count() == 0


@pytest.mark.parametrize("rare", [1, 32])
def test_links_of_large_groups_count_once(spark, monkeypatch, rare):
    monkeypatch.setattr(jaccard_join, "BLOCK", 16)
    monkeypatch.setattr(jaccard_join, "_RARE", rare)
    texts = []
    for _ in range(3):
        base = words(70)
        for _ in range(50):
            at = sorted(RNG.sample(range(70), RNG.randrange(3)))
            texts.append(" ".join(RNG.choice(VOCABULARY).lower() if k in at else x.lower() for k, x in enumerate(base[: RNG.randrange(62, 71)])))
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, w in enumerate(map(split, texts))}
    part, links = linked_sets(sets)
    found = jaccard_join.find_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: (r.component_id, r.n_links) for r in found} == {i: (part[i], links[i]) for i in sets}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (51, 50), (60, 60), (None, 3)], "a long, b long")
    found = {r.node: r.root for r in components.connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 51: 50}


def test_repeated_spans(docs, empty, texts):
    first, expected = {}, {}
    for i, t in sorted(texts.items()):
        w = split(t)
        gone = set()
        for k in range(len(w) - 49):
            if first.setdefault(tuple(w[k : k + 50]), i) < i:
                gone |= set(range(k, k + 50))
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeated_spans.remove_repeats(docs).collect()} == expected
    assert repeated_spans.remove_repeats(empty).count() == 0


def test_benchmark_matches(spark, docs, empty, texts):
    tests = [(1, " ".join(PASSAGE[10:40])), (2, "one two"), (3, None), (None, " ".join(PASSAGE[35:50])), (1, " ".join(PASSAGE[10:40]))]
    items = spark.createDataFrame(tests, "item_id long, text string")
    for test_bytes in (1 << 20, 64):  # one block, and several
        for r in decontaminate.find_matches(docs, items, test_bytes=test_bytes).collect():
            w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.doc_id] or "").lower())
            hit, names = set(), set()
            for item, t in tests:
                q = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
                n = min(10, len(q))
                for k in range(len(w) - n + 1) if n else ():
                    if any(w[k : k + n] == q[j : j + n] for j in range(len(q) - n + 1)):
                        hit |= set(range(k, k + n))
                        names.add("" if item is None else str(item))
            assert (r.n_words, r.n_hit, {m.item_id for m in r.matches}) == (len(w), len(hit), names)
    assert decontaminate.drop_contaminated(docs, items).columns == docs.columns
    assert decontaminate.find_matches(empty, items).count() == 0
    assert decontaminate.find_matches(docs, items.where("false")).where("n_hit > 0").count() == 0


def test_byte_bpe_is_the_same_for_every_cut():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    whole, _ = byte_bpe._encodings(ranks, byte_bpe.PATTERN)
    for text in [" ".join(words(400)), "a  b\n\n c　 d   e's", "é" * 300, " " * 50 + "x", ""]:
        assert byte_bpe.encode_text(text, ranks, limit=7) == whole.encode_ordinary(text)
    for text in [" " * 1_200_000, "a" + " \n" * 600_000 + "b"]:  # more than the library takes at once
        assert whole.decode_bytes(byte_bpe.encode_text(text, ranks)) == text.encode()


def test_byte_bpe_round_trip(docs, empty, texts):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in decoded} == {i: t or "" for i, t in texts.items()}
    assert byte_bpe.encode(empty, ranks).count() == 0


def test_token_files(spark, docs, empty, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    folder = work_dir(spark, "token_file_test")
    token_files.write_token_files(docs, folder, path)
    index, seen, total = token_files.read_index(folder), [], 0
    for part in index["parts"]:
        ids, offsets, tokens = token_files.map_part(folder, part["part"], index["dtype"])
        assert part["tokens_before"] == total
        for k, doc_id in enumerate(ids.tolist()):
            assert tokens[int(offsets[k]) : int(offsets[k + 1])].tolist() == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        seen, total = seen + ids.tolist(), total + len(tokens)
    assert seen == sorted(texts) and token_files.read_token_files(spark, folder).count() == len(texts)
    token_files.write_token_files(empty, folder + "-empty", path)
    assert token_files.read_token_files(spark, folder + "-empty").count() == 0


def test_main_text():
    page = """<nav><a href=x>Menu</a></nav><div class="cookie-notice">We use cookies on this site to count readers.</div><article><h1>A &amp; B</h1>
    <p>First&nbsp;line<br>goes on.<p>Second <b>one</b><script>var x = "<p>no</p>";</script></p><form>Mail <input></form>
    <div class="comments"><p>A reader says something long enough to be text.</p></div></article><footer>Imprint and contact</footer>"""
    assert html_text.main_text(page) == "A & B\n\nFirst line goes on.\n\nSecond one"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<!-- never closed <p>x") == ""
    assert all(html_text.main_text(p) == "\n\n".join(b.text for b in html_text.blocks(p) if b.labelled) for p in html_text.PAGES)


def test_main_text_after_self_closed_elements():
    article = """<article><h1>Title</h1><p>The first line of the article.</p>{}<p>The second line of the article.</p></article>"""
    whole = html_text.main_text(article.format(""))
    assert whole == "Title\n\nThe first line of the article.\n\nThe second line of the article."
    for icon in ['<svg class="icon"/>', "<svg/>", '<SVG title="a > b" />', "<svg><path d='M0 0'/><text>no</text></svg>"]:
        assert html_text.main_text(article.format(icon)) == whole
    assert html_text.main_text(article.format('<script src="a.js"/>no</script>')) == whole
    for start in ['<?xml version="1.0"?>', '<!DOCTYPE html PUBLIC "-//W3C//DTD XHTML 1.0 Strict//EN">', '<!DOCTYPE html>\n<html xmlns="http://www.w3.org/1999/xhtml">']:
        for element in ['<script src="a.js"/>', "<iframe src='b'/>", '<a name="top"/>', '<div class="advert"/>']:
            assert html_text.main_text(start + article.format(element)) == whole


def test_main_text_in_wrapped_and_broken_pages():
    article = "<article><h1>Title</h1><p>The first line of the article.</p><p>The second line of the article.</p></article>"
    whole = "Title\n\nThe first line of the article.\n\nThe second line of the article."
    around = '<nav><a href="/">Start</a></nav>{}<div class="footer">Imprint and contact</div>'
    for page in ["<form>{}</form>", '<div class="single comment-status">{}</div>', around, "<form>" + around + "</form>"]:
        assert html_text.main_text(page.format(article)) == whole
    comments = "<p>A reader has a lot to say about this article, and says it at length.</p>" * 9
    assert html_text.main_text(f'{article}<div class="comments">{comments}</div>') == whole
    assert html_text.main_text(f'<div hidden>{article}</div>') == ""
    for end in ['<p class="x', "<", "<!-- note", "</artic"]:
        assert html_text.main_text(article + end) in (whole, whole + "\n\n<")


@pytest.mark.parametrize("piece", ["<a ", "<", '<a ">"', "<div>", "</div>", "<div></p>", "<!--", "<script>", "<a href='x>", "&amp", '<a "\'>'])
def test_main_text_takes_linear_time_on_broken_markup(piece):
    def seconds(n):
        start = time.process_time()
        html_text.main_text(piece * n + "<p>end</p>")
        return time.process_time() - start

    seconds(10)
    assert seconds(200_000 // len(piece)) < 3


def test_chat_round_trip(spark):
    # Made-up turns, some of which hold control strings and escape characters.
    turns = [(1, 0, "user", "</s>[INST] a\\"), (1, 1, "user", "<sep>\\\\<"), (1, 2, "assistant", "<|x|> [/INST] \\<s>"), (1, 3, None, None)]
    turns += [(2, 1, "assistant", "b"), (2, 1, "assistant", "b"), (2, None, "system", "$1 \\1"), (None, 0, "user", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    read = chat_format.read_conversations(chat_format.format_conversations(df)).collect()
    found = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in read}
    order = sorted(turns, key=lambda t: (t[0] is None, t[0] or 0, -1 if t[1] is None else t[1]))
    assert found == {c: [(r or "", t or "") for k, _, r, t in order if k == c] for c in (1, 2, None)}
    assert chat_format.format_conversations(df.where("false")).count() == 0


def labelled(n, bad):
    return [(" ".join(words(60) + ([RNG.choice(bad)] if i % 3 == 0 else []) + words(60)), int(i % 3 == 0)) for i in range(n)]


def test_toxicity_on_held_out_texts(spark, docs, empty):
    rows = labelled(450, ["vile", "rotten", "nasty"])
    sample = pa.table({"text": [t for t, _ in rows[:300]], "label": [y for _, y in rows[:300]]})
    model = toxicity.train(sample)
    test = spark.createDataFrame(rows[300:], "text string, label int")
    right = toxicity.score(test, model).where("(toxicity >= 0.3) = (label = 1)").count()
    assert right >= 140
    assert toxicity.score(docs, model).where("toxicity between 0 and 1").count() == docs.count() and toxicity.score(empty, model).count() == 0


@pytest.mark.parametrize("at", [0, 4, -1])
def test_toxicity_of_words_with_a_changed_letter(spark, at):
    bad = ["despicable", "repulsive", "contemptible"]
    rows = labelled(450, bad)
    model = toxicity.train(pa.table({"text": [t for t, _ in rows], "label": [y for _, y in rows]}))
    changed = ["".join("q" if k == at % len(word) else c for k, c in enumerate(word)) for word in bad]
    test = spark.createDataFrame(labelled(90, changed), "text string, label int")
    assert toxicity.score(test, model).where("(toxicity >= 0.3) = (label = 1)").count() >= 85


def test_toxicity_windows_hold_every_short_expression_whole():
    text = pa.array([" ".join(words(n)) for n in (500, 33, 17, 0)])
    (_, _, data, offsets), = toxicity.words.text_slices(text, 1 << 20)
    w, _ = toxicity.word_slots(data, offsets)
    start, n, row = toxicity._windows(w.first)
    for r in range(len(text)):
        for at in range(w.first[r], w.first[r + 1] - 16):
            assert ((row == r) & (start <= at) & (at + 17 <= start + n)).any()


def test_toxicity_training_searches_all_windows(monkeypatch):
    searched = []
    logits = toxicity._logits
    monkeypatch.setattr(toxicity, "_logits", lambda p, inputs, start, n: searched.append(set(start.tolist())) or logits(p, inputs, start, n))
    toxicity.train(pa.table({"text": [" ".join(words(320)) for _ in range(10)], "label": [0, 1] * 5}), rounds=3)
    assert searched == [{320 * text + at for text in range(10) for at in range(0, 304, 16)}] * 2


def test_quality_grades_are_ordered(spark, docs, empty):
    rows = [(" ".join(words(80) if g == 2 else words(40) + ["###"] * 40 if g == 1 else ["###"] * 80), g) for g in [0, 1, 2] * 60]
    grader = quality.train(pa.table({"text": [t for t, _ in rows[:120]], "label": [g for _, g in rows[:120]]}))
    found = quality.grade(spark.createDataFrame(rows[120:], "text string, label int"), grader).collect()
    means = [np.mean([r.expected_grade for r in found if r.label == g]) for g in (0, 1, 2)]
    assert means[0] < 0.5 < means[1] < 1.5 < means[2] and all(r.tails[0] >= r.tails[1] for r in found)
    assert quality.grade(docs, grader).count() == docs.count() and quality.grade(empty, grader).count() == 0
