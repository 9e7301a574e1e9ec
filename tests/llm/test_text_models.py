"""Held-out accuracy and edge cases of the trained operators, on made-up texts."""

import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gwaspark.llm import main_text, personal_data, quality, sequence_tagger
from gwaspark.llm.batches import chunks
from gwaspark.llm.page_layouts import MARK, invented_page
from gwaspark.llm.sequence_tagger import Tagger


def prose(draw, n):
    return " ".join("".join(draw.choices(["an", "the", "or", "ti", "re", "es"], k=draw.randint(1, 3))) for _ in range(n))


def test_quality_on_held_out_texts(spark):
    draw = random.Random(5)
    rows = []
    for i in range(400):
        text = prose(draw, draw.randint(5, 60))
        good = draw.random() < 0.7
        bad = draw.choice([text.upper().replace(" ", "!! "), "buy buy buy " * 20, text.replace(" ", " | ")])
        rows.append((i, text if good else bad, int(good), 0.1))
    rows += [(1000, None, None, 0.1), (1001, "", 1, 0.1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, score double")
    weights = quality.train_on_labels(table.select("doc_id", "text"), table.where("doc_id < 250 or doc_id = 1000").select("doc_id", "quality"))
    scored = quality.score(table, weights).collect()
    held = [(r.score >= 0.5) == bool(r.quality) for r in scored if 250 <= r.doc_id < 1000]
    assert np.mean(held) > 0.95
    assert len(scored) == 402 and all(0 <= r.score <= 1 for r in scored)
    none = quality.train_on_labels(table, table.limit(0))
    assert {r.score for r in quality.score(table, none).collect()} == {0.5}


def test_learning_from_many_texts_needs_little_memory():
    words = np.random.default_rng(4).integers(0, 900, (1000, 600)).astype(str)
    batch = pa.RecordBatch.from_arrays([pa.array([" ".join(w) for w in words])], names=["text"])
    tracemalloc.start()
    try:
        assert sum(len(quality._examples(part.column("text"))) for part in chunks(batch, "text")) == 1000
        assert tracemalloc.get_traced_memory()[1] < 60e6
    finally:
        tracemalloc.stop()


def test_patterns():
    text = "mail a.b@c.d.ef or @x.y, call +1 (555) 010-9999; from 10.0.0.255, 10.0.0.256, 4111 1111 1111 1111 and 4111111111111112"
    spans = [(kind, text[a:b]) for kind, a, b in personal_data.pattern_spans(text)]
    assert spans == [("email", "a.b@c.d.ef"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert personal_data.pattern_spans("") == []


def plain_patterns(text):
    """The same spans by plain regular expressions, which take long on some texts."""
    digits = lambda value: re.sub("[^0-9]", "", value)
    checks = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": ("email", lambda v: True),
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)": ("ip", lambda v: all(int(p) <= 255 for p in v.split("."))),
        r"[0-9]([ -]?[0-9])+": ("card", lambda v: 13 <= len(digits(v)) <= 19 and personal_data.passes_luhn(digits(v))),
        r"\+[0-9][ ().0-9-]+[0-9]": ("phone", lambda v: 9 <= len(digits(v)) <= 15),
    }
    return [(kind, *m.span()) for pattern, (kind, valid) in checks.items() for m in re.finditer(pattern, text) if valid(m[0])]


def test_patterns_equal_plain_expressions_on_random_texts():
    draw, seen = random.Random(12), set()
    parts = ["@", ".", "-", " ", "+", "a", "b.c", "%", "(", ")", "é", "1", "0", "25", "255", "256", "4111", "4111 1111", "1111", "x@y.z", "10.0"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        found = personal_data.pattern_spans(text)
        assert found == plain_patterns(text), text
        seen.update(kind for kind, _, _ in found)
    assert seen == set(personal_data.KINDS)


def test_long_texts_are_decoded_as_short_ones(monkeypatch):
    draw = np.random.default_rng(3)
    model = Tagger(9)
    model.weights["next"] = draw.normal(size=(9, 9))
    for length in (258, 512, 513, 900):
        scores = draw.normal(size=(length, 2, 9))
        whole = model.decode(scores)
        with monkeypatch.context() as patch:
            patch.setattr(sequence_tagger, "LONG", 257)
            assert (model.decode(scores) == whole).all()


def test_a_long_log_takes_linear_time():
    draw = random.Random(2)
    line = lambda: f"10.{draw.randrange(256)}.3.{draw.randrange(256)} - [10/Oct/2000:13:55:36] GET /{draw.randrange(999)} 200\n"
    log = "".join(line() for _ in range(4000))  # one stretch of 200,000 characters
    started = time.perf_counter()
    spans = personal_data.find_spans(Tagger(9), [log])[0]
    assert sum(by_pattern for *_, by_pattern in spans) == 4000
    assert time.perf_counter() - started < 15


def test_tagger_gradients():
    model, draw = Tagger(5), np.random.default_rng(0)
    model.weights = {k: w.astype(float) for k, w in model.weights.items()}
    ids, tags = draw.integers(0, 132, (3, 6)), draw.integers(0, 5, (3, 6))
    _, change = model.gradients(ids, tags)
    for name, w in model.weights.items():
        at = np.unravel_index(np.abs(change[name]).argmax(), w.shape)
        old, losses = w[at], []
        for step in (1e-4, -1e-4):
            w[at] = old + step
            losses.append(model.gradients(ids, tags)[0])
        w[at] = old
        assert np.isclose((losses[0] - losses[1]) / 2e-4, change[name][at], rtol=1e-3, atol=1e-4)


def test_model_adds_unusual_forms_and_keeps_patterns(spark):
    draw = random.Random(6)
    texts = [prose(draw, 40) for _ in range(50)]
    odd = [f"{a} ({draw.randint(200, 999)}) 555-01{draw.randint(10, 99)} {b}" for a, b in zip(texts[:20], texts[20:], strict=False)]
    values = [None, "", "7" * 3000 + "@" * 500, texts[0], f"{texts[1]} jo@mail.example {texts[2]}", *odd]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(values + texts)], "doc_id long, text string, spans string")
    model = personal_data.train(table)
    found = {r.doc_id: r for r in personal_data.find(table, model).collect()}
    phones = [[t[s.start : s.end] for s in found[i].spans] for i, t in enumerate(odd, 5)]
    assert sum(p == [t[t.index("(") :][:14]] for p, t in zip(phones, odd, strict=True)) >= 18
    assert [s.by_pattern for s in found[4].spans] == [True]
    assert not found[0].spans and not found[1].spans and not found[3].spans
    clean = {r.doc_id: r.text for r in personal_data.mask(table, model).collect()}
    assert (clean[0], clean[1], clean[3]) == (None, "", texts[0])
    assert clean[4] == f"{texts[1]} [EMAIL] {texts[2]}"


def test_rows_without_id_dont_all_enter_the_training_sample(spark):
    rows = [(None, f"text {i}") for i in range(2000)] + [(None, "the same text")] * 2000
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert 0 < personal_data.training_sample(table, 100).count() < 200


def main_text_of(html):
    model, page = main_text.trained_model(), main_text.Page(html)
    return main_text.page_text(page, main_text.consistent(page.parents, model.trees.odds(model.features(page))))


def test_main_text_of_held_out_layouts():
    draw, right = np.random.default_rng(77), 0
    for _ in range(60):
        html = invented_page(draw)
        page = main_text.Page(html)
        marked = {block for _, block, text, _ in page.texts if MARK in text}
        wanted = main_text.page_text(main_text.Page(html), [True] * len(page.tags)).split("\n\n")
        right += main_text_of(html).split("\n\n") == [b for b in wanted if MARK in b] and len(marked) > 0
    assert right >= 57


def test_main_text_of_broken_and_empty_pages(spark):
    page = "<nav><a>Home</a></nav><article><h1>A &amp; B</h1><p><b>First  one.<br>Still first.<p>Second, with text.</article><footer>(c) X</footer><div cla"
    assert main_text_of(page) == "A & B\n\nFirst one. Still first.\n\nSecond, with text."
    table = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, page, "c")], "page_id long, html string, text string")
    assert [r.text for r in main_text.extract(table).orderBy("page_id").collect()] == ["", "", main_text_of(page)]


def test_a_node_is_kept_only_with_its_parents():
    assert main_text.consistent([-1, 0, 1, 0], np.array([1.0, -3.0, 2.0, 1.0])) == [True, False, False, True]
    assert main_text.consistent([-1, 0, 1, 0], np.array([1.0, -1.0, 2.0, -1.0])) == [True, True, True, False]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(["<![", "<!", "<!--", "a", ">", "]]>", "<div>", "</div>", "</p>", "<p", "&#xD800;", "&", '"', "<![CDATA[", "<?", "</", " ", "-->", "<script>"]), max_size=12))
def test_any_markup_is_parsed(parts):
    assert len(main_text.Page("".join(parts)).tags) >= 1


def test_deep_pages_with_stray_end_tags_take_linear_time():
    start = time.process_time()
    page = main_text.Page("<div>" * 8000 + "</section>" * 32_000 + "text")
    assert len(page.tags) == 8001 and time.process_time() - start < 5
