"""Corpus operators over small rows that the tests build, against brute force or round trips.

All texts here are made up for the tests, the odd and broken ones on purpose.
"""

from __future__ import annotations

import base64
import itertools
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from hrlens.llm import (
    byte_bpe,
    components,
    embedding_dedup,
    html_text,
    language_id,
    line_dedup,
    mixing,
    passages,
    quality,
    simhash,
    token_count,
)

SPACES = " \t\n\x0b\x0c\r"
ODD = [None, "", " ", "\n\n", "a", "Ünï  cödé\t🙂\x00", "word " * 30_000, "x" * 5000, "  two  spaces \n end ", "it's 12% o'clock"]


@pytest.fixture(scope="module")
def texts():
    """Invented texts with copies, repeated lines and passages, and odd ones."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 6))) for _ in range(300)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    lines = [text(6) for _ in range(4)]
    passage = text(60)
    own = ["\n".join([text(40), draw.choice(lines).upper() + " ", text(30)]) for _ in range(60)]
    own += [f"{text(20)} {passage} {text(20)}" for _ in range(3)] + own[:5] + [own[7] + " more"]
    return [*own, *ODD, *ODD]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """With columns whose names clash with those that operators add."""
    rows = [(i, text, None if i % 7 == 0 else f"s{i % 3}", "before") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, quota string")


def _tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/{name}"


def _groups(n, links):
    found = components.Groups()
    for a, b in links:
        found.join(a, b)
    return [found.root(i) for i in range(n)]


def test_byte_bpe_equals_the_library_and_decodes_to_the_text(spark, documents, texts):
    path = _tokenizer("byte_bpe_50k.tiktoken")
    ranks = byte_bpe.read_ranks(spark, path)
    assert ranks == {base64.b64decode(t): int(r) for t, r in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_bpe.decode(byte_bpe.encode(documents, ranks), ranks).orderBy("doc_id").collect()
    for row, text in zip(coded, texts, strict=True):
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()


def test_prefix_tables_take_appends_and_edits(spark):
    codec = byte_bpe.Codec(byte_bpe.read_ranks(spark, _tokenizer("byte_bpe_50k.tiktoken")))
    draw = random.Random(5)
    for _ in range(200):
        data, new = (bytes(draw.choices(b"the ingabc", k=draw.randint(0, n))) for n in (60, 9))
        start, end = sorted(draw.choices(range(len(data) + 1), k=2))
        table = byte_bpe.PrefixTable(codec, data)
        table.edit(start, end, new)
        assert table.last == byte_bpe.PrefixTable(codec, data[:start] + new + data[end:]).last


def test_token_counts_equal_the_library(spark, documents, texts):
    model = token_count.read_model(spark, _tokenizer("piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    counted = token_count.add_token_counts(documents, model).orderBy("doc_id").collect()
    assert [row.n_tokens for row in counted] == [len(library.encode(text or "")) for text in texts]


def test_fingerprints_and_groups(spark, documents, texts):
    found = documents.withColumn("fingerprint", simhash.fingerprint_column())
    found = simhash.group_near_duplicates(found).orderBy("doc_id").collect()

    def expected(text):
        words = re.findall(f"[^{SPACES}]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))

    prints = [expected(text) for text in texts]
    assert [row.fingerprint % 2**64 for row in found] == prints
    links = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    assert [row.component_id for row in found] == _groups(len(prints), links)


def test_large_buckets_are_compared_in_cells(spark, monkeypatch):
    """All fingerprints share a part, and the cells hold about five of them."""
    monkeypatch.setattr(components, "CELL_ROWS", 5)
    draw = random.Random(1)
    prints = sorted({sum(1 << bit for bit in draw.sample(range(40), draw.randint(0, 4))) for _ in range(150)})
    rows = spark.createDataFrame([*enumerate(prints)], "doc_id bigint, fingerprint bigint")
    found = simhash.group_near_duplicates(rows).orderBy("doc_id").collect()
    links = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    assert [row.component_id for row in found] == _groups(len(prints), links)


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {row.component_id for row in components.components(chain).collect()} == {0}


def test_similar_embeddings_against_all_pairs(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(40, 64))
    vectors = np.concatenate([centres, np.repeat(centres[:5], 30, axis=0) + draw.normal(size=(150, 64)) * 0.2])
    rows = [[*map(float, v)] for v in vectors] + [[*map(float, vectors[0])], None, [0.0] * 64, [float("nan")] * 64, [None] * 64]
    df = spark.createDataFrame([*enumerate(rows)], "vec_id bigint, embedding array<double>")
    found = embedding_dedup.link_similar(df).orderBy("vec_id").collect()
    assert len(found) == len(rows)
    unit = np.concatenate([vectors, vectors[:1]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    true, got = near.sum() - len(unit), sum(row.n_links for row in found)
    assert 0.95 * true <= got <= true
    assert all(row.n_links <= n - 1 for row, n in zip(found, near.sum(axis=1)))
    assert all(row.n_links == 0 and row.kept for row in found[len(unit) :])


def test_pairs_just_above_the_threshold_are_found(spark):
    draw = np.random.default_rng(7)
    one, other = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in draw.normal(size=(2, 400, 64)))
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    cosine = draw.uniform(0.9001, 0.92, (400, 1))
    vectors = np.concatenate([one, cosine * one + np.sqrt(1 - cosine**2) * other])
    df = spark.createDataFrame([*enumerate(vectors.tolist())], "vec_id bigint, embedding array<double>")
    found = embedding_dedup.link_similar(df).where("vec_id >= 400 AND component_id = vec_id - 400 AND n_links = 1")
    assert found.count() >= 399


def test_shared_lines_go(spark, documents, texts):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACES))
    split = [(text or "").split("\n") for text in texts]
    held = lambda k: sum(k in {*map(key, lines)} for lines in split)
    shared = {k for k in {key(line) for lines in split for line in lines} if k and held(k) >= 10}
    assert shared
    for row, lines in zip(line_dedup.drop_shared_lines(documents).orderBy("doc_id").collect(), split, strict=True):
        kept = [line for line in lines if key(line) not in shared]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_lines_go_in_several_passes(spark, documents, monkeypatch):
    once = line_dedup.drop_shared_lines(documents, least=2).orderBy("doc_id").collect()
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 3)
    monkeypatch.setattr(line_dedup, "GROUP_KEYS", 9)
    assert line_dedup.drop_shared_lines(documents, least=2).orderBy("doc_id").collect() == once


def test_one_of_many_copies_keeps_its_lines(spark, monkeypatch):
    """Twelve exact copies, twelve near copies and twelve texts with the same licence, in one pass and in several."""
    exact = ["first line\nsecond line"] * 12
    near = [f"third line\nedit {i}\nfourth line" for i in range(12)]
    licensed = [f"own text {i}\nall rights reserved" for i in range(12)]
    df = spark.createDataFrame([*enumerate(exact + near + licensed)], "doc_id bigint, text string")
    for size in (line_dedup.SHARD_KEYS, 1):
        monkeypatch.setattr(line_dedup, "SHARD_KEYS", size)
        monkeypatch.setattr(line_dedup, "GROUP_KEYS", 2 * size)
        found = line_dedup.drop_shared_lines(df, keep_one=True).orderBy("doc_id")
        assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
        kept = [row.text for row in found.collect()]
        assert kept[:12] == exact
        assert sum(a == b for a, b in zip(kept[12:24], near)) == 1
        assert sum(a == b for a, b in zip(kept[24:], licensed)) == 1
        assert all(f"own text {i}" in text for i, text in enumerate(kept[24:]))


def test_the_perfect_hash_numbers_its_keys():
    keys = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64)
    assert sorted(line_dedup.PerfectHash(keys).numbers(keys)) == [*range(5000)]


def test_shared_lines_whose_hashes_agree_by_half():
    a, b, counts = np.array([5, 9, 5, 5], np.uint64), np.array([1, 2, 3, 4], np.uint64), np.array([10, 11, 12, 13])
    table = line_dedup.LineTable(a, b, counts, keepers=np.array([0, 0, 7, 0], np.uint64))
    keys = np.array([(5, 1), (9, 2), (5, 3), (5, 4), (5, 2), (1, 1)], np.uint64)
    assert table.count(keys).tolist() == [10, 11, 12, 13, 0, 0]
    assert table.leaving(keys, np.full(6, 7, np.uint64)).tolist() == [True, True, False, True, False, False]


def test_shared_passages_against_all_runs(documents, texts):
    runs = {}
    words = [(text or "").encode().split() for text in texts]
    for i, own in enumerate(words):
        for at in range(len(own) - 49):
            runs.setdefault(tuple(own[at : at + 50]), set()).add(i)
    found = {i: set() for i in range(len(texts))}
    for row in passages.shared_passages(documents).collect():
        found[row.doc_id] |= {*range(row.start_word, row.start_word + row.n_words)}
    for i, own in enumerate(words):
        shared = (at for at in range(len(own) - 49) if len(runs[tuple(own[at : at + 50])]) > 1)
        assert found[i] == {word for at in shared for word in range(at, at + 50)}


def test_passage_starts_are_shuffled_once(spark, capsys):
    passages.shared_passages(spark.createDataFrame([(1, "a")], "doc_id bigint, text string")).explain()
    plan = capsys.readouterr().out
    assert "REPARTITION_BY_COL" in plan and "hashpartitioning(doc#" in plan
    assert ", at#" not in "".join(line for line in plan.splitlines() if "Exchange hashpartitioning" in line)


def test_touching_passages_keep_all_their_links(spark):
    """Document 2 has the passage of 0 and, right after it, that of 1 and 3."""
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    first, second = words("first", 60), words("second", 70)
    texts = [f"{first} {words('a', 20)}", f"{words('b', 20)} {second}", f"{first} {second}", f"{second} {words('e', 20)}"]
    df = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    found = {row.doc_id: row for row in passages.shared_passages(df).collect()}
    assert (found[2].start_word, found[2].n_words, found[2].other) == (0, 130, 0)
    assert {i: [tuple(link) for link in row.links] for i, row in found.items()} == {
        0: [(0, 60, 2)],
        1: [(20, 70, 3)],
        2: [(0, 60, 0), (60, 70, 1)],
        3: [(0, 70, 1)],
    }


def test_text_measures_and_verdicts(documents, texts):
    for row, text in zip(quality.add_text_measures(documents).orderBy("doc_id").collect(), texts, strict=True):
        words = re.findall(f"[^{SPACES}]+", text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = {}
        for window in windows:
            counts[window] = counts.get(window, 0) + 1
        repeated = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(8)}
        lines = [line for line in (text or "").split("\n") if line.strip(SPACES)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len({*lines}), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected


def test_rules_together_reject_junk_only(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefghij", k=draw.randint(2, 7)))
    good = [" ".join(word() for _ in range(120)) for _ in range(300)]
    junk = [" ".join(f"{word()}###" for _ in range(120)) for _ in range(20)] + [" ".join(f"{word().upper()}!!" for _ in range(120)) for _ in range(20)]
    df = spark.createDataFrame([*enumerate(good + junk + [None, ""])], "doc_id bigint, text string")
    kept = {row.doc_id for row in quality.judge(quality.add_text_measures(df)).where("kept").collect()}
    assert kept == {*range(300)}


@pytest.mark.parametrize("odd", ["{} ###", "{}!!", "upper", "कखगघ"])
def test_a_rule_that_many_good_texts_break_rejects_none(spark, odd):
    """A third of the good texts are full of symbols or marks, in capitals, or in a script without them."""
    draw = random.Random(4)
    word = lambda letters="abcdefghij": "".join(draw.choices(letters, k=draw.randint(2, 7)))
    change = {"upper": str.upper, "कखगघ": lambda _: word("कखगघ")}.get(odd, odd.format)
    good = [" ".join(change(word()) if i % 3 == 0 else word() for _ in range(120)) for i in range(300)]
    junk = [" ".join(f"{word().upper()}!!###" for _ in range(120)) for _ in range(30)]
    df = spark.createDataFrame([*enumerate(good + junk)], "doc_id bigint, text string")
    kept = {row.doc_id for row in quality.judge(quality.add_text_measures(df)).where("kept").collect()}
    assert kept == {*range(300)}


@pytest.mark.parametrize("percent", [1, 5, 9, 12])
def test_good_texts_with_an_odd_style_stay(spark, percent):
    """Some good texts are in capitals, others have many exclamation marks or symbols."""
    draw = random.Random(percent)
    word = lambda: "".join(draw.choices("abcdefghij", k=draw.randint(2, 7)))
    text = lambda end="", each=1: " ".join(word() + ("" if i % each else end) for i in range(120))
    styles = [lambda: text().upper(), lambda: text("!", 2), lambda: text("|", 4)]
    good = [draw.choice(styles)() if draw.random() < percent / 100 else text() for _ in range(600)]
    junk = [" ".join(f"{word()}#$%" for _ in range(120)) for _ in range(30)]
    df = spark.createDataFrame([*enumerate(good + junk)], "doc_id bigint, text string")
    kept = {row.doc_id for row in quality.judge(quality.add_text_measures(df)).where("kept").collect()}
    assert kept == {*range(600)}


def test_sources_come_near_their_targets(spark):
    sizes = {"a": 100, "b": 3000, "c": 500, None: 900}
    rows = [(i, source, 40 + i % 50) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(10**6, "empty", 0)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    found = mixing.mix(df).collect()
    assert len(found) == len(rows)
    assert all(0 <= row.taken <= 2 * row.size for row in found)
    by = {row.source: (row.source_size, row.target) for row in found}
    total = 1.5 * sum(size for _, _, size in rows)
    assert sum(target for _, target in by.values()) == pytest.approx(total)
    weights = dict(zip(["a", "b", "c", "empty", None], [5, 2, 1, 5, 2]))
    level = max(target / weights[s] for s, (_, target) in by.items())
    for source, (size, target) in by.items():
        assert target == pytest.approx(min(2 * size, level * weights[source]))
        assert abs(sum(row.taken for row in found if row.source == source) - target) <= max(64, 0.01 * target)
    assert {*map(tuple, mixing.mix(df.repartition(7)).collect())} == {*map(tuple, found)}


def test_languages_are_told_apart_on_held_out_texts(spark):
    draw = random.Random(6)
    syllables = {"x": "the ing tion and er".split(), "y": "ung sch ein der ich".split(), "z": "eau que ment les oi".split()}
    text = lambda lang: " ".join("".join(draw.choices(syllables[lang], k=draw.randint(1, 3))) for _ in range(40))
    rows = [(i, text(lang), lang) for i, lang in enumerate("xyz" * 60)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.fit(df.where("doc_id < 90"))
    found = language_id.identify(df.where("doc_id >= 90"), model).collect()
    assert sum(row.lang == row.lang_pred for row in found) >= 0.98 * len(found)
    odd = spark.createDataFrame([(None,), ("",), ("12 ?!",), ("the",)], "text string")
    assert [row.lang_pred for row in language_id.identify(odd, model).collect()] == ["und", "und", "und", "x"]
    assert {row.lang_pred for row in language_id.identify(odd, language_id.fit(df.limit(0))).collect()} == {"und"}


def test_page_text_keeps_the_article_only(spark):
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>
    <div class="ad">Buy now, only today.</div><article><h1>Fish &amp; chips</h1><p><b>One  line<br>and more.<br><p>Next &eacute; one.</p>
    <div class="comments"><p>I like this text a lot, thank you.</p></div></article><footer>&copy; all of us</footer></body></html>"""
    df = spark.createDataFrame([(page,), (None,), ("",), ("<p",)], "html string")
    found = [row.text for row in html_text.extract_text(df).collect()]
    assert found == ["Fish & chips\nOne line and more.\nNext é one.", "", "", ""]


def test_page_text_is_found_without_marks(spark):
    main = "<h1>Old doors</h1><p>An old door is mostly heavier than a new one, and it closes better.</p><p>Oil it.</p><p>Paint keeps the rain out for about ten years.</p>"
    around = '<html><body><nav><ul><li><a href="/">Home</a></li></ul></nav>{}<footer>&copy; all of us who like doors and windows</footer></body></html>'
    shapes = [around.format("{}"), around.format("<div><div>{}</div></div>"), around.format("<table><tr><td>{}</td></tr></table>"), "{}", "<div>{}</div>"]
    df = spark.createDataFrame([(shape.format(main),) for shape in shapes], "html string")
    found = {row.text for row in html_text.extract_text(df).collect()}
    assert found == {"Old doors\nAn old door is mostly heavier than a new one, and it closes better.\nOil it.\nPaint keeps the rain out for about ten years."}


@pytest.mark.parametrize("shape", ["<article>{}</article>", "<div><div>{}</div></div>", "<table><tr><td>{}</td></tr></table>"])
@pytest.mark.parametrize("part", ['<p><a href="/x">More about doors</a></p>', '<ul><li><a href="/x">Doors, part two</a></li></ul>', "<div></div>"])
def test_links_and_empty_elements_cost_no_text(shape, part):
    main = "<h1>Old doors</h1>" + "<p>An old door is mostly heavier than a new one, and it closes better.</p>" * 3
    page = '<nav><ul><li><a href="/">Home</a></li></ul></nav>{}<footer>&copy; all of us who like doors and windows</footer>'
    model = html_text.TreeModel(html_text.labelled_pages())
    link = html_text.Page(part).blocks
    for n in (0, 1, 10, 300):
        lines = model.text(page.format(shape.format(main + part * n))).split("\n")
        assert len(lines) == 4 + n * len(link)
        assert lines[0] == "Old doors" and "Home" not in lines


def test_marginals_equal_full_enumeration():
    """Random trees of up to nine elements, each with text of its own."""
    draw, model = random.Random(1), html_text.TreeModel(html_text.labelled_pages())

    def element(left):
        inner = "".join(element(left // 2) for _ in range(min(left, draw.randint(0, 2))))
        name = draw.choice(["content", "comments", "menu", "x"])
        return f'<div class="{name}">{"Some words. " * draw.randint(1, 5)}{inner}</div>'

    for _ in range(30):
        page = html_text.Page(element(4))
        n = len(page.parents)
        total = np.zeros(n)
        weight = 0.0
        for labels in itertools.product((0, 1), repeat=n - 1):
            labels = (0, *labels)
            chance = 1.0
            for at in range(1, n):
                given = 2 if page.outer[at] else labels[page.parents[at]]
                chance *= model.steps[given, labels[at]] * model.evidence[page.features(at)][labels[at]]
            weight += chance
            total += chance * np.array(labels)
        assert model.marginals(page) == pytest.approx((total / weight).tolist())


def test_operators_take_empty_tables(documents):
    none = documents.limit(0)
    assert simhash.group_near_duplicates(none.withColumn("fingerprint", F.lit(0).cast("bigint"))).count() == 0
    assert mixing.mix(none.withColumn("size", mixing.word_count())).count() == 0
    assert line_dedup.drop_shared_lines(none).count() == 0
    assert quality.judge(quality.add_text_measures(none)).count() == 0
    assert passages.shared_passages(none).count() == 0
    assert embedding_dedup.link_similar(none.selectExpr("doc_id AS vec_id", "array(1.0D) AS embedding")).count() == 0


def test_the_pipeline_keeps_good_texts_and_one_copy(spark, tmp_path, texts):
    _tokenizer("byte_bpe_50k.tiktoken")
    rows = [(i, text, "en", f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert found and all(row.decodes for row in found)
    copies = {i for i, text in enumerate(texts) if text in texts[:i]}
    assert not copies & {row.doc_id for row in found}


def test_the_pipeline_keeps_one_of_many_copies(spark):
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdefghij", k=draw.randint(2, 7)))
    text = lambda: "\n".join(" ".join(word() for _ in range(30)) for _ in range(4))
    copied, others = text(), [text() for _ in range(30)]
    rows = [(i, x, "en", "s", len(x)) for i, x in enumerate([copied] * 15 + others)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
    assert sorted(row.text for row in docs.collect()) == sorted([copied, *others])


def test_the_pipeline_returns_the_columns_it_was_given(spark):
    """Columns named like those that the stages compute with, and no count of characters."""
    names = ["n_words", "quality", "n_lines", "n_dropped", "fingerprint", "component_id", "times", "wanted", "size", "kept"]
    draw = random.Random(9)
    text = lambda: " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(60))
    rows = [(i, text(), "en", "s", *(f"{name} {i}" for name in names)) for i in range(20)]
    given = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, " + ", ".join(f"{x} string" for x in names))
    docs = given
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, "")
        assert docs.columns == given.columns
    found = {*docs.collect()}
    assert found and found <= {*map(tuple, rows)}
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, given.limit(0), "").count() == 0


def test_one_row_of_each_group_stays_without_unique_ids(spark):
    texts = ["one text " * 9, "another text " * 9, "a third, quite different one " * 9]
    rows = [(None, texts[0])] * 3 + [(7, texts[1])] * 3 + [(None, texts[2]), (9, texts[2]), (8, texts[2])]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = corpus_pipeline.one_of_each_group(spark, df, "").collect()
    assert sorted(map(tuple, found), key=lambda row: row[0] or 0) == [(None, texts[0]), (7, texts[1]), (8, texts[2])]
