"""Removal of repeated windows against a direct comparison of all windows. The texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from hrlens.llm import queries, repeated_text


def _expected(rows, window):
    """By id: number of words and the words that stay."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    seen, covered = set(), {i: set() for i in words}
    for i in sorted(words, key=lambda i: (i is None, i)):
        for start in range(len(words[i]) - window + 1):
            own = tuple(words[i][start : start + window])
            if own in seen:
                covered[i].update(range(start, start + window))
            seen.add(own)
    return {i: (len(own), [w for k, w in enumerate(own) if k not in covered[i]]) for i, own in words.items()}


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    words = ["".join(draw.choices("abcé🙂", k=draw.randint(1, 4))) for _ in range(60)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    passage, short = text(70), text(9)
    texts = [text(draw.randint(0, 120)) for _ in range(40)]
    texts += [f"{text(15)} {passage}\n{text(5)}  {short} {text(15)}" for _ in range(25)] + [passage[5:], passage * 3] + texts[:9]
    texts += [None, "", " \n", "same " * 200, "same " * 19, "same " * 20, "x y " * 300, "a b " * 30, "q" * 5000]
    draw.shuffle(texts)
    return [*enumerate(texts), (None, passage)]


@pytest.mark.parametrize("window, held", [(20, 20_000), (20, 3), (7, 20_000), (2, 10), (1, 5)])
def test_repeats_go_as_in_a_direct_comparison(spark, rows, monkeypatch, window, held):
    monkeypatch.setattr(repeated_text, "BUCKET_STRINGS", held)
    documents = spark.createDataFrame([(i, text, "before") for i, text in rows], "doc_id bigint, text string, n_words string")
    found = repeated_text.drop_repeats(documents.repartition(5), window).collect()
    expected = _expected(rows, window)
    assert len(found) == len(rows)
    for row in found:
        n, kept = expected[row.doc_id]
        assert (row.n_words, row.n_removed, row.text) == (n, n - len(kept), " ".join(kept)), row.doc_id


def test_rows_that_share_id_and_text_are_one_document(spark):
    text = " ".join(map(str, range(30)))
    documents = spark.createDataFrame([(1, text), (1, text), (2, text), (None, None), (None, None)], "doc_id bigint, text string")
    found = {(r.doc_id, r.n_removed) for r in repeated_text.drop_repeats(documents).collect()}
    assert found == {(1, 0), (2, 30), (None, 0)}
    assert repeated_text.drop_repeats(documents.limit(0)).collect() == []


def test_digests_of_what_stays(spark, rows, tmp_path):
    spark.createDataFrame(rows[:-1], "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    expected = _expected(rows[:-1], 20)
    for row in queries.texts_without_repeats(spark, str(tmp_path)).collect():
        assert row.kept_sha256 == hashlib.sha256(" ".join(expected[row.doc_id][1]).encode()).hexdigest()
