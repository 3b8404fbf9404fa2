"""Whitening against numpy on the whole matrix, and the running eigendecomposition by itself."""

from __future__ import annotations

import numpy as np
import pytest

from hrlens.llm import queries, whitening
from hrlens.llm.spectrum import Spectrum

NAN, INF = float("nan"), float("inf")


def _scatter_error(spectrum, rows):
    centred = rows - rows.mean(axis=0)
    scatter = centred.T @ centred
    size = np.abs(scatter).max() or 1
    made = spectrum.axes * spectrum.values @ spectrum.axes.T
    turned = spectrum.axes.T @ spectrum.axes - np.eye(rows.shape[1])
    return max(np.abs(made - scatter).max() / size, np.abs(turned).max())


@pytest.mark.parametrize("rows, columns, copies", [(40, 6, 1), (3, 9, 1), (200, 20, 1), (2, 5, 30), (30, 1, 1), (1, 4, 1)])
def test_a_spectrum_follows_its_vectors(rows, columns, copies):
    draw = np.random.default_rng(rows)
    table = np.repeat(np.floor(draw.normal(size=(rows, columns)) * 8) + 1000, copies, axis=0)
    one_by_one = Spectrum.empty(columns)
    for row in table:
        one_by_one.add(row[None])
    merged, half = Spectrum.empty(columns), len(table) // 2
    for part in (table[:half], table[half:]):
        if len(part):
            own = Spectrum.empty(columns)
            own.add(part)
            merged.merge(own)
    for found in (one_by_one, merged):
        assert found.count == len(table)
        assert np.allclose(found.mean, table.mean(axis=0))
        assert _scatter_error(found, table) < 1e-11


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, deviation string")


def test_whitening_equals_the_whole_computation(spark):
    draw = np.random.default_rng(5)
    made = draw.normal(size=(300, 7)) @ draw.normal(size=(7, 7)) + 3
    rows = [(i, row.tolist(), "x") for i, row in enumerate(made)]
    rows += [(1000 + i, row[1], "copy") for i, row in enumerate(rows[:40])]
    odd = [(2000, None, ""), (2001, [1.0, None] + [0.0] * 5, ""), (2002, [NAN] * 7, ""), (2003, [INF] * 7, "")]
    vectors = _vectors(spark, rows + odd).repartition(5)
    model = whitening.fit(vectors, components=4)
    found = {r.vec_id: r for r in whitening.whiten(vectors, model).collect()}
    assert set(found) == {row[0] for row in rows}

    steps = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) for i, v, _ in rows}
    distinct = np.unique([*steps.values()], axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert model.count == n and model.identity_error < 1e-9
    assert np.allclose(model.explained(), (values / values.sum())[::-1][:4])
    for i, x in steps.items():
        expected = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.allclose(np.abs(found[i].whitened), np.abs(expected), atol=1e-8)
        assert found[i].deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))
    one = np.array([found[i].whitened for i in steps])
    all_expected = np.array([(x - sums / n) @ axes[:, ::-1][:, :4] for x in steps.values()])
    assert (np.abs(np.sign(one * all_expected).sum(axis=0)) == len(one)).all(), "a component has one sign for all rows"


def test_odd_tables(spark):
    assert whitening.fit(_vectors(spark, [])) is None
    assert whitening.whiten(_vectors(spark, []), None).collect() == []
    same = _vectors(spark, [(i, [1.0, 2.0], "") for i in range(3)])
    model = whitening.fit(same)
    assert model.count == 1 and model.identity_error is None
    assert [(r.whitened, r.deviation) for r in whitening.whiten(same, model).collect()] == [([None, None], 0)] * 3
    mixed = _vectors(spark, [(1, [1e30, 2.0], ""), (2, [5.0], ""), (3, [], ""), (4, [0.5, 0.25], "")])
    assert len(whitening.whiten(mixed, whitening.fit(mixed)).collect()) == 4, "short, empty and huge vectors"


def test_one_row_for_each_component(spark, tmp_path):
    draw = np.random.default_rng(1)
    _vectors(spark, [(i, row.tolist(), "") for i, row in enumerate(draw.normal(size=(50, 20)))]).write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    assert {(r.vec_id, r.component) for r in rows} == {(i, c) for i in range(50) for c in range(1, 17)}
    assert {r.n for r in rows} == {50} and len({r.identity_error for r in rows}) == 1
