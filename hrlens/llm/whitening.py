"""Whitening of embeddings: uncorrelated components of equal variance, strongest first.

Vectors count as whole steps of 1/64, so equal ones are recognised and sums are exact. Each
distinct vector counts once in the fit, however many copies there are. Every partition keeps the
eigenvalues and eigenvectors of its own vectors up to date while it reads them. These spectra are
then merged, and a last pass over the vectors sharpens the result: the covariance within the merged
eigenvectors is nearly diagonal, and solving it gives the exact ones.

Null vectors and those that hold null or non-finite entries are left out. Shorter vectors count as
if filled up with zeros. Entries beyond a billion count as a billion.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlens.llm.spectrum import EPS, Spectrum
from hrlens.llm.storage import stored

STEPS = 64  # for each unit of an entry
LARGEST = 10**9 * STEPS
COMPONENTS = 16
#: Tasks that merge the partitions' results before the last one merges theirs.
MERGERS = 32


@dataclass
class Whitening:
    """A fitted whitening. Column i of `axes` is component i + 1 and has variance variances[i]."""

    count: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float | None = None

    def centred(self, steps: np.ndarray) -> np.ndarray:
        return steps - np.array([s / self.count for s in self.sums])

    def apply(self, steps: np.ndarray) -> np.ndarray:
        """The vectors' whitened components; NaN for those without variance."""
        return self.centred(steps) @ self.axes / np.sqrt(np.where(self.variances > 0, self.variances, np.nan))

    def explained(self) -> list[float | None]:
        """Each component's share of all variance."""
        return [float(v / self.total_variance) if self.total_variance else None for v in self.variances]

    def deviations(self, steps: np.ndarray) -> list[Decimal]:
        """Exact squared distances of count * vector from the sums."""
        farthest = self.count * int(np.abs(steps).max(initial=0)) + max(map(abs, self.sums), default=0)
        exact = np.int64 if farthest**2 * max(1, len(self.sums)) < 2**63 else object
        apart = steps.astype(exact) * self.count - np.array(self.sums, exact)
        return [Decimal(int(d)) for d in (apart * apart).sum(axis=1)]


def in_steps(vector: str) -> Column:
    """A vector's entries as whole steps; null if it can't be used."""
    numbers = F.col(vector).cast("array<double>")
    usable = F.forall(numbers, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    limit = F.lit(float(LARGEST))
    return F.when(usable, F.transform(numbers, lambda c: F.floor(F.greatest(F.least(c * STEPS, limit), -limit))))


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _merged(vectors: DataFrame, width: int, measure: Callable, merge: Callable):
    """Measure each partition's batches, and merge all results in two rounds: on executors, too,
    so that no task gets a result from every partition."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return together(measure(_matrix(batch.column(0), width)) for batch in batches if len(batch))

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return together(pickle.loads(state.as_py()) for batch in batches for state in batch.column(0))

    def together(states: Iterator) -> Iterator[pa.RecordBatch]:
        result = None
        for state in states:
            result = state if result is None else merge(result, state)
        if result is not None:
            yield pa.RecordBatch.from_pydict({"state": [pickle.dumps(result)]})

    states = vectors.mapInArrow(first, "state binary").repartition(MERGERS).mapInArrow(again, "state binary")
    return pickle.loads(states.repartition(1).mapInArrow(again, "state binary").first().state)


def _spectrum(steps: np.ndarray) -> tuple[list[int], Spectrum]:
    found = Spectrum.empty(steps.shape[1])
    found.add(steps.astype(float))
    return [int(s) for s in steps.sum(axis=0)], found


def _merge_spectra(one: tuple, other: tuple) -> tuple[list[int], Spectrum]:
    one[1].merge(other[1])
    return [a + b for a, b in zip(one[0], other[0])], one[1]


def _add(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return one + other


def fit(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn the strongest components of the distinct vectors; None if there are no vectors."""
    distinct = stored(vectors.select(in_steps(vector).alias("steps")).where("steps IS NOT NULL").distinct(), "distinct-steps")
    width = distinct.agg(F.max(F.size("steps"))).first()[0]
    if not width:
        return None
    sums, rough = _merged(distinct, width, _spectrum, _merge_spectra)
    model = Whitening(rough.count, sums, rough.axes, rough.values, 0.0)
    products = lambda rows: rows.T @ rows
    inner = _merged(distinct, width, lambda steps: products(model.centred(steps) @ model.axes), _add) / model.count
    variances, turns = np.linalg.eigh((inner + inner.T) / 2)
    variances = np.where(variances > variances[-1] * width * EPS, variances, 0)
    strongest = slice(None, -components - 1, -1)
    model = replace(model, axes=rough.axes @ turns[:, strongest], variances=variances[strongest], total_variance=float(np.trace(inner)))
    varied = int((model.variances > 0).sum())
    if varied:
        spread = _merged(distinct, width, lambda steps: products(model.apply(steps)[:, :varied]), _add) / model.count
        model.identity_error = float(np.abs(spread - np.eye(varied)).max())
    return model


def whiten(vectors: DataFrame, model: Whitening | None, vector: str = "embedding", out: str = "whitened") -> DataFrame:
    """The usable rows with two more columns: `out`, the whitened components (null where a
    component has no variance), and deviation, the exact squared distance of count * vector from
    the sums, both in steps. Columns already so named are replaced."""
    result = "whitened vector"  # a column that is dropped again
    if model is None:
        empty = {out: F.lit(None).cast("array<double>"), "deviation": F.lit(None).cast("decimal(38,0)")}
        return vectors.where(F.lit(False)).withColumns(empty)

    @F.arrow_udf("struct<whitened:array<double>,deviation:decimal(38,0)>")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            steps = _matrix(batch, len(model.sums))
            values = model.apply(steps)
            flat = pa.array(values.ravel(), pa.float64(), from_pandas=True)  # NaN is null
            ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            deviations = pa.array(model.deviations(steps), pa.decimal128(38, 0))
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, flat), deviations], ["whitened", "deviation"])

    usable = vectors.withColumn(result, in_steps(vector)).where(F.col(result).isNotNull())
    return (
        usable.withColumn(result, apply(result))
        .withColumns({out: F.col(result)["whitened"], "deviation": F.col(result)["deviation"]})
        .drop(result)
    )
