"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier for each bit looks at a text's byte
trigrams and says how likely the bit is 1. The text's language is the one whose codeword fits the
answers best, each bit weighing as much as its classifier can tell languages apart. So a few
wrong answers don't change the result, and near ties are flagged.

The classifiers are fitted on the trigram counts of all labelled texts, not on a sample. Texts
without a letter get the language `und`, and so does every text if none was labelled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 8192  # for hashed trigrams
UNDETERMINED = "und"
AMBIGUOUS = 0.2  # difference between the two best scores
SEED = 5


def trigrams(text: str) -> np.ndarray:
    """Counts of a text's hashed byte trigrams, in lower case."""
    octets = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    mixed = (octets[:-2] * np.uint32(65599) + octets[1:-1]) * np.uint32(65599) + octets[2:]
    return np.bincount((mixed * np.uint32(2654435761)) >> np.uint32(19), minlength=BUCKETS)


def codewords(n: int) -> np.ndarray:
    """n rows of bits. All different splits for up to six languages, else drawn splits."""
    if n <= 6:
        splits = np.arange(1, max(2, 2 ** (n - 1)))
        return (splits[None, :] >> np.arange(n)[:, None]) & 1
    return np.random.default_rng(SEED).integers(0, 2, (n, 15 * int(np.ceil(np.log2(n)))))


@dataclass
class Model:
    languages: list[str]
    signs: np.ndarray  # of each language's codeword: 1 or -1
    weights: np.ndarray  # log odds of each bit for each trigram
    trust: np.ndarray  # of each bit

    def scores(self, text: str) -> np.ndarray:
        """How well each language fits, from 0 to 1 and 1 in all."""
        counts = trigrams(text)
        answers = self.weights @ counts / np.sqrt(counts.sum())
        loss = np.logaddexp(0, -self.signs * answers) @ self.trust
        fit = np.exp(loss.min() - loss)
        return fit / fit.sum()


def fit(labelled: DataFrame, text: str = "text", language: str = "lang") -> Model:
    """Fit the classifiers. Rows with a null language are left out.

    The driver gets one count for each language and trigram bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for octets, name in zip(batch.column(0), batch.column(1).to_pylist()):
                own = trigrams((octets.as_py() or b"").decode("utf-8", "replace"))
                totals[name] = totals[name] + own if name in totals else own
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at), pa.array(total[at])], ["l", "bucket", "n"])

    rows = labelled.where(F.col(language).isNotNull()).select(F.col(text).cast("binary"), F.col(language).cast("string"))
    counted = rows.mapInArrow(count, "l string, bucket bigint, n bigint").groupBy("l", "bucket").agg(F.sum("n").alias("n")).collect()
    languages = sorted({row.l for row in counted})
    counts = np.full((len(languages), BUCKETS), 0.5)
    for row in counted:
        counts[languages.index(row.l), row.bucket] += row.n
    shares = counts / counts.sum(axis=1, keepdims=True)
    signs = 2 * codewords(len(languages)) - 1
    signs = signs[:, np.abs(signs.sum(axis=0)) < max(2, len(languages))] if len(languages) > 1 else signs
    mean = lambda sign: np.array([shares[column == sign].mean(axis=0) if (column == sign).any() else shares.mean(axis=0) for column in signs.T])
    weights = np.log(mean(1)) - np.log(mean(-1)) if languages else np.zeros((0, BUCKETS))
    #: A bit is trusted as far as its answer is right for the language that is hardest for it.
    trust = np.maximum((signs * (shares @ weights.T)).min(axis=0), 1e-3) if languages else np.zeros(0)
    return Model(languages, signs, weights, trust / max(trust.max(initial=0), 1e-3))


def identify(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add lang_pred, score and ambiguous. Columns already so named are replaced."""
    shared = df.sparkSession.sparkContext.broadcast(model)  # as large as languages times buckets

    @F.arrow_udf("struct<lang:string,score:double,ambiguous:boolean>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, letter = shared.value, regex.compile(r"\p{L}").search
        for batch in batches:
            found = []
            for octets in batch:
                own = (octets.as_py() or b"").decode("utf-8", "replace")
                if not model.languages or not letter(own):
                    found.append((UNDETERMINED, 0.0, True))
                    continue
                scores = model.scores(own)
                best = int(scores.argmax())
                found.append((model.languages[best], float(scores[best]), bool(scores[best] - np.delete(scores, best).max(initial=0) < AMBIGUOUS)))
            names, scores, flags = zip(*found) if found else ((), (), ())
            arrays = [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(flags, pa.bool_())]
            yield pa.StructArray.from_arrays(arrays, ["lang", "score", "ambiguous"])

    result = "language found"  # a column that is dropped again
    found = F.col(result)
    return (
        df.withColumn(result, predict(F.col(text).cast("binary")))
        .withColumns({"lang_pred": found["lang"], "score": found["score"], "ambiguous": found["ambiguous"]})
        .drop(result)
    )
