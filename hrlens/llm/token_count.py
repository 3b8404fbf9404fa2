"""Token counts under a sentencepiece BPE model, mostly by looking up whole words.

No vocabulary string of such a model continues past a space into the next word, so a text's
count is the sum over its words, each taken with the space before it. Words that the model
encodes as one token are found once from the vocabulary; they count 1 without any merging.
Only the rest is merged, and each such word once for as long as a worker remembers it.

Null and empty texts have no tokens. No begin, end or other special token is counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlens.llm.byte_bpe import Remembered

SPACE = "▁"  # how the vocabulary writes a space


def read_model(spark: SparkSession, path: str) -> bytes:
    """The bytes of a model file."""
    return bytes(spark.read.format("binaryFile").load(path).first().content)


def whole_words(model: bytes) -> set[str]:
    """The vocabulary's words, without the space before them, that encode alone as one token.

    Raises ValueError if a vocabulary string spans two words: counts by word would be wrong.
    """
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    vocabulary = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    if any(SPACE in piece.lstrip(SPACE) for piece in vocabulary):
        raise ValueError("the vocabulary has strings that span words")
    candidates = [piece[1:].replace(SPACE, " ") for piece in vocabulary if piece.startswith(SPACE)]
    return {word for word in candidates if word and len(pieces.encode(word)) == 1} | {""}


class Counter:
    """Counts tokens of texts."""

    def __init__(self, model: bytes, whole: set[str]):
        self.pieces, self.whole = sentencepiece.SentencePieceProcessor(model_proto=model), whole
        self.of_word = Remembered(self._of_word)
        #: A run of spaces belongs to the word after it.
        self.words = re.compile(" ( *[^ ]+| *$)").findall

    def _of_word(self, word: str) -> int:
        return 1 if word in self.whole else len(self.pieces.encode(word))

    def count(self, text: str) -> int:
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        plain = "  " not in text and text[0] != " " and text[-1] != " "
        return sum(map(self.of_word.__getitem__, text.split(" ") if plain else self.words(" " + text)))


def add_token_counts(df: DataFrame, model: bytes, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each text. A column already named `out` is replaced."""
    shared = df.sparkSession.sparkContext.broadcast((model, whole_words(model)))  # as large as the model

    @F.arrow_udf("long")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = Counter(*shared.value)
        for batch in batches:
            texts = (x.as_buffer() for x in batch)
            yield pa.array((counter.count(x.to_pybytes().decode("utf-8", "replace")) if x else 0 for x in texts), pa.int64())

    return df.withColumn(out, run(F.col(text).cast("binary")))
