"""Quality rules combined by weak supervision.

Every rule votes for or against a text or abstains. No text is labelled: expectation-maximisation
finds how often each rule votes rightly from how the rules agree, and each text is kept or not
by the probability that follows from all its votes. Style alone rejects no text: capitals, long
words and repeated lines only count together. A text full of symbols or exclamation marks is
rejected for that alone, unless many texts are like it.

Null and empty texts have no words. They fail the base rules.
"""

from __future__ import annotations

from functools import reduce
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = "words of the text"  # a column that is dropped again
WINDOW = 8  # words
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
STEPS = 10
#: What is assumed before any text is seen: a bad text breaks each rule with some probability.
#: The assumption weighs as much as so many votes.
START_BAD, START_SHARE, START_VOTES = 0.3, 0.8, 100.0
#: A rule is believed to reject so many of the good texts at least: one about style, or one that
#: votes against clear junk only. The more texts a rule alone rejects, the less it is believed, and
#: at a share of NO_JUNK it isn't believed about them at all: junk of one kind is never so common.
STYLE_WRONG, JUNK_WRONG = 0.05, 0.002
NO_JUNK = 0.3
JUNK_RULES = frozenset({"symbols", "exclamations", "repeated_words", "length"})


def _let(value: Column, body) -> Column:
    """body(value), with value computed once a row."""
    return F.transform(F.array(value), body)[0]


def _shift(values: Column, by: int) -> Column:
    return F.slice(values, by + 1, F.greatest(F.size(values) - by, F.lit(0)))


def _run_hashes(words: Column, length: int) -> Column:
    """A 64-bit hash of every run of so many words."""
    hashed = F.transform(words, lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, length))))
    return F.slice(hashed, 1, F.greatest(F.size(words) - length + 1, F.lit(0)))


def _repeated_words(words: Column) -> Column:
    """Words inside windows that occur twice or more."""
    distinct = lambda h: F.size(F.array_distinct(h)) == F.size(h)
    return _let(_run_hashes(words, WINDOW), lambda h: F.when(distinct(h), 0).otherwise(_covered(h)))


def _covered(hashes: Column) -> Column:
    """Words inside windows whose hash occurs twice or more."""
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated_places(sorted_windows: Column) -> Column:
        same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
        beside = F.zip_with(sorted_windows, _shift(sorted_windows, 1), same)  # equal to the next one
        return _let(
            beside,
            lambda eq: F.filter(
                F.transform(sorted_windows, lambda w, k: F.when(eq[k] | ((k > 0) & F.get(eq, k - 1)), w["i"])),
                lambda i: i.isNotNull(),
            ),
        )

    gaps = lambda at: F.zip_with(at, _shift(at, 1), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    places = F.array_sort(_let(placed, repeated_places))
    return _let(places, lambda at: F.aggregate(gaps(at), F.lit(0), lambda total, gap: total + gap))


def add_text_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use. Columns already so named are replaced.

    n_words, word_chars (code points in words), n_symbols (of `#*$%&|<>`), n_dup_lines (lines
    with a word, equal to an earlier line), n_repeat_words (words in windows of eight words
    found twice or more), n_marks (exclamation marks), shouted (upper-case letters only; null
    without letters that have a case, as in Arabic, Hindi or Korean).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    spaced = reduce(lambda found, space: F.replace(found, F.lit(space), F.lit(" ")), "\t\n\x0b\x0c\r", body)
    words = F.col(WORDS)
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    count = lambda chars: F.when(body.rlike(f"[{chars}]"), F.regexp_count(body, F.lit(f"[{chars}]"))).otherwise(0)
    return (
        df.withColumn(WORDS, F.array_remove(F.split(spaced, " "), ""))
        .withColumns(
            {
                "n_words": F.size(words).cast("long"),
                "word_chars": F.length(F.array_join(words, "")).cast("long"),
                "n_symbols": count("#*$%&|<>").cast("long"),
                "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
                "n_repeat_words": _repeated_words(words).cast("long"),
                "n_marks": count("!").cast("long"),
                "shouted": F.when(F.upper(body) != body, False).when(F.lower(body) != body, True),
            }
        )
        .drop(WORDS)
    )


def base_failed() -> Column:
    """Too short, or mostly repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def rule_votes() -> dict[str, Column]:
    """Each rule: 1 for a good text, 0 for a bad one, null where it can't tell."""
    words, chars = F.col("n_words"), F.col("word_chars")

    def by_share(part: Column, whole: Column, good: float, bad: float) -> Column:
        return F.when(part <= good * whole, 1).when(part > bad * whole, 0)

    long_enough = lambda vote, least: F.when(words >= least, vote)
    return {
        "symbols": by_share(F.col("n_symbols"), words, 0.1, 0.3),
        "repeated_words": long_enough(by_share(F.col("n_repeat_words"), words, 0.1, 0.3), 16),
        "repeated_lines": by_share(F.col("n_dup_lines"), words, 0.01, 0.1),
        "shouting": long_enough(F.when(F.col("shouted"), 0).when(~F.col("shouted"), 1), 5),
        "exclamations": by_share(F.col("n_marks"), words, 0.05, 1),
        "word_length": F.when(chars.between(3 * words, 10 * words), 1).when(~chars.between(2 * words, 20 * words), 0),
        "length": F.when(words >= 50, 1).when(words < MIN_WORDS, 0),
    }


def _weights(model: dict[str, tuple[float, float]], rule: str) -> tuple[float, float]:
    """What a vote for and a vote against add to the log odds that a text is good."""
    good, bad = model[rule]
    return log(good / (1 - bad)), log((1 - good) / bad)


def _wrong_on_good(counted: list, names: list[str], rule: str) -> float:
    """The largest share of the good texts that a rule is believed to reject. It rises smoothly with
    the share of all texts that the rule alone rejects."""
    cast = sum(row["count"] for row in counted if row[rule] is not None)
    alone = sum(row["count"] for row in counted if [k for k in names if row[k] == 0] == [rule])
    share = alone / (cast + START_VOTES)
    return (JUNK_WRONG if rule in JUNK_RULES else STYLE_WRONG) + 0.9 * share * min(1, share / NO_JUNK) ** 3


def fit(measured: DataFrame, steps: int = STEPS) -> tuple[dict[str, tuple[float, float]], float]:
    """How often each rule accepts good texts and rejects bad ones, and the share of good texts.

    Rows are counted by their votes, in at most 3 groups to the power of the number of rules
    however large the corpus. Expectation-maximisation then runs over those counts. An empty
    table gives the starting values.
    """
    names = [*rule_votes()]
    counted = measured.select(*(vote.alias(k) for k, vote in rule_votes().items())).groupBy(*names).count().collect()
    wrong = {k: _wrong_on_good(counted, names, k) for k in names}
    model, prior = {k: (1 - wrong[k], START_BAD) for k in names}, START_SHARE
    for _ in range(steps):
        weights = {k: _weights(model, k) for k in names}
        good, bad = [], []
        for row in counted:
            odds = log(prior / (1 - prior)) + sum(weights[k][1 - row[k]] for k in names if row[k] is not None)
            good.append(row["count"] / (1 + exp(-odds)))
            bad.append(row["count"] - good[-1])

        def share(start: float, counts: list[float], rule: str, vote: int) -> float:
            cast = [(n, row[rule] == vote) for n, row in zip(counts, counted) if row[rule] is not None]
            right = sum(n for n, voted in cast if voted)
            return (right + start * START_VOTES) / (sum(n for n, _ in cast) + START_VOTES)

        model = {k: (max(share(1 - wrong[k], good, k, 1), 1 - wrong[k]), share(START_BAD, bad, k, 0)) for k in names}
        prior = (sum(good) + START_SHARE * START_VOTES) / (sum(good) + sum(bad) + START_VOTES)
    return model, prior


def judge(measured: DataFrame) -> DataFrame:
    """Add base_failed, quality (probability that the text is good) and kept.

    `measured` has the columns of add_text_measures. It is read twice, so store it first.
    """
    model, prior = fit(measured)
    odds = F.lit(log(prior / (1 - prior)))
    for rule, vote in rule_votes().items():
        accepted, rejected = _weights(model, rule)
        odds += F.when(vote == 1, accepted).when(vote == 0, rejected).otherwise(0.0)
    quality = 1 / (1 + F.exp(-odds))
    judged = measured.withColumns({"base_failed": base_failed(), "quality": quality})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
