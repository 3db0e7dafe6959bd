"""Quality rules: counts of words, signs and repeats, and perplexity bands for each language.

A model of the whole corpus says how surprising each text is. Text that it finds far harder than a language's
usual text is noise, and text that it finds far easier is stock material; both are rejected. Perplexity is taken
by word and by character: long strings of signs are hard words but easy characters, and scraps between
single signs the reverse. The bands follow the quartiles of each language, so they need no tuning to a corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.kneser_ney import word_ngrams
from tripmill.llm.language_model import ORDER, LanguageModel, fit_language_model
from tripmill.llm.storage import stored
from tripmill.llm.wordbatch import WordBatch, with_text_columns

SIGNS = b"#*$%&|<>"
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Standard deviations from the median that text may be easier and harder, and the least deviation, in nats.
EASIER, HARDER, LEAST_SPREAD = 6.0, 5.0, 0.015
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_perplexity double, log_word_perplexity double"
MEASURES = ("log_perplexity", "log_word_perplexity")


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a window of three words found twice or more; ``words`` are ids below 2**21."""
    if len(words) < 4:
        return 0
    windows = words[:-2] << 42 | words[1:-1] << 21 | words[2:]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    hit = again[np.minimum(np.searchsorted(again, windows), len(again) - 1)] == windows
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift : shift + len(hit)] |= hit
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def text_counts(texts: list[bytes], model: LanguageModel) -> dict[str, object]:
    """The columns of :data:`COUNTS` for each text; perplexity is per character and per word, and NaN without words."""
    batch = WordBatch(texts)
    keys, starts = word_ngrams(batch.words, ORDER)
    lengths = np.diff(np.append(starts, len(keys)))
    nats = model.surprise(batch, keys, starts)
    each = [batch.ids[a:b] for a, b in zip(batch.offsets[:-1], batch.offsets[1:])]
    if len(batch.words) >= 1 << 21:
        each = [np.unique(words, return_inverse=True)[1] for words in each]
    with np.errstate(invalid="ignore"):
        return {
            "n_words": batch.lengths,
            "word_chars": batch.sum_by_text(lengths - 1).astype(np.int64),
            "n_symbols": np.array([len(t) - len(t.translate(None, SIGNS)) for t in texts]),
            "n_dup_lines": np.array([repeated_lines(t) for t in texts]),
            "n_repeat_words": np.array([repeated_words(words) for words in each]),
            "log_perplexity": nats / batch.sum_by_text(lengths),
            "log_word_perplexity": nats / batch.lengths,
        }


def with_quality(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Adds the counts of each text, ``base_failed`` and ``kept`` to every document.

    ``docs`` has ``text`` and ``lang``; ``keep`` names the columns to carry along, all by default, and
    existing columns with the names of new ones are replaced. A text fails the base rules with fewer than 50
    words or when over half of its words repeat. Null and empty texts have no words and fail; long texts are
    read whole. A null language has a band of its own. Repeated rows are judged alike, and an empty table stays empty.
    Counts are written to the shared folder once and read for the bands and for the verdicts.
    """
    sent = docs.sparkSession.sparkContext.broadcast(fit_language_model(docs))
    rows = docs.withColumn("__lang", F.col("lang"))
    counted = with_text_columns(rows, lambda texts: text_counts(texts, sent.value), COUNTS, keep=None if keep is None else [*keep, "__lang"])
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    counted = stored(counted.withColumn("base_failed", failed), "text-quality")

    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 10_000).alias(f"__{m}") for m in MEASURES]
    # One row for each language.
    usual = counted.where(~F.col("base_failed")).groupBy(F.col("__lang").alias("__of")).agg(*quartiles)
    judged = counted.join(F.broadcast(usual), F.col("__lang").eqNullSafe(F.col("__of")), "left")
    within = ~F.col("base_failed")
    for measure in MEASURES:
        q = F.col(f"__{measure}")
        # The spread of a normal distribution with these quartiles.
        spread = F.greatest(F.lit(LEAST_SPREAD), (q[2] - q[0]) / 1.349)
        within &= F.col(measure).between(q[1] - EASIER * spread, q[1] + HARDER * spread)
    return judged.withColumn("kept", F.coalesce(within, F.lit(False))).drop("__lang", "__of", *(f"__{m}" for m in MEASURES))
