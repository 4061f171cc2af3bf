"""Quality rules for documents, in native column expressions only.

A document passes when two tests hold:

* the base rules: enough words, and not too many of them inside repeated passages;
* the language-model rule: the mean log-likelihood ratio of its hashed words and word pairs, between a
  trusted corpus and the raw corpus, is at least ``min_score``. Text whose word forms are common in the raw
  corpus but absent from trusted text (symbol-laden, shouted or tabular junk) scores far below zero.

The ratio table has a fixed number of slots, so it travels as one literal at any corpus size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[ \t-\r]+"
NOT_WHITE = r"[^ \t-\r]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SLOTS = 16_384
TRUSTED_DOCS = 20_000
MIN_SCORE = -0.12


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """White-space separated words; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def word_pairs(hashes: Column) -> Column:
    """A hash for each word together with the next one (the last stands alone)."""
    return _let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 1))))


def repeated_words(pairs: Column) -> Column:
    """How many words lie in an eight-word passage that occurs at least twice in the text.

    ``pairs`` comes from ``word_pairs``. Passages double in length: two pairs make four words, two of those
    make eight. A text without a repeated four-word passage, the usual case, stops there.
    """
    def doubled(h: Column, words: int) -> Column:
        return _let(h, lambda p: F.transform(F.slice(p, 1, F.greatest(F.size(p) - words, F.lit(0))),
                                             lambda x, i: F.xxhash64(x, F.get(p, i + words))))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(placed, lambda s: F.filter(s, lambda x, i: x["h"].eqNullSafe(F.get(s, i - 1)["h"])
                                                | x["h"].eqNullSafe(F.get(s, i + 1)["h"])))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        steps = _let(starts, lambda p: F.transform(p, lambda x, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def all_distinct(x: Column) -> Column:
        return F.size(F.array_distinct(x)) == F.size(x)

    # A run of n words has n pairs (the last of one word), so n - 3 fours and n - 7 eights are whole.
    whole_pairs = F.slice(pairs, 1, F.greatest(F.size(pairs) - 1, F.lit(0)))
    return _let(doubled(whole_pairs, 2), lambda fours: F.when(all_distinct(fours), 0).otherwise(
        _let(doubled(fours, 4), lambda eights: F.when(all_distinct(eights), 0).otherwise(covered(eights))))).cast("long")


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line of the text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(NOT_WHITE))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def _slot(term: Column, slots: int) -> Column:
    """The table slot of a term's hash; ``slots`` is a power of two."""
    return term.bitwiseAND(F.lit(slots - 1)).cast("int")


def trusted_sample(labels: DataFrame, limit: int = TRUSTED_DOCS) -> DataFrame:
    """Ids of at most ``limit`` documents labelled good and not toxic, picked by hash."""
    return (labels.filter("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))


def ratio_table(documents: DataFrame, trusted: DataFrame, slots: int = SLOTS) -> list[float]:
    """log(p_trusted / p_raw) per slot, from counts over every document; add-one smoothing.

    ``trusted`` is a bounded set of ids (see ``trusted_sample``), small enough to broadcast.
    """
    marked = documents.select("doc_id", "text").join(
        F.broadcast(trusted.select("doc_id", F.lit(1).alias("good"))), "doc_id", "left")
    hashes = F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w))
    terms = _let(hashes, lambda h: F.concat(h, word_pairs(h)))
    counts = (marked.select("good", F.explode(terms).alias("term"))
              .groupBy(_slot(F.col("term"), slots).alias("slot"))
              .agg(F.count("*").alias("raw"), F.count("good").alias("good")))
    rows = counts.collect()
    all_raw, all_good = sum(r["raw"] for r in rows), sum(r["good"] for r in rows)
    ratios = [0.0] * slots
    for r in rows:
        ratios[r["slot"]] = round(math.log((r["good"] + 1) / (all_good + slots))
                                  - math.log((r["raw"] + 1) / (all_raw + slots)), 4)
    return ratios


def quality_rules(documents: DataFrame, ratios: list[float], min_score: float = MIN_SCORE) -> DataFrame:
    """``documents`` with the base measurements, ``base_failed``, ``score`` and ``kept``.

    A null or empty text has no words, so it fails the base rules. Repeated rows are judged one by one.
    Columns of the input that carry the name of a measurement are replaced.
    """
    table = F.split(F.lit(" ".join(map(str, ratios))), " ").cast("array<double>")

    def total(terms: str) -> Column:
        return F.aggregate(terms, F.lit(0.0), lambda a, term: a + F.get(table, _slot(term, len(ratios))))

    text = F.coalesce(F.col("text"), F.lit(""))
    measured = (
        documents.withColumn("_words", words_of(F.col("text")))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.aggregate("_words", F.lit(0), lambda a, w: a + F.length(w)).cast("long"),
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w))})
        .withColumn("_pairs", word_pairs(F.col("_hashes")))
        .withColumns({
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": repeated_lines(F.col("text")),
            "n_repeat_words": repeated_words(F.col("_pairs")),
            "score": (total("_hashes") + total("_pairs")) / F.greatest(2 * F.col("n_words"), F.lit(1))}))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (measured.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
            .drop("_words", "_hashes", "_pairs"))
