"""Groups of spelling variants: words that one inserted, deleted or replaced character turns into each other.

Comparing all words with each other is out of the question, so candidates are
found by asymmetric chunks.  One word gives two disjoint chunks, its halves;
the other gives every run of characters of that length with its place.  A
single edit leaves one of the halves whole, and moves it by one place at most.
Words are joined where a half meets an equal run at such a place, and each
pair is verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from civicgrid.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def runs_of_letters(text: Column) -> Column:
    """The maximal runs of Latin letters in ``text``, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit("[A-Za-z\u00C0-\u00FF]+"), 0)


def word_counts(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``(word, n)``: the distinct values of ``word`` that are long and frequent enough; nulls are left out."""
    return (words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def near_words(counts: DataFrame) -> DataFrame:
    """``(a, a_n, b, b_n)``: each pair of words of ``counts(word, n)`` that exactly one edit turns into each other.

    Every pair comes once, in no particular order.  Words must be distinct and have at least two characters.
    """
    size = F.char_length("word")
    first = F.ceil(size / 2).cast("int")
    # The shorter word gives its halves.  The first keeps its place in the longer word, the second keeps its distance from the end.
    halves = counts.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.inline(F.array(*[
        F.struct(half.alias("gram"), (place + longer * second).alias("place"), (size + longer).alias("size"), F.lit(bool(second)).alias("second"))
        for longer in (0, 1) for second, place, half in (
            (0, F.lit(0), F.substring("word", F.lit(1), first)), (1, first, F.substring("word", first + 1, size)))])))
    # The halves of words as long or one character shorter have one of two lengths.
    every = F.flatten(F.transform(F.array(F.floor((size - 1) / 2).cast("int"), first), lambda q: F.transform(
        F.sequence(F.lit(0), size - q), lambda i: F.struct(F.substring(F.col("word"), i + 1, q).alias("gram"), i.alias("place")))))
    grams = counts.select(F.col("word").alias("b"), F.col("n").alias("b_n"), size.alias("size"), F.inline(every))
    pairs = halves.join(grams, ["gram", "place", "size"])
    once = (F.char_length("a") < F.col("size")) | (F.col("a") < F.col("b"))
    # Pairs that agree in both halves were found by the first already.
    first_too = F.col("second") & F.col("b").startswith(F.expr("substring(a, 1, cast(ceil(char_length(a) / 2) as int))"))
    return pairs.where(once & ~first_too & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n")


def variants(counts: DataFrame, ratio: int = 2) -> DataFrame:
    """The word that each word of ``counts(word, n)`` is most likely a variant of.

    ``form`` is the most frequent near word (of equals the first in code-point
    order) if it occurs ``ratio`` times as often at least, else null; ``form_n``
    is its number.  ``root`` is where the forms lead in the end, the word itself
    if it has none.  ``n_near`` counts the near words.  ``ratio`` must exceed 1, so
    that forms can't lead in a circle.  An empty table gives no rows.
    """
    counts = materialize(counts.select("word", "n"), "words")
    pairs = materialize(near_words(counts), "near_words")
    near = pairs.select(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("n"), F.col("b").alias("word")).alias("near")).union(
        pairs.select("b", F.struct(-F.col("a_n"), F.col("a"))))
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("best"))
    has_form = -F.col("best.n") >= ratio * F.col("n")
    words = materialize(counts.join(best, "word", "left").select(
        "word", F.when(has_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, -F.col("best.n")).alias("form_n")), "forms")
    return words.join(_roots(words.where("form is not null").select("word", F.col("form").alias("root"))), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(steps: DataFrame) -> DataFrame:
    """``steps(word, root)`` followed to the end; each round doubles the number of steps taken."""
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = materialize(steps.select("word", "root").join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if not steps.where("moved").take(1):
            return steps.select("word", "root")
        steps = steps.select("word", "root")
