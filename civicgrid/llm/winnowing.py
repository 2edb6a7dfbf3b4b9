"""Document fingerprints by winnowing, in Spark's own functions only.

Rolling hashes of ``GRAM`` words are taken at every position, and each window
of ``WINDOW`` consecutive hashes keeps its smallest one, the rightmost of
equals, together with its position.  Two texts that share a passage of
``GRAM + WINDOW - 1`` words therefore share a kept hash.  Both sizes are powers
of two, so hashes and minima over them are built by doubling.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window, functions as F

GRAM, WINDOW = 2, 4
#: Modulus and base of the rolling hash; a hash and its position fit into one long.
PRIME, RADIX = 2**31 - 1, 1_000_003
LAST = 2**31 - 1
#: Most quantiles taken of the ids to place documents in order.
SLICES = 256


def _pairs(values: str, step: int, combine) -> Column:
    """``combine`` of each element and the one ``step`` further on."""
    kept = F.greatest(F.size(values) - step, F.lit(0))
    return F.zip_with(F.slice(values, 1, kept), F.slice(values, F.lit(step + 1), kept), combine)


def with_selected(docs: DataFrame, text: str, selected: str) -> DataFrame:
    """``docs`` with ``selected``: the kept hashes of column ``text`` in order, as longs.

    The high half of each long is the hash, the low half counts down from
    ``LAST`` with the position, so the smallest long of a window is its
    smallest hash and the rightmost of equals.  A text with fewer than ``GRAM``
    words has one hash over all of them; an empty or null text has none.
    """
    steps = docs.withColumn("__w", F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), ""))
    whole = F.when(F.size("__w") > 0, F.array(F.pmod(F.xxhash64(F.array_join("__w", " ")), F.lit(PRIME))))
    steps = steps.withColumn("__short", F.when(F.size("__w") < GRAM, F.coalesce(whole, F.array().cast("array<bigint>"))))
    steps = steps.withColumn("__h", F.transform("__w", lambda w: F.pmod(F.xxhash64(w), F.lit(PRIME)))).drop("__w")
    step = 1
    while step < GRAM:
        shift = pow(RADIX, step, PRIME)
        steps = steps.withColumn("__h", _pairs("__h", step, lambda a, b: (a * F.lit(shift) + b) % F.lit(PRIME)))
        step *= 2
    steps = steps.withColumn("__h", F.transform(F.coalesce("__short", "__h"), lambda h, i: F.shiftleft(h, 32) + F.lit(LAST) - i))
    steps = steps.withColumn("__short", F.when(
        F.size("__h") < WINDOW, F.array_compact(F.array(F.array_min("__h")))))
    step = 1
    while step < WINDOW:
        steps = steps.withColumn("__h", _pairs("__h", step, lambda a, b: F.least(a, b)))
        step *= 2
    return steps.withColumn(selected, F.coalesce("__short", F.array_distinct("__h"))).drop("__h", "__short")


def hashes(selected: str | Column) -> Column:
    return F.array_distinct(F.transform(selected, lambda x: F.shiftright(x, 32)))


def positions(selected: str | Column) -> Column:
    """Word positions of the kept hashes, counted from 0."""
    return F.transform(selected, lambda x: F.lit(LAST) - x.bitwiseAND(F.lit(2**32 - 1)))


def printed(selected: str | Column) -> Column:
    """A fingerprint as text: 8 hex digits for each kept hash and one for its distance from the kept hash before it.

    Every window keeps a hash, so no distance exceeds ``WINDOW``.
    """
    def one(x: Column, i: Column) -> Column:
        before = F.when(i == 0, F.lit(LAST).cast("long")).otherwise(F.element_at(selected, F.greatest(i, F.lit(1))))
        gap = (before - x).bitwiseAND(F.lit(2**32 - 1))
        return F.concat(F.lpad(F.hex(F.shiftright(x, 32)), 8, "0"), F.hex(gap))
    return F.array_join(F.transform(selected, one), "")


def likeness(a: str, b: str) -> Column:
    """Shared hashes of two hash sets over all their hashes; 1 if both are empty."""
    shared = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def place_by_id(docs: DataFrame, chunks: int) -> Column:
    """A chunk number that never falls as ``doc_id`` rises, for chunks of about equal numbers of rows.

    Quantiles cut the ids into at most ``SLICES`` slices and each slice into
    chunks of equal width, so gaps, outliers and hashed ids do no harm.  Rows
    without id get negative numbers.
    """
    slices = min(chunks, SLICES)
    per = -(-chunks // slices)
    *lows, high = docs.agg(F.percentile_approx(
        F.col("doc_id").cast("long"), [i / slices for i in range(slices + 1)])).first()[0] or [0, 0]
    lows = sorted(set(lows))
    widths = [float(max(1, b - a)) for a, b in zip(lows, [*lows[1:], high])]
    at = F.greatest(F.lit(1), F.size(F.filter(F.lit(lows), lambda low: low <= F.col("doc_id"))))
    # Doubles can't overflow, and rounding keeps their order.
    share = (F.col("doc_id").cast("double") - F.element_at(F.lit(lows), at).cast("double")) / F.element_at(F.lit(widths), at)
    within = F.greatest(F.lit(0), F.least(F.lit(per - 1), F.floor(share * per)))
    return F.when(F.col("doc_id").isNull(), -1 - F.pmod(F.xxhash64("text"), F.lit(chunks))).otherwise(
        (at - 1) * per + within).cast("long")


def bucket(docs: DataFrame, rows: int) -> Column:
    """Bucket of neighbouring ids, about ``rows`` of them, however far apart the ids are; rows without id come first."""
    return F.when(F.col("doc_id").isNull(), F.lit(-1).cast("long")).otherwise(place_by_id(docs, max(1, ceil(docs.count() / rows))))


def with_next(docs: DataFrame, columns: list[str], rows_per_bucket: int = 1024) -> DataFrame:
    """Each row with ``next``: a struct of ``columns`` of the row that follows by ``doc_id``.

    The last row is followed by the first.  Rows with equal ids follow each
    other by text, rows without id come first.  Only buckets of neighbouring
    ids are sorted in one task; a bucket's last row takes the first row of the
    next bucket that has any.
    """
    row = F.struct(*columns)
    order = Window.partitionBy("__b").orderBy("doc_id", "text")
    placed = docs.withColumn("__b", bucket(docs, rows_per_bucket)).withColumn("__next", F.lead(row).over(order)).withColumn(
        "__at", F.row_number().over(order))
    heads = placed.where("__at = 1").select("__b", row.alias("__head"))
    overall = Window.orderBy("__b")
    before = heads.select("__b").withColumn("__to", F.lag("__b").over(overall)).withColumn(
        "__to", F.coalesce("__to", F.max("__b").over(overall.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    heads = heads.join(before, "__b").select(F.col("__to").alias("__b"), "__head")
    return placed.join(heads, "__b").withColumn(
        "next", F.when(F.col("__next").isNull(), F.col("__head")).otherwise(F.col("__next"))).drop(
        "__b", "__at", "__next", "__head")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edit of it, and how alike they are.

    The edit replaces the second half of the text by as many characters from
    the start of the next document, or all it has.  ``near_edited`` and
    ``near_next`` compare the text's fingerprint with those of the edited text
    and of the next document.  Null texts count as empty; other columns are
    ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Only texts move between tasks: fingerprints compress worse than the texts they are computed from.
    both = with_next(texts, ["text"]).withColumn("following", F.col("next.text"))
    both = with_selected(with_selected(both, "text", "selected"), "following", "next_selected")
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = both.select(
        "doc_id", n.cast("long").alias("n_chars"), "selected", "next_selected",
        F.concat(F.substring("text", F.lit(1), n - half), F.substring("following", F.lit(1), half)).alias("edited"))
    done = with_selected(edited, "edited", "edited_selected")
    done = done.withColumns({"own": hashes("selected"), "changed": hashes("edited_selected"),
                             "following": hashes("next_selected")})
    return done.select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        printed("selected").alias("fingerprint"), printed("edited_selected").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "following").alias("near_next"))
