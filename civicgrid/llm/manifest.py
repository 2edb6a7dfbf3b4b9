"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf.  The leaves of a source, in order of their ids, hang in
threes below parent digests up to one subroot, and the subroots of all sources
likewise below the root.  The built levels are stored as node rows linked to
their parents; each link spans ``SPAN`` levels and carries the digests beside
the way up.  A recursive query then climbs from link to link to the root.  It
folds a leaf's digest with those beside it and appends them to the proof, so
a leaf that was tampered with arrives at another root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from civicgrid.operators.ordering import number_rows
from civicgrid.session import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN, SPAN = 3, 3
#: Nodes below one link.
BUNDLE = FAN ** SPAN
LINKS = "node string, parent string, beside array<struct<before: string, after: string, top: boolean>>"
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = """
WITH RECURSIVE climb (start, at, folded, proof) AS (
  SELECT node, node, leaves, '' FROM {starts}
  UNION ALL
  SELECT c.start, l.parent,
         transform(c.folded, leaf -> aggregate(l.beside, leaf, (digest, b) ->
           if(b.top, digest, sha2(concat(b.before, digest, b.after), 256)))),
         concat(c.proof, array_join(transform(l.beside, b -> concat(b.before, b.after)), ''))
  FROM climb c JOIN {links} l ON c.at = l.node
)
SELECT start, folded, proof FROM climb WHERE at = {root}
"""


def leaf(text: Column) -> Column:
    """Digest of a row with this text: length and value of each of ``FIELDS``, ``-`` for a null."""
    values = [text if name == "text" else F.col(name).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def _bundles(nodes: DataFrame) -> DataFrame:
    """Neighbouring nodes of each tree brought together, with the digests of ``SPAN`` levels above them.

    ``nodes`` has ``tree``, ``at`` (from 0), ``size`` (nodes of the tree on
    this level), ``digest`` and further columns that stay with their node in
    ``members``.  ``level0`` has the members' digests, the last level has one.
    """
    rest = [c for c in nodes.columns if c not in ("tree", "size", "at")]
    runs = nodes.groupBy("tree", "size", F.floor(F.col("at") / BUNDLE).cast("long").alias("up")).agg(
        F.array_sort(F.collect_list(F.struct("at", *rest))).alias("members"))
    runs = runs.withColumn("level0", F.col("members.digest"))
    for k in range(SPAN):
        level = F.col(f"level{k}")
        runs = runs.withColumn(f"level{k + 1}", F.when(_ends(k), level).otherwise(_parents(level)))
    return runs


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / FAN).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(level, i * FAN + 1, F.lit(FAN)), ""), 256))


def _ends(k: int) -> Column:
    """Whether the tree has no level above level ``k`` of this bundle."""
    return (F.col("size") <= BUNDLE) & (F.size(f"level{k}") == 1)


def _beside(place: Column) -> Column:
    """The digests before and after the way from a bundle's ``place``-th node (from 0) to its top, level by level."""
    steps = []
    for k in range(SPAN):
        at = F.floor(place / FAN ** k).cast("int")
        within, level = at % FAN, F.col(f"level{k}")
        steps.append(F.struct(
            F.array_join(F.slice(level, at - within + 1, within), "").alias("before"),
            F.array_join(F.slice(level, at + 2, F.lit(FAN - 1) - within), "").alias("after"), _ends(k).alias("top")))
    return F.array(*steps)


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Links of all levels above ``nodes``, and the node that each tree ends in.

    ``nodes`` has ``node`` (its name), ``tree``, ``at``, ``size`` and ``digest``.
    """
    links, tops, left = [], nodes.where("size = 1"), nodes.where("size > 1")
    while left.take(1):
        parent = F.concat_ws("/", F.col("tree").cast("string"), F.lit(str(len(links) + 1)), F.col("up").cast("string"))
        runs = materialize(_bundles(left).withColumn("parent", parent), "nodes")
        links.append(runs.select("*", F.posexplode("members").alias("place", "member")).select(
            F.col("member.node").alias("node"), "parent", _beside(F.col("place")).alias("beside")))
        above = runs.select(F.col("parent").alias("node"), "tree", F.col("up").alias("at"),
                            F.ceil(F.col("size") / BUNDLE).cast("long").alias("size"), F.col(f"level{SPAN}")[0].alias("digest"))
        tops, left = tops.unionByName(above.where("size = 1")), above.where("size > 1")
    return links, tops


def _climb(starts: DataFrame, links: DataFrame, root: str) -> DataFrame:
    """``(start, folded, proof)``: each start node's leaves folded up to the root, and the digests passed on the way."""
    spark: SparkSession = starts.sparkSession
    before = spark.conf.get(_ROW_LIMIT, None)
    spark.conf.set(_ROW_LIMIT, "-1")
    try:
        return materialize(spark.sql(CLIMB, starts=starts, links=links, root=root), "climb")
    finally:
        if before is None:
            spark.conf.unset(_ROW_LIMIT)
        else:
            spark.conf.set(_ROW_LIMIT, before)


def verify(docs: DataFrame, found: Column) -> DataFrame:
    """A Merkle proof for every row of ``docs``, and whether the text ``found`` now still passes it.

    ``docs`` has ``FIELDS``; other columns don't count.  Each row gets ``doc_id``, ``leaf``, its source's
    ``subroot``, the ``root``, ``proof`` (the digests beside its way to the
    root, joined), ``folded_root`` (what the row with the text ``found`` leads
    to) and ``verified``.  Nulls count as such, apart from empty values; a null
    source comes first and a null id before all others of its source.  Repeated
    rows are leaves of their own.  An empty table gives no rows.
    """
    leaves = number_rows(docs.select("doc_id", "source", leaf(F.col("text")).alias("digest"), leaf(found).alias("now")),
                         ["source", "doc_id", "digest", "now"])
    sources = leaves.groupBy("source").agg(F.min("row_no").alias("first"), F.count(F.lit(1)).alias("size"))
    sources = materialize(number_rows(sources, ["source"], "tree").withColumnRenamed("source", "of"), "sources")
    placed = leaves.join(sources, F.col("source").eqNullSafe(F.col("of"))).select(
        "tree", "size", (F.col("row_no") - F.col("first")).alias("at"), "doc_id", "digest", "now")
    bundles = materialize(_bundles(placed).withColumn("node", F.concat_ws("/", F.col("tree").cast("string"), F.lit("0"), F.col("up").cast("string"))),
                          "leaves")

    links, subroots = _grow(bundles.select("node", "tree", F.col("up").alias("at"), F.ceil(F.col("size") / BUNDLE).cast("long").alias("size"),
                                           F.col(f"level{SPAN}")[0].alias("digest")))
    subroots = materialize(subroots, "subroots")
    count = subroots.count()
    more, top = _grow(subroots.select("node", F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("at"),
                                      F.lit(count).cast("long").alias("size"), "digest"))
    root = top.first() or {"node": "", "digest": ""}
    none = docs.sparkSession.createDataFrame([], LINKS)
    links = reduce(DataFrame.unionByName, [*links, *more], none)

    fold = F.transform("members", lambda m, i: F.aggregate(_beside(i), m["now"], lambda digest, b: F.when(b["top"], digest).otherwise(
        F.sha2(F.concat(b["before"], digest, b["after"]), 256))))
    climbed = _climb(bundles.select("node", fold.alias("leaves")), links, root["node"])
    rows = (bundles.join(climbed, F.col("node") == F.col("start"))
            .join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
            .select("*", F.posexplode("members").alias("place", "member")))
    lower = F.array_join(F.transform(_beside(F.col("place")), lambda b: F.concat(b["before"], b["after"])), "")
    folded = F.element_at("folded", F.col("place") + 1)
    return rows.select("member.doc_id", F.col("member.digest").alias("leaf"), "subroot", F.lit(root["digest"]).alias("root"),
                       F.concat(lower, "proof").alias("proof"), folded.alias("folded_root"),
                       (folded == root["digest"]).alias("verified"))
