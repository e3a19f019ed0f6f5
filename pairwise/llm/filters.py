"""How document filters interact: what each removes in every order of applying them.

A document fails some of the filters; which ones is its mask. In a given order
the first filter of the mask removes it. Orders are numbered by their Lehmer
rank, their place in lexicographic order, so all orders that begin alike are
neighbours. A document is removed at step ``s`` by filter ``f`` in exactly
those orders that begin with ``s - 1`` filters it passes and then ``f``: one
interval of ranks for each such beginning.

So no order is ever played through. Each mask's number of documents is added
where an interval begins and taken off where it ends, and a running sum over
the ranks gives the totals of all orders. Only counts per mask are needed from
the documents, and they are small whatever the corpus.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
#: Runs of white space between words: space and U+0009 to U+000D.
_BETWEEN_WORDS = "[ \\t\\n\\u000B\\f\\r]+"
#: What an interval of orders adds up.
EFFECTS = ("removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def _failures(text: Column) -> list[Column]:
    """Whether a text fails each of the filters A to D."""
    words = F.filter(F.split(text, _BETWEEN_WORDS), lambda w: w != "")
    n = F.size(words)
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [
        n < 200,
        F.lit(100) * F.size(F.array_distinct(words)) < F.lit(50) * n,
        F.lit(100) * capitals > F.lit(2) * F.length(text),
        text.rlike("[#$%&*|]"),
    ]


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, mask, docs, good, toxic)``: documents per source and set of failed filters.

    Bit k of ``mask`` is set for documents that fail filter k:

    * A: under 200 words; B: fewer than half of the words are distinct;
    * C: over 2% of the characters are capital letters A to Z; D: one of ``#$%&*|``;
    * E: a copy of a document with a smaller id.

    ``good`` and ``toxic`` count the documents with quality or toxic label 1. A
    null text is empty, a null source an empty string; a null id is larger than
    any other. Of rows that repeat one id and text, one counts as the first and
    the others as its copies. Labels that repeat an id count once.

    Copies share their text and so all other filters. They are counted per text,
    and the first document of each text is taken off; no document has to be
    joined with its copies, however many there are.
    """
    text = F.coalesce("text", F.lit(""))
    bits = [F.when(fails, F.lit(1 << k)).otherwise(F.lit(0)) for k, fails in enumerate(_failures(text))]
    judged = docs.select(
        "doc_id",
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        sum(bits[1:], bits[0]).alias("mask"),
    )
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    judged = judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    kind = ["part", "good", "toxic"]
    copies = judged.groupBy("digest", "mask", *kind).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id")).alias("first")
    )
    firsts = copies.groupBy("digest", "mask").agg(F.min(F.struct("first", *kind)).alias("of"), F.sum("n").alias("n"))
    copy_bit = F.lit(1 << 4)
    rows = copies.select(*kind, (F.col("mask") + copy_bit).alias("mask"), "n").unionByName(
        firsts.select(
            *[F.col(f"of.{c}").alias(c) for c in kind],
            F.inline(F.array(F.struct((F.col("mask") + copy_bit).alias("mask"), F.lit(-1).cast("long").alias("n")),
                             F.struct(F.col("mask").alias("mask"), F.lit(1).cast("long").alias("n")))),
        )
    )
    n = F.col("n")
    return rows.groupBy("part", "mask").agg(
        F.sum(n).alias("docs"), F.sum(n * F.col("good")).alias("good"), F.sum(n * F.col("toxic")).alias("toxic")
    )


def order_intervals() -> list[tuple[int, int, int, int, list[bool]]]:
    """``(mask, step, begin, end, (removed, redundant, unique))``: what happens at a step, by ranks of orders.

    One row for every mask and every beginning of an order whose last filter is
    in the mask; ``begin`` to ``end`` are the ranks of the orders with it.
    """
    out = []
    for step in range(1, len(FILTERS) + 1):
        size = factorial(len(FILTERS) - step)
        for place, beginning in enumerate(permutations(range(len(FILTERS)), step)):
            for mask in range(1, 1 << len(FILTERS)):
                *earlier, last = (mask >> f & 1 for f in beginning)
                if last:
                    is_first = not any(earlier)
                    unique = mask == 1 << beginning[-1]
                    out.append((mask, step, place * size, (place + 1) * size, [is_first, not is_first, unique]))
    return out


def audit_filters(counts: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, per part; see :func:`failure_counts`.

    Returns one row per ``part``, ``filter_order`` and ``step``, zeros included:
    ``kept``, ``removed``, ``redundant`` (fails here, removed earlier),
    ``unique_fails`` (fails no other filter), ``good_lost``, ``toxic_lost`` and
    ``shapley``, the removals of the step's filter added up over all orders.
    """
    spark = counts.sparkSession
    schema = "mask int, step int, begin int, end int, holds array<boolean>"
    intervals = F.broadcast(spark.createDataFrame(order_intervals(), schema))
    docs = F.col("docs")
    holds = [F.col("holds")[k].cast("long") for k in range(3)]
    amounts = [docs * holds[0], docs * holds[1], docs * holds[2], F.col("good") * holds[0], F.col("toxic") * holds[0]]

    def change(at: str, sign: int) -> Column:
        return F.struct(F.col(at).alias("rank"), *[(F.lit(sign) * a).alias(e) for a, e in zip(amounts, EFFECTS)])

    changes = counts.join(intervals, "mask").select("part", "step", F.inline(F.array(change("begin", 1), change("end", -1))))
    n_orders = factorial(len(FILTERS))
    parts = counts.groupBy("part").agg(F.sum("docs").alias("all_docs"))
    # A row of zeros for every rank and step, so that none is missing.
    steps = parts.select("part", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    zeros = steps.select(
        "part", "step", F.explode(F.sequence(F.lit(0), F.lit(n_orders - 1))).alias("rank"), *[F.lit(0).cast("long").alias(e) for e in EFFECTS]
    )
    by_rank = changes.filter(F.col("rank") < n_orders).unionByName(zeros).groupBy("part", "step", "rank")
    totals = by_rank.agg(*[F.sum(e).alias(e) for e in EFFECTS])
    upto = Window.partitionBy("part", "step").orderBy("rank")
    running = totals.select("part", "step", "rank", *[F.sum(e).over(upto).alias(e) for e in EFFECTS])
    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    named = running.withColumn("filter_order", orders[F.col("rank")]).join(parts, "part")
    filter_here = F.substring("filter_order", F.col("step"), F.lit(1))
    so_far = Window.partitionBy("part", "rank").orderBy("step")
    return named.select(
        "part",
        "filter_order",
        "step",
        (F.col("all_docs") - F.sum("removed").over(so_far)).alias("kept"),
        *EFFECTS,
        F.sum("removed").over(Window.partitionBy("part", filter_here)).alias("shapley"),
    )
