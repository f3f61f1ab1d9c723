"""Filter interaction audit: what each filter removes in every order of filters.

Applying filters in some order walks through the lattice of their subsets, from
none to all. A state is the set of filters applied so far; an edge applies one
more. How many documents an edge removes depends on its state alone, not on the
order inside it, so 5 filters have 80 edges where their 120 orders have 600
steps. The orders that reach a state and those that leave it are counted forwards
and backwards over the lattice; their product says how many orders use an edge,
and the edges' removals weighted by it add up to a filter's Shapley value. The
steps of each order are read from the same edges.

Documents come in as counts by the set of filters they fail, so all of this works
on small tables, whatever the size of the corpus.

Defined cases: a null text is empty; a null part is the part ``""``; a document
without a doc_id never counts as a copy, nor do rows that repeat one doc_id; of
labels that repeat a doc_id any 1 counts; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.storage import stored

#: Filters on a text alone, by what fails them; ``words`` are its words.
TEXT_FILTERS = {
    "A": "size(words) < 100",
    "B": "100 * size(array_distinct(words)) < 80 * size(words)",
    "C": "100 * (length(text) - length(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', ''))) > 10 * length(text)",
    "D": "translate(text, '#$%&*|', '') <> text",
}
#: Fails if a document with a smaller doc_id has the same text.
COPY_FILTER = "E"
FILTERS = "".join(TEXT_FILTERS) + COPY_FILTER

#: Orders are listed one by one, and there are 40,320 of eight filters.
MOST_FILTERS = 8


def failed_filters(spark: SparkSession, docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Counts of ``docs`` by ``part`` and ``failed``, a number with bit i set if
    they fail filter i of FILTERS: ``n`` and, of these, ``good`` and ``toxic``."""
    texts = docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("words", F.expr(r"regexp_extract_all(text, '[^\\x20\\x09-\\x0D]+', 0)"))
    bits = " + ".join(f"if({rule}, {1 << i}, 0)" for i, rule in enumerate(TEXT_FILTERS.values()))
    digest = F.unhex(F.md5("text")).alias("digest")
    judged = stored(spark, texts.select("doc_id", "part", digest, F.expr(bits).alias("failed")), "audit-documents")

    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)).alias("good"),
        F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic"),
    )
    # Rows without a doc_id have no labels; joined, they would meet in one task.
    labelled = judged.where("doc_id is not null").join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    nameless = judged.where("doc_id is null").withColumns({"good": F.lit(0), "toxic": F.lit(0)})

    # Copies are summed up before they meet: a text has one row for each kind of document.
    kind = ["digest", "part", "failed", "good", "toxic"]
    by_doc = labelled.unionByName(nameless).groupBy(*kind, "doc_id").agg(F.count("*").alias("n"))
    by_text = by_doc.groupBy(*kind).agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("least"), F.min_by("n", "doc_id").alias("n_least"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("nameless"),
    )
    first = F.min("least").over(Window.partitionBy("digest"))
    originals = F.col("nameless") + F.when(F.col("least") == first, F.col("n_least")).otherwise(0)
    split = by_text.withColumn("originals", originals).select("part", "good", "toxic", F.expr(f"""inline(array(
        struct(failed, originals as n),
        struct(failed + {1 << len(TEXT_FILTERS)} as failed, n - originals as n)))"""))
    counts = split.where("n > 0").groupBy("part", "failed")
    return counts.agg(F.sum("n").alias("n"), *(F.sum(F.col(c) * F.col("n")).alias(c) for c in ("good", "toxic")))


def orders_through(n: int) -> tuple[list[int], list[int]]:
    """For every set of ``n`` filters, as bits: in how many orders its filters
    can have been applied, and in how many those left can follow."""
    reach, leave = [1] + [0] * ((1 << n) - 1), [0] * ((1 << n) - 1) + [1]
    for state in range(1, 1 << n):
        reach[state] = sum(reach[state ^ 1 << f] for f in range(n) if state >> f & 1)
    for state in reversed(range((1 << n) - 1)):
        leave[state] = sum(leave[state | 1 << f] for f in range(n) if not state >> f & 1)
    return reach, leave


def audit_orders(spark: SparkSession, counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, ``filter_order`` and ``step`` (from 1): documents
    ``kept`` after it, ``removed`` by it, ``redundant`` (failing its filter, but
    removed before), ``unique_fails`` (failing no other filter), ``good_lost``
    and ``toxic_lost`` of those removed, and ``shapley``, what its filter removes
    summed over all orders.

    ``counts`` has part, failed, n, good and toxic; ``filters`` one letter each."""
    size = len(filters)
    if size > MOST_FILTERS:
        raise ValueError(f"{size} filters have too many orders to list; {MOST_FILTERS} are possible")
    reach, leave = orders_through(size)
    ways = [F.array(*(F.lit(x).cast("long") for x in xs)) for xs in (reach, leave)]

    edges = counts.withColumn("state", F.explode(F.sequence(F.lit(0), F.lit((1 << size) - 1)))).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("filter")
    ).withColumn("bit", F.expr("shiftleft(1, filter)")).where("state & bit = 0")

    def total(condition: str, of: str = "n") -> F.Column:
        return F.sum(F.expr(f"if({condition}, {of}, 0L)"))

    here = "failed & bit <> 0 and failed & state = 0"
    edges = edges.groupBy("part", "state", "filter", "bit").agg(
        total("failed & (state | bit) = 0").alias("kept"), total(here).alias("removed"),
        total("failed & bit <> 0 and failed & state <> 0").alias("redundant"), total("failed = bit").alias("unique_fails"),
        total(here, "good").alias("good_lost"), total(here, "toxic").alias("toxic_lost"),
    )
    uses = F.get(ways[0], F.col("state")) * F.get(ways[1], F.expr("state | bit"))
    edges = edges.withColumn("shapley", F.sum(uses * F.col("removed")).over(Window.partitionBy("part", "filter")))

    steps = [
        ("".join(filters[f] for f in order), step, sum(1 << f for f in order[: step - 1]), order[step - 1])
        for order in permutations(range(size)) for step in range(1, size + 1)
    ]
    steps = spark.createDataFrame(steps, "filter_order string, step int, state int, filter int")
    return steps.join(edges, ["state", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
