"""How filters overlap: what each removes alone, in every order of application, and on average.

Filters play a removal game: a coalition's value is the number of documents that at least one of its
filters would remove. All documents are counted once, by the set of filters they fail; from these few
counts follow the values of all coalitions. What a step removes is the difference between two of
them. A filter's Shapley value, its removals averaged over all orders, is the game's potential minus
the potential of the game without that filter, where the potential of a coalition is its value plus
the potentials of all coalitions with one filter less, divided by its size.

Potentials are kept as whole numbers, multiplied by the factorial of the coalition's size.

Defined results: null text counts as empty; a null part as empty text; documents without a label
count as neither good nor toxic, and a document with several labels as what any of them says. Rows
that repeat both identifier and text are no copies of each other. Without documents there is no part.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.exact_copies import WHITE
from shelfspark.llm.texts import documents, saved
from shelfspark.tables import read_table

LEAST_WORDS = 200
LEAST_DISTINCT = 50  # percent of the words
MOST_CAPITALS = 3  # percent of the characters
MARKS = "[#$%&*|]"


def text_failures(text: Column) -> dict[str, Column]:
    """Filters on a text alone: too short, repetitive, shouting, or with marks of code and tables."""
    words = F.filter(F.split(text, WHITE), lambda w: w != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < LEAST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * F.size(words),
        "C": 100 * capitals > MOST_CAPITALS * F.length(text),
        "D": text.rlike(MARKS),
    }


def failed_filters(docs: DataFrame, part: Column) -> DataFrame:
    """(doc_id, part, failed) per document; ``failed`` has one bit per filter, the last for copies of earlier texts.

    Which text comes first is found by a digest and joined by identifier too, so no group of copies meets in one task.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(F.col("content")).values())]
    rows = saved(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(part.cast("string"), F.lit("")).alias("part"), text.alias("content"))
        .select("doc_id", "part", sum(bits, F.lit(0)).alias("failed"), F.unhex(F.sha2("content", 256)).alias("digest"))
    )
    first = rows.groupBy(F.col("digest").alias("first_digest")).agg(F.min("doc_id").alias("first_id"))
    earliest = (F.col("digest") == F.col("first_digest")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    copy = F.when(F.col("first_digest").isNull(), 1 << len(bits)).otherwise(0)
    return rows.join(first, earliest, "left").select("doc_id", "part", (F.col("failed") + copy).alias("failed"))


def coalition_values(counts: DataFrame, filters: int) -> DataFrame:
    """Per part: ``n`` documents and, for each measure, an array with the value of every coalition by its bits."""

    def values(measure: str) -> Column:
        return F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(F.lit(s)) != 0, F.col(measure)).otherwise(0)) for s in range(1 << filters)])

    single = [F.sum(F.when(F.col("failed") == 1 << i, F.col("n")).otherwise(0)) for i in range(filters)]
    return counts.groupBy("part").agg(
        F.sum("n").alias("n"), values("n").alias("removed"), values("good").alias("good"), values("toxic").alias("toxic"), F.array(*single).alias("unique")
    )


def with_shapley(values: DataFrame, filters: int) -> DataFrame:
    """Add ``shapley``: per filter, its removals summed over all orders, from the potentials of all coalitions."""
    potential = {0: F.lit(0)}
    named = values
    for size in range(1, filters + 1):
        level = {}
        for s in (s for s in range(1 << filters) if s.bit_count() == size):
            smaller = sum((potential[s ^ 1 << i] for i in range(filters) if s >> i & 1), F.lit(0))
            level[f"_potential_{s}"] = factorial(size - 1) * F.col("removed")[s] + smaller
        named = named.withColumns(level)
        potential |= {int(name.rsplit("_", 1)[1]): F.col(name) for name in level}
    everyone = (1 << filters) - 1
    shapley = F.array(*[potential[everyone] - filters * potential[everyone ^ 1 << i] for i in range(filters)])
    return named.select(*values.columns, shapley.alias("shapley"))


def filter_audit(failures: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters and step.

    ``failures`` has part, failed (bits in the order of ``names``, one letter per filter), good and toxic (0 or 1).
    """
    filters = len(names)
    counts = failures.groupBy("part", "failed").agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    parts = with_shapley(coalition_values(counts, filters), filters)
    orders = F.array(*[F.lit("".join(order)) for order in permutations(names)])
    steps = parts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(filters))))

    def coalition(length: Column) -> Column:
        """Bits of the filters applied in the first steps of an order."""
        applied = F.substring(F.col("filter_order"), F.lit(1), length)
        return sum((F.when(applied.contains(name), 1 << i).otherwise(0) for i, name in enumerate(names)), F.lit(0))

    own = F.instr(F.lit(names), F.substring(F.col("filter_order"), F.col("step"), F.lit(1))) - 1
    before, after = coalition(F.col("step") - 1), coalition(F.col("step"))
    staged = steps.withColumns({"before": before, "after": after, "alone": after - before, "own": own})

    def lost(measure: str) -> Column:
        return F.col(measure)[F.col("after")] - F.col(measure)[F.col("before")]

    return staged.select(
        "part",
        "filter_order",
        F.col("step").cast("int").alias("step"),
        (F.col("n") - F.col("removed")[F.col("after")]).alias("kept"),
        lost("removed").alias("removed"),
        (F.col("removed")[F.col("alone")] - lost("removed")).alias("redundant"),
        F.col("unique")[F.col("own")].alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        F.col("shapley")[F.col("own")].alias("shapley"),
    )


def audit_documents(docs: DataFrame, labels: DataFrame, part: Column) -> DataFrame:
    """Audit of the text filters and the removal of copies, with the good and toxic documents they cost."""
    marked = (
        labels.where(F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").cast("bigint").alias("labelled_id"))
        .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    )
    failed = failed_filters(docs, part)
    labelled = failed.join(marked, failed["doc_id"] == marked["labelled_id"], "left").select(
        "part", "failed", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")
    )
    return filter_audit(labelled, "ABCDE")


def query_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove in every language and order: short, repetitive, shouting and marked texts, and copies."""
    return audit_documents(documents(spark, root), read_table(spark, root, "labels"), F.col("lang"))
