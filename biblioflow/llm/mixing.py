"""Mix sources to target weights by Pareto order sampling.

Sources share a word budget by weight.  Every document has an expected number of
copies, and is first taken as often as the whole part of it says.  What is left
is a sample: documents are ranked by random odds divided by the odds of the
remaining part, and the lowest ranks are taken until the words of the source's
target are reached.  The random numbers come from the document ids, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biblioflow.operators.lookup import broadcast_if_small
from biblioflow.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
# Documents ranked in one task; a source has as many ranges of ranks as it needs.
DOCS_PER_RANGE = 10_000


def _uniform(seed: int, *cols: str) -> Column:
    """A number strictly between 0 and 1 for each value of ``cols``."""
    bits = F.shiftrightunsigned(F.xxhash64(*cols, F.lit(seed)), 11)
    return (bits + F.lit(0.5)) / F.lit(float(2**53))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_copies: int) -> DataFrame:
    """``(source, source_size, n_docs, target)``: how many words each source gives.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``share`` of all words.  No target is above ``most_copies`` times its
    source; what that cuts off goes to the others by weight.
    """
    by_source = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs")
    )
    # These windows hold one row for each source.
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighed = by_source.withColumn(
        "_w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    ).withColumn("_cap", F.col("source_size") * F.lit(float(most_copies)))
    everything = Window.partitionBy()
    fullest_first = Window.orderBy(F.col("_cap") / F.col("_w"), F.asc_nulls_last("source"))
    before = fullest_first.rowsBetween(Window.unboundedPreceding, -1)
    here_on = fullest_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    return (
        # Words for a weight of 1 if exactly the sources before this one stop at their cap.
        weighed.withColumn("_rate", left / F.sum("_w").over(here_on))
        .withColumn("_rate", F.max(F.when(F.col("_rate") * F.col("_w") <= F.col("_cap"), F.col("_rate"))).over(everything))
        .select(
            "source",
            "source_size",
            "n_docs",
            F.least("_cap", F.coalesce(F.col("_rate") * F.col("_w"), F.col("_cap"))).alias("target"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most_copies: int = 2,
    seed: int = 20,
    odds: str | None = None,
) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, source, copies)`` for every document.

    ``size`` counts words (null text: 0), ``copies`` says how often the mix
    holds the document and ``taken`` the words that makes.  ``odds`` may name a
    column that expected copies within a source are in proportion to (not
    negative; default and null: 1); without it they are equal.  Rows that repeat a ``doc_id``
    count each for themselves; no documents give no rows.
    """
    liking = F.coalesce(F.col(odds).cast("double"), F.lit(1.0)) if odds else F.lit(1.0)
    sizes = materialize(
        docs.select(
            "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), liking.alias("_liking")
        ),
        "document_sizes",
    )
    sources = materialize(source_targets(sizes, weights, share, most_copies), "source_targets").select(
        F.col("source").alias("_source"), "source_size", "n_docs", "target"
    )
    liked = sizes.groupBy(F.col("source").alias("_from")).agg(F.sum(F.col("_liking") * F.col("size")).alias("_liked"))
    sources = sources.join(liked, F.col("_source").eqNullSafe(F.col("_from"))).drop("_from")
    expected = F.when(F.col("_liked") > 0, F.col("target") * F.col("_liking") / F.col("_liked")).otherwise(0.0)
    allotted = (
        sizes.join(broadcast_if_small(materialize(sources, "source_likings")), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_expected", expected)
        .withColumn("_whole", F.floor("_expected"))
        .withColumn("_chance", F.col("_expected") - F.col("_whole"))
    )
    given = allotted.groupBy(F.col("_source").alias("_giver")).agg(
        F.sum(F.col("_whole") * F.col("size")).alias("_given"), F.avg("_chance").alias("_mean")
    )
    u = _uniform(seed, "doc_id")
    # Random odds over inclusion odds, on a scale from 0 to 1. The source's mean chance keeps the
    # order and spreads the ranks.
    mean = F.when(F.col("_mean") > 0, F.col("_mean")).otherwise(0.5)
    late, soon = u * (1 - F.col("_chance")) * mean, (1 - u) * F.col("_chance") * (1 - mean)
    ranked = (
        allotted.join(broadcast_if_small(materialize(given, "whole_copies")), F.col("_source").eqNullSafe(F.col("_giver")))
        .withColumn("_rank", late / (late + soon))
        .withColumn("_range", F.floor(F.col("_rank") * F.ceil(F.col("n_docs") / DOCS_PER_RANGE)))
        .withColumn("_rest", F.col("target") - F.col("_given"))
    )
    words = ranked.groupBy("_source", "_range", "_rest").agg(F.sum("size").alias("_words"))
    upto = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (
        words.withColumn("_end", F.sum("_words").over(upto))
        .where((F.col("_end") >= F.col("_rest")) & (F.col("_end") - F.col("_words") < F.col("_rest")))
        .select(F.col("_source").alias("_of"), F.col("_range").alias("_cut"), (F.col("_end") - F.col("_words")).alias("_before"))
    )
    split = ranked.join(broadcast_if_small(materialize(cuts, "mixing_cuts")), F.col("_source").eqNullSafe(F.col("_of")), "left")
    at_cut = F.coalesce(F.col("_range") == F.col("_cut"), F.lit(False))
    whole_ranges = split.where(~at_cut).withColumn(
        "_more", (F.col("_rest") > 0) & (F.col("_cut").isNull() | (F.col("_range") < F.col("_cut")))
    )
    in_order = Window.partitionBy("_source").orderBy("_rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    cut_ranges = split.where(at_cut).withColumn(
        # The last document taken is the one that ends nearest to the target.
        "_more", F.col("_before") + F.sum("size").over(in_order) - F.col("size") / 2 <= F.col("_rest")
    )
    copies = F.col("_whole") + F.col("_more").cast("long")
    return whole_ranges.unionByName(cut_ranges).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
    )
