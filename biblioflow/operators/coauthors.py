"""Co-author pairs and edges.

A paper with ``m`` distinct names yields ``m (m - 1) / 2`` unordered pairs.
Pairs are generated as two streaming ``explode`` steps over the sorted
distinct names, so a paper with hundreds of authors never materialises its
pair list as one value, and nothing is capped.  The names of a longer list are
cut into blocks, and each pair of blocks goes to a task of its own.  Everything
downstream is keyed on the unordered pair, which halves the shuffle compared with
directed edges; directed edges are produced by mirroring at the very end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioflow.functions.columns import distinct_names
from biblioflow.session import materialize


def with_names(df: DataFrame, keep: list[str] | tuple[str, ...]) -> DataFrame:
    """``(*keep, names)``: the sorted distinct non-null names of each paper."""
    return df.select(*keep, distinct_names("authors").alias("names"))


# Names that one task pairs with each other at most; no ordinary paper lists so many.
BLOCK_NAMES = 1_000


def _later_in_long_lists(named: DataFrame, keep: list[str] | tuple[str, ...]) -> DataFrame:
    """``later_names`` of papers with more than ``BLOCK_NAMES`` names, one pair of blocks per row until they are dealt out."""
    last, step = F.size("names"), F.lit(BLOCK_NAMES)
    starts = named.select(*keep, "names", F.explode(F.sequence(F.lit(1), last, step)).alias("_i"))
    blocks = starts.select("*", F.explode(F.sequence("_i", last, step)).alias("_j")).select(
        *keep, "_i", "_j", F.slice("names", F.col("_i"), step).alias("_a"), F.slice("names", F.col("_j"), step).alias("_b")
    )
    # A stated number, because adaptive execution would put so few rows back into one task.
    tasks = int(named.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = blocks.repartition(tasks, "_i", "_j", F.col("_a")[0])
    firsts = dealt.select(*keep, "_i", "_j", "_b", F.posexplode("_a").alias("_at", "author_a"))
    after = F.when(F.col("_i") == F.col("_j"), F.slice("_b", F.col("_at") + 2, step)).otherwise(F.col("_b"))
    return firsts.select(*keep, "author_a", after.alias("later"))


def later_names(df: DataFrame, keep: list[str] | tuple[str, ...] = (), only: Column | None = None) -> DataFrame:
    """``(*keep, author_a, later)``: each name of a paper with the names after it there, in one or more lists.

    Papers with fewer than two distinct names are filtered before exploding.  Of
    the papers, ``only`` those count; long lists are looked for first, so that
    it is worked out once for nearly all papers.
    """
    only = F.lit(True) if only is None else only
    named = with_names(df.where(only), keep).where(F.size("names").between(2, BLOCK_NAMES))
    firsts = named.select(*keep, "names", F.posexplode("names").alias("_i", "author_a"))
    short = firsts.select(*keep, "author_a", F.slice("names", F.col("_i") + 2, F.size("names")).alias("later"))
    long = with_names(df.where((F.size("authors") > BLOCK_NAMES) & only), keep).where(F.size("names") > BLOCK_NAMES)
    return short.unionByName(_later_in_long_lists(long, keep))


def unordered_pairs(df: DataFrame, keep: list[str] | tuple[str, ...] = (), only: Column | None = None) -> DataFrame:
    """``(*keep, author_a, author_b)`` with ``author_a < author_b`` per paper."""
    return later_names(df, keep, only).select(*keep, "author_a", F.explode("later").alias("author_b"))


def mirrored(pairs: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Both directions of each unordered pair as ``(author, coauthor, *keep)``.

    Generated in one pass (an ``inline`` of the two orientations), so the
    pair plan below is computed once rather than once per union branch.
    """
    a, b = F.col("author_a"), F.col("author_b")
    both = F.array(
        F.struct(a.alias("author"), b.alias("coauthor")), F.struct(b.alias("author"), a.alias("coauthor"))
    )
    return pairs.select(F.inline(both), *keep)


def distinct_links(papers: DataFrame, keep: list[str] | tuple[str, ...] = (), only: Column | None = None) -> DataFrame:
    """Distinct unordered links ``(author_a, author_b, *keep)`` over all papers.

    Lists are dealt out by their first name before they become pairs, so that it is
    moved once for each list, and a name's links are counted where they lie.
    """
    lists = later_names(papers, keep, only).where(F.size("later") > 0).repartition("author_a", *keep)
    return lists.select("author_a", F.explode("later").alias("author_b"), *keep).distinct()


def spanning_links(papers: DataFrame) -> DataFrame:
    """Distinct links ``(author_a, author_b)`` of each paper's smallest name with its others.

    They connect the same names as all links do, with one link fewer than names on a paper.
    """
    named = with_names(papers, []).where(F.size("names") > 1)
    return named.select(F.col("names")[0].alias("author_a"), F.explode(F.slice("names", 2, F.size("names"))).alias("author_b")).distinct()


def numbered_papers(papers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(author, id)`` of every name that shares a paper, and the shared papers with numbers for names, as ``(authors)``.

    Numbers run from 0, those of names with few fellow authors first.  Links between
    them take a fraction of the room that links between names take.
    """
    paper = F.monotonically_increasing_id().alias("paper")
    shared = materialize(with_names(papers, []).where(F.size("names") > 1).select(paper, "names"), "shared_papers")
    entries = shared.select("paper", (F.size("names") - 1).alias("fellows"), F.explode("names").alias("author"))
    ordered = entries.groupBy("author").agg(F.sum("fellows").alias("fellows")).orderBy("fellows", "author")
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    placed = materialize(ordered.select("author", F.spark_partition_id().alias("part"), place.alias("place")), "placed_names")
    sizes = dict(placed.groupBy("part").count().collect())
    before = [sum(n for part, n in sizes.items() if part < k) for k in range(max(sizes, default=0) + 1)]
    number = (F.array(*map(F.lit, before))[F.col("part")] + F.col("place")).cast("int")
    names = placed.select("author", number.alias("id"))
    return names, entries.join(names, "author").groupBy("paper").agg(F.collect_list("id").alias("authors")).select("authors")


def decade_links(pubs: DataFrame) -> DataFrame:
    """Distinct unordered links per decade ``(author_a, author_b, decade)``."""
    return distinct_links(pubs, ["decade"], F.col("decade").isNotNull())


def degree(links: DataFrame, keep: list[str] | tuple[str, ...] = (), name: str = "n_collaborators") -> DataFrame:
    """Distinct neighbours per node of distinct unordered links: ``(author, *keep, name)``."""
    ends = mirrored(links, keep)
    return ends.groupBy("author", *keep).agg(F.count(F.lit(1)).alias(name))
