"""Iterative algorithms on the co-author graph, as DataFrame loops.

The graph is given as distinct unordered links ``(author_a, author_b)`` with
``author_a < author_b``.  Every algorithm is a loop of joins and
aggregations that Spark distributes; the driver only sees one scalar per
round (a convergence count).  Each round's state is checkpointed to the
session's checkpoint folder, which cuts the lineage so that a lost executor
recomputes one round, not the whole history.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biblioflow.operators.lookup import hot_keys, join_unique
from biblioflow.session import materialize

# Convergence is tested every CHECK_EVERY rounds: a test is a job of its own,
# and an extra round past a fixed point changes nothing.
CHECK_EVERY = 2


def _cut(df: DataFrame) -> DataFrame:
    return materialize(df, "graph_round")


def _kept_by(edges: DataFrame, end: str) -> DataFrame:
    """``edges`` dealt out by one end and kept that way, so that a round's join with them moves only its nodes."""
    # A stated number, because adaptive execution would otherwise merge partitions and deal the edges out again.
    return edges.repartition(int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")), end).persist()


def both_directions(links: DataFrame, cols: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """``(src, dst, *cols)`` for each link in both directions, in one pass over ``links``."""
    a, b = F.col("author_a"), F.col("author_b")
    both = F.array(F.struct(a.alias("src"), b.alias("dst")), F.struct(b.alias("src"), a.alias("dst")))
    return links.select(F.inline(both), *cols)


def node_degrees(links: DataFrame) -> DataFrame:
    """``(author, degree)`` for every node with at least one link."""
    return both_directions(links).groupBy(F.col("src").alias("author")).agg(F.count(F.lit(1)).alias("degree"))


# ---------------------------------------------------------------- connected components


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(author, component)``: the smallest name of each node's component.

    Each cycle has two rounds: every node takes the smallest label among
    itself and its neighbours, then the label that its label's own node has.
    Labels only decrease, and a cycle that changes none is the fixed point.
    Before long most nodes carry the label of the giant component, and a node with
    very many links is at one end of that many edges; both are joined apart from the
    rest (``join_unique``).
    """
    edges = _cut(both_directions(links))
    hubs = hot_keys(edges, "dst")
    labels = _cut(nodes.select("author", F.col("author").alias("label")))
    while True:
        near = join_unique(edges, labels.select(F.col("author").alias("dst"), "label"), "dst", hubs)
        offered = near.groupBy(F.col("src").alias("author")).agg(F.min("label").alias("offer"))
        spread = _cut(
            labels.join(offered, "author", "left").select(
                "author",
                F.least("label", F.coalesce("offer", "label")).alias("label"),
                (F.col("offer") < F.col("label")).alias("_lowered"),
            )
        )
        if spread.where("_lowered").isEmpty():
            return spread.select("author", F.col("label").alias("component"))
        own = spread.select(F.col("author").alias("label"), F.col("label").alias("_jump"))
        labels = _cut(join_unique(spread, own, "label").select("author", F.col("_jump").alias("label")))


# ---------------------------------------------------------------- breadth-first distance


def bfs_distances(links: DataFrame, source: DataFrame) -> DataFrame:
    """``(author, distance)`` of every node reachable from the one-row ``source``.

    Level-synchronous breadth-first search: each round expands the current
    frontier along the links and keeps the names not reached before.
    """
    edges = _kept_by(both_directions(links), "src")
    visited = _cut(source.select("author", F.lit(0).alias("distance")))
    frontier = visited
    for level in count(1):
        reached = frontier.join(edges, frontier["author"] == edges["src"]).select(
            F.col("dst").alias("author")
        ).distinct()
        fresh = _cut(reached.join(visited, "author", "left_anti").withColumn("distance", F.lit(level)))
        if fresh.limit(1).count() == 0:
            break
        visited = _cut(visited.unionByName(fresh))
        frontier = fresh
    edges.unpersist()
    return visited.withColumn("distance", F.col("distance").cast("int"))


# ---------------------------------------------------------------- PageRank


def weighted_pagerank(
    weighted_links: DataFrame,
    damping: float = 0.85,
    relative_error: float = 2e-5,
) -> DataFrame:
    """``(author, score)``: PageRank over undirected links weighted by ``weight``.

    ``score(v) = (1 - d) / N + d * sum_u score(u) * w(u, v) / W(u)`` with
    ``W(u)`` the total weight at ``u``.  Every node has a link, so there are
    no dangling nodes and the scores keep summing to 1.

    Stopping rule, with a proof-backed bound: on an undirected graph the
    error divided by ``W`` is averaged over neighbours by each step, so its
    largest value shrinks by ``d`` per round.  After a round that changed the
    scores by ``delta``, every error ``|e(v)|`` is at most ``W(v) * R`` with
    ``R = d / (1 - d) * max_u |delta(u)| / W(u)``; the loop stops once
    ``R / (min_v score(v) / W(v) - R)``, which bounds every score's relative
    error, is below ``relative_error``.  The walk starts from
    ``W(u) / sum W``, its stationary distribution without teleporting.

    Each round goes beyond the plain step, away from the round before, by the factors
    of Chebyshev's method.  They suit the real eigenvalues that undirected links have
    and need about a third of the rounds.  The stopping rule compares the plain step,
    which is also what is returned.
    """
    edges = both_directions(weighted_links, ["weight"])
    totals = edges.groupBy("src").agg(F.sum("weight").cast("double").alias("_total"))
    transitions = _kept_by(edges.join(totals, "src").select("src", "dst", (F.col("weight") / F.col("_total")).alias("p")), "src")
    n, grand_total = totals.agg(F.count(F.lit(1)), F.sum("_total")).first()
    if not n:
        return totals.select(F.col("src").alias("author"), F.lit(0.0).alias("score"))
    scores = _cut(
        totals.select(
            F.col("src").alias("author"), (F.col("_total") / F.lit(grand_total)).alias("score"), F.lit(0.0).alias("_before"), "_total"
        )
    )
    beyond = 1.0
    for round_no in count(1):
        flow = transitions.join(scores.select(F.col("author").alias("src"), "score"), "src").groupBy(
            F.col("dst").alias("author")
        ).agg(F.sum(F.col("score") * F.col("p")).alias("inflow"))
        if round_no > 1:
            beyond = 1 / (1 - damping**2 * beyond / (2 if round_no == 2 else 4))
        step = F.lit((1 - damping) / n) + F.lit(damping) * F.col("inflow")
        scores = _cut(
            flow.join(scores, "author").select(
                "author",
                step.alias("_step"),
                (F.lit(beyond) * (step - F.col("_before")) + F.col("_before")).alias("score"),
                F.col("score").alias("_before"),
                "_total",
            )
        )
        if round_no % CHECK_EVERY:
            continue
        change, lowest = scores.agg(
            F.max(F.abs(F.col("_step") - F.col("_before")) / F.col("_total")),
            F.min(F.col("_step") / F.col("_total")),
        ).first()
        r = (change or 0.0) * damping / (1 - damping)
        if lowest is not None and lowest > r and r / (lowest - r) <= relative_error:
            break
    transitions.unpersist()
    return scores.select("author", F.col("_step").alias("score"))


# ---------------------------------------------------------------- triangles


# Links that one task keeps in memory at most, on average.
PART_LINKS = 10_000_000
# Names looked up at once.
LOOKUPS = 4_000_000


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of each span, one span after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _corners(lists: pa.RecordBatch, lows: np.ndarray, ends: np.ndarray, highs: np.ndarray) -> pa.RecordBatch:
    """How often each node is a corner of the triangles that ``lists`` close with the kept links."""
    own, sizes = lists["highs"].flatten().to_numpy(), lists["highs"].value_lengths().to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    known = row << 32 | own
    at = np.minimum(np.searchsorted(lows, own), len(lows) - 1)
    second = np.flatnonzero(lows[at] == own)
    at = at[second]
    lengths = ends[at + 1] - ends[at]
    corners, first = np.zeros(len(own), np.int64), np.zeros(len(sizes), np.int64)
    steps = np.searchsorted(np.cumsum(lengths), np.arange(0, lengths.sum() + LOOKUPS, LOOKUPS), "right")
    for i, j in zip(steps, steps[1:]):
        middle = np.repeat(second[i:j], lengths[i:j])
        wanted = row[middle] << 32 | highs[spans(ends[at[i:j]], lengths[i:j])]
        third = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        closed = known[third] == wanted
        corners += np.bincount(third[closed], minlength=len(own)) + np.bincount(middle[closed], minlength=len(own))
        first += np.bincount(row[middle[closed]], minlength=len(sizes))
    nodes, place = np.unique(np.concatenate([own, lists["low"].to_numpy()]), return_inverse=True)
    counts = np.bincount(place, np.concatenate([corners, first])).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(nodes[counts > 0]), pa.array(counts[counts > 0])], ["author", "n"])


def _close_triangles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts corners for one part: its kept lists come first, then the lists that ask for them."""
    kept, links = [], None
    for b in batches:
        n = pc.sum(pc.invert(b["asks"])).as_py() or 0
        if n:
            kept.append(b.slice(0, n).select(["low", "highs"]))
        if n < b.num_rows and kept:
            if links is None:
                table = pa.Table.from_batches(kept)
                lows, lists = table["low"].to_numpy(), table["highs"].combine_chunks()
                sizes = lists.value_lengths().to_numpy()
                links = lows, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), lists.flatten().to_numpy()
            yield _corners(b.slice(n), *links)


def triangle_counts(links: DataFrame) -> DataFrame:
    """``(author, n_coauthors, n_triangles)`` for every node with a link.

    Nodes are numbers, those with few links first, so that no node has many links
    to later ones: at most about the square root of twice the number of links.  Each
    triangle is found once, where two later neighbours of its first corner are linked.
    The lists of later neighbours are dealt out to parts, and each list visits the
    parts of its members: what is moved are lists, not the far more numerous pairs
    within them.
    """
    links = materialize(links, "numbered_links")
    spark = links.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, -(-links.count() // PART_LINKS))
    later = F.sort_array(F.collect_list("author_b")).alias("highs")
    lists = materialize(links.groupBy(F.col("author_a").alias("low")).agg(later), "later_neighbours")
    kept = lists.select((F.col("low") % parts).alias("part"), F.lit(False).alias("asks"), "low", "highs")
    visited = lists.where(F.size("highs") > 1).withColumn("parts", F.transform("highs", lambda h: h % parts))
    visits = visited.select("*", F.explode(F.array_distinct("parts")).alias("part"))
    # Members before the first one there have nothing to find in that part.
    rest = F.slice("highs", F.array_position("parts", F.col("part")).cast("int"), F.size("highs"))
    asking = visits.select("part", F.lit(True).alias("asks"), "low", rest.alias("highs")).where(F.size("highs") > 1)
    dealt = kept.unionByName(asking).repartitionById(parts, "part").sortWithinPartitions("asks", "low")
    corners = dealt.mapInArrow(_close_triangles, "author int, n long").groupBy("author").agg(F.sum("n").alias("n_triangles"))
    return node_degrees(links).join(corners, "author", "left").select(
        "author", F.col("degree").alias("n_coauthors"), F.coalesce("n_triangles", F.lit(0)).cast("bigint").alias("n_triangles")
    )


# ---------------------------------------------------------------- core numbers


def _h_indexes(values: np.ndarray, row: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per row the largest h with at least h values of h or more; ``starts`` are the rows' first places."""
    # Largest values first within each row.
    ordered = np.sort(row << 32 | (2**31 - values)) & (2**32 - 1)
    place = np.arange(len(row)) - starts[row] + 1
    return np.bincount(row[2**31 - ordered >= place], minlength=len(starts))


_PACKED = "part int, nodes binary, sizes binary, known binary, near binary, own binary"


def _pack(part: pa.Table) -> pa.Table:
    """A part's nodes, how many neighbours each has, and the places of those and of the nodes among all it knows."""
    near = part["near"].combine_chunks()
    nodes, sizes = part["node"].to_numpy(), near.value_lengths().to_numpy()
    known, place = np.unique(np.concatenate([near.flatten().to_numpy(), nodes]), return_inverse=True)
    ends = len(place) - len(nodes)
    arrays = [nodes, sizes, known, place[:ends], place[ends:]]
    columns = [part["part"][:1].combine_chunks()] + [pa.array([a.astype(np.int32).tobytes()]) for a in arrays]
    return pa.table(columns, ["part", "nodes", "sizes", "known", "near", "own"])


_NEWS = "part int, nodes binary, core binary"


def _settle(links: pa.Table, told: pa.Table, parts: int) -> pa.Table:
    """One part's round: takes in the news of other parts and lowers its nodes until they agree among themselves.

    Returns the values that the part knows now, without ``nodes``, and its news for each other part.
    """
    nodes, sizes, known, near, own = (np.frombuffer(links[c][0].as_py(), np.int32) for c in links.column_names[1:])
    starts, row = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(nodes)), sizes)
    news = list(zip(*(map(lambda b: b and np.frombuffer(b, np.int32), told[c].to_pylist()) for c in ("nodes", "core")), strict=True))
    begins = not news
    # At first nothing is known of the others.
    core = np.full(len(known), 2**31 - 1, np.int32)
    lowered = np.full(len(known), begins)
    core[own] = sizes
    for _, values in (n for n in news if n[0] is None):
        core = values.copy()
    before = core[own]
    for who, values in (n for n in news if n[0] is not None):
        at = np.searchsorted(known, who)
        core[at], lowered[at] = values, True
    while lowered.any():
        todo = np.unique(row[lowered[near]])
        owner, first = np.repeat(np.arange(len(todo)), sizes[todo]), np.cumsum(sizes[todo]) - sizes[todo]
        h = _h_indexes(core[near[spans(starts[todo], sizes[todo])]].astype(np.int64), owner, first)
        less = h < core[own[todo]]
        changed = own[todo[less]]
        core[changed] = h[less]
        lowered = np.zeros(len(known), bool)
        lowered[changed] = True
    # The first time, every node's value is news.
    new = np.flatnonzero(begins | (core[own] < before))
    told_to = known[near[spans(starts[new], sizes[new])]] % parts
    pairs = np.unique(told_to.astype(np.int64) << 32 | np.repeat(new, sizes[new]))
    to, who = pairs >> 32, pairs & (2**32 - 1)
    part = links["part"][0].as_py()
    rows = [(part, None, core.tobytes())]
    for other in np.unique(to[to != part]).tolist():
        mine = who[to == other]
        rows.append((other, nodes[mine].tobytes(), core[own[mine]].tobytes()))
    types = pa.int32(), pa.binary(), pa.binary()
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["part", "nodes", "core"])


def core_numbers(links: DataFrame) -> DataFrame:
    """``(author, core)`` for every node with a link; nodes are numbers.

    Starting from the degree, nodes repeatedly take the h-index of their
    neighbours' current values; the values only decrease and converge to the
    core numbers.  Nodes are dealt out to parts, which keep their links in place.  In
    each round a part lowers its own nodes until they agree, then tells the parts of
    their neighbours which values are new.  The loop stops when nobody has news.
    """
    ends = materialize(both_directions(links), "link_ends")
    spark = ends.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, -(-ends.count() // PART_LINKS))
    near = ends.groupBy(F.col("src").alias("node")).agg(F.collect_list("dst").alias("near"))
    dealt = near.select((F.col("node") % parts).alias("part"), "node", "near")
    packed = _kept_by(dealt.groupBy("part").applyInArrow(_pack, _PACKED), "part")
    told = spark.createDataFrame([], _NEWS)
    while True:
        both = packed.groupBy("part").cogroup(told.groupBy("part"))
        told = _cut(both.applyInArrow(lambda links, told: _settle(links, told, parts), _NEWS))
        if told.where("nodes IS NOT NULL").isEmpty():
            break

    def own_values(links: pa.Table, told: pa.Table) -> pa.Table:
        if not told.num_rows:
            return pa.table({"author": pa.array([], pa.int32()), "core": pa.array([], pa.int32())})
        nodes, own = (np.frombuffer(links[c][0].as_py(), np.int32) for c in ("nodes", "own"))
        return pa.table({"author": nodes, "core": np.frombuffer(told["core"][0].as_py(), np.int32)[own]})

    settled = packed.groupBy("part").cogroup(told.groupBy("part")).applyInArrow(own_values, "author int, core int")
    settled = materialize(settled, "core_numbers")
    packed.unpersist()
    return settled


# ---------------------------------------------------------------- communities


def label_propagation(weighted_links: DataFrame) -> DataFrame:
    """``(author, community)`` by synchronous weighted label propagation.

    Every node starts with its own name.  Each round it adopts the label with
    the largest total link weight among its neighbours, ties to the smallest;
    its own label votes too, with the weight of its strongest link, so that two
    partners cannot swap labels for ever.  Links weigh the same both ways, so
    rounds end in one state or alternate between two, of which the smaller
    label is taken.
    """
    edges = both_directions(weighted_links, ["weight"])
    own = edges.groupBy("src").agg(F.max("weight").alias("weight")).select("src", F.col("src").alias("dst"), "weight")
    edges = _kept_by(edges.unionByName(own), "dst")
    labels = _cut(own.select(F.col("src").alias("author"), F.col("src").alias("label"), F.lit(None).cast("string").alias("_last")))
    while True:
        votes = edges.join(labels.select(F.col("author").alias("dst"), "label"), "dst").groupBy(
            F.col("src").alias("author"), "label"
        ).agg(F.sum("weight").alias("_w"))
        best = votes.groupBy("author").agg(
            F.min(F.struct((-F.col("_w")).alias("neg"), F.col("label").alias("label"))).alias("_b")
        )
        before = labels.select("author", F.col("label").alias("_last"), F.col("_last").alias("_older"))
        found = _cut(best.join(before, "author").select("author", F.col("_b.label").alias("label"), "_last", "_older"))
        if found.where((F.col("label") != F.col("_last")) & ~F.col("label").eqNullSafe(F.col("_older"))).isEmpty():
            edges.unpersist()
            return found.select("author", F.least("label", "_last").alias("community"))
        labels = found.drop("_older")


def with_group_size(df: DataFrame, group: str, size: str) -> DataFrame:
    """Add the number of rows sharing ``group`` as ``size``.

    Sizes are aggregated with a partial count and joined back, so a giant
    group is never gathered into one task.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias(size))
    return df.join(sizes, group, "left")

