"""Who learnt from whom, and who shares a name: reports on the people behind author names."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biblioflow.functions.columns import distinct_names, parse_year
from biblioflow.operators.graph import connected_components
from biblioflow.operators.lookup import join_unique
from biblioflow.plans.sql_common import WITH_PUBS
from biblioflow.session import materialize
from biblioflow.sources.schemas import ARTICLE, INPROCEEDINGS_SOURCE


def likely_advisers(articles: DataFrame, inproceedings: DataFrame, gap: int = 5, early: int = 5) -> DataFrame:
    """``(author, first_year, adviser)``: who wrote most papers with an author in their ``early`` first years.

    Advisers started at least ``gap`` years before; equal ones go by name.
    """
    cols = ["year", "authors"]
    papers = articles.select(*cols).unionByName(inproceedings.select(*cols)).select(
        F.monotonically_increasing_id().alias("paper"), parse_year("year").alias("year"), distinct_names("authors").alias("names")
    )
    entries = papers.where("year IS NOT NULL").select("paper", "year", F.explode("names").alias("author"))
    entries = materialize(entries, "author_years")
    starts = materialize(entries.groupBy("author").agg(F.min("year").alias("first_year")), "first_years")
    # Only papers in somebody's first years matter, with all their names.
    known = join_unique(entries, starts, "author")
    person = F.struct("author", "first_year")
    young = F.filter("people", lambda p: p["first_year"] + early > F.col("year"))
    teams = known.groupBy("paper", "year").agg(F.collect_list(person).alias("people")).where(F.size("people") > 1)
    beginners = teams.select("people", F.explode(young).alias("a"))
    older = F.filter("people", lambda p: p["first_year"] + gap <= F.col("a.first_year"))
    shared = beginners.select("a.author", F.explode(older).alias("b")).groupBy("author", F.col("b.author").alias("adviser"))
    best = shared.agg(F.count(F.lit(1)).alias("n")).groupBy("author").agg(F.min(F.struct(-F.col("n"), "adviser")).alias("best"))
    return starts.join(best, "author", "left").select("author", F.col("first_year"), F.col("best.adviser").alias("adviser"))


def academic_family_tree(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(author, first_year, adviser, founder, generation)``: each author's line of likely advisers to its founder.

    Every round doubles the steps that each author has gone up the line, so a line of
    ``n`` generations takes about ``log2(n)`` rounds.  Advisers started earlier, so no line
    is a circle.
    """
    tree = materialize(likely_advisers(articles, inproceedings), "advisers")
    founder, steps = F.coalesce("adviser", "author"), F.col("adviser").isNotNull().cast("int")
    lines = materialize(tree.select("*", founder.alias("founder"), steps.alias("generation")), "family_lines")
    while True:
        above = lines.select(
            F.col("author").alias("founder"), F.col("founder").alias("_next"), F.col("generation").alias("_steps")
        )
        # Many lines meet in few founders.
        joined = join_unique(lines, above, "founder")
        lines = materialize(
            joined.select(
                "author", "first_year", "adviser", F.col("_next").alias("founder"),
                (F.col("generation") + F.col("_steps")).alias("generation"), (F.col("_steps") > 0).alias("_moved"),
            ),
            "family_lines",
        )
        moved = not lines.where("_moved").isEmpty()
        lines = lines.drop("_moved")
        if not moved:
            return lines


ACADEMIC_FAMILY_TREE_SQL = WITH_PUBS.replace("WITH ", "WITH RECURSIVE ", 1) + """,
dated AS (SELECT DISTINCT source, _id, year, author FROM entries WHERE year IS NOT NULL),
starts AS (SELECT author, min(year) AS first_year FROM dated GROUP BY author),
shared AS (
    SELECT s.author, o.author AS adviser, count(*) AS n
    FROM starts s JOIN dated x ON x.author = s.author AND x.year <= s.first_year + 4
    JOIN dated y ON y.source = x.source AND y._id = x._id
    JOIN starts o ON o.author = y.author AND o.first_year <= s.first_year - 5
    GROUP BY ALL
),
tree AS (
    SELECT author, first_year, adviser
    FROM starts LEFT JOIN (
        SELECT author, adviser FROM shared QUALIFY row_number() OVER (PARTITION BY author ORDER BY n DESC, adviser) = 1
    ) USING (author)
),
lines AS (
    SELECT author, author AS founder, 0 AS generation FROM tree WHERE adviser IS NULL
    UNION ALL
    SELECT t.author, l.founder, l.generation + 1 FROM tree t JOIN lines l ON t.adviser = l.author
)
SELECT author, first_year, adviser, founder, generation FROM tree JOIN lines USING (author)
"""


# Papers that one task takes on average, and most papers of a name that stay in one task.
TASK_PAPERS = 500_000
NAME_PAPERS = 1_000_000


def _number_people(papers: pa.Table) -> pa.Table:
    """``person`` for the papers of whole names, in order of name, source and ``_id``."""
    rows, names = np.arange(papers.num_rows), papers["names"].combine_chunks()
    authors = papers["author"].combine_chunks()
    codes = pa.concat_arrays([authors, names.flatten()]).dictionary_encode().indices.to_numpy()
    author, mates = codes[: len(rows)].astype(np.int64), codes[len(rows) :]
    venues = papers["venue"].combine_chunks().dictionary_encode().indices
    held = pc.is_valid(venues).to_numpy(zero_copy_only=False)
    venues = venues.fill_null(0).to_numpy() * 2 + pc.equal(papers["source"], ARTICLE).to_numpy()
    # What papers of one name can have in common: other names, and venues of the same collection.
    of = np.repeat(rows, names.value_lengths().to_numpy())
    other = mates != author[of]
    row = np.concatenate([of[other], rows[held]])
    trait = np.concatenate([mates[other], venues[held] + len(codes)])
    _, trait, count = np.unique(author[row] * 4 * (len(codes) + 1) + trait, return_inverse=True, return_counts=True)
    shared = count[trait] > 1
    row, trait = row[shared], trait[shared]
    # Papers take the first paper that they share something with, then the one that this has taken.
    first = rows.copy()
    while True:
        lowest = np.full(len(count), len(rows))
        np.minimum.at(lowest, trait, first[row])
        lower = first.copy()
        np.minimum.at(lower, row, lowest[trait])
        if (lower == first).all():
            break
        first = lower[lower]
    begins = np.cumsum(first == rows)
    starts = np.flatnonzero(np.diff(author, prepend=-1))
    before = np.repeat(begins[starts] - 1, np.diff(starts, append=len(rows)))
    person = pa.array((begins[first] - before).astype(np.int32))
    return papers.select(["author", "source", "_id"]).append_column("person", person)


def _people_of_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers people name by name; a batch's last name waits for the papers in the next one."""
    waiting = []
    for b in batches:
        if not b.num_rows:
            continue
        cut = pc.index(b["author"], b["author"][-1]).as_py()
        if waiting and (cut or waiting[0]["author"][0] != b["author"][0]):
            whole = pa.Table.from_batches([*waiting, b.slice(0, cut)])
            waiting = []
            yield from _number_people(whole).to_batches()
        elif cut:
            yield from _number_people(pa.Table.from_batches([b.slice(0, cut)])).to_batches()
        waiting.append(b.slice(cut))
    if waiting:
        yield from _number_people(pa.Table.from_batches(waiting)).to_batches()


def _people_of_frequent_names(listed: DataFrame) -> DataFrame:
    """The same for names with more papers than a task should hold, through the links between papers."""
    listed = materialize(listed.withColumn("node", F.monotonically_increasing_id()), "listed_names")
    mates = F.transform(F.array_remove("names", F.col("author")), lambda n: F.struct(F.lit("").alias("of"), n.alias("key")))
    venue = F.array(F.struct(F.col("source").alias("of"), F.col("venue").alias("key")))
    traits = listed.select("author", "node", F.explode(F.concat(mates, venue)).alias("trait")).where("trait.key IS NOT NULL")
    firsts = materialize(traits.groupBy("author", "trait").agg(F.min("node").alias("author_a")), "first_papers")
    links = traits.join(firsts, ["author", "trait"]).select("author_a", F.col("node").alias("author_b"))
    people = connected_components(listed.select(F.col("node").alias("author")), links.where("author_a < author_b").distinct())
    of_node = people.select(F.col("author").alias("node"), "component")
    found = materialize(listed.select("author", "source", "_id", "node").join(of_node, "node"), "people")
    groups = found.groupBy("author", "component").agg(F.min(F.struct("source", "_id")).alias("first"))
    number = F.row_number().over(Window.partitionBy("author").orderBy("first")).alias("person")
    return join_unique(found, groups.select("component", number), "component").select("author", "source", "_id", "person")


def split_namesakes(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(author, source, _id, person)``: which of the people of a name wrote each of its papers.

    Two papers of a name are by one person if they list another name in common or
    are of the same venue, also by way of further papers of that name.  A name's papers
    meet in one task, so that each is moved once; only those of names with more than
    ``NAME_PAPERS`` are spread over many.
    """
    def shaped(papers: DataFrame, source: str, venue: str) -> DataFrame:
        return papers.select(F.lit(source).alias("source"), "_id", F.col(venue).alias("venue"), distinct_names("authors").alias("names"))

    papers = shaped(articles, ARTICLE, "journal").unionByName(shaped(inproceedings, INPROCEEDINGS_SOURCE, "booktitle"))
    listed = papers.select(F.explode("names").alias("author"), "source", "_id", "venue", "names")
    # Counts of the most frequent names are close enough to tell which need many tasks.
    n, top = listed.agg(F.count(F.lit(1)), F.expr("approx_top_k(author, 1000, 10000)")).first()
    frequent = [name for name, papers_of_name in top or [] if papers_of_name > NAME_PAPERS]
    is_frequent = F.col("author").isin(frequent)
    tasks = max(listed.sparkSession.sparkContext.defaultParallelism, -(-n // TASK_PAPERS))
    dealt = listed.where(~is_frequent).repartition(tasks, "author").sortWithinPartitions("author", "source", "_id")
    found = dealt.mapInArrow(_people_of_names, "author string, source string, _id string, person int")
    return found.unionByName(_people_of_frequent_names(listed.where(is_frequent))) if frequent else found
