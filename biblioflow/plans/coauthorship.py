"""Co-authorship reports: edges, degrees, pair strength, solo authors.

All of them start from the unordered pairs of distinct names on each paper
(``operators.coauthors``) and aggregate on the pair or on one end of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflow.operators.coauthors import decade_links, degree, distinct_links, mirrored, unordered_pairs
from biblioflow.operators.publications import bare_publications
from biblioflow.operators.ranking import top_k
from biblioflow.plans.authors import paper_authors
from biblioflow.plans.sql_common import WITH_PUBS


def coauthor_edges(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(author, coauthor, decade)``: distinct directed edges per decade, both directions."""
    links = decade_links(bare_publications(articles, inproceedings))
    return mirrored(links, ["decade"]).select("author", "coauthor", "decade")


COAUTHOR_EDGES_SQL = WITH_PUBS + """
SELECT author_a AS author, author_b AS coauthor, decade FROM links WHERE decade IS NOT NULL
UNION ALL
SELECT author_b, author_a, decade FROM links WHERE decade IS NOT NULL
"""


def collaborator_growth(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(author, decade, n_collaborators, prev_collaborators, change)``."""
    deg = degree(decade_links(bare_publications(articles, inproceedings)), ["decade"])
    following = F.concat((F.substring("decade", 1, 4).cast("int") + 10).cast("string"), F.lit("s"))
    n, zero = F.col("n_collaborators"), F.lit(0).cast("bigint")
    # Each count stands in its own decade and, as the previous one, in the next.
    both = F.array(
        F.struct(F.col("decade"), n.alias("now"), zero.alias("before")),
        F.struct(following.alias("decade"), zero.alias("now"), n.alias("before")),
    )
    by_decade = deg.select("author", F.inline(both)).groupBy("author", "decade").agg(
        F.max("now").alias("n_collaborators"), F.max("before").alias("prev_collaborators")
    )
    return by_decade.where(n > 0).withColumn("change", n - F.col("prev_collaborators"))


COLLABORATOR_GROWTH_SQL = WITH_PUBS + """,
deg AS (
    SELECT author, decade, CAST(count(*) AS BIGINT) AS n FROM (
        SELECT author_a AS author, decade FROM links WHERE decade IS NOT NULL
        UNION ALL
        SELECT author_b AS author, decade FROM links WHERE decade IS NOT NULL
    ) GROUP BY author, decade
)
SELECT d.author, d.decade, d.n AS n_collaborators, COALESCE(p.n, 0) AS prev_collaborators,
       d.n - COALESCE(p.n, 0) AS change
FROM deg d LEFT JOIN deg p ON p.author = d.author
 AND CAST(substr(p.decade, 1, 4) AS INTEGER) + 10 = CAST(substr(d.decade, 1, 4) AS INTEGER)
"""


def coauthor_pair_strength(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(author_a, author_b, n_papers, first_year, last_year)`` per unordered pair.

    Each paper yields each of its pairs once, and ``(source, _id)`` is unique,
    so counting pair rows counts distinct shared papers without a distinct step.
    """
    pairs = unordered_pairs(bare_publications(articles, inproceedings), ["year"])
    return pairs.groupBy("author_a", "author_b").agg(
        F.count(F.lit(1)).alias("n_papers"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


COAUTHOR_PAIR_STRENGTH_SQL = WITH_PUBS + """
SELECT x.author AS author_a, y.author AS author_b, CAST(count(*) AS BIGINT) AS n_papers,
       min(x.year) AS first_year, max(x.year) AS last_year
FROM paper_names x JOIN paper_names y ON x.source = y.source AND x._id = y._id AND x.author < y.author
GROUP BY 1, 2
"""


def top_coauthor_pairs(articles: DataFrame, inproceedings: DataFrame, k: int = 100) -> DataFrame:
    """``(rank, author_a, author_b, n_papers)``: the ``k`` pairs sharing most papers."""
    pairs = unordered_pairs(bare_publications(articles, inproceedings))
    counts = pairs.groupBy("author_a", "author_b").agg(F.count(F.lit(1)).alias("n_papers"))
    best = top_k(counts, [F.desc("n_papers"), F.asc("author_a"), F.asc("author_b")], k, rank="rank")
    return best.select("rank", "author_a", "author_b", "n_papers")


TOP_COAUTHOR_PAIRS_SQL = WITH_PUBS + """
SELECT CAST(row_number() OVER (ORDER BY n_papers DESC, author_a, author_b) AS INTEGER) AS rank,
       author_a, author_b, n_papers FROM (
    SELECT x.author AS author_a, y.author AS author_b, CAST(count(*) AS BIGINT) AS n_papers
    FROM paper_names x JOIN paper_names y ON x.source = y.source AND x._id = y._id AND x.author < y.author
    GROUP BY 1, 2
) ORDER BY n_papers DESC, author_a, author_b LIMIT 100
"""


def coauthor_degree_all_time(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(author, n_coauthors, n_papers)`` for every name, solo writers with 0 co-authors."""
    pubs = bare_publications(articles, inproceedings)
    deg = degree(distinct_links(pubs), (), "n_coauthors")
    papers = paper_authors(articles, inproceedings).groupBy("author").agg(F.count(F.lit(1)).alias("n_papers"))
    joined = papers.join(deg, "author", "left")
    return joined.select(
        "author", F.coalesce("n_coauthors", F.lit(0)).cast("bigint").alias("n_coauthors"), "n_papers"
    )


COAUTHOR_DEGREE_ALL_TIME_SQL = WITH_PUBS + """,
deg AS (
    SELECT author, count(*) AS n FROM (
        SELECT author_a AS author FROM all_links UNION ALL SELECT author_b FROM all_links
    ) GROUP BY author
)
SELECT p.author, CAST(COALESCE(d.n, 0) AS BIGINT) AS n_coauthors, CAST(count(*) AS BIGINT) AS n_papers
FROM paper_names p LEFT JOIN deg d ON p.author = d.author
GROUP BY p.author, d.n
"""


def solo_authors(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(author, n_papers)``: names never listed with a different name.

    A name is solo exactly when every paper listing it has one distinct name,
    which one grouped pass decides without building any pair.
    """
    per_author = paper_authors(articles, inproceedings).groupBy("author").agg(
        F.count(F.lit(1)).alias("n_papers"), F.max("n_names").alias("_widest")
    )
    return per_author.where(F.col("_widest") == 1).select("author", "n_papers")


SOLO_AUTHORS_SQL = WITH_PUBS + """,
widths AS (SELECT source, _id, count(*) AS w FROM paper_names GROUP BY source, _id)
SELECT p.author, CAST(count(*) AS BIGINT) AS n_papers
FROM paper_names p JOIN widths w ON p.source = w.source AND p._id = w._id
GROUP BY p.author HAVING max(w.w) = 1
"""
