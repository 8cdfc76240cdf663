"""Reports on title words: words on the rise, and journal versions of conference papers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioflow.functions.columns import FIRST_DECADE_YEAR, LAST_DECADE_YEAR, distinct_names, parse_year
from biblioflow.operators.lookup import broadcast_if_small
from biblioflow.operators.ranking import top_k_per_group
from biblioflow.plans.similarity import may_be_similar, title_words, word_bits
from biblioflow.plans.sql_common import YEAR_OF_ARTICLE, YEAR_OF_INPROCEEDINGS
from biblioflow.session import materialize

# Words that the prefixes of titles avoid: the most frequent ones.
FREQUENT_WORDS = 1_000
# Papers of one author that meet in one task at most.
MANY_PAPERS = 5_000


def emerging_title_words(
    articles: DataFrame,
    inproceedings: DataFrame,
    k: int = 20,
    years: tuple[int, int] = (FIRST_DECADE_YEAR, LAST_DECADE_YEAR),
) -> DataFrame:
    """``(decade, word, n_papers, share, rise)``: the ``k`` words whose share of papers rose most.

    Each decade is compared with the one before, if that has papers; titles
    without a word and papers without a year in ``years`` do not count.
    """
    papers = (
        articles.select("title", "year")
        .unionByName(inproceedings.select("title", "year"))
        .select(title_words(F.col("title")).alias("words"), parse_year("year").alias("year"))
        .where(F.col("year").between(*years) & (F.size("words") > 0))
        .select((F.col("year") - F.col("year") % 10).alias("start"), "words")
    )
    # A null word marks the paper itself, so one aggregation counts words and papers.
    marked = F.concat(F.array(F.lit(None).cast("string")), "words")
    counts = papers.select("start", F.explode(marked).alias("word")).groupBy("start", "word").agg(
        F.count(F.lit(1)).alias("n")
    )
    # Every count stands for its own decade and as the past of the next.
    uses = F.array(
        F.struct(F.col("start").alias("start"), F.col("n").alias("n_papers"), F.lit(0).cast("long").alias("n_before")),
        F.struct((F.col("start") + 10).alias("start"), F.lit(0).cast("long").alias("n_papers"), F.col("n").alias("n_before")),
    )
    compared = counts.select("word", F.inline(uses)).groupBy("start", "word").agg(
        F.sum("n_papers").alias("n_papers"), F.sum("n_before").alias("n_before")
    )
    totals = compared.where(F.col("word").isNull() & (F.col("n_papers") > 0) & (F.col("n_before") > 0)).select(
        "start", F.col("n_papers").alias("all_papers"), F.col("n_before").alias("all_before")
    )

    def exact(name: str) -> Column:
        return F.col(name).cast("decimal(18,0)")

    rising = (
        compared.where(F.col("word").isNotNull() & (F.col("n_papers") > 0))
        .join(F.broadcast(totals), "start")  # one row for each decade
        # The rise times both totals, which are the same for all words of a decade.
        .withColumn("_rise", exact("n_papers") * exact("all_before") - exact("n_before") * exact("all_papers"))
        .where(F.col("_rise") > 0)
    )
    share = F.col("n_papers") / F.col("all_papers")
    return top_k_per_group(rising, ["start"], [F.desc("_rise"), F.asc("word")], k).select(
        F.concat(F.col("start").cast("string"), F.lit("s")).alias("decade"),
        "word",
        "n_papers",
        share.alias("share"),
        (share - F.col("n_before") / F.col("all_before")).alias("rise"),
    )


_WORDS = r"list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{N}]+'))"

EMERGING_TITLE_WORDS_SQL = f"""
WITH papers AS (
    SELECT {YEAR_OF_ARTICLE} AS year, {_WORDS} AS words FROM articles a
    UNION ALL
    SELECT {YEAR_OF_INPROCEEDINGS}, {_WORDS} FROM inproceedings i
),
kept AS (SELECT year - year % 10 AS start, words FROM papers WHERE year BETWEEN 1950 AND 2019 AND len(words) > 0),
totals AS (SELECT start, count(*) AS n FROM kept GROUP BY start),
uses AS (SELECT start, word, count(*) AS n FROM (SELECT start, unnest(words) AS word FROM kept) GROUP BY start, word),
rises AS (
    SELECT u.start, u.word, u.n, t.n AS total, COALESCE(b.n, 0) AS n_before, p.n AS total_before,
           u.n::HUGEINT * p.n - COALESCE(b.n, 0)::HUGEINT * t.n AS rise
    FROM uses u JOIN totals t ON t.start = u.start JOIN totals p ON p.start = u.start - 10
    LEFT JOIN uses b ON b.start = u.start - 10 AND b.word = u.word
)
SELECT start || 's' AS decade, word, CAST(n AS BIGINT) AS n_papers, n / total AS share,
       n / total - n_before / total_before AS rise
FROM rises WHERE rise > 0
QUALIFY row_number() OVER (PARTITION BY start ORDER BY rises.rise DESC, word) <= 20
"""


def journal_versions(articles: DataFrame, inproceedings: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``(conference_id, article_id, similarity, years_between)``: articles that look like later versions.

    Both papers share an author, the article is not older, and the shared
    title words are at least ``threshold`` of all their words.  The papers of an
    author meet, and a short summary of the words turns away nearly all pairs
    there.  The papers of authors with more than ``MANY_PAPERS`` meet by author and
    word instead, in many tasks: two such titles share a word among the first ones of
    each, in any order of words that holds for all titles, and rare words come first.
    """

    def shaped(papers: DataFrame) -> DataFrame:
        return papers.select(
            "_id", parse_year("year").alias("year"), distinct_names("authors").alias("names"), title_words(F.col("title")).alias("words")
        ).where(F.col("year").isNotNull() & (F.size("names") > 0) & (F.size("words") > 0))

    conference, journal = shaped(inproceedings), shaped(articles)
    counts = journal.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    frequent = [r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()]
    # Words are letters and digits, so the marks between them are safe.
    ranks = F.str_to_map(F.lit(",".join(f"{w}:{len(frequent) - i}" for i, w in enumerate(frequent))), F.lit(","), F.lit(":"))
    listed = conference.select(F.explode("names").alias("author")).unionByName(journal.select(F.explode("names").alias("author")))
    often = listed.groupBy("author").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MANY_PAPERS)
    often = broadcast_if_small(materialize(often.select("author", F.lit(True).alias("often")), "authors_of_many_papers"))

    def keyed(papers: DataFrame, name: str) -> DataFrame:
        rank = lambda w: F.coalesce(F.try_element_at(ranks, w).cast("int"), F.lit(0))
        ordered = F.sort_array(F.transform("words", lambda w: F.struct(rank(w).alias("rank"), w.alias("word"))))
        n = F.size("words")
        first = F.slice(ordered["word"], 1, (n - F.ceil(n * F.lit(threshold)) + 1).cast("int"))
        own = [F.col("_id").alias(f"{name}_id"), F.col("year").alias(f"{name}_year"), n.alias(f"{name}_words")]
        bits = [word_bits(F.col("words"), seed).alias(f"{name}_bits{seed}") for seed in (0, 1)]
        cols = [f"{name}_{c}" for c in ("id", "year", "words", "bits0", "bits1")]
        entries = papers.select(*own, *bits, "words", F.explode("names").alias("author")).join(often, "author", "left")
        few = entries.where("often IS NULL").select(*cols, F.xxhash64("author").alias("key"))
        many = entries.where("often").select(*cols, "author", F.explode(first).alias("word"))
        return few.unionByName(many.select(*cols, F.xxhash64("author", "word").alias("key")))

    least = F.lit(threshold)
    near = [may_be_similar(f"conference_bits{k}", f"article_bits{k}", "conference_words", "article_words", threshold) for k in (0, 1)]
    left, right = keyed(conference, "conference"), keyed(journal, "article")
    met = (left["key"] == right["key"]) & (F.col("article_year") >= F.col("conference_year")) & near[0] & near[1]
    candidates = materialize(left.join(right, met).select("conference_id", "article_id").distinct(), "version_pairs")
    c = conference.select(F.col("_id").alias("conference_id"), F.col("words").alias("c_words"), F.col("year").alias("c_year"), F.col("names").alias("c_names"))
    a = journal.select(F.col("_id").alias("article_id"), F.col("words").alias("a_words"), F.col("year").alias("a_year"), F.col("names").alias("a_names"))
    first = materialize(c.join(broadcast_if_small(candidates), "conference_id"), "version_pairs")
    shared = F.size(F.array_intersect("c_words", "a_words"))
    return (
        a.join(broadcast_if_small(first), "article_id")
        # Keys are hashes, so that different authors may have met.
        .where(F.arrays_overlap("c_names", "a_names"))
        .select(
            "conference_id",
            "article_id",
            (shared / (F.size("c_words") + F.size("a_words") - shared)).alias("similarity"),
            (F.col("a_year") - F.col("c_year")).alias("years_between"),
        )
        .where(F.col("similarity") >= least)
    )


JOURNAL_VERSIONS_SQL = f"""
WITH c AS (
    SELECT _id, {YEAR_OF_INPROCEEDINGS} AS year, {_WORDS} AS words, list_distinct(authors) AS names FROM inproceedings i
),
a AS (SELECT _id, {YEAR_OF_ARTICLE} AS year, {_WORDS} AS words, list_distinct(authors) AS names FROM articles a),
pairs AS (
    SELECT DISTINCT c._id AS c_id, a._id AS a_id
    FROM (SELECT _id, unnest(names) AS name FROM c) c JOIN (SELECT _id, unnest(names) AS name FROM a) a ON a.name = c.name
),
sized AS (
    SELECT c_id, a_id, a.year - c.year AS years_between, len(list_intersect(c.words, a.words)) AS shared,
           len(c.words) + len(a.words) AS both_
    FROM pairs JOIN c ON c._id = c_id JOIN a ON a._id = a_id
    WHERE a.year >= c.year AND len(c.words) > 0 AND len(a.words) > 0
)
SELECT c_id AS conference_id, a_id AS article_id, shared / (both_ - shared) AS similarity, years_between
FROM sized WHERE 2 * shared >= both_ - shared
"""
