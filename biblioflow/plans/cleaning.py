"""One cleaned table of all papers: years parsed, author spellings unified, repeated records merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflow.functions.columns import is_bad_year, named_authors, parse_year
from biblioflow.functions.text import name_key
from biblioflow.operators.lookup import join_unique
from biblioflow.plans.quality import good_years, title_key
from biblioflow.session import materialize
from biblioflow.sources.schemas import ARTICLE, INPROCEEDINGS_SOURCE


def quarantined_records(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Records whose year text is no whole number, unchanged, with their ``source``.

    Columns that only one collection has are null for the other.
    """
    return articles.where(is_bad_year("year")).select(F.lit(ARTICLE).alias("source"), "*").unionByName(
        inproceedings.where(is_bad_year("year")).select(F.lit(INPROCEEDINGS_SOURCE).alias("source"), "*"),
        allowMissingColumns=True,
    )


def respelled_names(entries: DataFrame) -> DataFrame:
    """``(author, spelling)`` of the names that another spelling of the same person replaces.

    Spellings are one person's if they differ in case, white space or Unicode
    form only; the one with most ``entries`` wins, then the smallest.
    """
    names = entries.groupBy("author").agg(F.count(F.lit(1)).alias("n")).withColumn("_key", name_key(F.col("author")))
    names = materialize(names, "author_names")
    best = names.groupBy("_key").agg(
        F.min(F.struct((-F.col("n")).alias("order"), F.col("author").alias("spelling"))).alias("best"),
        F.count(F.lit(1)).alias("spellings"),
    )
    several = best.where(F.col("spellings") > 1).select("_key", "best.spelling")
    return names.join(several, "_key").where(F.col("author") != F.col("spelling")).select("author", "spelling")


def clean_bibliography(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(source, _id, venue, year, title, authors, n_records)``: one row per paper.

    Records with a year that is no whole number are left out.  Each person has
    one spelling and stands once in an author list.  Records of one source with
    equal normalised titles, years and authors, none of them null, are one
    paper; the record changed last stands for it, then the smallest ``_id``.
    """

    def shaped(papers: DataFrame, source: str, venue: str) -> DataFrame:
        return good_years(papers).select(
            F.lit(source).alias("source"),
            "_id",
            F.col(venue).alias("venue"),
            parse_year("year").alias("year"),
            "title",
            named_authors("authors").alias("authors"),
            "mdate",
        )

    papers = shaped(articles, ARTICLE, "journal").unionByName(shaped(inproceedings, INPROCEEDINGS_SOURCE, "booktitle"))
    papers = materialize(papers, "papers_with_good_years")
    entries = papers.select("source", "_id", F.explode("authors").alias("author"))
    respelled = materialize(respelled_names(entries), "respelled_names")
    # Only papers that use a replaced spelling get a table of replacements.
    replaced = (
        join_unique(entries, respelled, "author")
        .groupBy("source", "_id")
        .agg(F.map_from_entries(F.collect_set(F.struct("author", "spelling"))).alias("_spellings"))
    )
    unified = F.transform("authors", lambda a: F.coalesce(F.element_at("_spellings", a), a))
    cleaned = papers.join(replaced, ["source", "_id"], "left").withColumn("authors", F.array_distinct(unified))
    incomplete = F.col("title").isNull() | F.col("year").isNull() | F.col("authors").isNull()
    latest = F.min(F.struct((-F.unix_micros("mdate")).alias("age"), "_id", "venue", "title"))
    return (
        cleaned.groupBy(
            "source", title_key(F.col("title")).alias("_title"), "year", "authors", F.when(incomplete, F.col("_id")).alias("_alone")
        )
        .agg(latest.alias("paper"), F.count(F.lit(1)).alias("n_records"))
        .select("source", "paper._id", "paper.venue", "year", "paper.title", "authors", "n_records")
    )
