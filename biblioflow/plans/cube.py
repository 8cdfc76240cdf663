"""Paper and author counts for every combination of collection, area and decade."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioflow.functions.columns import distinct_names
from biblioflow.operators.publications import publications
from biblioflow.plans.sql_common import YEAR_OF_ARTICLE, YEAR_OF_INPROCEEDINGS

ALL = "All"
_CELL = ("source", "area", "decade")


def bibliography_cube(articles: DataFrame, inproceedings: DataFrame, venue_areas: DataFrame | None) -> DataFrame:
    """``(source, area, decade, n_papers, n_authors)`` with all subtotals, ``All`` where a column is summed up.

    Subtotals of papers are grouping sets over their cells.  Authors are brought
    together once, each with the cells they are in; in a subtotal of several of their
    cells an author counts once.
    """
    cols = ["_id", "year", "authors"]
    papers = publications(articles.select(*cols), inproceedings.select("booktitle" if venue_areas is not None else "area", *cols), venue_areas)
    levels = [F.grouping(c).cast("boolean").alias(f"_{c}") for c in _CELL]
    n_papers = papers.groupBy(*_CELL).agg(F.count(F.lit(1)).alias("n")).cube(*_CELL).agg(*levels, F.sum("n").alias("n_papers"))

    entries = papers.select(F.struct(*_CELL).alias("cell"), F.explode(distinct_names("authors")).alias("author"))
    own = entries.groupBy("author").agg(F.collect_set("cell").alias("cells"))

    def subtotals(summed: tuple[bool, ...]) -> Column:
        """An author's cells with the ``summed`` columns left out, each once."""
        def subtotal(cell: Column) -> Column:
            kept = [F.when(F.lit(not out), cell[c]).alias(c) for c, out in zip(_CELL, summed, strict=True)]
            return F.struct(*kept, *[F.lit(out).alias(f"_{c}") for c, out in zip(_CELL, summed, strict=True)])

        return F.array_distinct(F.transform("cells", subtotal))

    each = own.select(F.inline(F.concat(*[subtotals(summed) for summed in product((False, True), repeat=len(_CELL))])))
    keys = [*_CELL, *[f"_{c}" for c in _CELL]]
    counted = each.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_authors"), F.lit(None).cast("long").alias("n_papers"))
    # Of two empty tables only the row for all papers is left, without any.
    both = counted.unionByName(n_papers.where("n_papers > 0").withColumn("n_authors", F.lit(0).cast("long")))
    sums = both.groupBy(*keys).agg(F.max("n_papers").alias("n_papers"), F.max("n_authors").alias("n_authors"))
    shown = [F.when(F.col(f"_{c}"), F.lit(ALL)).otherwise(F.col(c)).alias(c) for c in _CELL]
    return sums.select(*shown, "n_papers", "n_authors")


BIBLIOGRAPHY_CUBE_SQL = f"""
WITH papers AS (
    SELECT 'inproceedings' AS source, _id, COALESCE(v.area, 'Unknown') AS area, {YEAR_OF_INPROCEEDINGS} AS year, authors
    FROM inproceedings i LEFT JOIN venue_areas v ON i.booktitle = v.booktitle
    UNION ALL
    SELECT 'article', _id, NULL, {YEAR_OF_ARTICLE}, authors FROM articles a
),
cells AS (
    SELECT source, area, CASE WHEN year BETWEEN 1950 AND 2019 THEN (year - year % 10) || 's' END AS decade, _id, authors FROM papers
),
names AS (SELECT source, area, decade, _id, unnest(CASE WHEN len(authors) > 0 THEN authors ELSE [NULL] END) AS author FROM cells)
SELECT CASE WHEN grouping(source) = 1 THEN 'All' ELSE source END AS source,
       CASE WHEN grouping(area) = 1 THEN 'All' ELSE area END AS area,
       CASE WHEN grouping(decade) = 1 THEN 'All' ELSE decade END AS decade,
       count(DISTINCT (source, _id)) AS n_papers, count(DISTINCT author) AS n_authors
FROM names GROUP BY CUBE (source, area, decade)
"""
