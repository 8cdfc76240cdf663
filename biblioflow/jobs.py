"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds ``inproceedings``, ``articles``, ``area_updates`` and
``venue_areas`` as Parquet files named ``<table>.parquet``.  Each job reads
what it needs and returns a lazy DataFrame; jobs that store a table write it
under the session's checkpoint folder and return the table read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.operators import classify
from biblioflow.operators.classify import with_venue_area
from biblioflow.operators.publications import bare_publications as publications_of
from biblioflow.plans import (
    activity,
    authors,
    cleaning,
    coauthorship,
    cube,
    estimates,
    exports,
    feed,
    graphs,
    learning,
    link_prediction,
    people,
    pipeline,
    publications,
    quality,
    reports,
    reviewers,
    similarity,
    steps,
    titles,
    venues,
)
from biblioflow.session import new_work_path
from biblioflow.sources import layouts, schemas
from biblioflow.sources.readers import Bibliography
from biblioflow.sources.sinks import write_table
from biblioflow.sources.streams import read_stream, replace_table
from biblioflow.streaming import authors as author_streams
from biblioflow.streaming import corrections, paper_counts

log = logging.getLogger(__name__)


def _tables(spark: SparkSession, data_dir: str) -> Bibliography:
    return Bibliography(spark, data_dir)


# ---------------------------------------------------------------- the eight reports


def publication_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.publication_counts(t.articles, t.inproceedings)


def papers_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.papers_per_area(t.inproceedings, t.venue_areas)


def top_authors_in_area(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.top_authors_in_area(t.inproceedings, t.venue_areas)


def authors_in_two_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.authors_in_two_areas(t.inproceedings, t.venue_areas)


def journal_leaning_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.journal_leaning_authors(t.articles, t.inproceedings)


def top_recent_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.top_recent_authors(t.articles, t.inproceedings, t.venue_areas)


def papers_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.papers_per_decade(t.articles, t.inproceedings)


def avg_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.avg_collaborators(t.articles, t.inproceedings, t.venue_areas)


# ---------------------------------------------------------------- building blocks


def author_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.author_source_counts(t.articles, t.inproceedings)


def cohort_recent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.cohort_recent_counts(t.articles, t.inproceedings, t.venue_areas)


def collaborator_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.collaborator_degree(t.articles, t.inproceedings)


def area_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.area_memberships(t.inproceedings, t.venue_areas)


# ---------------------------------------------------------------- loading and snapshots


def load_inproceedings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).inproceedings


def load_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).articles


def _stored(
    spark: SparkSession, df: DataFrame, name: str, output: str | None = None, partition_by: list[str] | None = None
) -> DataFrame:
    """Make ``df`` the table at ``output`` (default: a new one under the checkpoint folder) and read it back."""
    path = replace_table(df, output or new_work_path(spark, name), partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def together(df: DataFrame, *cols: str) -> DataFrame:
    """Bring rows with equal ``cols`` together for few files per folder; Spark splits large groups again."""
    return df.hint("rebalance", *[F.col(c) for c in cols])


def assign_areas(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    t = _tables(spark, data_dir)
    return _stored(spark, with_venue_area(t.inproceedings, t.venue_areas), "assign_areas", output)


def reset_area(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    t = _tables(spark, data_dir)
    return _stored(spark, classify.reset_area(t.inproceedings), "reset_area", output)


def apply_area_updates(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    t = _tables(spark, data_dir)
    _stored(spark, feed.orphan_area_updates(t.area_updates, t.inproceedings), "orphan_area_updates")
    return _stored(spark, feed.apply_area_updates(t.inproceedings, t.venue_areas, t.area_updates), "apply_area_updates", output)


def export_papers_by_area(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    t = _tables(spark, data_dir)
    papers = together(exports.papers_with_decade(t.inproceedings, t.venue_areas), "area", "decade")
    return _stored(spark, papers, "papers_by_area", output, ["area", "decade"])


def quarantine_bad_years(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return _stored(spark, quality.quarantine_bad_years(t.articles, t.inproceedings), "quarantined_years")


def validate_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return _stored(spark, quality.validate_papers(t.articles, t.inproceedings), "paper_problems")


def duplicate_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.duplicate_papers(t.articles, t.inproceedings)


# ---------------------------------------------------------------- publications


def unified_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return publications.unified_publications(t.articles, t.inproceedings, t.venue_areas)


def authorships(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return publications.authorships(t.articles, t.inproceedings, t.venue_areas)


def papers_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return publications.papers_per_year(t.articles, t.inproceedings)


def area_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return publications.area_year_counts(t.inproceedings, t.venue_areas)


def papers_per_area_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return publications.papers_per_area_decade(t.inproceedings, t.venue_areas)


def papers_by_team_size(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return publications.papers_by_team_size(t.articles, t.inproceedings)


def team_size_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return publications.team_size_by_decade(t.articles, t.inproceedings)


def journal_share_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return publications.journal_share_by_decade(t.articles, t.inproceedings)


# ---------------------------------------------------------------- venues


def venue_area_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return venues.venue_area_lookup(t.inproceedings, t.venue_areas)


def top_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return venues.top_venues(t.inproceedings, t.venue_areas)


def top_unknown_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return venues.top_unknown_venues(t.inproceedings, t.venue_areas)


def venue_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return venues.venue_spelling_variants(t.inproceedings, t.venue_areas)


def top_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    return venues.top_journals(_tables(spark, data_dir).articles)


# ---------------------------------------------------------------- authors


def areas_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return authors.areas_per_author(t.inproceedings, t.venue_areas)


def authors_by_area_count(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return authors.authors_by_area_count(t.inproceedings, t.venue_areas)


def area_overlap_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return authors.area_overlap_authors(t.inproceedings, t.venue_areas)


def author_main_area(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return authors.author_main_area(t.inproceedings, t.venue_areas)


def area_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return authors.area_migration(t.inproceedings, t.venue_areas)


def top_authors_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return authors.top_authors_per_area(t.inproceedings, t.venue_areas)


def top_authors_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return authors.top_authors_per_decade(t.articles, t.inproceedings)


def first_author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return authors.first_author_counts(t.articles, t.inproceedings)


def author_productivity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return authors.author_productivity_histogram(t.articles, t.inproceedings)


def author_career_span(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return authors.author_career_span(t.articles, t.inproceedings)


def new_authors_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return authors.new_authors_per_year(t.articles, t.inproceedings)


def author_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return authors.author_name_variants(t.articles, t.inproceedings)


# ---------------------------------------------------------------- co-authorship


def coauthor_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return coauthorship.coauthor_edges(t.articles, t.inproceedings)


def collaborator_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return coauthorship.collaborator_growth(t.articles, t.inproceedings)


def coauthor_pair_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return coauthorship.coauthor_pair_strength(t.articles, t.inproceedings)


def top_coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return coauthorship.top_coauthor_pairs(t.articles, t.inproceedings)


def coauthor_degree_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return coauthorship.coauthor_degree_all_time(t.articles, t.inproceedings)


def solo_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return coauthorship.solo_authors(t.articles, t.inproceedings)


# ---------------------------------------------------------------- the correction feed


def update_feed_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.update_feed_redeliveries(_tables(spark, data_dir).area_updates)


def area_update_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.area_update_history(_tables(spark, data_dir).area_updates)


def orphan_area_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return feed.orphan_area_updates(t.area_updates, t.inproceedings)


def correction_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return feed.correction_disagreements(t.area_updates, t.inproceedings, t.venue_areas)


# ---------------------------------------------------------------- streams


def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_work_path(spark, name)
    return f"{root}/table", f"{root}/checkpoint"


def stream_dedupe_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    table, checkpoint = _stream_paths(spark, "stream_dedupe_updates")
    stream = read_stream(spark, t.path("area_updates"), schemas.AREA_UPDATES)
    corrections.dedupe_updates(stream, table, checkpoint).awaitTermination()
    return spark.read.schema(schemas.AREA_UPDATES).parquet(table)


def stream_latest_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    table, checkpoint = _stream_paths(spark, "stream_latest_areas")
    stream = read_stream(spark, t.path("area_updates"), schemas.AREA_UPDATES)
    corrections.store_corrections(stream, table, checkpoint).awaitTermination()
    return corrections.read_latest_areas(spark, table)


def stream_updates_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    table, checkpoint = _stream_paths(spark, "stream_updates_per_hour")
    stream = read_stream(spark, t.path("area_updates"), schemas.AREA_UPDATES)
    corrections.store_corrections(stream, table, checkpoint).awaitTermination()
    return corrections.read_updates_per_hour(spark, table)


def stream_apply_area_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    table, checkpoint = _stream_paths(spark, "stream_apply_area_updates")
    labelled = with_venue_area(t.inproceedings, t.venue_areas)
    stream = read_stream(spark, t.path("area_updates"), schemas.AREA_UPDATES)
    corrections.apply_updates(stream, labelled, table, checkpoint).awaitTermination()
    return corrections.read_applied(spark, table, labelled.schema)


def area_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every area that each conference paper has had, from the corrections as they arrive."""
    t = _tables(spark, data_dir)
    table, checkpoint = _stream_paths(spark, "area_label_history")
    labelled = with_venue_area(t.inproceedings.select("_id", "booktitle"), t.venue_areas).drop("booktitle")
    stream = read_stream(spark, t.path("area_updates"), schemas.AREA_UPDATES)
    corrections.apply_updates(stream, labelled, table, checkpoint).awaitTermination()
    return corrections.read_area_history(spark, table, labelled.schema)


def stream_papers_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    table, checkpoint = _stream_paths(spark, "stream_papers_per_area")
    stream = read_stream(spark, t.path("inproceedings"), schemas.INPROCEEDINGS)
    paper_counts.papers_per_area(stream, t.venue_areas, table, checkpoint).awaitTermination()
    return paper_counts.read_papers_per_area(spark, table)


def _paper_streams(t: Bibliography) -> tuple[DataFrame, DataFrame]:
    return (
        read_stream(t.spark, t.path("articles"), schemas.ARTICLES),
        read_stream(t.spark, t.path("inproceedings"), schemas.INPROCEEDINGS),
    )


def stream_collaborator_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's distinct co-authors per decade, kept as papers arrive."""
    table, checkpoint = _stream_paths(spark, "stream_collaborator_degree")
    streams = _paper_streams(_tables(spark, data_dir))
    author_streams.collaborator_degree(*streams, table, checkpoint).awaitTermination()
    return author_streams.read_collaborator_degree(spark, table)


def stream_heavy_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors with a large share of all entries, watched in fixed memory as papers arrive."""
    table, checkpoint = _stream_paths(spark, "stream_heavy_authors")
    streams = _paper_streams(_tables(spark, data_dir))
    author_streams.heavy_authors(*streams, table, checkpoint).awaitTermination()
    return author_streams.read_heavy_authors(spark, table)


def active_authors_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors active in each area over every five years, from stored summaries."""
    t = _tables(spark, data_dir)
    root = new_work_path(spark, "author_summaries")
    activity.add_papers(t.inproceedings, t.venue_areas, root, 0)
    return activity.active_authors(spark, root)


def bibliography_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers and authors per collection, area and decade, with all subtotals."""
    t = _tables(spark, data_dir)
    return cube.bibliography_cube(t.articles, t.inproceedings, t.venue_areas)


# ---------------------------------------------------------------- the co-author graph


def academic_family_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's line of likely advisers back to its founder."""
    t = _tables(spark, data_dir)
    return people.academic_family_tree(t.articles, t.inproceedings)


def split_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The people who publish under the same name, told apart."""
    t = _tables(spark, data_dir)
    return people.split_namesakes(t.articles, t.inproceedings)


def suggest_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers without a conflict of interest for the papers of 2026."""
    t = _tables(spark, data_dir)
    return reviewers.suggest_reviewers(t.articles, t.inproceedings)


def coauthor_link_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs likely to write together in the 2010s, from who wrote together in the 2000s."""
    t = _tables(spark, data_dir)
    return link_prediction.coauthor_link_prediction(t.articles, t.inproceedings)


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return graphs.coauthor_components(t.articles, t.inproceedings)


def coauthor_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return graphs.coauthor_distance(t.articles, t.inproceedings)


def author_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return graphs.author_pagerank(t.articles, t.inproceedings)


def coauthor_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return graphs.coauthor_triangles(t.articles, t.inproceedings)


def coauthor_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return graphs.coauthor_core_numbers(t.articles, t.inproceedings)


def community_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return graphs.community_labels(t.articles, t.inproceedings)


# ---------------------------------------------------------------- estimates, similarity, learning


def approx_distinct_authors_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return estimates.approx_distinct_authors_per_decade(t.articles, t.inproceedings)


def approx_heavy_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return estimates.approx_heavy_authors(t.articles, t.inproceedings)


def approx_team_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return estimates.approx_team_size_quantiles(t.articles, t.inproceedings)


def title_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.title_near_duplicates(_tables(spark, data_dir).inproceedings)


def predict_unknown_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for unclassified papers; the held-out accuracy is logged and stored."""
    t = _tables(spark, data_dir)
    predictions, model = learning.predict_unknown_areas(t.inproceedings, t.venue_areas)
    metrics = spark.createDataFrame(
        [(model.held_out_accuracy, model.n_train, model.n_held_out)],
        "held_out_accuracy double, n_train long, n_held_out long",
    )
    path = write_table(metrics, new_work_path(spark, "predict_unknown_areas_accuracy"))
    log.info("area model held-out accuracy %.4f (%s)", model.held_out_accuracy, path)
    return predictions


def venue_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return learning.venue_topic_clusters(t.inproceedings)


# ---------------------------------------------------------------- tables laid out for later reads


def papers_of_stored_years(spark: SparkSession, data_dir: str, first: int = 2000, last: int = 2009) -> DataFrame:
    """The papers of some years, from a stored table that holds each year apart."""
    t = _tables(spark, data_dir)
    papers = publications_of(t.articles, t.inproceedings).drop("area", "decade")
    root = new_work_path(spark, "papers_by_year")
    layouts.store_by_year(papers, root)
    return layouts.read_years(spark, root, first, last).select("source", "_id", "year", "authors")


def stored_membership_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collaborators of each author by decade and area, joined from two tables stored by author and decade."""
    t = _tables(spark, data_dir)
    stored = []
    for name, df in (
        ("memberships", reports.area_memberships(t.inproceedings, t.venue_areas)),
        ("degrees", reports.collaborator_degree(t.articles, t.inproceedings)),
    ):
        path = new_work_path(spark, name)
        table = f"{name}_{path.rsplit('/', 1)[1]}"
        stored.append(layouts.store_bucketed(df, table, path, ["author", "decade"], buckets=8))
    return stored[0].join(stored[1], ["author", "decade"])


# ---------------------------------------------------------------- cleaned and corrected papers


def clean_bibliography(spark: SparkSession, data_dir: str, output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Store one cleaned table of all papers, and beside it the records whose year is no number."""
    t = _tables(spark, data_dir)
    _stored(spark, cleaning.quarantined_records(t.articles, t.inproceedings), "quarantined_records", quarantine)
    return _stored(spark, cleaning.clean_bibliography(t.articles, t.inproceedings), "clean_bibliography", output)


def corrected_area_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store the papers with corrected areas, then report on the areas stored."""
    papers = apply_area_updates(spark, data_dir, output)
    return reports.stored_area_report(_tables(spark, data_dir).articles, papers)


def emerging_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return titles.emerging_title_words(t.articles, t.inproceedings)


def journal_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return titles.journal_versions(t.articles, t.inproceedings)


def suggest_venue_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return venues.suggest_venue_areas(t.inproceedings, t.venue_areas)


# ---------------------------------------------------------------- the whole report


def bibliography_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight reports in one job, store each, and list what was stored."""
    t = _tables(spark, data_dir)
    out_dir = new_work_path(spark, "bibliography_report")
    return pipeline.store_bibliography_report(spark, t.articles, t.inproceedings, t.venue_areas, out_dir)


# ---------------------------------------------------------------- single dataflow steps


def scan_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).articles


def scan_inproceedings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).inproceedings


def reset_field(spark: SparkSession, data_dir: str) -> DataFrame:
    return reset_area(spark, data_dir)


def update_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled papers with the feed's winners applied by ``_id``, stored as a new snapshot."""
    t = _tables(spark, data_dir)
    labelled = with_venue_area(t.inproceedings, t.venue_areas)
    updated = feed.apply_corrections(labelled, feed.winning_corrections(t.area_updates))
    return _stored(spark, updated, "update_by_key")


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps.project_fields(_tables(spark, data_dir).inproceedings)


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return steps.derive_area(t.inproceedings, t.venue_areas)


def filter_area(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return steps.filter_area(t.inproceedings, t.venue_areas)


def filter_known(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return steps.filter_known(t.inproceedings, t.venue_areas)


def filter_has_year(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return steps.filter_has_year(t.articles, t.inproceedings)


def filter_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return steps.filter_year_range(t.articles, t.inproceedings)


def filter_multi_author(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return steps.filter_multi_author(t.articles, t.inproceedings)


def filter_having(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return steps.filter_having(t.articles, t.inproceedings)


def venue_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return venue_area_lookup(spark, data_dir)


def parse_year(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return steps.parsed_years(t.articles, t.inproceedings)


def decade_label(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return steps.parsed_years(t.articles, t.inproceedings).select("source", "_id", "decade")


def compare_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return steps.compare_counts(t.articles, t.inproceedings)


def ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_collaborators(spark, data_dir).select("decade", "area", "avg_collaborators")


def explode_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return steps.explode_authors(t.articles, t.inproceedings)


def explode_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return steps.explode_with_context(t.inproceedings, t.venue_areas)


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return steps.coauthor_pairs(t.articles, t.inproceedings)


def join_membership_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return steps.join_membership_degree(t.articles, t.inproceedings, t.venue_areas)


def join_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return steps.join_aggregates(t.articles, t.inproceedings, t.venue_areas)


def outer_join_author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return steps.outer_join_author_counts(t.articles, t.inproceedings)


def cohort_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_recent_counts(spark, data_dir)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return publication_counts(spark, data_dir)


def count_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return papers_per_decade(spark, data_dir)


def count_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return steps.count_by_author(t.articles, t.inproceedings)


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return steps.sum_by_key(t.articles, t.inproceedings)


def multi_sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return author_source_counts(spark, data_dir)


def avg_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return steps.avg_by_key(t.articles, t.inproceedings, t.venue_areas)


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return steps.top_k_authors(t.articles, t.inproceedings)


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return steps.sort_by_key(t.articles, t.inproceedings, t.venue_areas)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return steps.union_all(t.articles, t.inproceedings)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return steps.distinct_rows(t.inproceedings, t.venue_areas)


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return steps.union_distinct(t.articles, t.inproceedings)
