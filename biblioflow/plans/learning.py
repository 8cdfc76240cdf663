"""Area prediction from titles, and venues grouped by title words.

Conference papers at taxonomy venues carry their venue's area; a multinomial
naive Bayes model on hashed title words (Spark ML) learns the areas and
predicts one for every unclassified paper.  Training, held-out evaluation and
prediction are distributed Spark ML stages; no rows reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, IndexToString, Normalizer, StringIndexer
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflow.operators.classify import taxonomy_lookup
from biblioflow.plans.similarity import title_words
from biblioflow.session import materialize
from biblioflow.sources.schemas import NAMED_AREAS


@dataclass
class AreaModel:
    """A fitted title classifier and its accuracy on withheld labelled papers."""

    model: PipelineModel
    held_out_accuracy: float
    n_train: int
    n_held_out: int


def labelled_titles(inproceedings: DataFrame, venue_areas: DataFrame) -> DataFrame:
    """``(_id, words, area)`` for papers at taxonomy venues with a title."""
    venues = taxonomy_lookup(venue_areas, NAMED_AREAS)
    papers = inproceedings.where(F.col("title").isNotNull()).join(
        venues, inproceedings["booktitle"] == venues["_venue"], "inner"
    )
    return papers.select("_id", title_words(F.col("title")).alias("words"), F.col("_venue_area").alias("area"))


def unclassified_titles(inproceedings: DataFrame, venue_areas: DataFrame) -> DataFrame:
    """``(_id, words)`` for titled papers whose venue is null or not in the taxonomy."""
    venues = taxonomy_lookup(venue_areas)
    papers = inproceedings.where(F.col("title").isNotNull()).join(
        venues, inproceedings["booktitle"] == venues["_venue"], "left_anti"
    )
    return papers.select("_id", title_words(F.col("title")).alias("words"))


def _pipeline(num_features: int, smoothing: float) -> Pipeline:
    indexer = StringIndexer(inputCol="area", outputCol="label", handleInvalid="keep")
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=num_features)
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial")
    return Pipeline(stages=[indexer, tf, nb])


def fit_area_model(
    labelled: DataFrame,
    held_out_fraction: float = 0.2,
    seed: int = 7,
    num_features: int = 1 << 18,
    smoothing: float = 1.0,
) -> AreaModel:
    """Fit on a random ``1 - held_out_fraction`` of ``labelled``; score the rest.

    The reported accuracy is measured on the withheld part; the returned
    model is then refitted on every labelled paper.
    """
    labelled = materialize(labelled, "labelled_titles")
    train, test = labelled.randomSplit([1 - held_out_fraction, held_out_fraction], seed)
    trial = _pipeline(num_features, smoothing).fit(train)
    scored = trial.transform(test)
    accuracy = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored)
    n_train, n_test = train.count(), test.count()
    final = _pipeline(num_features, smoothing).fit(labelled)
    return AreaModel(final, float(accuracy), n_train, n_test)


def predict_areas(model: PipelineModel, papers: DataFrame) -> DataFrame:
    """``(_id, predicted_area)`` for ``(_id, words)`` rows."""
    labels = model.stages[0].labelsArray[0]
    scored = model.transform(papers.withColumn("area", F.lit(None).cast("string")))
    names = IndexToString(inputCol="prediction", outputCol="predicted_area", labels=list(labels))
    return names.transform(scored).select("_id", "predicted_area")


def predict_unknown_areas(inproceedings: DataFrame, venue_areas: DataFrame) -> tuple[DataFrame, AreaModel]:
    """Predicted areas of unclassified papers, and the model with its held-out accuracy.

    Without a paper to learn from there are no predictions, and no model.
    """
    labelled = labelled_titles(inproceedings, venue_areas)
    if labelled.isEmpty():
        unknown = unclassified_titles(inproceedings, venue_areas)
        return unknown.select("_id", F.lit("").alias("predicted_area")).limit(0), AreaModel(None, float("nan"), 0, 0)
    model = fit_area_model(labelled)
    return predict_areas(model.model, unclassified_titles(inproceedings, venue_areas)), model


def venue_topic_clusters(
    inproceedings: DataFrame, topics: int = 8, num_features: int = 1024, seed: int = 7
) -> DataFrame:
    """``(booktitle, topic, n_papers)``: venues grouped by the words of their papers' titles.

    A venue is the sum of its titles' hashed word counts, weighted down for
    words that many venues use and scaled to length 1; k-means groups these
    vectors.  ``topic`` numbers the groups.  Papers without a title or a venue
    are left out; without any others there are no rows.
    """
    titled = inproceedings.where(F.col("title").isNotNull() & F.col("booktitle").isNotNull()).select(
        "booktitle", title_words(F.col("title")).alias("words")
    )
    counted = HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features).transform(titled)
    venues = materialize(
        counted.groupBy("booktitle").agg(Summarizer.sum(F.col("tf")).alias("tf"), F.count(F.lit(1)).alias("n_papers")),
        "venue_words",
    )
    if venues.isEmpty():
        return venues.select("booktitle", F.lit(0).alias("topic"), "n_papers")
    stages = [
        IDF(inputCol="tf", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
        KMeans(k=topics, seed=seed, predictionCol="topic"),
    ]
    return Pipeline(stages=stages).fit(venues).transform(venues).select("booktitle", "topic", "n_papers")
