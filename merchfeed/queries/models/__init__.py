"""Predictions for rows and articles with incomplete planning data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchfeed.models import adoption_scorecard, price_points
from merchfeed.operators.seasons import DELTA, INITIAL, get_tracked_workbooks
from merchfeed.queries import publish_and_read
from merchfeed.sources.tables import Tables
from merchfeed.sources.workspace import materialize


def adoption_likelihood(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a scorecard on the delta seasons, store it, and score the initial seasons with it."""
    tables = Tables(spark, input_dir)
    workbooks = get_tracked_workbooks(tables.workbooks, tables.seasons, DELTA, INITIAL)
    features = materialize(
        adoption_scorecard.extract_row_features(tables.cells, workbooks)
    )
    scorecard = adoption_scorecard.fit_scorecard(
        features.filter(F.col("mode") == DELTA)
    )
    published_scorecard = publish_and_read("adoption_scorecard", scorecard)
    return adoption_scorecard.score(
        features.filter(F.col("mode") == INITIAL), published_scorecard
    )


def price_point_imputation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the known and suggested price points of each priced article."""
    tables = Tables(spark, input_dir)
    priced_articles = price_points.get_priced_articles(
        tables.articles, tables.characteristics, tables.master, tables.codes
    )
    return price_points.suggest_price_points(priced_articles)
