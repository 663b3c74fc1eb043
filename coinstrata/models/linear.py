"""Apply a fitted linear model as a native column expression."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features_col: str
) -> Column:
    """Return the intercept plus the dot product of the coefficients and the ``features_col`` array.

    ``model.transform`` serialises the training summary, including the session, into every task.
    That fails once the session has observed a query, which every table write does.
    """
    weights = model.coefficients.toArray().tolist()
    terms = [
        F.col(features_col)[index] * weight for index, weight in enumerate(weights)
    ]
    return sum(terms, F.lit(model.intercept))
