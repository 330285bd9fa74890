"""Binary classifier shared by fraud and payment scoring."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

_L2_REG_PARAM = 0.005


def fit_and_score(
    df: DataFrame, train_df: DataFrame, label: str, features: Sequence[str]
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add ``score``, the predicted probability of ``label``, to ``df``.

    ``features`` are SQL expressions that must be valid and non-null on both DataFrames. Unless the training data
    contains both classes, no model can be fitted and all rows get the same smoothed base rate.
    """
    positives, total = train_df.selectExpr(f"count_if({label})", "count(*)").first()
    if positives in (0, total):
        return df.withColumn("score", lit((positives + 1) / (total + 2)))
    feature_array = expr(
        f"array({', '.join(f'double({feature})' for feature in features)})"
    )
    assembled = train_df.select(
        array_to_vector(feature_array).alias("features"),
        expr(f"double({label}) AS label"),
    )
    model = LogisticRegression(regParam=_L2_REG_PARAM, maxIter=50, tol=1e-4).fit(
        assembled
    )
    terms = [
        f"{float(weight)!r}D * double({feature})"
        for weight, feature in zip(model.coefficients, features)
    ]
    return df.selectExpr(
        "*", f"1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)}))) AS score"
    )
