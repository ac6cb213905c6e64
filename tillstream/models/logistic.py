"""Logistic regression shared by the binary classification models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from tillstream.sources.workspace import cached

_NUM_HASHED_FEATURES = 2**14
_PROBABILITY_EPSILON = 1e-6


def add_predicted_probability(
    df: DataFrame,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    output_col: str,
    penalty: float = 1.0,
    weight: Column | float = 1.0,
) -> DataFrame:
    """Fit on ``train_df`` and add the predicted probability, strictly between 0 and 1, to ``df``.

    String features are hashed, so the model has a fixed size and tolerates unseen values.
    ``penalty`` is the precision of a normal prior on each coefficient: its effect shrinks as the
    total training ``weight`` grows. If either class is missing from the training data, every row
    gets the Laplace-smoothed base rate.
    """
    weighted_df = train_df.groupBy(
        *feature_cols, col(label_col).cast("double").alias("_label")
    ).agg(F.sum(lit(weight)).alias("_weight"))
    weighted_df = weighted_df.filter(col("_weight") > 0)
    with cached(weighted_df):
        label_weights = dict(weighted_df.groupBy("_label").sum("_weight").collect())
        total_weight = sum(label_weights.values())
        if len(label_weights) < 2:
            return df.withColumn(
                output_col, lit((label_weights.get(1.0, 0) + 1) / (total_weight + 2))
            )
        if any(dtype == "string" for _, dtype in weighted_df.dtypes):
            encoder = FeatureHasher(numFeatures=_NUM_HASHED_FEATURES)
        else:
            encoder = VectorAssembler()
        encoder.setInputCols(list(feature_cols)).setOutputCol("features")
        model = LogisticRegression(
            labelCol="_label",
            weightCol="_weight",
            regParam=penalty / total_weight,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        ).fit(encoder.transform(weighted_df))
    probability = vector_to_array(col("probability"))[1]
    probability = least(
        greatest(probability, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )
    return model.transform(encoder.transform(df)).select(
        *df.columns, probability.alias(output_col)
    )
