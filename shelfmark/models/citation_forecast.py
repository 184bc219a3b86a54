"""Citation prediction using ridge regression on work features, with a per-source correction."""

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, count_if, expr, lit

from shelfmark.functions.nested import decode
from shelfmark.operators.works import current_works, field_id, oa_status
from shelfmark.sources.scratch import Checkpoint, materialize

# Small enough for the normal equation solver, which needs a single pass over the data.
_NUM_HASHED_FEATURES = 512
# Prior strength: the effect of a feature or source seen in about this many works shrinks by half.
_PRIOR_WORKS = 5

_FEATURE_EXPRESSIONS = {
    "year": "string(publication_year)",
    "period": "string(publication_year DIV 4)",
    "work_type": "type",
    "work_language": "language",
    "field": "field_id",
    "access": "oa_status",
    "source_type": "source.type",
    "is_core": "string(source.is_core)",
    "team_size": "string(floor(log2(authors + 0.5)))",
    "reference_count": "string(floor(log2(cited + 0.5)))",
}


def predict_log_citations(works: DataFrame, is_holdout: Column) -> DataFrame:
    """Predict ln(1 + citations) for works matching `is_holdout`, a predicate on `work_id`.

    The model is trained on all other works. Source cardinality is too high to use as a feature, so
    predictions are adjusted by each source's mean residual, shrunk toward zero.
    """
    location = decode(
        "primary_location", {"source": {"id": str, "type": str, "is_core": bool}}
    )
    labeled_works = (
        current_works(
            works,
            "cited_by_count",
            "publication_year",
            "type",
            "language",
            field_id=field_id(),
            oa_status=oa_status(),
            source=location["source"],
            authors=array_size(decode("authorships", [{}])),
            cited=array_size(decode("referenced_works", [str])),
        )
        .filter("cited_by_count >= 0")
        .selectExpr(
            "work_id",
            "source.id AS source_id",
            "log1p(cited_by_count) AS label",
            *(
                f"coalesce({expression}, '') AS {name}"
                for name, expression in _FEATURE_EXPRESSIONS.items()
            ),
        )
    )
    checkpoint = Checkpoint(labeled_works, "papers", examples=count_if(~is_holdout))
    predictions = _fit_and_predict(
        checkpoint.rows, ~is_holdout, checkpoint.measured["examples"]
    )
    source_effects = (
        predictions.filter(~is_holdout)
        .groupBy("source_id")
        .agg(expr(f"sum(label - prediction) / (count(*) + {_PRIOR_WORKS}) AS effect"))
    )
    return (
        predictions.filter(is_holdout)
        .join(materialize(source_effects, "source_effects"), "source_id", "left")
        .selectExpr(
            "work_id",
            "label AS actual_log_citations",
            "greatest(prediction + coalesce(effect, 0), 0) AS predicted_log_citations",
        )
    )


def _fit_and_predict(
    labeled_works: DataFrame, is_training: Column, training_count: int
) -> DataFrame:
    """Fit a ridge regression on the training rows and add a `prediction` column to all rows."""
    if not training_count:
        return labeled_works.withColumn("prediction", lit(0.0))
    hasher = FeatureHasher(
        inputCols=[*_FEATURE_EXPRESSIONS],
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    features_df = hasher.transform(labeled_works)
    reg_param = _PRIOR_WORKS / training_count
    ridge = LinearRegression(regParam=reg_param, standardization=False, solver="normal")
    return ridge.fit(features_df.filter(is_training)).transform(features_df)
