"""Research field classification from a work's text, using multinomial naive Bayes."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    collect_set,
    concat_ws,
    expr,
    lit,
)

from shelfmark.functions.abstracts import rebuild_abstract
from shelfmark.functions.words import words
from shelfmark.operators.works import current_works, field_id
from shelfmark.sources.scratch import Checkpoint

# Feature hashing keeps the model size fixed regardless of vocabulary size.
_NUM_HASHED_FEATURES = 1 << 16
_SMOOTHING = 0.1


def predict_fields(works: DataFrame, cutoff_year: int) -> DataFrame:
    """Train on labeled works before `cutoff_year` and predict the field of all other works.

    Only the title and abstract are used. A work with neither gets the most frequent field.
    """
    text = concat_ws(" ", "title", rebuild_abstract("abstract_inverted_index"))
    tokenized = current_works(
        works, "publication_year", actual_field_id=field_id(), text=text
    ).select(
        "work_id",
        "actual_field_id",
        array_distinct(words("text")).alias("words"),
        expr(f"IF(publication_year < {cutoff_year}, actual_field_id, NULL) AS lesson"),
    )
    checkpoint = Checkpoint(tokenized, "papers", fields=collect_set("lesson"))
    field_ids = sorted(checkpoint.measured["fields"])
    hasher = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    features_df = hasher.transform(checkpoint.rows)
    inference_df = features_df.filter("lesson IS NULL")
    if not field_ids:
        return inference_df.selectExpr(
            "work_id", "actual_field_id", "string(NULL) AS predicted_field_id"
        )

    field_id_array = lit(field_ids)
    label = (array_position(field_id_array, col("lesson")) - 1).alias("label")
    training_df = features_df.filter("lesson IS NOT NULL").select("features", label)
    model = NaiveBayes(
        smoothing=_SMOOTHING, probabilityCol="", rawPredictionCol=""
    ).fit(training_df)
    predicted_field_id = field_id_array[col("prediction").cast("int")].alias(
        "predicted_field_id"
    )
    return model.transform(inference_df).select(
        "work_id", "actual_field_id", predicted_field_id
    )
