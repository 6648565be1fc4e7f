"""Category classifier trained on rule-labelled transactions, used to suggest a category when no keyword matches."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_union,
    col,
    count,
    expr,
    lit,
    regexp_extract_all,
)

from ledgerloom.operators.categories import OTHER_EXPENSE, OTHER_INCOME
from ledgerloom.sources.scratch import checkpoint, unique_scratch_path

NUM_FEATURES = 2**15
# Rule-based labels are perfectly separable, so the weights would diverge without regularisation.
REG_PARAM = 1e-4
TOLERANCE = 1e-4
MAX_ITERATIONS = 2**31 - 1


def _extract_terms() -> Column:
    """Tokenise the narration, dropping reference number digits, and add a token for direction and order of magnitude."""
    words = regexp_extract_all(
        expr("lower(upper(coalesce(narration, '')))"), lit(r"[\p{L}\p{M}]{2,}"), 0
    )
    magnitude_expr = "length(string(bigint(greatest(debit_amount, credit_amount))))"
    return array_union(
        words, expr(f"array(concat(if(credit_amount > 0, '+', '-'), {magnitude_expr}))")
    )


def fit_category_model(train_df: DataFrame) -> PipelineModel:
    """Fit a softmax regression on hashed ``terms`` to convergence, aggregating duplicate examples into weighted rows."""
    weighted_df = checkpoint(
        train_df.groupBy("terms", "category").agg(count("*").alias("weight"))
    )
    label_indexer = StringIndexer(
        inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(weighted_df)
    stages = [
        HashingTF(inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES),
        LogisticRegression(
            family="multinomial",
            weightCol="weight",
            fitIntercept=False,
            regParam=REG_PARAM,
            tol=TOLERANCE,
            maxIter=MAX_ITERATIONS,
        ),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(weighted_df))


def _make_serializable(model: PipelineModel, spark: SparkSession) -> PipelineModel:
    """Save and reload a one- or two-class model to drop its training summary, which holds the non-serializable session."""
    hashing_tf, lr_model, label_converter = model.stages
    if lr_model.numClasses > 2:
        return model
    lr_model.save(path := unique_scratch_path(spark, "model"))
    return PipelineModel(
        [hashing_tf, LogisticRegressionModel.load(path), label_converter]
    )


def predict_categories(categorised_df: DataFrame, holdout_start: date) -> DataFrame:
    """Predict a category for each transaction on or after ``holdout_start``, training only on earlier ones.

    Transactions that matched no rule are scored but excluded from training.
    """
    transactions_df = checkpoint(
        categorised_df.select(
            "transaction_id", "txn_date", "category", _extract_terms().alias("terms")
        ).distinct()
    )
    is_holdout = col("txn_date") >= lit(holdout_start)
    train_df = transactions_df.filter(
        ~is_holdout & ~col("category").isin(OTHER_INCOME, OTHER_EXPENSE)
    )
    holdout_df = transactions_df.filter(is_holdout).selectExpr(
        "transaction_id", "category AS rule_category", "terms"
    )
    if train_df.isEmpty():
        null_predictions = (
            "string(NULL) AS predicted_category",
            "double(NULL) AS confidence",
        )
        return holdout_df.selectExpr(
            "transaction_id", "rule_category", *null_predictions
        )
    confidence = array_max(vector_to_array(col("probability"))).alias("confidence")
    predictions_df = _make_serializable(
        fit_category_model(train_df), categorised_df.sparkSession
    ).transform(holdout_df)
    return predictions_df.select(
        "transaction_id", "rule_category", "predicted_category", confidence
    )
