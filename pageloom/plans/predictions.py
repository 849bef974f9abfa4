"""Jobs that train models on student records and generate predictions.

Both jobs split train and test data by creation time, so the ``test`` rows measure performance on
pages newer than any in the training set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat

from pageloom.operators import learning
from pageloom.plans.inputs import read_flat_tables
from pageloom.plans.reports import compute_market_pay
from pageloom.sources.scratch import materialize
from pageloom.template import TEMPLATE

PAY_TEST_FROM = "2024-04-20T00:00:00Z"
OUTCOME_TEST_FROM = "2024-05-01T00:00:00Z"

# Role relations used as pay features, mapped to the columns read from the linked pages.
PAY_FEATURES = {
    "Level": ["Name"],
    "Location": ["City", "Country", "Region"],
    "Functional_Unit": ["Name"],
    "Remote_Status": ["Name"],
}


def estimate_market_base(
    spark: SparkSession, data_dir: str, test_from: str = PAY_TEST_FROM
) -> DataFrame:
    """Train on roles with a known market base pay and predict it for every role."""
    table = TEMPLATE["Roles"]
    columns = {
        link.target: PAY_FEATURES[link.name] for link in table.pick(*PAY_FEATURES)
    }
    columns["Roles"] = ["Title", "Market_Compensation", *PAY_FEATURES]
    columns["Market Compensation"] = ["Market_Base"]
    tables = read_flat_tables(spark, data_dir, columns)

    roles = learning.with_linked_features(tables, table, PAY_FEATURES)
    labels = compute_market_pay(tables).selectExpr(
        "role_id AS id", "market_base AS known_base"
    )
    examples = roles.join(labels, "id", "left").select(
        col("id").alias("role_id"),
        learning.split_by_created_time("known_base", test_from).alias("data_split"),
        "known_base",
        concat(
            "traits", learning.build_categorical_features("Title", array("Title"))
        ).alias("traits"),
    )
    predictions = learning.estimate_amounts(
        materialize(examples), "known_base", "estimated_base"
    )
    return predictions.drop("traits")


def predict_interview_outcome(
    spark: SparkSession, data_dir: str, test_from: str = OUTCOME_TEST_FROM
) -> DataFrame:
    """Predict each interview's pass probability from its round and preparation hours."""
    columns = {
        "Interviews": ["Outcome", "Prep_Hours", "Round"],
        "Interview Rounds": ["Name"],
    }
    tables = read_flat_tables(spark, data_dir, columns)
    interviews = learning.with_linked_features(
        tables, TEMPLATE["Interviews"], {"Round": ["Name"]}
    )
    examples = interviews.selectExpr(
        "id AS interview_id",
        "created_time",
        "traits",
        "CASE Outcome WHEN 'Passed' THEN true WHEN 'Failed' THEN false END AS passed",
        # Log-transform the hours so that outliers from typos do not skew the model.
        "log1p(greatest(Prep_Hours, 0)) AS hours",
        "double(Prep_Hours IS NULL) AS hours_unknown",
    ).withColumn("data_split", learning.split_by_created_time("passed", test_from))
    predictions = learning.estimate_probabilities(
        materialize(examples), "passed", ["hours", "hours_unknown"], "pass_probability"
    )
    return predictions.select(
        "interview_id", "data_split", "passed", "pass_probability"
    )
