"""Linear models over categorical page features, trained with Spark ML.

The ``traits`` column holds features as strings such as ``Level.Name=senior``. Every workbook has
its own copy of each lookup page, so features are built from a linked page's values, never its id.
Feature hashing means there is no limit on vocabulary size; an unseen feature has no effect unless
its hash collides with another.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    avg,
    col,
    concat,
    count,
    exp,
    lit,
    log,
    size,
    to_timestamp,
    transform,
    when,
)

from pageloom.functions.text import ascii_lower, trim
from pageloom.model import Table
from pageloom.operators.pages import FlatTables
from pageloom.operators.relations import Link, resolve_links

NUM_HASHED_FEATURES = 1 << 17
# L2 regularization strength, as the number of rows at which a feature's weight is shrunk by half.
PRIOR_ROWS = 1.0

_IS_TRAIN_SQL = "data_split = 'train'"


def split_by_created_time(label_col: str, test_from: str) -> Column:
    """Assign each page to ``train`` if created before ``test_from``, otherwise to ``test``.

    Pages with a null label are assigned to ``unlabeled``.
    """
    return (
        when(col(label_col).isNull(), "unlabeled")
        .when(col("created_time") < to_timestamp(lit(test_from)), "train")
        .otherwise("test")
    )


def build_categorical_features(name: str, values: Column) -> Column:
    """Build one feature per distinct normalized value in an array, plus one for their count."""
    categories = array_distinct(
        transform(array_compact(values), lambda v: ascii_lower(trim(v)))
    )
    features = transform(categories, lambda category: concat(lit(f"{name}="), category))
    return array_append(features, concat(lit(f"{name}#"), size(categories)))


def with_linked_features(
    tables: FlatTables, table: Table, columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return a table's pages with ``traits`` built from the given columns of their linked pages."""
    links = [
        Link(link.name, link.target, {name: name for name in columns[link.name]})
        for link in table.pick(*columns)
    ]
    lookup_cols = sorted({name for names in columns.values() for name in names})
    targets = tables.rows.filter(
        col("table_name").isin([link.source for link in links])
    )
    resolved = resolve_links(
        tables[table.name],
        ["id"],
        links,
        targets.selectExpr("table_name AS _source", "id AS _target", *lookup_cols),
    )
    features = [
        build_categorical_features(f"{relation}.{name}", col(relation)[name])
        for relation, names in columns.items()
        for name in names
    ]
    return resolved.withColumn("traits", concat(*features)).drop(*columns)


def estimate_amounts(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Add a positive prediction of ``label_col`` from ``traits``; null without training rows.

    Fits a ridge regression on the log of the label, so each feature has a multiplicative effect.
    """
    train_df = df.filter(_IS_TRAIN_SQL).withColumn("label", log(label_col))
    if not (train_count := train_df.count()):
        return df.withColumn(prediction_col, lit(None).cast("double"))
    stages = [
        HashingTF(
            inputCol="traits", outputCol="features", numFeatures=NUM_HASHED_FEATURES
        ),
        LinearRegression(
            regParam=PRIOR_ROWS / train_count,
            standardization=False,
            solver="l-bfgs",
            maxIter=50,
            tol=1e-4,
        ),
    ]
    scored = Pipeline(stages=stages).fit(train_df).transform(df)
    return scored.select(*df.columns, exp("prediction").alias(prediction_col))


def estimate_probabilities(
    df: DataFrame, label_col: str, numeric_cols: Sequence[str], prediction_col: str
) -> DataFrame:
    """Add the probability of ``label_col`` by logistic regression on ``traits`` and numeric inputs.

    ``numeric_cols`` must not contain nulls. The prediction is null if there are no training rows.
    """
    train_df = df.filter(_IS_TRAIN_SQL).withColumn(
        "label", col(label_col).cast("double")
    )
    train_count, positive_rate = train_df.agg(count("*"), avg("label")).first()
    if positive_rate in (None, 0, 1):
        return df.withColumn(prediction_col, lit(positive_rate).cast("double"))
    stages = [
        HashingTF(
            inputCol="traits", outputCol="trait_flags", numFeatures=NUM_HASHED_FEATURES
        ),
        VectorAssembler(inputCols=["trait_flags", *numeric_cols], outputCol="features"),
        LogisticRegression(
            regParam=PRIOR_ROWS / train_count,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        ),
    ]
    scored = Pipeline(stages=stages).fit(train_df).transform(df)
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(prediction_col)
    )
