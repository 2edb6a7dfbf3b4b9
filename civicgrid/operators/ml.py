"""Grade classification with MLlib: repeatable stratified split, forest, report, importances."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from civicgrid import rules
from civicgrid.operators.ordering import values_at


def stratified_split(df: DataFrame, label: str, keys: list[str],
                     params: rules.ForestParams = rules.ForestParams()) -> DataFrame:
    """Add ``split`` = 'test' for floor(fraction x n) rows of each label (at least one from n >= min rows).

    Rows are taken in a seeded hash order of the keys, so the same rows and
    seed give the same split on every run and cluster layout.  Each label's
    last test row is looked up and every row compared with it.
    """
    place = F.struct(F.xxhash64(F.lit(params.seed), *keys).alias("hash"), *keys)

    def last_test_row(n: Column) -> Column:
        n_test = F.floor(n * F.lit(params.test_fraction))
        return F.array(F.when((n >= params.min_rows_for_test) & (n_test < 1), F.lit(1)).otherwise(n_test) - 1)
    last = values_at(df, [label], place, last_test_row).select(F.col(label).alias("_label"), F.col("found")[0].alias("_last"))
    return df.join(last, df[label].eqNullSafe(F.col("_label")), "left").withColumn(
        "split", F.when(place <= F.col("_last"), F.lit("test")).otherwise(F.lit("train"))).drop("_label", "_last")


def train_forest(train: DataFrame, features: list[str], label: str,
                 params: rules.ForestParams = rules.ForestParams()) -> PipelineModel:
    assembler = VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="keep")
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="_label", predictionCol="_prediction",
        numTrees=params.num_trees, seed=params.seed, maxDepth=params.max_depth,
        featureSubsetStrategy=params.feature_subset, **params.extra)
    labelled = train.withColumn("_label", F.col(label).cast("double"))
    return Pipeline(stages=[assembler, forest]).fit(labelled)


def predict(model: PipelineModel, df: DataFrame, out: str = "prediction") -> DataFrame:
    scored = model.transform(df)
    return scored.withColumn(out, F.col("_prediction").cast("int")).drop(
        "_features", "_prediction", "rawPrediction", "probability")


def classification_report(df: DataFrame, label: str = "grade", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy, macro and weighted rows.

    Built from one (label, prediction) count table, which has at most
    classes^2 rows whatever the number of scored rows.
    """
    pairs = df.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n"))
    classes = (pairs.select(F.col(label).alias("c")).union(pairs.select(F.col(prediction).alias("c")))
               .where(F.col("c").isNotNull()).distinct())
    per = classes.join(pairs, (pairs[label] == classes["c"]) | (pairs[prediction] == classes["c"]), "left").groupBy("c").agg(
        F.sum(F.when(F.col(label) == F.col("c"), F.col("n")).otherwise(0)).alias("support"),
        F.sum(F.when(F.col(prediction) == F.col("c"), F.col("n")).otherwise(0)).alias("predicted"),
        F.sum(F.when((F.col(label) == F.col("c")) & (F.col(prediction) == F.col("c")), F.col("n")).otherwise(0)).alias("correct"),
    )
    p = F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).otherwise(F.lit(0.0))
    r = F.when(F.col("support") > 0, F.col("correct") / F.col("support")).otherwise(F.lit(0.0))
    per = per.withColumns({"precision": p, "recall": r})
    per = per.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                      2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
                         .otherwise(F.lit(0.0)))
    classes_out = per.select(F.col("c").cast("string").alias("label"), "precision", "recall", "f1",
                             F.col("support").cast("long").alias("support"))
    totals = pairs.agg(F.sum("n").alias("total"),
                       F.sum(F.when(F.col(label) == F.col(prediction), F.col("n")).otherwise(0)).alias("correct"))
    acc = F.when(F.col("total") > 0, F.col("correct") / F.col("total")).otherwise(F.lit(0.0))
    accuracy = totals.select(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"),
                             acc.alias("f1"), F.col("total").cast("long").alias("support"))
    means = per.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
        F.sum("support").cast("long").alias("support"))
    macro = means.select(F.lit("macro").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                         F.col("mf").alias("f1"), "support")
    weighted = means.select(F.lit("weighted").alias("label"), F.col("wp").alias("precision"),
                            F.col("wr").alias("recall"), F.col("wf").alias("f1"), "support")
    return classes_out.unionByName(accuracy).unionByName(macro).unionByName(weighted)


def feature_importances(model: PipelineModel, features: list[str]) -> DataFrame:
    """Impurity importance per feature, ranked (ties by name); one row per feature."""
    forest = model.stages[-1]
    values = forest.featureImportances.toArray().tolist()
    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame(list(zip(features, [float(v) for v in values])), "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(w))
