"""Report tables over annual district scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from civicgrid import rules
from civicgrid.operators.stats import rank_desc


def annual_scorecard(long_form: DataFrame, rule: rules.ScorecardRule = rules.ScorecardRule()) -> DataFrame:
    """Latest grade by fixed cuts, change since the base year, up/flat/down and rank per district.

    One conditional aggregation per district; delivered grades are ignored.
    """
    per = long_form.groupBy("district").agg(
        F.max(F.when(F.col("year") == rule.last_year, F.col("score"))).alias("score"),
        F.max(F.when(F.col("year") == rule.base_year, F.col("score"))).alias("_base"))
    per = per.where(F.col("score").isNotNull())
    grade = F.lit(len(rule.cuts) + 1)
    for i in reversed(range(len(rule.cuts))):
        grade = F.when(F.col("score") >= rule.cuts[i], F.lit(i + 1)).otherwise(grade)
    change = F.bround(F.col("score") - F.col("_base"), 1)
    trend = (F.when(F.col("change") > rule.flat_band, F.lit("up"))
             .when(F.col("change") < -rule.flat_band, F.lit("down"))
             .when(F.col("change").isNotNull(), F.lit("flat")))
    out = per.withColumns({"grade": grade.cast("int"), "change": change})
    return out.select("district", "score", "grade", "change", trend.alias("trend"),
                      rank_desc(F.col("score")).alias("rank"))
