"""Descriptive statistics of the customer table and least-squares fits.

Every statistic is one aggregation pass over the table (partial
aggregation on each task, one small final merge); results are a handful
of rows, reshaped with ``stack``.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.stats import t_two_sided_p

HISTOGRAM_VARIABLES = ("credit_score", "age", "tenure", "balance", "num_of_products", "estimated_salary")
SPEARMAN_COLUMNS = (
    "credit_score", "age", "tenure", "balance", "num_of_products",
    "has_cr_card", "is_active_member", "estimated_salary", "exited",
)


def class_balance(df: DataFrame, label: str = "exited") -> DataFrame:
    """Rows per class and each class's share of all rows."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = Window.partitionBy()
    return counts.select(label, "n", (F.col("n") / F.sum("n").over(total)).alias("share"))


def column_moments(df: DataFrame, cols) -> DataFrame:
    """Mean, sample standard deviation, min and max of each column, one row per column."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__std"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    one = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__mean`, `{c}__std`, `{c}__min`, `{c}__max`" for c in cols)
    return one.selectExpr(f"stack({len(cols)}, {stack}) AS (feature, mean, std, min, max)")


def class_histogram(df: DataFrame, variables=HISTOGRAM_VARIABLES, label: str = "exited", bins: int = 35) -> DataFrame:
    """Density histogram per variable and class over the class's own range.

    Bin i covers [lo + i*w, lo + (i+1)*w), the last bin also its upper end;
    a constant variable spans value +- 0.5. Empty bins are included.
    """
    stack = ", ".join(f"'{v}', CAST(`{v}` AS DOUBLE)" for v in variables)
    long = df.selectExpr(label, f"stack({len(variables)}, {stack}) AS (variable, x)").where(F.col("x").isNotNull())
    ranges = long.groupBy("variable", label).agg(
        F.min("x").alias("a"), F.max("x").alias("b"), F.count(F.lit(1)).alias("n")
    )
    ranges = ranges.select(
        "variable", label, "n",
        F.when(F.col("a") == F.col("b"), F.col("a") - 0.5).otherwise(F.col("a")).alias("lo0"),
        F.when(F.col("a") == F.col("b"), F.col("a") + 0.5).otherwise(F.col("b")).alias("hi0"),
    ).withColumn("w", (F.col("hi0") - F.col("lo0")) / F.lit(float(bins)))
    edge = lambda i: F.when(i >= bins, F.col("hi0")).otherwise(F.col("lo0") + i * F.col("w"))
    guess = F.least(F.greatest(F.floor((F.col("x") - F.col("lo0")) / F.col("w")), F.lit(0)), F.lit(bins - 1)).cast("int")
    # One row for each variable and class.
    placed = long.join(F.broadcast(ranges), ["variable", label]).withColumn("_g", guess)
    # Correct the arithmetic guess against the exact edges that are reported.
    placed = placed.withColumn(
        "bin",
        F.when((F.col("_g") > 0) & (F.col("x") < edge(F.col("_g"))), F.col("_g") - 1)
        .when((F.col("_g") < bins - 1) & (F.col("x") >= edge(F.col("_g") + 1)), F.col("_g") + 1)
        .otherwise(F.col("_g")),
    )
    counts = placed.groupBy("variable", label, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["variable", label, "bin"], "left")
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    return out.select(
        "variable", label, F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin")).alias("lo"), edge(F.col("bin") + 1).alias("hi"),
        cnt.alias("count"), (cnt / (F.col("n") * F.col("w"))).alias("density"),
    )


def spearman_matrix(df: DataFrame, cols=SPEARMAN_COLUMNS) -> DataFrame:
    """Spearman correlation (average ranks for ties) of each pair, strict lower triangle.

    MLlib ranks every column with a distributed sort; only the k x k matrix
    reaches the driver. A constant column gives null.
    """
    cols = list(cols)
    assembled = VectorAssembler(inputCols=cols, outputCol="_v", handleInvalid="skip").transform(
        df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    )
    matrix = Correlation.corr(assembled, "_v", "spearman").head()[0].toArray()
    rows = []
    for i in range(len(cols)):
        for j in range(i):
            v = float(matrix[i][j])
            rows.append((cols[i], cols[j], None if v != v else v))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, rho double")


def least_squares(df: DataFrame, x: str, y: str, by=()) -> DataFrame:
    """Slope, intercept, R^2 and the two-sided p-value of the slope, per group.

    t = r * sqrt((n - 2) / (1 - r^2)) with n - 2 degrees of freedom.
    """
    by = list(by)
    pts = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    fit = pts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.regr_r2(F.col(y), F.col(x)).alias("r2"),
    )
    r = F.signum(F.col("slope")) * F.sqrt(F.col("r2"))
    dof = F.col("n") - 2
    t = F.when(F.col("r2") < 1, r * F.sqrt(dof / (F.lit(1.0) - F.col("r2"))))
    # A constant y lies on its line too, but says nothing about the slope: its p-value is null.
    p = F.when((F.col("r2") >= 1) & (F.col("slope") != 0) & (dof > 0), F.lit(0.0)).otherwise(t_two_sided_p(t, dof.cast("double")))
    return fit.select(*by, "n", "slope", "intercept", "r2", p.alias("p_value"))
