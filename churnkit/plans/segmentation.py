"""Jobs that place customers in segments of the stored segmentation and describe them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import churn_rates
from churnkit.operators import segments as seg
from churnkit.plans.inputs import current, features, stored_split
from churnkit.session import cut_lineage, run_path
from churnkit.sources import tables
from churnkit.sources.sinks import write_and_reload


def assigned_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z vectors of all customer features with their nearest stored centroid."""
    centers = seg.centroid_matrix(tables.segment_centroids(spark, tables_dir))
    return seg.assign_segment(seg.zscore_features(features(spark, tables_dir)), centers)


def assign_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest stored centroid of every customer, written as the segment table."""
    out = assigned_frame(spark, tables_dir).select("customer_id", "exited", "segment", "distance_sq")
    return write_and_reload(out, run_path(spark, "segments", "assignment"))


def cluster_inertia(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total squared distance of customers to their stored centroid."""
    return seg.cluster_inertia(assigned_frame(spark, tables_dir))


def davies_bouldin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Davies-Bouldin index of the stored-centroid segmentation."""
    # The assignment feeds three aggregations; cache it instead of recomputing it each time.
    return seg.davies_bouldin(assigned_frame(spark, tables_dir).persist())


def calinski_harabasz(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calinski-Harabasz index of the stored-centroid segmentation."""
    return seg.calinski_harabasz(assigned_frame(spark, tables_dir).persist())


def segment_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, churn rate and mean raw features per segment."""
    return seg.segment_profiles(assigned_frame(spark, tables_dir), features(spark, tables_dir))


def segment_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of scored customers per segment in each scoring run."""
    return seg.segment_shares(tables.score_log(spark, tables_dir))


def churn_by_segment_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leavers over customers at risk per stored segment and calendar month.

    The monthly churn rate of :func:`churn_rates.monthly_churn_rate`, split
    by each customer's nearest stored centroid, to see which segment drives
    churn over time. Customers who cannot be placed in a segment (missing
    features) are left out.
    """
    placed = assigned_frame(spark, tables_dir).select("customer_id", "segment")
    people = current(spark, tables_dir).join(placed, "customer_id")
    rates = churn_rates.monthly_churn_rate(people, tables.card_transactions(spark, tables_dir), by=["segment"])
    return rates.select(F.col("segment").cast("int").alias("segment"), "month", "at_risk", "leavers", "churn_rate")


def segment_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which segments can train tree and sequence experts and validate locally."""
    assigned = assigned_frame(spark, tables_dir)
    return seg.segment_eligibility(assigned, stored_split(spark, tables_dir))


def route_experts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expert routing table per segment and kind of expert."""
    return seg.route_experts(segment_eligibility(spark, tables_dir))


def update_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One adaptive step of the stored centroids towards the current customers."""
    centroids = tables.segment_centroids(spark, tables_dir)
    return seg.update_centroids(centroids, assigned_frame(spark, tables_dir))


_Z = """
WITH cur AS (
  SELECT * FROM bank_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), feat AS (
  SELECT customer_id, exited, CAST(credit_score AS DOUBLE) AS credit_score, CAST(age AS DOUBLE) AS age,
         CAST(tenure AS DOUBLE) AS tenure, balance, CAST(num_of_products AS DOUBLE) AS num_of_products, estimated_salary
  FROM cur
  WHERE credit_score IS NOT NULL AND age IS NOT NULL AND tenure IS NOT NULL AND balance IS NOT NULL
    AND num_of_products IS NOT NULL AND has_cr_card IS NOT NULL AND is_active_member IS NOT NULL
    AND estimated_salary IS NOT NULL AND exited IN (0, 1)
), st AS (
  SELECT """ + ", ".join(
    f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS s_{c}"
    for c in seg.SEGMENT_FEATURES) + """ FROM feat
), z AS (
  SELECT customer_id, exited, """ + ", ".join(f"({c} - m_{c}) / s_{c} AS z_{c}" for c in seg.SEGMENT_FEATURES) + """
  FROM feat, st
), cen AS (
  SELECT segment, """ + ", ".join(f"max(center) FILTER (WHERE feature = '{c}') AS c_{c}" for c in seg.SEGMENT_FEATURES) + """
  FROM segment_centroids GROUP BY segment
  HAVING """ + " AND ".join(f"count(*) FILTER (WHERE feature = '{c}') > 0" for c in seg.SEGMENT_FEATURES) + """
), d AS (
  SELECT z.*, cen.segment, """ + " + ".join(f"(z_{c} - c_{c}) * (z_{c} - c_{c})" for c in seg.SEGMENT_FEATURES) + """ AS distance_sq
  FROM z, cen
), a AS (
  SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY distance_sq, segment) = 1
)"""

ASSIGN_SEGMENT_SQL = _Z + "\nSELECT customer_id, exited, CAST(segment AS INTEGER) AS segment, distance_sq FROM a\n"

CLUSTER_INERTIA_SQL = _Z + "\nSELECT count(*) AS customers, sum(distance_sq) AS inertia FROM a\n"

_MEANS = _Z + """,
m AS (SELECT segment, count(*) AS size, """ + ", ".join(f"avg(z_{c}) AS m_{c}" for c in seg.SEGMENT_FEATURES) + """ FROM a GROUP BY segment),
am AS (SELECT a.*, """ + ", ".join(f"m.m_{c}" for c in seg.SEGMENT_FEATURES) + """ FROM a JOIN m USING (segment))"""

DAVIES_BOULDIN_SQL = _MEANS + """,
s AS (SELECT segment, avg(sqrt(""" + " + ".join(f"(z_{c} - m_{c}) ^ 2" for c in seg.SEGMENT_FEATURES) + """)) AS s FROM am GROUP BY segment),
ms AS (SELECT * FROM m JOIN s USING (segment)),
pr AS (
  SELECT x.segment, max(CASE WHEN sqrt(""" + " + ".join(f"(x.m_{c} - y.m_{c}) ^ 2" for c in seg.SEGMENT_FEATURES) + """) > 0
          THEN (x.s + y.s) / sqrt(""" + " + ".join(f"(x.m_{c} - y.m_{c}) ^ 2" for c in seg.SEGMENT_FEATURES) + """) ELSE 0 END) AS r
  FROM ms x JOIN ms y ON x.segment <> y.segment GROUP BY x.segment
)
SELECT (SELECT count(*) FROM m) AS segments,
       CASE WHEN (SELECT count(*) FROM m) >= 2 THEN (SELECT avg(r) FROM pr) END AS davies_bouldin
"""

CALINSKI_HARABASZ_SQL = _MEANS + """,
g AS (SELECT """ + ", ".join(f"avg(z_{c}) AS g_{c}" for c in seg.SEGMENT_FEATURES) + """ FROM a),
b AS (SELECT sum(size * (""" + " + ".join(f"(m_{c} - g_{c}) ^ 2" for c in seg.SEGMENT_FEATURES) + """)) AS B, count(*) AS k FROM m, g),
w AS (SELECT sum(""" + " + ".join(f"(z_{c} - m_{c}) ^ 2" for c in seg.SEGMENT_FEATURES) + """) AS W, count(*) AS n FROM am)
SELECT k AS segments, n AS customers,
       CASE WHEN k < 2 THEN NULL WHEN W = 0 THEN 1.0 ELSE (B / (k - 1)) / (W / (n - k)) END AS calinski_harabasz
FROM b, w
"""

SEGMENT_PROFILES_SQL = _Z + """
SELECT CAST(a.segment AS INTEGER) AS segment, count(*) AS size, round(avg(f.exited), 3) AS churn_rate,
       """ + ", ".join(f"round(avg(f.{c}), 3) AS {c}" for c in seg.SEGMENT_FEATURES) + """
FROM a JOIN feat f USING (customer_id) GROUP BY a.segment
"""

UPDATE_CENTROIDS_SQL = _MEANS + """,
long AS (UNPIVOT (SELECT segment, """ + ", ".join(f"m_{c} AS {c}" for c in seg.SEGMENT_FEATURES) + """ FROM m)
         ON """ + ", ".join(seg.SEGMENT_FEATURES) + """ INTO NAME feature VALUE bm)
SELECT c.segment, c.feature, CASE WHEN l.bm IS NULL THEN c.center ELSE 0.15 * l.bm + 0.85 * c.center END AS center
FROM segment_centroids c LEFT JOIN long l USING (segment, feature)
"""

SEGMENT_SHARES_SQL = """
WITH once AS (
  SELECT run_date, customer_id, min(segment) AS segment FROM score_log WHERE segment IS NOT NULL GROUP BY ALL
), c AS (SELECT run_date, segment, count(*) AS n FROM once GROUP BY ALL),
grid AS (SELECT r.run_date, s.segment FROM (SELECT DISTINCT run_date FROM c) r, (SELECT DISTINCT segment FROM c) s),
f AS (SELECT g.run_date, g.segment, coalesce(c.n, 0) AS n FROM grid g LEFT JOIN c USING (run_date, segment))
SELECT run_date, CAST(segment AS INTEGER) AS segment, n, 100.0 * n / sum(n) OVER (PARTITION BY run_date) AS share_pct FROM f
"""


# Churn by segment, brute force: every customer is matched with every month
# of its at-risk span instead of a running sum of opening and closing counts.
CHURN_BY_SEGMENT_MONTH_SQL = _Z + """,
last_move AS (SELECT customer_id, max(booked_at) AS last_at FROM card_transactions GROUP BY customer_id),
people AS (
  SELECT a.segment, c.exited, c.opened_on, l.last_at
  FROM a JOIN cur c USING (customer_id) LEFT JOIN last_move l USING (customer_id)
  WHERE c.exited = 0 OR l.last_at IS NOT NULL
), spans AS (
  SELECT segment, greatest(CAST(date_trunc('month', opened_on) AS DATE), DATE '2015-01-01') AS b,
         CASE WHEN exited = 1 THEN CAST(date_trunc('month', last_at) AS DATE) END AS lv
  FROM people
), months AS (
  SELECT CAST(range AS DATE) AS month FROM range(DATE '2015-01-01', DATE '2024-01-01', INTERVAL 1 MONTH)
), grid AS (
  SELECT s.segment, m.month FROM (SELECT DISTINCT segment FROM spans) s, months m
), risk AS (
  SELECT g.segment, g.month, count(p.segment) AS at_risk
  FROM grid g LEFT JOIN spans p ON p.segment = g.segment AND p.b <= g.month
    AND g.month <= least(coalesce(p.lv, DATE '2023-12-01'), DATE '2023-12-01')
  GROUP BY ALL
), gone AS (
  SELECT segment, lv AS month, count(*) AS leavers FROM spans WHERE lv IS NOT NULL GROUP BY ALL
)
SELECT CAST(r.segment AS INTEGER) AS segment, r.month, r.at_risk, coalesce(g.leavers, 0) AS leavers,
       CASE WHEN r.at_risk > 0 THEN coalesce(g.leavers, 0) / r.at_risk END AS churn_rate
FROM risk r LEFT JOIN gone g USING (segment, month)
"""


# ------------------------------------------------------------ fitted segmentations

def _training_z(spark: SparkSession, tables_dir: str):
    """Scaled, oversampled training rows (training-split statistics)."""
    from churnkit.plans.training import Z, prepared
    from churnkit.operators.sampling import smote
    z, _ = prepared(spark, tables_dir)
    # Fitting reads the rows many times over; written, they lie in as few partitions as they fill.
    return cut_lineage(smote(z.where("split = 'train'"), Z)), z


def kmeans_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-segment k-means on the scaled, oversampled training set: best of ten runs."""
    from churnkit.operators.clustering import centers_table, kmeans_fit as fit
    train, _ = _training_z(spark, tables_dir)
    centers, cost = fit(train, k=4, n_init=10)
    from pyspark.sql import functions as F
    return centers_table(spark, centers).withColumn("training_cost", F.lit(cost))


def select_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inertia, Davies-Bouldin and Calinski-Harabasz for k = 2..8 and the chosen k."""
    from churnkit.operators.clustering import select_k as choose
    train, _ = _training_z(spark, tables_dir)
    return choose(train.persist(), n_init=10)


def refit_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit the stored segmentation on the current customers, keeping segment numbers."""
    from pyspark.sql import functions as F
    from churnkit.operators.clustering import centers_table, refit_centroids as refit
    old = seg.centroid_matrix(tables.segment_centroids(spark, tables_dir))
    batch = seg.zscore_features(features(spark, tables_dir))
    new = refit(batch, old)
    old_t = centers_table(spark, old).withColumnRenamed("center", "old_center")
    return centers_table(spark, new).join(old_t, ["segment", "feature"], "left").orderBy("segment", "feature").select(
        "segment", "feature", "center", "old_center", F.lit(len(new)).alias("k"))


def segmentation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose k, fit k-means on the oversampled training set, assign every customer, write the table."""
    from pyspark.sql import functions as F
    from churnkit.operators.clustering import centers_table, kmeans_fit as fit, select_k as choose
    train, z = _training_z(spark, tables_dir)
    train = train.persist()
    scores = choose(train, n_init=10)
    k = scores.where("chosen").head()["k"]
    centers, _ = fit(train, k=int(k), n_init=10)
    write_and_reload(centers_table(spark, centers), run_path(spark, "segments", "fitted_centroids"))
    assigned = seg.assign_segment(z, centers).select("customer_id", "split", "exited", "segment", "distance_sq")
    return write_and_reload(assigned.withColumn("k", F.lit(int(k))), run_path(spark, "segments", "fitted_assignment"))

CUSTOMER_SURVIVAL_SQL = _Z + """,
last_moves AS (SELECT customer_id, max(booked_at) AS moved FROM card_transactions GROUP BY customer_id),
stays AS (
  SELECT segment, a.exited, date_diff('month', date_trunc('month', opened_on), date_trunc('month', CASE WHEN a.exited = 1 THEN CAST(moved AS DATE) ELSE DATE '2023-12-01' END)) AS stay
  FROM a JOIN cur USING (customer_id) LEFT JOIN last_moves USING (customer_id)
),
months AS (SELECT segment, unnest(range(max(stay) + 1)) AS months FROM stays WHERE stay >= 0 GROUP BY segment),
risk AS (
  SELECT m.segment, months, count(*) AS at_risk, count(*) FILTER (WHERE exited = 1 AND stay = months) AS leavers
  FROM months m JOIN stays s ON s.segment = m.segment AND stay >= months GROUP BY ALL
)
SELECT CAST(segment AS INTEGER) AS segment, CAST(months AS INTEGER) AS months, at_risk, leavers,
       product(1 - leavers / at_risk) OVER (PARTITION BY segment ORDER BY months) AS survival FROM risk
"""
