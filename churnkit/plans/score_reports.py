"""Reports over the log of deployed models' churn scores.

Each function reads a folder of tables and returns the report as a
DataFrame; reports that feed other teams are also written below the
shared folder (see :mod:`churnkit.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import drift, evaluation, profit
from churnkit.operators.customers import customer_value as value_of
from churnkit.plans.inputs import current, labelled
from churnkit.session import run_path
from churnkit.sources import tables
from churnkit.sources.sinks import write_report

RUN = ("model_name", "run_date")


def model_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC of each logged model in each scoring run."""
    return evaluation.roc_auc(labelled(spark, tables_dir), RUN)


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points of each logged model in each run."""
    return evaluation.roc_curve(labelled(spark, tables_dir), RUN)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts per model and run at threshold 0.5."""
    return evaluation.confusion_matrix(labelled(spark, tables_dir), RUN, 0.5)


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC, precision, recall and F1 per model and run, written as the comparison report."""
    report = evaluation.compare_models(labelled(spark, tables_dir), RUN, 0.5)
    return write_report(report, run_path(spark, "reports", "model_comparison"))


def delong_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired DeLong test of mixture against boosted per run."""
    pairs = evaluation.paired_scores(labelled(spark, tables_dir), "mixture", "boosted")
    return evaluation.delong_test(pairs)


def bootstrap_auc_gap(spark: SparkSession, tables_dir: str, replicates: int = 2000) -> DataFrame:
    """Bootstrap interval of the mixture-minus-boosted AUC gap per run."""
    pairs = evaluation.paired_scores(labelled(spark, tables_dir), "mixture", "boosted")
    return evaluation.bootstrap_auc_gap(pairs, replicates=replicates)


def robustness_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC in the first against the last run per model, and the robustness ratio."""
    return evaluation.robustness_index(model_auc(spark, tables_dir))


def auc_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC per model and calendar month of scoring."""
    return evaluation.auc_by_period(labelled(spark, tables_dir))


def hypothesis_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three verdicts on the latest run and on robustness."""
    lab = labelled(spark, tables_dir)
    latest = lab.agg(F.max("run_date").alias("run_date"))
    comparison = evaluation.compare_models(lab.join(latest, "run_date"), RUN, 0.5)
    return evaluation.hypothesis_summary(comparison, evaluation.robustness_index(evaluation.roc_auc(lab, RUN)))


def gating_em_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One EM step of gating weights over the logged models per run."""
    return evaluation.gating_em_step(labelled(spark, tables_dir))


def customer_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime value of each current customer."""
    return value_of(current(spark, tables_dir))


def expected_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected campaign profit per logged score."""
    return profit.expected_profit(tables.score_log(spark, tables_dir), value_of(current(spark, tables_dir)))


def profit_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mixture against boosted campaign profit per run and segment, written as the campaign report."""
    cur = current(spark, tables_dir)
    report = profit.profit_by_segment(tables.score_log(spark, tables_dir), cur, value_of(cur))
    return write_report(report, run_path(spark, "reports", "campaign_profit"))


def campaign_roi_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected campaign profit per model and run as the targeting threshold goes from 0.05 to 0.95."""
    return profit.profit_curve(tables.score_log(spark, tables_dir), value_of(current(spark, tables_dir)))


def false_positive_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of contacting customers who would have stayed, per model and run."""
    return profit.false_positive_cost(confusion_matrix(spark, tables_dir))


def error_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0/1 errors of labelled scores, numbered in scoring order per model."""
    return drift.error_stream(labelled(spark, tables_dir)).select("model_name", "seq", "score_id", "scored_at", "error")


def page_hinkley_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-model Page-Hinkley alarms on the error stream (threshold 50, delta 0.01)."""
    return drift.page_hinkley_alarms(drift.error_stream(labelled(spark, tables_dir)))


def adwin_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-model ADWIN alarms on the error stream (confidence 0.002)."""
    return drift.adwin_alarms(drift.error_stream(labelled(spark, tables_dir)))


def score_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page-Hinkley alarms graded against the run changes of each model."""
    errors = drift.error_stream(labelled(spark, tables_dir)).persist()
    return drift.score_alarms(errors, drift.page_hinkley_alarms(errors))


# Reference SQL (DuckDB) for the reports above, used by the test suite to
# check the Spark jobs with an independent, brute-force formulation: AUC by
# comparing every positive with every negative, DeLong placements by pairs.

LABELLED_SCORES_SQL = """
WITH cur AS (
  SELECT * FROM bank_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), lab AS (
  SELECT s.*, c.exited AS label
  FROM score_log s JOIN cur c USING (customer_id)
  WHERE s.score IS NOT NULL AND c.exited IN (0, 1)
)"""

MODEL_AUC_SQL = LABELLED_SCORES_SQL + """,
g AS (
  SELECT model_name, run_date, count(*) FILTER (WHERE label = 1) AS positives,
         count(*) FILTER (WHERE label = 0) AS negatives
  FROM lab GROUP BY ALL
), pr AS (
  SELECT p.model_name, p.run_date,
         avg(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS auc
  FROM lab p JOIN lab n
    ON p.model_name = n.model_name AND p.run_date = n.run_date AND p.label = 1 AND n.label = 0
  GROUP BY ALL
)
SELECT g.model_name, g.run_date, g.positives, g.negatives, pr.auc
FROM g LEFT JOIN pr USING (model_name, run_date)
"""

ROC_CURVE_SQL = LABELLED_SCORES_SQL + """,
g AS (
  SELECT model_name, run_date, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n
  FROM lab GROUP BY ALL HAVING p > 0 AND n > 0
), t AS (
  SELECT DISTINCT l.model_name, l.run_date, l.score AS threshold FROM lab l JOIN g USING (model_name, run_date)
), pts AS (
  SELECT t.model_name, t.run_date,
         CAST(dense_rank() OVER (PARTITION BY t.model_name, t.run_date ORDER BY t.threshold DESC) AS INTEGER) AS rank,
         t.threshold,
         (SELECT count(*) FROM lab l WHERE l.model_name = t.model_name AND l.run_date = t.run_date
            AND l.label = 0 AND l.score >= t.threshold) / g.n AS fpr,
         (SELECT count(*) FROM lab l WHERE l.model_name = t.model_name AND l.run_date = t.run_date
            AND l.label = 1 AND l.score >= t.threshold) / g.p AS tpr
  FROM t JOIN g USING (model_name, run_date)
)
SELECT * FROM pts
UNION ALL
SELECT model_name, run_date, 0, NULL, 0.0, 0.0 FROM g
"""

CONFUSION_MATRIX_SQL = LABELLED_SCORES_SQL + """
SELECT model_name, run_date,
       count(*) FILTER (WHERE label = 0 AND score < 0.5) AS tn,
       count(*) FILTER (WHERE label = 0 AND score >= 0.5) AS fp,
       count(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn,
       count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp
FROM lab GROUP BY ALL
"""

COMPARE_MODELS_SQL = """
WITH a AS (""" + MODEL_AUC_SQL + """), c AS (""" + CONFUSION_MATRIX_SQL + """)
SELECT model_name, run_date, positives + negatives AS rows, auc,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 AND tp > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM a JOIN c USING (model_name, run_date)
"""

FALSE_POSITIVE_COST_SQL = """
WITH c AS (""" + CONFUSION_MATRIX_SQL + """)
SELECT model_name, run_date, fp, fp * 5.0 AS cost FROM c
"""

DELONG_TEST_SQL = LABELLED_SCORES_SQL + """,
pairs AS (
  SELECT a.run_date, a.customer_id, a.label, a.score AS sa, b.score AS sb
  FROM lab a JOIN lab b ON a.run_date = b.run_date AND a.customer_id = b.customer_id
  WHERE a.model_name = 'mixture' AND b.model_name = 'boosted'
), cnt AS (
  SELECT run_date, count(*) FILTER (WHERE label = 1) AS np, count(*) FILTER (WHERE label = 0) AS nn
  FROM pairs GROUP BY ALL
), place AS (
  SELECT x.run_date, x.customer_id, x.label,
         avg(CASE WHEN x.label = 1 THEN (CASE WHEN x.sa > y.sa THEN 1.0 WHEN x.sa = y.sa THEN 0.5 ELSE 0.0 END)
                  ELSE (CASE WHEN y.sa > x.sa THEN 1.0 WHEN y.sa = x.sa THEN 0.5 ELSE 0.0 END) END) AS pa,
         avg(CASE WHEN x.label = 1 THEN (CASE WHEN x.sb > y.sb THEN 1.0 WHEN x.sb = y.sb THEN 0.5 ELSE 0.0 END)
                  ELSE (CASE WHEN y.sb > x.sb THEN 1.0 WHEN y.sb = x.sb THEN 0.5 ELSE 0.0 END) END) AS pb
  FROM pairs x JOIN pairs y ON x.run_date = y.run_date AND x.label <> y.label
  GROUP BY ALL
), agg AS (
  SELECT p.run_date, (SELECT count(*) FROM pairs q WHERE q.run_date = p.run_date) AS pairs,
         avg(pa) FILTER (WHERE label = 1) AS auc_a, avg(pb) FILTER (WHERE label = 1) AS auc_b,
         var_samp(pa - pb) FILTER (WHERE label = 1) / max(c.np) + var_samp(pa - pb) FILTER (WHERE label = 0) / max(c.nn) AS v
  FROM place p JOIN cnt c USING (run_date) GROUP BY p.run_date
)
SELECT run_date, pairs, auc_a, auc_b, 100 * (auc_a - auc_b) AS gap_points,
       (auc_a - auc_b) / sqrt(greatest(v, 1e-12)) AS z
FROM agg
"""

EXPECTED_PROFIT_SQL = """
WITH cur AS (
  SELECT * FROM bank_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), val AS (
  SELECT customer_id, CASE WHEN estimated_salary IS NULL THEN 10000.0
         ELSE least(greatest(estimated_salary / 12 * 24 * 0.05, 500), 30000) END AS value FROM cur
)
SELECT s.score_id, s.model_name, s.run_date, s.customer_id, s.score >= 0.5 AS targeted,
       CASE WHEN s.score >= 0.5 THEN s.score * v.value * 0.20 - (1 - s.score) * 5.0 ELSE 0.0 END AS profit
FROM score_log s JOIN val v USING (customer_id)
WHERE s.score IS NOT NULL
"""

# The profit curve, brute force: every score is paired with every threshold.
CAMPAIGN_ROI_CURVE_SQL = """
WITH cur AS (
  SELECT * FROM bank_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), val AS (
  SELECT customer_id, CASE WHEN estimated_salary IS NULL THEN 10000.0
         ELSE least(greatest(estimated_salary / 12 * 24 * 0.05, 500), 30000) END AS value FROM cur
), s AS (
  SELECT s.model_name, s.run_date, s.score, v.value
  FROM score_log s JOIN val v USING (customer_id) WHERE s.score IS NOT NULL
), t AS (
  SELECT CAST(j AS DOUBLE) / 20 AS threshold FROM range(1, 20) r(j)
), c AS (
  SELECT s.model_name, s.run_date, t.threshold, count(*) AS scored,
         count(*) FILTER (WHERE s.score >= t.threshold) AS targeted,
         coalesce(sum(s.score * s.value * 0.20 - (1 - s.score) * 5.0) FILTER (WHERE s.score >= t.threshold), 0.0)
           AS expected_profit
  FROM s, t GROUP BY ALL
)
SELECT model_name, run_date, threshold, scored, targeted, targeted / scored AS target_share, expected_profit,
       row_number() OVER (PARTITION BY model_name, run_date ORDER BY round(expected_profit, 2) DESC, threshold) = 1
         AS best
FROM c
"""

CUSTOMER_VALUE_SQL = """
WITH cur AS (
  SELECT * FROM bank_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
)
SELECT customer_id, CASE WHEN estimated_salary IS NULL THEN 10000.0
       ELSE least(greatest(estimated_salary / 12 * 24 * 0.05, 500), 30000) END AS value FROM cur
"""

PROFIT_BY_SEGMENT_SQL = """
WITH cur AS (
  SELECT * FROM bank_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), val AS (
  SELECT customer_id, exited, CASE WHEN estimated_salary IS NULL THEN 10000.0
         ELSE least(greatest(estimated_salary / 12 * 24 * 0.05, 500), 30000) END AS value FROM cur
), p AS (
  SELECT s.run_date, s.model_name, s.customer_id, s.segment, v.value, v.exited,
         CASE WHEN s.score >= 0.5 THEN s.score * v.value * 0.20 - (1 - s.score) * 5.0 ELSE 0.0 END AS profit
  FROM score_log s JOIN val v USING (customer_id) WHERE s.score IS NOT NULL
), both_ AS (
  SELECT a.run_date, a.segment, a.value, a.exited, a.profit AS pa, b.profit AS pb
  FROM p a JOIN p b ON a.run_date = b.run_date AND a.customer_id = b.customer_id
  WHERE a.model_name = 'mixture' AND b.model_name = 'boosted' AND a.segment IS NOT NULL
), agg AS (
  SELECT run_date, segment, count(*) AS customers, avg(exited) AS ch, avg(value) AS mv, sum(pa) AS pa, sum(pb) AS pb
  FROM both_ GROUP BY GROUPING SETS ((run_date, segment), (run_date))
)
SELECT run_date, segment, customers, round(100 * ch, 2) AS churn_pct, round(mv, 2) AS mean_value,
       round(pa, 2) AS profit_a, round(pb, 2) AS profit_b, round(pa - pb, 2) AS gain,
       round(100 * (pa - pb) / greatest(abs(pb), 1), 2) AS gain_pct
FROM agg
"""

ERROR_STREAM_SQL = LABELLED_SCORES_SQL + """
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY scored_at, score_id) - 1 AS seq,
       score_id, scored_at,
       CAST(CASE WHEN (score >= 0.5) <> (label = 1) THEN 1 ELSE 0 END AS INTEGER) AS error
FROM lab
"""

ROBUSTNESS_INDEX_SQL = """
WITH a AS (""" + MODEL_AUC_SQL + """)
SELECT model_name, arg_min(auc, run_date) AS before, arg_max(auc, run_date) AS after,
       arg_min(auc, run_date) - arg_max(auc, run_date) AS drop,
       CASE WHEN arg_min(auc, run_date) IS NULL OR arg_min(auc, run_date) = 0 THEN NULL
            ELSE round(1 - (arg_min(auc, run_date) - arg_max(auc, run_date)) / arg_min(auc, run_date), 4) END AS r
FROM a GROUP BY model_name
"""

AUC_BY_PERIOD_SQL = LABELLED_SCORES_SQL + """,
m AS (SELECT *, CAST(date_trunc('month', scored_at AT TIME ZONE 'UTC') AS DATE) AS month FROM lab),
g AS (SELECT model_name, month, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS p,
             count(*) FILTER (WHERE label = 0) AS n FROM m GROUP BY ALL),
pr AS (
  SELECT p.model_name, p.month,
         avg(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS auc
  FROM m p JOIN m n ON p.model_name = n.model_name AND p.month = n.month AND p.label = 1 AND n.label = 0
  GROUP BY ALL
)
SELECT g.model_name, g.month, g.rows, pr.auc FROM g LEFT JOIN pr USING (model_name, month)
"""

GATING_EM_STEP_SQL = LABELLED_SCORES_SQL + """,
k AS (SELECT run_date, count(DISTINCT model_name) AS k FROM lab GROUP BY ALL),
experts AS (SELECT DISTINCT run_date, model_name FROM lab),
full_ AS (
  SELECT l.run_date, l.customer_id FROM lab l JOIN k USING (run_date)
  GROUP BY l.run_date, l.customer_id, k.k HAVING count(DISTINCT l.model_name) = k.k
), rows_ AS (
  SELECT l.run_date, l.customer_id, l.model_name,
         (CASE WHEN l.label = 1 THEN l.score ELSE 1 - l.score END) / k.k AS wl
  FROM lab l JOIN full_ USING (run_date, customer_id) JOIN k USING (run_date)
), resp AS (
  SELECT run_date, model_name, wl / (sum(wl) OVER (PARTITION BY run_date, customer_id) + 1e-10) AS r FROM rows_
), s AS (
  SELECT e.run_date, e.model_name, greatest(coalesce(sum(r), 0) + 1.5 - 1, 1e-6) AS w
  FROM experts e LEFT JOIN resp USING (run_date, model_name) GROUP BY ALL
)
SELECT run_date, model_name, w / sum(w) OVER (PARTITION BY run_date) AS weight FROM s
"""

# Page-Hinkley, row by row: a recursive statement carries the detector state
# (n, mean, cum, low) along each model's error stream and resets after an alarm.
PAGE_HINKLEY_ALARMS_SQL = ERROR_STREAM_SQL.replace("SELECT model_name, row_number()", "SELECT model_name, run_date, row_number()", 1)
PAGE_HINKLEY_ALARMS_SQL = "WITH RECURSIVE es AS (" + PAGE_HINKLEY_ALARMS_SQL + """),
ph AS (
  SELECT model_name, CAST(-1 AS BIGINT) AS seq, 0 AS n, 0.0::DOUBLE AS mean, 0.0::DOUBLE AS cum, 0.0::DOUBLE AS low,
         false AS alarm
  FROM (SELECT DISTINCT model_name FROM es)
  UNION ALL
  SELECT model_name, seq, n, mean, cum, low, cum - low > 50 AS alarm FROM (
    SELECT s.model_name, s.seq, s.n, s.mean, s.cum, least(s.low0, s.cum) AS low FROM (
      SELECT m.model_name, m.seq, m.n, m.mean, m.cum0 + m.x - m.mean - 0.01 AS cum, m.low0 FROM (
        SELECT e.model_name, e.seq, e.error AS x,
               CASE WHEN p.alarm THEN 1 ELSE p.n + 1 END AS n,
               CASE WHEN p.alarm THEN 0.0 ELSE p.mean END
                 + (e.error - CASE WHEN p.alarm THEN 0.0 ELSE p.mean END) / (CASE WHEN p.alarm THEN 1 ELSE p.n + 1 END) AS mean,
               CASE WHEN p.alarm THEN 0.0 ELSE p.cum END AS cum0,
               CASE WHEN p.alarm THEN 0.0 ELSE p.low END AS low0
        FROM ph p JOIN es e ON e.model_name = p.model_name AND e.seq = p.seq + 1
      ) m
    ) s
  )
), alarms AS (SELECT model_name, seq FROM ph WHERE alarm)"""

PAGE_HINKLEY_SQL = PAGE_HINKLEY_ALARMS_SQL + """
SELECT a.model_name, a.seq, e.scored_at FROM alarms a JOIN es e USING (model_name, seq)
"""

SCORE_ALARMS_SQL = PAGE_HINKLEY_ALARMS_SQL + """,
tot AS (SELECT model_name, count(*) AS rows, max(seq) AS last_seq FROM es GROUP BY ALL),
runs AS (SELECT model_name, run_date, min(seq) AS start FROM es GROUP BY ALL),
cps AS (SELECT r.model_name, r.start FROM runs r
        WHERE r.run_date > (SELECT min(run_date) FROM runs q WHERE q.model_name = r.model_name)),
graded AS (
  SELECT a.model_name, a.seq, min(abs(a.seq - c.start)) AS dist
  FROM alarms a LEFT JOIN cps c USING (model_name) GROUP BY ALL
)
SELECT t.model_name, t.rows, (SELECT count(*) FROM cps c WHERE c.model_name = t.model_name) AS changes,
       (SELECT count(*) FROM graded g WHERE g.model_name = t.model_name AND g.dist <= greatest(3, t.rows // 20)) AS true_alarms,
       (SELECT count(*) FROM graded g WHERE g.model_name = t.model_name AND (g.dist IS NULL OR g.dist > greatest(3, t.rows // 20))) AS false_alarms,
       (SELECT min(g.dist) FROM graded g WHERE g.model_name = t.model_name) AS delay
FROM tot t
"""
