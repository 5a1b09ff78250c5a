"""Reference SQL (DuckDB dialect) stating what each query returns, over views
named after the tables. Tests run these next to the Spark jobs and compare.
The SQL is written independently of the Spark plans: plain window functions,
DISTINCT aggregates and joins, at the cost of speed.
"""

from __future__ import annotations

from bidlens.plans.features import (FEATURES_17, FEATURES_46, FEATURES_59, FEATURES_63,
                                    GAP_COLUMNS)
from bidlens.schema import DIMENSIONS, TOTALS_COLUMNS

EVAL_RUN = "svm_isotonic_r3"
SUBMISSION_RUN = "boost_sigmoid_r7"

IP_OCTETS_SQL = r"""
WITH b AS (SELECT DISTINCT bid_id, ip FROM bids),
m AS (
  SELECT bid_id, ip,
         coalesce(regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}'), false) AS ok,
         TRY_CAST(split_part(ip, '.', 1) AS INTEGER) AS o1,
         TRY_CAST(split_part(ip, '.', 2) AS INTEGER) AS o2,
         TRY_CAST(split_part(ip, '.', 3) AS INTEGER) AS o3,
         TRY_CAST(split_part(ip, '.', 4) AS INTEGER) AS o4
  FROM b)
SELECT bid_id, ip,
       CASE WHEN ok AND o1 <= 255 AND o2 <= 255 AND o3 <= 255 AND o4 <= 255 THEN o1 END AS ip1,
       CASE WHEN ok AND o1 <= 255 AND o2 <= 255 AND o3 <= 255 AND o4 <= 255 THEN o2 END AS ip2,
       CASE WHEN ok AND o1 <= 255 AND o2 <= 255 AND o3 <= 255 AND o4 <= 255 THEN o3 END AS ip3,
       CASE WHEN ok AND o1 <= 255 AND o2 <= 255 AND o3 <= 255 AND o4 <= 255 THEN o4 END AS ip4
FROM m
"""

ZSCORED_BID_TIMES_SQL = """
WITH b AS (SELECT DISTINCT bid_id, time FROM bids),
s AS (SELECT avg(time) AS m, stddev_pop(time) AS sd FROM b)
SELECT bid_id, CASE WHEN s.sd = 0 THEN 0.0 ELSE (time - s.m) / s.sd END AS z_time FROM b, s
"""

_CATEGORY_VALUES = " UNION ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM bids"
    for c in ["auction", "merchandise", "device", "country", "url"])

CATEGORY_CODES_SQL = f"""
WITH v AS ({_CATEGORY_VALUES}),
r AS (SELECT column_name, value,
             CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
      FROM v WHERE value IS NOT NULL),
n AS (SELECT column_name, count(*) AS c FROM r GROUP BY column_name)
SELECT column_name, value, code FROM r
UNION ALL
SELECT v.column_name, NULL, CAST(coalesce(n.c, 0) AS INTEGER) FROM v LEFT JOIN n USING (column_name)
WHERE v.value IS NULL
"""

BID_ONE_HOT_SQL = f"""
WITH codes AS ({CATEGORY_CODES_SQL}),
w AS (SELECT column_name, CAST(count(*) AS INTEGER) AS width FROM codes GROUP BY column_name),
b AS (SELECT DISTINCT bid_id, auction, merchandise, device, country, url FROM bids),
l AS ({" UNION ALL ".join(f"SELECT bid_id, '{c}' AS column_name, {c} AS value FROM b"
                           for c in ["auction", "merchandise", "device", "country", "url"])})
SELECT l.bid_id, l.column_name, codes.code, w.width
FROM l JOIN codes ON l.column_name = codes.column_name AND l.value IS NOT DISTINCT FROM codes.value
JOIN w ON w.column_name = l.column_name
"""

BID_EVENT_VECTORS_SQL = f"""
WITH oh AS ({BID_ONE_HOT_SQL}),
w AS (SELECT DISTINCT column_name, width,
             CASE column_name WHEN 'auction' THEN 0 WHEN 'merchandise' THEN 1 WHEN 'device' THEN 2
                              WHEN 'country' THEN 3 ELSE 4 END AS ord FROM oh),
o AS (SELECT column_name, coalesce(sum(width) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING
                                                     AND 1 PRECEDING), 0) AS off FROM w),
t AS (SELECT sum(width) AS total FROM w),
ip AS ({IP_OCTETS_SQL}),
tm AS (SELECT DISTINCT bid_id, time FROM bids),
tail AS (
  SELECT ip.bid_id, CAST(t.total AS INTEGER) AS position, CAST(ip1 AS DOUBLE) AS value FROM ip, t
  UNION ALL SELECT ip.bid_id, CAST(t.total + 1 AS INTEGER), CAST(ip2 AS DOUBLE) FROM ip, t
  UNION ALL SELECT ip.bid_id, CAST(t.total + 2 AS INTEGER), CAST(ip3 AS DOUBLE) FROM ip, t
  UNION ALL SELECT ip.bid_id, CAST(t.total + 3 AS INTEGER), CAST(ip4 AS DOUBLE) FROM ip, t
  UNION ALL SELECT tm.bid_id, CAST(t.total + 4 AS INTEGER), CAST(time AS DOUBLE) FROM tm, t)
SELECT oh.bid_id, CAST(o.off + oh.code AS INTEGER) AS position, 1.0 AS value
FROM oh JOIN o USING (column_name)
UNION ALL
SELECT bid_id, position, value FROM tail WHERE value IS NOT NULL AND value <> 0
"""

LABELLED_BIDS_SQL = """
SELECT b.bid_id, b.bidder_id, l.outcome
FROM (SELECT DISTINCT bid_id, bidder_id FROM bids) b
JOIN (SELECT DISTINCT bidder_id, outcome FROM labelled_bidders) l USING (bidder_id)
"""

ROSTER_BIDDERS_WITHOUT_BIDS_SQL = """
SELECT bidder_id, min(roster) AS roster FROM (
  SELECT bidder_id, 'labelled' AS roster FROM labelled_bidders
  UNION SELECT bidder_id, 'scoring' FROM scoring_bidders) r
WHERE NOT EXISTS (SELECT 1 FROM bids b WHERE b.bidder_id = r.bidder_id)
GROUP BY bidder_id
"""

SORTED_BIDDERS_SQL = """
SELECT bidder_id, CAST(row_number() OVER (ORDER BY bidder_id) - 1 AS BIGINT) AS position
FROM (SELECT DISTINCT bidder_id FROM bids WHERE bidder_id IS NOT NULL)
"""

PREVIEW_BIDS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM bids) ORDER BY bid_id LIMIT 5
"""

BID_NULL_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) AS n_rows FROM bids"
    for c in ["bid_id", "bidder_id", "auction", "merchandise", "device", "time", "country", "ip",
              "url"])


def _pairs_sql(run: str) -> str:
    return f"""
s AS (SELECT DISTINCT run, bidder_id, fold, prediction FROM model_scores
      WHERE run = '{run}' AND fold IS NOT NULL),
l AS (SELECT DISTINCT bidder_id, outcome FROM labelled_bidders),
p AS (SELECT s.fold, l.outcome AS label, s.prediction AS score FROM s JOIN l USING (bidder_id)),
ps AS (SELECT fold, score, count(*) FILTER (WHERE label = 1) AS pos,
              count(*) FILTER (WHERE label <> 1) AS neg FROM p GROUP BY fold, score),
c AS (SELECT fold, score,
             sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
             sum(pos) OVER (PARTITION BY fold) AS np, sum(neg) OVER (PARTITION BY fold) AS nn
      FROM ps WINDOW w AS (PARTITION BY fold ORDER BY score DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
k AS (SELECT * FROM c WHERE np > 0 AND nn > 0),
pts AS (SELECT fold, tp, fp, np, nn FROM k
        UNION ALL SELECT DISTINCT fold, 0, 0, np, nn FROM k),
seg AS (SELECT fold, np, nn, tp AS tp1, fp AS fp1,
               lag(tp) OVER (PARTITION BY fold ORDER BY fp, tp) AS tp0,
               lag(fp) OVER (PARTITION BY fold ORDER BY fp, tp) AS fp0 FROM pts),
g AS (SELECT DISTINCT k.fold, k.np, k.nn, i FROM k, range(0, 100) r(i)),
grid AS (
  SELECT g.fold, CAST(g.i AS INTEGER) AS grid_index, g.i / 99.0 AS fpr,
         CASE WHEN g.i = 99 THEN 1.0
              ELSE (seg.tp0 + (seg.tp1 - seg.tp0) * (g.i * g.nn - 99 * seg.fp0)
                    / (99.0 * (seg.fp1 - seg.fp0))) / g.np END AS tpr
  FROM g LEFT JOIN seg ON seg.fold = g.fold AND seg.tp0 IS NOT NULL
       AND 99 * seg.fp0 <= g.i * g.nn AND g.i * g.nn < 99 * seg.fp1
  WHERE g.i = 99 OR seg.fold IS NOT NULL),
mr AS (SELECT grid_index, grid_index / 99.0 AS fpr,
              CASE WHEN grid_index = 0 THEN 0.0 WHEN grid_index = 99 THEN 1.0
                   ELSE avg(tpr) END AS mean_tpr
       FROM grid GROUP BY grid_index)"""


ROC_CURVE_BY_FOLD_SQL = f"""
WITH {_pairs_sql(EVAL_RUN)}
SELECT fold, score AS threshold, fp / nn AS fpr, tp / np AS tpr FROM k
UNION ALL SELECT DISTINCT fold, NULL, 0.0, 0.0 FROM k
"""

ROC_ON_GRID_SQL = f"""
WITH {_pairs_sql(EVAL_RUN)}
SELECT fold, grid_index, fpr, tpr FROM grid
"""

MEAN_ROC_SQL = f"""
WITH {_pairs_sql(EVAL_RUN)}
SELECT grid_index, fpr, mean_tpr FROM mr
"""

CV_AUC_FROM_SCORES_SQL = f"""
WITH {_pairs_sql(EVAL_RUN)},
a AS (SELECT sum((fpr - lf) * (mean_tpr + lt) / 2) AS auc FROM (
        SELECT fpr, mean_tpr, lag(fpr) OVER (ORDER BY grid_index) AS lf,
               lag(mean_tpr) OVER (ORDER BY grid_index) AS lt FROM mr)),
n AS (SELECT count(DISTINCT fold) AS n_folds FROM k)
SELECT '{EVAL_RUN}' AS run, CAST(n.n_folds AS INTEGER) AS n_folds,
       CASE WHEN n.n_folds > 0 THEN a.auc END AS auc FROM a, n
"""

FOLD_AUC_SQL = f"""
WITH {_pairs_sql(EVAL_RUN)},
kept AS (SELECT * FROM p WHERE fold IN (SELECT fold FROM k)),
pos AS (SELECT fold, score FROM kept WHERE label = 1),
neg AS (SELECT fold, score FROM kept WHERE label <> 1)
SELECT pos.fold,
       CAST((SELECT count(*) FROM pos p2 WHERE p2.fold = pos.fold) AS BIGINT) AS n_pos,
       CAST((SELECT count(*) FROM neg n2 WHERE n2.fold = pos.fold) AS BIGINT) AS n_neg,
       sum(CASE WHEN pos.score > neg.score THEN 1.0 WHEN pos.score = neg.score THEN 0.5 ELSE 0 END)
         / (count(*)) AS auc
FROM pos JOIN neg USING (fold)
GROUP BY pos.fold
"""

SCORE_ACCURACY_SQL = """
WITH s AS (SELECT DISTINCT run, bidder_id, fold, prediction FROM model_scores),
l AS (SELECT DISTINCT bidder_id, outcome FROM labelled_bidders)
SELECT run, count(*) AS n,
       count(*) FILTER (WHERE (CASE WHEN prediction > 0.5 THEN 1.0 ELSE 0.0 END) = outcome)
         AS n_correct,
       count(*) FILTER (WHERE (CASE WHEN prediction > 0.5 THEN 1.0 ELSE 0.0 END) = outcome)
         / count(*) AS accuracy
FROM s JOIN l USING (bidder_id) GROUP BY run
"""

_TRAIN = """
train AS (SELECT DISTINCT l.bidder_id, l.outcome FROM labelled_bidders l
          WHERE l.bidder_id IN (SELECT bidder_id FROM bids))"""

STRATIFIED_FOLDS_SQL = f"""
WITH {_TRAIN},
r AS (SELECT bidder_id, outcome,
             row_number() OVER (PARTITION BY outcome ORDER BY bidder_id) - 1 AS p,
             count(*) OVER (PARTITION BY outcome) AS n FROM train),
q AS (SELECT *, n // 10 AS qq, n % 10 AS rr FROM r)
SELECT bidder_id, outcome,
       CAST(CASE WHEN p < rr * (qq + 1) THEN p // (qq + 1)
                 ELSE rr + (p - rr * (qq + 1)) // qq END AS INTEGER) AS fold
FROM q
"""

LABELLED_BIDDERS_WITH_BIDS_SQL = f"WITH {_TRAIN} SELECT bidder_id, outcome FROM train"

UNLABELLED_BIDDERS_WITH_BIDS_SQL = """
SELECT bidder_id, count(DISTINCT bid_id) AS n_bids FROM bids
WHERE bidder_id IS NOT NULL AND bidder_id NOT IN (SELECT bidder_id FROM labelled_bidders)
GROUP BY bidder_id
"""

LABEL_BASE_RATE_SQL = f"""
WITH {_TRAIN},
lb AS (SELECT DISTINCT b.bid_id, t.outcome FROM bids b JOIN train t USING (bidder_id))
SELECT 'bidder' AS level, count(*) AS n, count(*) FILTER (WHERE outcome = 1) AS positives,
       count(*) FILTER (WHERE outcome = 1) / count(*) AS rate FROM train
UNION ALL
SELECT 'bid', count(*), count(*) FILTER (WHERE outcome = 1),
       count(*) FILTER (WHERE outcome = 1) / count(*) FROM lb
"""

CLASS_WEIGHTS_SQL = f"""
WITH {_TRAIN},
tot AS (SELECT count(*) AS nt, count(*) FILTER (WHERE outcome = 1) AS np,
               count(*) FILTER (WHERE outcome = 0) AS nn FROM train),
oth AS (SELECT count(DISTINCT bidder_id) AS no FROM bids
        WHERE bidder_id NOT IN (SELECT bidder_id FROM labelled_bidders)),
c AS (SELECT outcome, count(*) AS n FROM train GROUP BY outcome)
SELECT c.outcome, c.n, 2.0 * (tot.nt - c.n) / tot.nt AS auto_weight,
       CASE WHEN c.outcome = 1 THEN tot.nn / tot.np ELSE 1.0 END AS pos_scale,
       (tot.nt + oth.no) / tot.nt * CASE WHEN c.outcome = 1 THEN tot.nn / tot.np ELSE 1.0 END
         AS row_weight
FROM c, tot, oth
"""

IPS_PER_BIDDER_AUCTION_SQL = """
SELECT bidder_id, auction,
       count(DISTINCT ip) + max(CASE WHEN ip IS NULL THEN 1 ELSE 0 END) AS n_ips
FROM bids WHERE auction IS NOT NULL GROUP BY bidder_id, auction
"""

MULTI_COUNTRY_AUCTIONS_SQL = """
SELECT * FROM (
  SELECT bidder_id, auction,
         count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS n_countries
  FROM bids WHERE auction IS NOT NULL GROUP BY bidder_id, auction) WHERE n_countries > 1
"""

AUCTIONS_PER_COUNTRY_STATS_SQL = """
SELECT bidder_id, avg(n) AS auctions_per_country_mean, stddev_pop(n) AS auctions_per_country_std
FROM (SELECT bidder_id, country, count(DISTINCT auction) + max(CASE WHEN auction IS NULL THEN 1
                                                              ELSE 0 END) AS n
      FROM bids WHERE country IS NOT NULL GROUP BY bidder_id, country)
GROUP BY bidder_id
"""

AUCTION_TIME_GAPS_SQL = """
WITH b AS (SELECT DISTINCT bid_id, bidder_id, auction, time FROM bids WHERE auction IS NOT NULL)
SELECT bidder_id, auction,
       CAST(row_number() OVER (PARTITION BY bidder_id, auction ORDER BY time, bid_id) AS INTEGER)
         AS rank,
       time, time - lag(time) OVER (PARTITION BY bidder_id, auction ORDER BY time, bid_id) AS gap
FROM b
"""

CATEGORY_PROFILE_SQL = f"""
WITH b AS (SELECT DISTINCT bid_id, bidder_id, time, auction, merchandise, device, country
           FROM bids),
t AS (SELECT bidder_id, count(*) AS n, avg(time) AS mean_time FROM b GROUP BY bidder_id),
l AS ({" UNION ALL ".join(f"SELECT bidder_id, '{c}' AS column_name, {c} AS value FROM b"
                           for c in ["auction", "merchandise", "device", "country"])})
SELECT l.bidder_id, l.column_name, l.value, count(*) / max(t.n) AS share, max(t.mean_time)
  AS mean_time
FROM l JOIN t USING (bidder_id) GROUP BY l.bidder_id, l.column_name, l.value
"""

LATE_BID_REPORT_SQL = """
WITH b AS (SELECT DISTINCT bid_id, bidder_id, time FROM bids),
r AS (SELECT *, max(time) OVER (ORDER BY bid_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS earlier_max FROM b)
SELECT bid_id, bidder_id, time, earlier_max, earlier_max - time AS lateness FROM r
WHERE time < earlier_max
"""

# ---- feature blocks ----------------------------------------------------------

def _distinct_count(col: str) -> str:
    return f"count(DISTINCT {col}) + max(CASE WHEN {col} IS NULL THEN 1 ELSE 0 END)"


def _nested(name: str, f1: str, counted: str) -> str:
    return (f"{name} AS (SELECT bidder_id, avg(n) AS m, stddev_pop(n) AS s FROM ("
            f"SELECT bidder_id, {f1}, {counted} AS n FROM b WHERE {f1} IS NOT NULL "
            f"GROUP BY bidder_id, {f1}) GROUP BY bidder_id)")


def _block_ctes() -> tuple[list[str], list[str], list[str]]:
    """CTEs, joins and output expressions for all 63 feature columns."""
    ctes = ["b AS (SELECT DISTINCT * FROM bids WHERE bidder_id IS NOT NULL)",
            "ids AS (SELECT DISTINCT bidder_id FROM b)",
            "tb AS (SELECT bidder_id, count(*) AS total_bids, "
            + ", ".join(f"count({c}) AS n_{c}" for c in TOTALS_COLUMNS)
            + " FROM b GROUP BY bidder_id)",
            "sd AS (SELECT stddev_pop(time) AS s FROM b)",
            "gp AS (SELECT bidder_id, auction, time - lag(time) OVER (PARTITION BY bidder_id, "
            "auction ORDER BY time) AS gap FROM b WHERE auction IS NOT NULL)",
            "gs AS (SELECT bidder_id, auction, coalesce(avg(gap), 0) AS gm, "
            "coalesce(stddev_pop(gap), 0) AS gsd FROM gp GROUP BY bidder_id, auction)",
            "ga AS (SELECT bidder_id, avg(gm) AS a, avg(gsd) AS b2, stddev_pop(gm) AS c, "
            "stddev_pop(gsd) AS d FROM gs GROUP BY bidder_id)",
            _nested("bpa", "auction", "count(DISTINCT bid_id)")]
    joins = ["LEFT JOIN tb USING (bidder_id)", "LEFT JOIN ga USING (bidder_id)",
             "LEFT JOIN bpa USING (bidder_id)", "CROSS JOIN sd"]
    out = {"total_bids": "tb.total_bids"}
    for c in TOTALS_COLUMNS:
        out[f"n_{c}"] = f"tb.n_{c}"
    for f1 in DIMENSIONS:
        for f2 in DIMENSIONS:
            if f1 == f2:
                continue
            name = f"x_{f2}_{f1}"
            ctes.append(_nested(name, f1, _distinct_count(f2)))
            joins.append(f"LEFT JOIN {name} USING (bidder_id)")
            out[f"{f2}_per_{f1}_mean"] = f"coalesce({name}.m, 0)"
            out[f"{f2}_per_{f1}_std"] = f"coalesce({name}.s, 0)"
        name = f"t_{f1}"
        ctes.append(_nested(name, f1, "count(DISTINCT time)"))
        joins.append(f"LEFT JOIN {name} USING (bidder_id)")
        out[f"distinct_times_per_{f1}_mean"] = f"coalesce({name}.m, 0)"
        out[f"distinct_times_per_{f1}_std"] = f"coalesce({name}.s, 0)"
    out["bids_per_auction_mean"] = "coalesce(bpa.m, 0)"
    out["bids_per_auction_std"] = "coalesce(bpa.s, 0)"
    for col, expr in zip(GAP_COLUMNS, ["ga.a", "ga.b2", "ga.c", "ga.d"]):
        out[col] = f"CASE WHEN sd.s = 0 THEN 0 ELSE coalesce({expr} / sd.s, 0) END"
    return ctes, joins, out


def _wide_sql(columns: list[str], labels: bool) -> str:
    ctes, joins, out = _block_ctes()
    if labels:
        ctes.append("lab AS (SELECT DISTINCT bidder_id, outcome FROM labelled_bidders)")
        joins.append("LEFT JOIN lab USING (bidder_id)")
    cols = ", ".join(f"CAST({out[c]} AS {'BIGINT' if c == 'total_bids' or c.startswith('n_') else 'DOUBLE'}) AS {c}"
                     for c in columns)
    label = "lab.outcome, " if labels else ""
    return (f"WITH {', '.join(ctes)} SELECT ids.bidder_id, {label}{cols} FROM ids "
            + " ".join(joins))


def _long_sql(columns: list[str]) -> str:
    wide = _wide_sql(columns, labels=True)
    vals = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in columns)
    return (f"WITH w AS ({wide}), d AS (SELECT bidder_id, outcome, {vals} FROM w) "
            f"SELECT bidder_id, feature, outcome, value FROM d UNPIVOT (value FOR feature IN ("
            + ", ".join(columns) + "))")


def _block_sql(columns: list[str]) -> str:
    return _wide_sql(columns, labels=False)


TOTAL_BIDS_BLOCK_SQL = _block_sql(["total_bids"])
TOTALS_BLOCK_SQL = _block_sql([f"n_{c}" for c in TOTALS_COLUMNS])
PAIR_DIVERSITY_BLOCK_SQL = _block_sql([f"{f2}_per_{f1}_{s}" for f1 in DIMENSIONS
                                       for f2 in DIMENSIONS if f1 != f2 for s in ("mean", "std")])
DISTINCT_TIME_STD_BLOCK_SQL = _block_sql([f"distinct_times_per_{d}_std" for d in DIMENSIONS])
DISTINCT_TIME_MEAN_BLOCK_SQL = _block_sql([f"distinct_times_per_{d}_mean" for d in DIMENSIONS])
BIDS_PER_AUCTION_BLOCK_SQL = _block_sql(["bids_per_auction_mean", "bids_per_auction_std"])
GAP_PROFILE_BLOCK_SQL = _block_sql(GAP_COLUMNS)
FEATURES_17_SQL = _wide_sql(FEATURES_17, labels=True)
FEATURES_46_SQL = _wide_sql(FEATURES_46, labels=True)
FEATURES_59_SQL = _long_sql(FEATURES_59)
FEATURES_63_SQL = _long_sql(FEATURES_63)

STANDARDIZED_FEATURES_63_SQL = f"""
WITH f AS ({FEATURES_63_SQL}),
s AS (SELECT feature, avg(value) AS m, stddev_pop(value) AS sd FROM f GROUP BY feature)
SELECT f.bidder_id, f.feature, f.outcome,
       CASE WHEN s.sd = 0 OR s.sd IS NULL THEN 0.0 ELSE (f.value - s.m) / s.sd END AS value
FROM f JOIN s USING (feature)
"""

NORMALIZED_FEATURES_63_SQL = f"""
WITH f AS ({FEATURES_63_SQL}),
n AS (SELECT bidder_id, sqrt(sum(value * value)) AS norm FROM f GROUP BY bidder_id)
SELECT f.bidder_id, f.feature, f.outcome,
       CASE WHEN n.norm = 0 THEN 0.0 ELSE f.value / n.norm END AS value
FROM f JOIN n USING (bidder_id)
"""

FEATURE_NULL_AUDIT_SQL = f"""
WITH f AS ({FEATURES_63_SQL})
SELECT feature AS column_name,
       count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS n_missing,
       count(*) AS n_rows
FROM f GROUP BY feature
"""

BUILD_FEATURE_BLOCKS_SQL = """
WITH n AS (SELECT count(DISTINCT bidder_id) AS c FROM bids WHERE bidder_id IS NOT NULL)
SELECT block, n.c AS n_rows, CAST(k AS INTEGER) AS n_columns FROM n, (VALUES
  ('total_bids_block', 1), ('totals_block', 6), ('pair_diversity_block', 40),
  ('distinct_time_std_block', 5), ('distinct_time_mean_block', 5),
  ('bids_per_auction_block', 2), ('gap_profile_block', 4)) v(block, k)
"""

# ---- stored runs ---------------------------------------------------------------

_RUN_ROWS = f"""
r AS (SELECT DISTINCT run, bidder_id, fold, prediction FROM model_scores
      WHERE run = '{SUBMISSION_RUN}')"""

SNAP_SCORES_SQL = f"""
WITH {_RUN_ROWS}
SELECT bidder_id, prediction,
       CASE WHEN prediction >= 0.01 AND prediction <= 0.5 THEN 0.01
            WHEN prediction > 0.5 AND prediction <= 0.99 THEN 0.99 ELSE prediction END AS snapped
FROM r
"""

SCORE_HISTOGRAM_SQL = f"""
WITH {_RUN_ROWS},
mm AS (SELECT CASE WHEN min(prediction) = max(prediction) THEN min(prediction) - 0.5
                   ELSE min(prediction) END AS lo,
              CASE WHEN min(prediction) = max(prediction) THEN max(prediction) + 0.5
                   ELSE max(prediction) END AS hi FROM r),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(0, 10) t(i)),
x AS (SELECT least(CAST(floor((prediction - lo) / ((hi - lo) / 10)) AS INTEGER), 9) AS bin
      FROM r, mm)
SELECT bins.bin, lo + bins.bin * (hi - lo) / 10 AS bin_lo, lo + (bins.bin + 1) * (hi - lo) / 10
         AS bin_hi, (SELECT count(*) FROM x WHERE x.bin = bins.bin) AS n
FROM bins, mm
"""

SCORE_BAND_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT run, bidder_id, fold, prediction FROM model_scores),
runs AS (SELECT DISTINCT run FROM r),
bands AS (SELECT * FROM (VALUES ('below'), ('low'), ('high'), ('above')) v(band)),
x AS (SELECT run, CASE WHEN prediction < 0.01 THEN 'below' WHEN prediction <= 0.5 THEN 'low'
                       WHEN prediction <= 0.99 THEN 'high' ELSE 'above' END AS band FROM r)
SELECT runs.run, bands.band,
       (SELECT count(*) FROM x WHERE x.run = runs.run AND x.band = bands.band) AS n
FROM runs, bands
"""

SCORE_BAND_ROWS_SQL = f"""
WITH {_RUN_ROWS}
SELECT bidder_id, prediction FROM r WHERE prediction >= 0.01 AND prediction <= 0.5
"""

BLEND_SCORES_SQL = """
WITH r AS (SELECT DISTINCT run, bidder_id, fold, prediction FROM model_scores)
SELECT bidder_id, CAST(count(DISTINCT run) AS INTEGER) AS n_runs, avg(prediction) AS prediction
FROM r GROUP BY bidder_id
"""

WRITE_SUBMISSION_SQL = f"""
WITH {_RUN_ROWS},
want AS (SELECT DISTINCT bidder_id FROM bids WHERE bidder_id IS NOT NULL
           AND bidder_id NOT IN (SELECT bidder_id FROM labelled_bidders)
         UNION
         SELECT DISTINCT bidder_id FROM scoring_bidders
         WHERE bidder_id NOT IN (SELECT bidder_id FROM bids WHERE bidder_id IS NOT NULL))
SELECT want.bidder_id, coalesce(r.prediction, 0.0) AS prediction
FROM want LEFT JOIN r USING (bidder_id)
"""

SHARED_ADDRESS_PROFILE_SQL = """
WITH p AS (SELECT DISTINCT bidder_id, ip FROM bids WHERE ip IS NOT NULL),
k AS (SELECT ip, count(*) AS k FROM p GROUP BY ip)
SELECT bidder_id, count(*) AS n_ips, count(*) FILTER (WHERE k > 1) AS n_shared_ips,
       max(k) AS max_bidders_per_ip, avg(k) AS mean_bidders_per_ip
FROM p JOIN k USING (ip) GROUP BY bidder_id
"""

_ROSTER = """
r AS (SELECT DISTINCT bidder_id, payment_account, address, 1 AS known, outcome FROM labelled_bidders
      UNION SELECT DISTINCT bidder_id, payment_account, address, 0, NULL FROM scoring_bidders)"""

LINKED_BIDDER_RINGS_SQL = f"""
WITH RECURSIVE {_ROSTER.strip()},
e AS (SELECT DISTINCT a.bidder_id AS a, b.bidder_id AS b FROM r a JOIN r b ON a.payment_account = b.payment_account
      UNION SELECT DISTINCT a.bidder_id, b.bidder_id FROM r a JOIN r b ON a.address = b.address
      UNION SELECT bidder_id, bidder_id FROM r),
reach AS (SELECT a, b FROM e UNION SELECT reach.a, e.b FROM reach JOIN e ON reach.b = e.a),
ring AS (SELECT a AS bidder_id, min(b) AS ring_id FROM reach GROUP BY a),
f AS (SELECT bidder_id, max(known) AS known, count(*) FILTER (WHERE outcome = 1) > 0 AS robot FROM r GROUP BY bidder_id)
SELECT bidder_id, ring_id, count(*) OVER w AS ring_size, sum(known) OVER w AS n_labelled,
       count(*) FILTER (WHERE robot) OVER w AS n_robots
FROM ring JOIN f USING (bidder_id) WINDOW w AS (PARTITION BY ring_id)
"""

ROSTER_ACCOUNT_SHARING_SQL = f"""
WITH {_ROSTER.strip()},
o AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY bidder_id ORDER BY known DESC) = 1),
v AS (SELECT 'payment_account' AS attribute, payment_account AS value, known, outcome FROM o
      UNION ALL SELECT 'address', address, known, outcome FROM o)
SELECT attribute, value, count(*) AS n_bidders, sum(known) AS n_labelled,
       count(*) FILTER (WHERE outcome = 1) AS n_robots,
       count(*) FILTER (WHERE outcome = 1) / nullif(sum(known), 0) AS robot_share
FROM v GROUP BY attribute, value
"""

AUCTION_RIVALRY_PROFILE_SQL = """
WITH b AS (SELECT DISTINCT bid_id, bidder_id, auction, time FROM bids),
o AS (SELECT *, row_number() OVER (PARTITION BY auction ORDER BY time, bid_id) AS n,
             lag(bidder_id) OVER (PARTITION BY auction ORDER BY time, bid_id) AS before FROM b),
t AS (SELECT *, max(CASE WHEN before <> bidder_id THEN n - 1 END) OVER (PARTITION BY auction ORDER BY n) AS other FROM o),
s AS (SELECT t.*, t.time - p.time AS response, t.n = max(t.n) OVER (PARTITION BY t.auction) AS is_last
      FROM t LEFT JOIN o p ON p.auction = t.auction AND p.n = t.other)
SELECT bidder_id, count(DISTINCT auction) AS n_auctions, count(*) FILTER (WHERE is_last) AS n_last,
       count(response) AS n_responses, min(response) AS min_response, median(response) AS median_response
FROM s GROUP BY bidder_id
"""

RIVAL_ADDRESS_PAIRS_SQL = r"""
WITH b AS (SELECT DISTINCT bidder_id, auction, ip FROM bids
           WHERE regexp_full_match(ip, '((25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])[.]){3}(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])'))
SELECT x.bidder_id AS bidder_a, y.bidder_id AS bidder_b, count(DISTINCT auction) AS n_auctions, count(DISTINCT ip) AS n_ips
FROM b x JOIN b y USING (auction, ip) WHERE x.bidder_id < y.bidder_id GROUP BY ALL
"""

CUSTOM_GAP_STATS_SQL = """
WITH b AS (SELECT DISTINCT bid_id, bidder_id, auction, time FROM bids),
g AS (SELECT *, time - lag(time) OVER (PARTITION BY bidder_id, auction ORDER BY time, bid_id) AS gap FROM b WHERE auction IS NOT NULL),
i AS (SELECT bidder_id, coalesce(median(gap), 0) AS md, coalesce(avg(gap), 0) AS av, coalesce(max(gap) - min(gap), 0) AS sp
      FROM g GROUP BY bidder_id, auction)
SELECT bidder_id, coalesce(avg(md), 0) AS mean_of_gap_medians, coalesce(max(av), 0) AS max_of_gap_means,
       coalesce(avg(sp), 0) AS mean_of_gap_ranges
FROM (SELECT DISTINCT bidder_id FROM b) LEFT JOIN i USING (bidder_id) GROUP BY bidder_id
"""

SHARED_DEVICE_PROFILE_SQL = """
WITH v AS (SELECT DISTINCT bidder_id, 'device' AS column_name, device AS value FROM bids WHERE device IS NOT NULL
           UNION ALL SELECT DISTINCT bidder_id, 'url', url FROM bids WHERE url IS NOT NULL),
u AS (SELECT column_name, value, count(*) AS users FROM v GROUP BY ALL)
SELECT bidder_id, column_name, count(*) AS n_values, count(*) FILTER (WHERE users > 1) AS n_shared,
       max(users) AS max_bidders, avg(users) AS mean_bidders
FROM v JOIN u USING (column_name, value) GROUP BY bidder_id, column_name
"""

AUCTION_ROBOT_IMPACT_SQL = f"""
WITH l AS (SELECT DISTINCT bidder_id, outcome FROM labelled_bidders),
robots AS (SELECT bidder_id FROM l WHERE outcome = 1
           UNION SELECT bidder_id FROM model_scores WHERE run = '{SUBMISSION_RUN}' AND prediction > 0.5
                 AND bidder_id NOT IN (SELECT bidder_id FROM l)),
b AS (SELECT DISTINCT bid_id, bidder_id, auction, time, bidder_id IN (SELECT bidder_id FROM robots) AS robot FROM bids)
SELECT auction, count(*) AS n_bids, count(DISTINCT bidder_id) AS n_bidders,
       count(DISTINCT bidder_id) FILTER (WHERE robot) AS n_robots, count(*) FILTER (WHERE robot) / count(*) AS robot_bid_share,
       arg_max(robot, (time, bid_id)) AS last_by_robot
FROM b GROUP BY auction
"""

FEATURE_SCREENING_SQL = f"""
WITH f AS (SELECT feature, outcome, round(value, 9) AS value FROM ({FEATURES_63_SQL}) WHERE outcome IS NOT NULL),
p AS (SELECT r.feature, avg(CASE WHEN r.value > h.value THEN 1.0 WHEN r.value = h.value THEN 0.5 ELSE 0.0 END) AS auc
      FROM f r JOIN f h ON r.feature = h.feature AND r.outcome = 1 AND h.outcome = 0 GROUP BY r.feature)
SELECT feature, any_value(auc) AS auc, avg(value) FILTER (WHERE outcome = 1) AS robot_mean,
       avg(value) FILTER (WHERE outcome = 0) AS human_mean
FROM f LEFT JOIN p USING (feature) GROUP BY feature
"""

FOLD_FEATURE_DRIFT_SQL = f"""
SELECT fold, feature, count(*) AS n_bidders, avg(value) AS mean, stddev_pop(value) AS std
FROM ({STANDARDIZED_FEATURES_63_SQL}) JOIN ({STRATIFIED_FOLDS_SQL}) USING (bidder_id) GROUP BY fold, feature
"""

CALIBRATION_BANDS_SQL = """
SELECT run, CAST(least(9, list_count(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9], lambda e: CAST(e AS DOUBLE) <= prediction)))
            AS INTEGER) AS band, count(*) AS n, avg(prediction) AS mean_prediction, avg(CASE WHEN outcome = 1 THEN 1 ELSE 0 END) AS robot_share
FROM (SELECT DISTINCT run, bidder_id, fold, prediction FROM model_scores WHERE fold IS NOT NULL)
JOIN (SELECT DISTINCT bidder_id, outcome FROM labelled_bidders) USING (bidder_id) GROUP BY ALL
"""

PREDICTED_POSITIVE_RATE_SQL = """
WITH s AS (SELECT DISTINCT run, bidder_id, prediction FROM model_scores),
l AS (SELECT DISTINCT bidder_id, outcome FROM labelled_bidders),
b AS (SELECT DISTINCT bidder_id FROM bids)
SELECT run, count(u.bidder_id) AS n, count(*) FILTER (WHERE u.bidder_id IS NOT NULL AND prediction > 0.5) AS n_predicted,
       count(*) FILTER (WHERE u.bidder_id IS NOT NULL AND prediction > 0.5) / nullif(count(u.bidder_id), 0) AS predicted_rate,
       avg(prediction) FILTER (WHERE u.bidder_id IS NOT NULL) AS mean_prediction,
       (SELECT avg(CASE WHEN outcome = 1 THEN 1 ELSE 0 END) FROM l SEMI JOIN b USING (bidder_id)) AS base_rate
FROM s LEFT JOIN (SELECT * FROM b ANTI JOIN l USING (bidder_id)) u USING (bidder_id) GROUP BY run
"""

ORACLE_SQL: dict[str, str] = {
    "shared_address_profile": SHARED_ADDRESS_PROFILE_SQL,
    "ip_octets": IP_OCTETS_SQL,
    "zscored_bid_times": ZSCORED_BID_TIMES_SQL,
    "category_codes": CATEGORY_CODES_SQL,
    "bid_one_hot": BID_ONE_HOT_SQL,
    "bid_event_vectors": BID_EVENT_VECTORS_SQL,
    "labelled_bids": LABELLED_BIDS_SQL,
    "roster_bidders_without_bids": ROSTER_BIDDERS_WITHOUT_BIDS_SQL,
    "sorted_bidders": SORTED_BIDDERS_SQL,
    "preview_bids": PREVIEW_BIDS_SQL,
    "bid_null_audit": BID_NULL_AUDIT_SQL,
    "roc_curve_by_fold": ROC_CURVE_BY_FOLD_SQL,
    "roc_on_grid": ROC_ON_GRID_SQL,
    "mean_roc": MEAN_ROC_SQL,
    "cv_auc_from_scores": CV_AUC_FROM_SCORES_SQL,
    "fold_auc": FOLD_AUC_SQL,
    "score_accuracy": SCORE_ACCURACY_SQL,
    "stratified_folds": STRATIFIED_FOLDS_SQL,
    "label_base_rate": LABEL_BASE_RATE_SQL,
    "class_weights": CLASS_WEIGHTS_SQL,
    "total_bids_block": TOTAL_BIDS_BLOCK_SQL,
    "totals_block": TOTALS_BLOCK_SQL,
    "pair_diversity_block": PAIR_DIVERSITY_BLOCK_SQL,
    "distinct_time_std_block": DISTINCT_TIME_STD_BLOCK_SQL,
    "distinct_time_mean_block": DISTINCT_TIME_MEAN_BLOCK_SQL,
    "bids_per_auction_block": BIDS_PER_AUCTION_BLOCK_SQL,
    "gap_profile_block": GAP_PROFILE_BLOCK_SQL,
    "category_profile": CATEGORY_PROFILE_SQL,
    "ips_per_bidder_auction": IPS_PER_BIDDER_AUCTION_SQL,
    "auctions_per_country_stats": AUCTIONS_PER_COUNTRY_STATS_SQL,
    "multi_country_auctions": MULTI_COUNTRY_AUCTIONS_SQL,
    "auction_time_gaps": AUCTION_TIME_GAPS_SQL,
    "features_17": FEATURES_17_SQL,
    "features_46": FEATURES_46_SQL,
    "features_59": FEATURES_59_SQL,
    "features_63": FEATURES_63_SQL,
    "standardized_features_63": STANDARDIZED_FEATURES_63_SQL,
    "normalized_features_63": NORMALIZED_FEATURES_63_SQL,
    "feature_null_audit": FEATURE_NULL_AUDIT_SQL,
    "labelled_bidders_with_bids": LABELLED_BIDDERS_WITH_BIDS_SQL,
    "unlabelled_bidders_with_bids": UNLABELLED_BIDDERS_WITH_BIDS_SQL,
    "build_feature_blocks": BUILD_FEATURE_BLOCKS_SQL,
    "write_submission": WRITE_SUBMISSION_SQL,
    "snap_scores": SNAP_SCORES_SQL,
    "score_histogram": SCORE_HISTOGRAM_SQL,
    "score_band_counts": SCORE_BAND_COUNTS_SQL,
    "score_band_rows": SCORE_BAND_ROWS_SQL,
    "blend_scores": BLEND_SCORES_SQL,
    "late_bid_report": LATE_BID_REPORT_SQL,
    "calibration_bands": CALIBRATION_BANDS_SQL,
    "predicted_positive_rate": PREDICTED_POSITIVE_RATE_SQL,
}
