"""DuckDB reference SQL for the jobs whose results are fixed by their inputs.

Each statement runs over the tables registered as views under their names (card_accounts,
account_sheet, account_scores, model_coefficients) and is written the plain way (global windows,
exact self-joins), independently of the Spark jobs it checks. The tests compare every job with its
statement. The shared common table expressions are composed into one top-level constant per job.
"""

from __future__ import annotations

from .. import config as C

_STATUS = [f"status_{k}" for k in C.MONTHS]
_BILL = [f"bill_{k}" for k in C.MONTHS]
_PAID = [f"paid_{k}" for k in C.MONTHS]


def _mean(cols: list[str]) -> str:
    total = " + ".join(f"coalesce({c}, 0)" for c in cols)
    present = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in cols)
    return f"CASE WHEN ({present}) = 0 THEN NULL ELSE CAST(({total}) AS DOUBLE) / ({present}) END"


# Distinct accounts and their behaviour features.
_FEATURES = f"""acc AS (SELECT DISTINCT * FROM card_accounts),
feat0 AS (
  SELECT acc.*, {_mean(_PAID)} AS avg_paid, {_mean(_BILL)} AS avg_bill,
         CAST(list_max([{', '.join(_STATUS)}]) AS INTEGER) AS max_delay,
         CAST({' + '.join(f'CAST(coalesce({c} > 0, false) AS INTEGER)' for c in _STATUS)} AS INTEGER) AS delay_count
  FROM acc),
feat AS (
  SELECT feat0.*,
         CASE WHEN avg_bill IS NULL OR limit_bal IS NULL THEN NULL
              ELSE avg_bill / CAST(greatest(limit_bal, 1) AS DOUBLE) END AS utilization,
         CASE WHEN avg_bill > 100 THEN CASE WHEN avg_paid IS NULL THEN NULL
              ELSE least(greatest(avg_paid / avg_bill, 0.0), 2.0) END ELSE 1.0 END AS repay_ratio,
         CASE WHEN max_delay >= 3 THEN 1 ELSE 0 END AS severe_delay
  FROM feat0)"""

_RECODED = """rec AS (
  SELECT acc.*,
    CASE sex WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS sex_label,
    CASE WHEN education = 1 THEN 'graduate' WHEN education = 2 THEN 'university' WHEN education = 3 THEN 'high_school'
         WHEN education IN (0, 4, 5, 6) THEN 'other' END AS education_label,
    CASE WHEN marriage = 1 THEN 'married' WHEN marriage = 2 THEN 'single' WHEN marriage IN (0, 3) THEN 'other' END AS marriage_label
  FROM acc)"""

_DUMMIES = """dum AS (
  SELECT id,
    CAST(coalesce(sex_label = 'male', false) AS INTEGER) AS sex_male,
    CAST(coalesce(education_label = 'university', false) AS INTEGER) AS education_university,
    CAST(coalesce(education_label = 'graduate', false) AS INTEGER) AS education_graduate,
    CAST(coalesce(education_label = 'high_school', false) AS INTEGER) AS education_high_school,
    CAST(coalesce(marriage_label = 'single', false) AS INTEGER) AS marriage_single,
    CAST(coalesce(marriage_label = 'married', false) AS INTEGER) AS marriage_married
  FROM rec)"""

_CANDIDATE_VALUES = ", ".join(f"('{f}', {i + 1})" for i, f in enumerate(C.CANDIDATES))
_CANDIDATE_CASTS = ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in C.CANDIDATES)

# Exact quantile bins and WOE of every candidate over the distinct accounts (feat).
_WOE = f"""cand(feature, position) AS (VALUES {_CANDIDATE_VALUES}),
wide AS (SELECT id, label, {_CANDIDATE_CASTS} FROM feat),
long AS (SELECT id, label, feature, value FROM (UNPIVOT wide ON {', '.join(C.CANDIDATES)} INTO NAME feature VALUE value)),
stats AS (SELECT feature, count(*) AS m, count(DISTINCT value) AS d FROM long GROUP BY feature),
qs AS (SELECT feature, m, d, least(5, greatest(2, d)) AS q FROM stats),
ranked AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS r FROM long),
pos AS (SELECT feature, m, q, i, ((m - 1) * i) // q AS a, ((m - 1) * i) % q AS rem
        FROM qs JOIN range(0, 6) t(i) ON t.i <= qs.q),
edges0 AS (
  SELECT p.feature, CASE WHEN p.rem = 0 THEN va.value
                         ELSE va.value + (CAST(p.rem AS DOUBLE) / p.q) * (vb.value - va.value) END AS e
  FROM pos p JOIN ranked va ON va.feature = p.feature AND va.r = p.a
  LEFT JOIN ranked vb ON vb.feature = p.feature AND vb.r = p.a + 1),
edges AS (SELECT DISTINCT feature, e FROM edges0),
numbered AS (SELECT feature, e, row_number() OVER (PARTITION BY feature ORDER BY e) - 1 AS k FROM edges),
bins AS (SELECT b.feature, CAST(b.k AS INTEGER) AS bin, a.e AS lo, b.e AS hi
         FROM numbered b JOIN numbered a ON a.feature = b.feature AND a.k = b.k - 1),
assigned AS (
  SELECT l.id, l.feature, l.label, l.value, b.bin
  FROM long l JOIN bins b ON l.feature = b.feature
   AND ((b.bin = 1 AND l.value >= b.lo AND l.value <= b.hi) OR (b.bin > 1 AND l.value > b.lo AND l.value <= b.hi))),
totals AS (SELECT CAST(sum(label) AS BIGINT) AS bt, CAST(count(*) - sum(label) AS BIGINT) AS gt FROM acc),
bin_counts AS (SELECT feature, bin, count(*) AS n_samples, CAST(sum(label) AS BIGINT) AS n_bad FROM assigned GROUP BY feature, bin),
woe AS (
  SELECT c.feature, c.bin, b.lo, b.hi, c.n_samples, c.n_bad,
         CAST(c.n_bad AS DOUBLE) / c.n_samples AS bad_rate,
         greatest(CAST(c.n_bad AS DOUBLE), 0.5) / greatest(t.bt, 1) AS pb,
         greatest(CAST(c.n_samples - c.n_bad AS DOUBLE), 0.5) / greatest(t.gt, 1) AS pg
  FROM bin_counts c JOIN bins b USING (feature, bin) CROSS JOIN totals t),
woe_bins AS (SELECT feature, bin, lo, hi, n_samples, n_bad, bad_rate, ln(pb / pg) AS woe, (pb - pg) * ln(pb / pg) AS iv_bin FROM woe),
iv AS (SELECT feature, CAST(count(*) AS INTEGER) AS bins, sum(iv_bin) AS iv FROM woe_bins GROUP BY feature),
account_woe AS (SELECT a.id, a.feature, w.woe FROM assigned a JOIN woe_bins w USING (feature, bin))"""

_STRENGTH = "CASE WHEN iv > 0.3 THEN 'strong' WHEN iv > 0.1 THEN 'medium' WHEN iv > 0.02 THEN 'weak' ELSE 'none' END"

# Scores of every distinct account under every saved logistic model.
_SCORES = f"""terms AS (SELECT model, term, coef FROM model_coefficients WHERE term <> 'intercept'),
intercepts AS (SELECT model, max(coef) AS b FROM model_coefficients WHERE term = 'intercept' GROUP BY model),
models AS (SELECT DISTINCT model FROM model_coefficients),
contrib AS (SELECT w.id, t.model, sum(t.coef * w.woe) AS s
            FROM terms t JOIN account_woe w ON t.term = w.feature || '_WOE' GROUP BY w.id, t.model),
zs AS (SELECT a.id, m.model, coalesce(i.b, 0.0) + coalesce(c.s, 0.0) AS z
       FROM acc a CROSS JOIN models m LEFT JOIN intercepts i ON i.model = m.model
       LEFT JOIN contrib c ON c.id = a.id AND c.model = m.model),
scores AS (SELECT id, model, z, 1.0 / (1.0 + exp(-z)) AS prob,
                  least(greatest((600.0 - (50.0 / ln(2.0)) * ln(19.0)) - (50.0 / ln(2.0)) * z, 300.0), 900.0) AS score
           FROM zs)"""

# One current score per (id, model).
_CURRENT = """cur AS (
  SELECT id, model, prob, label, scored_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id, model ORDER BY scored_at DESC) AS rn
    FROM account_scores WHERE prob IS NOT NULL) WHERE rn = 1)"""

# ROC points per model: counts at each distinct score, accumulated from the top.
_ROC = """pts AS (SELECT model, prob, count(*) FILTER (WHERE label = 1) AS bad, count(*) FILTER (WHERE label = 0) AS good
        FROM cur GROUP BY model, prob),
sizes AS (SELECT model, sum(bad) AS bt, sum(good) AS gt FROM pts GROUP BY model),
cum AS (SELECT p.model, p.prob, p.bad, p.good, s.bt, s.gt,
               sum(p.bad) OVER (PARTITION BY p.model ORDER BY p.prob DESC) AS cb,
               sum(p.good) OVER (PARTITION BY p.model ORDER BY p.prob DESC) AS cg
        FROM pts p JOIN sizes s USING (model))"""

_CONFUSION = """cells AS (SELECT model,
    count(*) FILTER (WHERE label = 1 AND prob > 0.5) AS tp, count(*) FILTER (WHERE label = 1 AND NOT prob > 0.5) AS fn,
    count(*) FILTER (WHERE label = 0 AND prob > 0.5) AS fp, count(*) FILTER (WHERE label = 0 AND NOT prob > 0.5) AS tn
  FROM cur GROUP BY model)"""

_AUC = """auc AS (SELECT model, CAST(sum(bt) / count(*) AS BIGINT) AS bt_, CAST(sum(gt) / count(*) AS BIGINT) AS gt_,
               CASE WHEN max(bt) > 0 AND max(gt) > 0
                    THEN CAST(sum(CAST(good AS HUGEINT) * (2 * (cb - bad) + bad)) AS DOUBLE) / (2.0 * max(bt) * max(gt)) END AS auc
        FROM cum GROUP BY model)"""

_KS = """ks AS (
  SELECT model, bt, gt, max(CAST(cb AS HUGEINT) * gt - CAST(cg AS HUGEINT) * bt) AS best_gap
  FROM cum GROUP BY model, bt, gt),
ks_pick AS (
  SELECT k.model, k.bt, k.gt, k.best_gap,
         (SELECT max(c.prob) FROM cum c WHERE c.model = k.model
            AND CAST(c.cb AS HUGEINT) * c.gt - CAST(c.cg AS HUGEINT) * c.bt = k.best_gap) AS best_prob
  FROM ks k),
ks_final AS (
  SELECT model,
         CASE WHEN bt > 0 AND gt > 0 THEN CASE WHEN best_gap > 0 THEN CAST(best_gap AS DOUBLE) / (CAST(bt AS DOUBLE) * gt) ELSE 0.0 END END AS ks,
         CASE WHEN bt > 0 AND gt > 0 AND best_gap > 0 THEN best_prob END AS ks_threshold
  FROM ks_pick)"""

_SWEEP = """grid AS (SELECT CAST(k AS DOUBLE) / 20 AS threshold FROM range(1, 19) t(k)),
sw AS (SELECT c.model, g.threshold, count(*) AS n, count(*) FILTER (WHERE c.label = 1) AS b,
              count(*) FILTER (WHERE c.prob >= g.threshold) AS r,
              count(*) FILTER (WHERE c.prob >= g.threshold AND c.label = 1) AS rb
       FROM cur c CROSS JOIN grid g GROUP BY c.model, g.threshold),
sweep AS (SELECT model, threshold, CAST(r AS DOUBLE) / n AS reject_rate, 1.0 - CAST(r AS DOUBLE) / n AS approval_rate,
                 CASE WHEN r > 0 THEN CAST(rb AS DOUBLE) / greatest(b, 1) ELSE 0.0 END AS capture_rate,
                 CASE WHEN r > 0 THEN CAST(r - rb AS DOUBLE) / r ELSE 0.0 END AS false_reject_rate
          FROM sw)"""


def _hist(values: str, groups: str) -> str:
    """40-bin per-group histogram over a CTE ``values`` with columns groups..., x."""
    return f"""rng AS (SELECT {groups}, min(x) AS mn, max(x) AS mx, count(*) AS m FROM {values} GROUP BY {groups}),
rng2 AS (SELECT *, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo0, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi0 FROM rng),
rng3 AS (SELECT *, (hi0 - lo0) / 40.0 AS w FROM rng2),
frame AS (SELECT r.*, CAST(b.i AS INTEGER) AS bin, r.lo0 + (b.i - 1) * r.w AS lo, r.lo0 + b.i * r.w AS hi
          FROM rng3 r JOIN range(1, 41) b(i) ON true),
hits AS (SELECT f.{groups.replace(', ', ', f.')}, f.bin, count(v.x) AS n
         FROM frame f LEFT JOIN {values} v ON {' AND '.join(f'v.{g} = f.{g}' for g in groups.split(', '))}
           AND v.x >= f.lo AND (v.x < f.hi OR (f.bin = 40 AND v.x <= f.hi0))
         GROUP BY f.{groups.replace(', ', ', f.')}, f.bin),
hist AS (SELECT f.{groups.replace(', ', ', f.')}, f.bin, f.lo, f.hi, CAST(h.n AS BIGINT) AS n, h.n / (f.m * f.w) AS density
         FROM frame f JOIN hits h USING ({groups}, bin))"""


DERIVE_FEATURES = f"""WITH {_FEATURES}
SELECT id, avg_paid, avg_bill, utilization, repay_ratio, max_delay, delay_count, severe_delay FROM feat"""

RECODE_CATEGORIES = f"""WITH acc AS (SELECT DISTINCT * FROM card_accounts), {_RECODED}
SELECT id, sex_label AS sex, education_label AS education, marriage_label AS marriage FROM rec"""

ONE_HOT_ENCODE = f"""WITH acc AS (SELECT DISTINCT * FROM card_accounts), {_RECODED}, {_DUMMIES}
SELECT * FROM dum"""

ONE_HOT_DECODE = f"""WITH acc AS (SELECT DISTINCT * FROM card_accounts), {_RECODED}, {_DUMMIES}
SELECT id, CASE WHEN sex_male = 1 THEN 'male' ELSE 'female' END AS sex,
       CASE WHEN education_graduate = 1 THEN 'graduate' WHEN education_university = 1 THEN 'university'
            WHEN education_high_school = 1 THEN 'high_school' ELSE 'other' END AS education,
       CASE WHEN marriage_married = 1 THEN 'married' WHEN marriage_single = 1 THEN 'single' ELSE 'other' END AS marriage
FROM dum"""

DELAY_BANDS = f"""WITH {_FEATURES},
edges(band, lo, hi) AS (VALUES (0, -3.0, -1.0), (1, -1.0, 0.0), (2, 0.0, 1.0), (3, 1.0, 2.0), (4, 2.0, 3.0), (5, 3.0, 9.0))
SELECT f.id, f.max_delay, e.band, CAST(e.lo AS DOUBLE) AS lo, CAST(e.hi AS DOUBLE) AS hi
FROM feat f LEFT JOIN edges e ON f.max_delay >= e.lo AND f.max_delay < e.hi"""

WATCHLIST = f"""WITH {_FEATURES}
SELECT id, limit_bal, utilization, repay_ratio, label FROM feat WHERE utilization > 0.8 AND repay_ratio < 0.3"""

STANDARDIZE_FEATURES = f"""WITH {_FEATURES},
st AS (SELECT {', '.join(f'avg(CAST({c} AS DOUBLE)) AS m_{c}, CASE WHEN coalesce(stddev_pop(CAST({c} AS DOUBLE)), 0) = 0 THEN 1.0 ELSE stddev_pop(CAST({c} AS DOUBLE)) END AS s_{c}' for c in C.NUMERIC_FEATURES)} FROM feat)
SELECT id, {', '.join(f'(CAST({c} AS DOUBLE) - m_{c}) / s_{c} AS {c}' for c in C.NUMERIC_FEATURES)} FROM feat CROSS JOIN st"""

CANDIDATE_FEATURES = f"""WITH {_FEATURES},
cand(feature, position) AS (VALUES {_CANDIDATE_VALUES}),
wide AS (SELECT id, label, {_CANDIDATE_CASTS} FROM feat),
long AS (SELECT id, label, feature, value FROM wide UNPIVOT INCLUDE NULLS (value FOR feature IN ({', '.join(C.CANDIDATES)})))
SELECT id, feature, CAST(position AS INTEGER) AS position, value, label FROM long JOIN cand USING (feature)"""

VALIDATE_ACCOUNTS = "WITH acc AS (SELECT DISTINCT * FROM card_accounts)\n" + "\nUNION ALL\n".join(
    f"SELECT id, '{f}' AS field, CAST({f} AS BIGINT) AS value FROM acc WHERE "
    + " OR ".join(([f"{f} < {lo}"] if lo is not None else []) + ([f"{f} > {hi}"] if hi is not None else []))
    for f, (lo, hi) in C.DOMAINS.items())

_CELL = "CASE WHEN regexp_matches(trim(c{i:02d}), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(c{i:02d}) AS {t}) END"
LOAD_ACCOUNTS = "SELECT * FROM (SELECT " + ", ".join(
    _CELL.format(i=i, t="BIGINT" if t == "bigint" else "INTEGER") + f" AS {n}"
    for i, (n, t) in enumerate(C.ACCOUNT_COLUMNS)) + " FROM account_sheet) WHERE id IS NOT NULL"

VALUE_COUNTS = f"""WITH acc AS (SELECT DISTINCT * FROM card_accounts), {_RECODED}
SELECT 'status_1' AS field, CAST(status_1 AS VARCHAR) AS value, count(*) AS n FROM rec WHERE status_1 IS NOT NULL GROUP BY 2
UNION ALL SELECT 'sex', sex_label, count(*) FROM rec WHERE sex_label IS NOT NULL GROUP BY 2
UNION ALL SELECT 'education', education_label, count(*) FROM rec WHERE education_label IS NOT NULL GROUP BY 2
UNION ALL SELECT 'marriage', marriage_label, count(*) FROM rec WHERE marriage_label IS NOT NULL GROUP BY 2"""

CLASS_BALANCE = """WITH acc AS (SELECT DISTINCT * FROM card_accounts)
SELECT label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM acc GROUP BY label"""

SPLIT_SUMMARY = """WITH acc AS (SELECT DISTINCT id, label FROM card_accounts),
cls AS (SELECT label, count(*) AS nc FROM acc GROUP BY label),
tot AS (SELECT sum(nc) AS n, (3 * sum(nc) + 9) // 10 AS n_test FROM cls),
base AS (SELECT c.label, c.nc, (t.n_test * c.nc) // t.n AS b, (t.n_test * c.nc) % t.n AS rem, t.n_test FROM cls c CROSS JOIN tot t),
ranked AS (SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS rk, n_test - sum(b) OVER () AS leftover FROM base),
quota AS (SELECT label, nc, b + CASE WHEN rk <= leftover THEN 1 ELSE 0 END AS t FROM ranked)
SELECT 'test' AS split, CAST(sum(t) AS BIGINT) AS n, CAST(sum(CASE WHEN label = 1 THEN t END) AS DOUBLE) / sum(t) AS bad_rate FROM quota
UNION ALL
SELECT 'train', CAST(sum(nc - t) AS BIGINT), CAST(sum(CASE WHEN label = 1 THEN nc - t END) AS DOUBLE) / sum(nc - t) FROM quota"""

BAD_RATE_BY_CATEGORY = f"""WITH acc AS (SELECT DISTINCT * FROM card_accounts), {_RECODED}
SELECT 'sex' AS feature, sex_label AS level, count(*) AS n, 100.0 * avg(label) AS bad_rate_pct FROM rec WHERE sex_label IS NOT NULL GROUP BY 2
UNION ALL SELECT 'education', education_label, count(*), 100.0 * avg(label) FROM rec WHERE education_label IS NOT NULL GROUP BY 2
UNION ALL SELECT 'marriage', marriage_label, count(*), 100.0 * avg(label) FROM rec WHERE marriage_label IS NOT NULL GROUP BY 2"""

BAD_RATE_BY_STATUS_MONTH = "WITH acc AS (SELECT DISTINCT * FROM card_accounts)\n" + "\nUNION ALL\n".join(
    f"SELECT {k} AS month, status_{k} AS status, count(*) AS n, 100.0 * avg(label) AS bad_rate_pct FROM acc "
    f"WHERE status_{k} IN (-2, -1, 0, 1, 2, 3) GROUP BY status_{k}" for k in C.MONTHS)

BAD_RATE_BY_DELAY_BAND = f"""WITH {_FEATURES},
edges(band, lo, hi) AS (VALUES (0, -3.0, -1.0), (1, -1.0, 0.0), (2, 0.0, 1.0), (3, 1.0, 2.0), (4, 2.0, 3.0), (5, 3.0, 9.0))
SELECT e.band, CAST(e.lo AS DOUBLE) AS lo, CAST(e.hi AS DOUBLE) AS hi, count(*) AS n, 100.0 * avg(f.label) AS bad_rate_pct
FROM feat f JOIN edges e ON f.max_delay >= e.lo AND f.max_delay < e.hi GROUP BY e.band, e.lo, e.hi"""

CLASS_HISTOGRAM = f"""WITH {_FEATURES},
vals AS (SELECT feature, label, value AS x FROM (UNPIVOT (SELECT label, CAST(limit_bal AS DOUBLE) AS limit_bal,
           CAST(age AS DOUBLE) AS age, avg_paid, utilization FROM feat) ON limit_bal, age, avg_paid, utilization
           INTO NAME feature VALUE value)),
{_hist('vals', 'feature, label')}
SELECT feature, label, bin, lo, hi, n, density FROM hist"""

_CORR_COLS = ("limit_bal", "age", "utilization", "repay_ratio", "max_delay", "delay_count", "label")
CORRELATION_MATRIX = f"""WITH {_FEATURES},
wide AS (SELECT {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in _CORR_COLS)} FROM feat)
""" + "\nUNION ALL\n".join(
    f"SELECT '{x}' AS x, '{y}' AS y, count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) AS n, "
    f"CASE WHEN count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) >= 2 "
    f"AND stddev_samp(CASE WHEN {y} IS NOT NULL THEN {x} END) > 0 AND stddev_samp(CASE WHEN {x} IS NOT NULL THEN {y} END) > 0 "
    f"THEN {'1.0' if x == y else f'least(1.0, greatest(-1.0, corr({x}, {y})))'} END AS r FROM wide"
    for x in _CORR_COLS for y in _CORR_COLS)

FEATURE_SUMMARY = f"""WITH {_FEATURES},
md AS (SELECT max_delay, count(*) AS c FROM feat WHERE max_delay IS NOT NULL GROUP BY max_delay)
SELECT avg(utilization) AS utilization_mean, quantile_cont(utilization, 0.5) AS utilization_median,
       avg(repay_ratio) AS repay_ratio_mean, quantile_cont(repay_ratio, 0.5) AS repay_ratio_median,
       (SELECT max_delay FROM md ORDER BY c DESC, max_delay LIMIT 1) AS max_delay_mode,
       avg(CAST(severe_delay AS DOUBLE)) AS severe_share
FROM feat"""

BIN_COUNT = f"""WITH {_FEATURES}, {_WOE}
SELECT feature, CAST(d AS BIGINT) AS n_distinct, CAST(least(5, greatest(2, d)) AS INTEGER) AS q FROM stats"""

QUANTILE_BINS = f"""WITH {_FEATURES}, {_WOE}
SELECT b.feature, b.bin, b.lo, b.hi, count(a.id) AS n FROM bins b LEFT JOIN assigned a USING (feature, bin)
GROUP BY b.feature, b.bin, b.lo, b.hi"""

WOE_TABLE = f"""WITH {_FEATURES}, {_WOE}
SELECT feature, bin, lo, hi, n_samples, n_bad, bad_rate, woe, iv_bin FROM woe_bins"""

INFORMATION_VALUE = f"""WITH {_FEATURES}, {_WOE}
SELECT feature, bins, iv FROM iv"""

FEATURE_IV_REPORT = f"""WITH {_FEATURES}, {_WOE}
SELECT feature, bins, iv, {_STRENGTH} AS strength FROM iv"""

IV_RANKING = f"""WITH {_FEATURES}, {_WOE}
SELECT feature, CAST(position AS INTEGER) AS position, iv,
       CAST(row_number() OVER (ORDER BY iv DESC, position) AS INTEGER) AS rank, {_STRENGTH} AS strength
FROM iv JOIN cand USING (feature)"""

SELECT_BY_IV = f"""WITH {_FEATURES}, {_WOE}
SELECT feature, CAST(position AS INTEGER) AS position, iv, feature || '_WOE' AS woe_feature
FROM iv JOIN cand USING (feature) WHERE iv > 0.02"""

WOE_TRANSFORM = f"""WITH {_FEATURES}, {_WOE}
SELECT a.id, a.label, {', '.join(f"coalesce(max(w.woe) FILTER (WHERE w.feature = '{f}'), 0.0) AS {f}_WOE" for f in C.WOE_MODEL_FEATURES)}
FROM acc a LEFT JOIN account_woe w ON w.id = a.id GROUP BY a.id, a.label"""

MAKE_SCORECARD = """WITH i AS (SELECT model, max(coef) AS intercept FROM model_coefficients WHERE term = 'intercept' GROUP BY model)
SELECT t.model, t.term AS feature, t.coef, -(50.0 / ln(2.0)) * t.coef AS weight, 50.0 / ln(2.0) AS factor,
       600.0 - (50.0 / ln(2.0)) * ln(19.0) AS "offset", i.intercept
FROM model_coefficients t LEFT JOIN i USING (model) WHERE t.term <> 'intercept'"""

TOP_SCORECARD_WEIGHTS = """SELECT model, feature, weight, CAST(rank AS INTEGER) AS rank FROM (
  SELECT model, term AS feature, -(50.0 / ln(2.0)) * coef AS weight,
         row_number() OVER (PARTITION BY model ORDER BY abs(coef) DESC, term) AS rank
  FROM model_coefficients WHERE term <> 'intercept') WHERE rank <= 5"""

COEFFICIENT_RANKING = """SELECT model, term AS feature, coef, abs(coef) AS abs_coef,
       CASE WHEN coef > 0 THEN 'raises risk' ELSE 'lowers risk' END AS effect,
       CAST(row_number() OVER (PARTITION BY model ORDER BY abs(coef) DESC, term) AS INTEGER) AS rank
FROM model_coefficients WHERE term <> 'intercept'"""

SCORE_WITH_COEFFICIENTS = f"""WITH {_FEATURES}, {_WOE}, {_SCORES}
SELECT id, model, z, prob, CASE WHEN prob > 0.5 THEN 1 ELSE 0 END AS pred FROM scores"""

CREDIT_SCORE = f"""WITH {_FEATURES}, {_WOE}, {_SCORES}
SELECT id, model, score FROM scores"""

APPROVAL_DECISION = f"""WITH {_FEATURES}, {_WOE}, {_SCORES}
SELECT id, model, score, score >= 580 AS approved FROM scores"""

ACCOUNT_DECISIONS = f"""WITH {_FEATURES}, {_WOE}, {_SCORES}
SELECT s.id, s.model, s.score, s.score >= 580 AS approved, coalesce(f.utilization > 0.8 AND f.repay_ratio < 0.3, false) AS watch
FROM scores s JOIN feat f USING (id)"""

STREAM_SCORE_ACCOUNTS = f"""WITH {_FEATURES}, {_WOE}, {_SCORES}
SELECT id, score, score >= 580 AS approved FROM scores WHERE model = 'woe_lr_2026a'"""

SCORE_SUMMARY = f"""WITH {_FEATURES}, {_WOE}, {_SCORES}
SELECT model, avg(score) AS score_mean, quantile_cont(score, 0.5) AS score_median, stddev_samp(score) AS score_std,
       min(score) AS score_min, max(score) AS score_max FROM scores GROUP BY model"""

SCORE_BY_CLASS = f"""WITH {_FEATURES}, {_WOE}, {_SCORES}
SELECT s.model, avg(s.score) FILTER (WHERE a.label = 0) AS mean_good, avg(s.score) FILTER (WHERE a.label = 1) AS mean_bad,
       avg(s.score) FILTER (WHERE a.label = 0) - avg(s.score) FILTER (WHERE a.label = 1) AS gap
FROM scores s JOIN acc a USING (id) GROUP BY s.model"""

SCORE_HISTOGRAM = f"""WITH {_FEATURES}, {_WOE}, {_SCORES},
vals AS (SELECT s.model, a.label, s.score AS x FROM scores s JOIN acc a USING (id)),
med AS (SELECT model, quantile_cont(score, 0.5) AS median FROM scores GROUP BY model),
{_hist('vals', 'model, label')}
SELECT h.model, h.label, h.bin, h.lo, h.hi, h.n, h.density, m.median FROM hist h JOIN med m USING (model)"""

CURRENT_SCORES = f"""WITH {_CURRENT}
SELECT id, model, prob, label, scored_at FROM cur"""

ROC_CURVE = f"""WITH {_CURRENT}, {_ROC}
SELECT model, prob AS threshold, CAST(cg AS DOUBLE) / gt AS fpr, CAST(cb AS DOUBLE) / bt AS tpr FROM cum WHERE bt > 0 AND gt > 0
UNION ALL
SELECT model, NULL, 0.0, 0.0 FROM sizes WHERE bt > 0 AND gt > 0"""

ROC_AUC = f"""WITH {_CURRENT}, {_ROC}, {_AUC}
SELECT a.model, CAST(s.bt + s.gt AS BIGINT) AS n, CAST(s.bt AS BIGINT) AS n_bad, a.auc FROM auc a JOIN sizes s USING (model)"""

APPROX_ROC_AUC = ROC_AUC

KS_STATISTIC = f"""WITH {_CURRENT}, {_ROC}, {_KS}
SELECT model, ks, ks_threshold FROM ks_final"""

KS_CURVE = f"""WITH {_CURRENT}, {_ROC}, {_KS},
curve AS (SELECT model, prob AS threshold, CAST(cb AS DOUBLE) / bt AS tpr, CAST(cg AS DOUBLE) / gt AS fpr FROM cum WHERE bt > 0 AND gt > 0
          UNION ALL SELECT model, NULL, 0.0, 0.0 FROM sizes WHERE bt > 0 AND gt > 0)
SELECT c.model, c.threshold, c.tpr, c.fpr, c.tpr - c.fpr AS gap, c.threshold IS NOT DISTINCT FROM k.ks_threshold AS is_max
FROM curve c JOIN ks_final k USING (model)"""

CONFUSION_MATRIX = f"""WITH {_CURRENT}, {_CONFUSION}
SELECT model, 0 AS actual, 0 AS predicted, tn AS n FROM cells UNION ALL SELECT model, 0, 1, fp FROM cells
UNION ALL SELECT model, 1, 0, fn FROM cells UNION ALL SELECT model, 1, 1, tp FROM cells"""

CLASSIFICATION_REPORT = f"""WITH {_CURRENT}, {_CONFUSION},
pc AS (SELECT model, tp + fn + fp + tn AS n, tp + fn AS s1, tn + fp AS s0,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS p1,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS r1,
         CASE WHEN tn + fn = 0 THEN 0.0 ELSE CAST(tn AS DOUBLE) / (tn + fn) END AS p0,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE CAST(tn AS DOUBLE) / (tn + fp) END AS r0, tp, tn
       FROM cells),
f AS (SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
                CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0 FROM pc)
SELECT model, '0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT model, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT model, 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE CAST(tp + tn AS DOUBLE) / n END, n FROM f
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT model, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n FROM f"""

_COMPARE = f"""{_CURRENT}, {_ROC}, {_AUC}, {_KS}, {_CONFUSION},
cmp AS (SELECT a.model, a.auc, k.ks, k.ks_threshold,
               CAST(c.tp + c.tn AS DOUBLE) / (c.tp + c.fn + c.fp + c.tn) AS accuracy,
               CASE WHEN 2 * c.tp + c.fp + c.fn = 0 THEN 0.0 ELSE CAST(2 * c.tp AS DOUBLE) / (2 * c.tp + c.fp + c.fn) END AS f1
        FROM auc a JOIN ks_final k USING (model) JOIN cells c USING (model))"""

COMPARE_MODELS = f"""WITH {_COMPARE}
SELECT model, auc, ks, accuracy, f1 FROM cmp"""

METRICS_MANIFEST = f"""WITH {_COMPARE}
SELECT model, auc, ks, ks_threshold, accuracy, f1 FROM cmp"""

BEST_MODEL = f"""WITH {_CURRENT}, {_ROC}, {_AUC}
SELECT (SELECT model FROM auc WHERE auc IS NOT NULL ORDER BY auc DESC, model = 'logistic' DESC, model LIMIT 1) AS best_model,
       max(auc) AS best_auc, max(auc) - min(auc) AS auc_gap FROM auc"""

THRESHOLD_SWEEP = f"""WITH {_CURRENT}, {_SWEEP}
SELECT * FROM sweep"""

RECOMMENDED_BAND = f"""WITH {_CURRENT}, {_SWEEP}
SELECT model, max(threshold) FILTER (WHERE threshold = 0.35) AS low_threshold, max(threshold) FILTER (WHERE threshold = 0.65) AS high_threshold,
       max(reject_rate) FILTER (WHERE threshold = 0.35) AS low_reject_rate, max(capture_rate) FILTER (WHERE threshold = 0.35) AS low_capture_rate,
       max(reject_rate) FILTER (WHERE threshold = 0.65) AS high_reject_rate, max(capture_rate) FILTER (WHERE threshold = 0.65) AS high_capture_rate
FROM sweep GROUP BY model"""

STREAM_SCORE_MONITOR = """WITH rows_ AS (SELECT DISTINCT id, model, prob, label, scored_at FROM account_scores WHERE prob IS NOT NULL)
SELECT model, DATE '1970-01-01' + CAST(epoch_us(scored_at) // 86400000000 AS INTEGER) AS day, count(*) AS n_scores,
       count(*) FILTER (WHERE label = 1) AS n_bad, avg(prob) AS mean_prob
FROM rows_ GROUP BY 1, 2"""

CSV_EXCHANGE = "SELECT * FROM account_sheet"

THINNED_ROC_CURVE = f"""WITH {_CURRENT}, {_ROC},
steps AS (SELECT *, lead(bad) OVER w AS next_bad, lead(good) OVER w AS next_good FROM cum WINDOW w AS (PARTITION BY model ORDER BY prob DESC))
SELECT model, prob AS threshold, CAST(cg AS DOUBLE) / gt AS fpr, CAST(cb AS DOUBLE) / bt AS tpr FROM steps
WHERE bt > 0 AND gt > 0 AND (next_bad IS NULL OR bad * next_good <> good * next_bad)
UNION ALL
SELECT model, NULL, 0.0, 0.0 FROM sizes WHERE bt > 0 AND gt > 0"""

GAINS_TABLE = f"""WITH {_CURRENT}, {_ROC},
deciles AS (SELECT model, CAST((10 * (cb + cg - bad - good)) // (bt + gt) + 1 AS INTEGER) AS decile, CAST(sum(bad + good) AS BIGINT) AS n_accounts,
                   CAST(sum(bad) AS BIGINT) AS n_bad, max(bt) AS bt, max(gt) AS gt FROM cum GROUP BY ALL)
SELECT model, decile, n_accounts, n_bad, CAST(n_bad AS DOUBLE) / n_accounts AS bad_rate,
       CAST(sum(n_bad) OVER (PARTITION BY model ORDER BY decile) AS DOUBLE) / greatest(bt, 1) AS cum_capture,
       CASE WHEN bt > 0 THEN (CAST(n_bad AS DOUBLE) / n_accounts) / (CAST(bt AS DOUBLE) / (bt + gt)) END AS lift FROM deciles"""

STATUS_ROLL_RATES = "WITH acc AS (SELECT DISTINCT * FROM card_accounts), moves AS (" + " UNION ALL ".join(
    f"SELECT CAST({m} AS INTEGER) AS from_month, status_{m} AS from_status, status_{m - 1} AS to_status FROM acc" for m in C.MONTHS[1:]) + """)
, counted AS (SELECT from_month, from_status, to_status, count(*) AS n FROM moves WHERE from_status IS NOT NULL AND to_status IS NOT NULL GROUP BY ALL)
SELECT *, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY from_month, from_status) AS share FROM counted"""

DECLINE_REASONS = f"""WITH {_FEATURES}, {_WOE}, {_SCORES},
points AS (SELECT w.id, t.model, t.term AS feature, -(50.0 / ln(2.0)) * t.coef * w.woe AS points
           FROM terms t JOIN account_woe w ON t.term = w.feature || '_WOE' JOIN scores s ON s.id = w.id AND s.model = t.model WHERE s.score < 580),
placed AS (SELECT *, CAST(row_number() OVER (PARTITION BY id, model ORDER BY points, feature) AS INTEGER) AS rank FROM points WHERE points < 0)
SELECT id, model, rank, feature, points FROM placed WHERE rank <= 3"""

SCORE_BAND_REPORT = f"""WITH {_FEATURES}, {_WOE}, {_SCORES}
SELECT s.model, CAST(least(floor(s.score / 50) * 50, 850) AS INTEGER) AS band_low, count(*) AS n_accounts, avg(f.label) AS bad_rate,
       avg(CAST(s.score >= 580 AS INTEGER)) AS approval_share FROM scores s JOIN feat f USING (id) GROUP BY ALL"""

APPROVAL_FAIRNESS = f"""WITH {_FEATURES}, {_WOE}, {_SCORES}, {_RECODED},
levels AS (SELECT id, label, 'sex' AS feature, sex_label AS level FROM rec UNION ALL SELECT id, label, 'education', education_label FROM rec
           UNION ALL SELECT id, label, 'marriage', marriage_label FROM rec),
shares AS (SELECT s.model, l.feature, l.level, count(*) AS n, avg(s.score) AS mean_score, avg(CAST(s.score >= 580 AS INTEGER)) AS approval_share,
                  avg(CAST(s.score < 580 AS INTEGER)) FILTER (WHERE l.label = 0) AS good_declined_share
           FROM levels l JOIN scores s USING (id) WHERE l.level IS NOT NULL GROUP BY ALL)
SELECT model, feature, level, n, mean_score, approval_share,
       approval_share / nullif(max(approval_share) OVER (PARTITION BY model, feature), 0) AS approval_ratio, good_declined_share FROM shares"""

REFERENCE_SQL = {
    "csv_exchange": CSV_EXCHANGE,
    "thinned_roc_curve": THINNED_ROC_CURVE,
    "gains_table": GAINS_TABLE,
    "status_roll_rates": STATUS_ROLL_RATES,
    "decline_reasons": DECLINE_REASONS,
    "score_band_report": SCORE_BAND_REPORT,
    "approval_fairness": APPROVAL_FAIRNESS,
    "derive_features": DERIVE_FEATURES,
    "recode_categories": RECODE_CATEGORIES,
    "one_hot_encode": ONE_HOT_ENCODE,
    "one_hot_decode": ONE_HOT_DECODE,
    "delay_bands": DELAY_BANDS,
    "watchlist": WATCHLIST,
    "standardize_features": STANDARDIZE_FEATURES,
    "candidate_features": CANDIDATE_FEATURES,
    "validate_accounts": VALIDATE_ACCOUNTS,
    "load_accounts": LOAD_ACCOUNTS,
    "value_counts": VALUE_COUNTS,
    "class_balance": CLASS_BALANCE,
    "split_summary": SPLIT_SUMMARY,
    "bad_rate_by_category": BAD_RATE_BY_CATEGORY,
    "bad_rate_by_status_month": BAD_RATE_BY_STATUS_MONTH,
    "bad_rate_by_delay_band": BAD_RATE_BY_DELAY_BAND,
    "class_histogram": CLASS_HISTOGRAM,
    "correlation_matrix": CORRELATION_MATRIX,
    "feature_summary": FEATURE_SUMMARY,
    "bin_count": BIN_COUNT,
    "quantile_bins": QUANTILE_BINS,
    "woe_table": WOE_TABLE,
    "information_value": INFORMATION_VALUE,
    "feature_iv_report": FEATURE_IV_REPORT,
    "iv_ranking": IV_RANKING,
    "select_by_iv": SELECT_BY_IV,
    "woe_transform": WOE_TRANSFORM,
    "make_scorecard": MAKE_SCORECARD,
    "top_scorecard_weights": TOP_SCORECARD_WEIGHTS,
    "coefficient_ranking": COEFFICIENT_RANKING,
    "score_with_coefficients": SCORE_WITH_COEFFICIENTS,
    "credit_score": CREDIT_SCORE,
    "approval_decision": APPROVAL_DECISION,
    "account_decisions": ACCOUNT_DECISIONS,
    "stream_score_accounts": STREAM_SCORE_ACCOUNTS,
    "score_summary": SCORE_SUMMARY,
    "score_by_class": SCORE_BY_CLASS,
    "score_histogram": SCORE_HISTOGRAM,
    "current_scores": CURRENT_SCORES,
    "roc_curve": ROC_CURVE,
    "roc_auc": ROC_AUC,
    "ks_statistic": KS_STATISTIC,
    "ks_curve": KS_CURVE,
    "confusion_matrix": CONFUSION_MATRIX,
    "classification_report": CLASSIFICATION_REPORT,
    "compare_models": COMPARE_MODELS,
    "metrics_manifest": METRICS_MANIFEST,
    "best_model": BEST_MODEL,
    "threshold_sweep": THRESHOLD_SWEEP,
    "recommended_band": RECOMMENDED_BAND,
    "stream_score_monitor": STREAM_SCORE_MONITOR,
}

# Queries whose result may differ from the exact statement within a stated error.
APPROXIMATE = {"approx_roc_auc": {"auc": 0.002}}


def reference_sql() -> dict[str, str]:
    return dict(REFERENCE_SQL)
