"""Column names, code books and default parameters shared by every operator.

Month suffix 1 is the latest month of the six-month repayment history and 6 the oldest.
"""

from __future__ import annotations

MONTHS = (1, 2, 3, 4, 5, 6)

KEY = "id"
LABEL = "label"

STATUS_COLS = tuple(f"status_{k}" for k in MONTHS)
BILL_COLS = tuple(f"bill_{k}" for k in MONTHS)
PAID_COLS = tuple(f"paid_{k}" for k in MONTHS)

# Raw account columns in their delivered order, with Spark SQL types.
ACCOUNT_COLUMNS = (
    ("id", "bigint"),
    ("limit_bal", "bigint"),
    ("sex", "int"),
    ("education", "int"),
    ("marriage", "int"),
    ("age", "int"),
    *((c, "int") for c in STATUS_COLS),
    *((c, "bigint") for c in BILL_COLS),
    *((c, "bigint") for c in PAID_COLS),
    ("label", "int"),
)
ACCOUNT_DDL = ", ".join(f"{name} {kind}" for name, kind in ACCOUNT_COLUMNS)

DERIVED_COLUMNS = (
    ("avg_paid", "double"),
    ("avg_bill", "double"),
    ("utilization", "double"),
    ("repay_ratio", "double"),
    ("max_delay", "int"),
    ("delay_count", "int"),
    ("severe_delay", "int"),
)

# Code books: raw code -> label. Codes listed under "other" are known anomalies folded into
# the catch-all level; any code not listed becomes null.
SEX_LEVELS = {1: "male", 2: "female"}
EDUCATION_LEVELS = {1: "graduate", 2: "university", 3: "high_school", 4: "other", 0: "other", 5: "other", 6: "other"}
MARRIAGE_LEVELS = {1: "married", 2: "single", 3: "other", 0: "other"}
CATEGORY_CODEBOOKS = {"sex": SEX_LEVELS, "education": EDUCATION_LEVELS, "marriage": MARRIAGE_LEVELS}

# k-1 dummy encoding: (column, group, level) in output order; the baselines have no column.
DUMMIES = (
    ("sex_male", "sex", "male"),
    ("education_university", "education", "university"),
    ("education_graduate", "education", "graduate"),
    ("education_high_school", "education", "high_school"),
    ("marriage_single", "marriage", "single"),
    ("marriage_married", "marriage", "married"),
)
DUMMY_COLS = tuple(d[0] for d in DUMMIES)
BASELINES = {"sex": "female", "education": "other", "marriage": "other"}
# Decoding checks the dummies of a group in this order; the first set one wins.
DECODE_ORDER = {
    "sex": ("sex_male",),
    "education": ("education_graduate", "education_university", "education_high_school"),
    "marriage": ("marriage_married", "marriage_single"),
}

# The 27 non-dummy model columns, in manifest order.
NUMERIC_FEATURES = (
    "limit_bal", "age", *STATUS_COLS, *BILL_COLS, *PAID_COLS,
    "avg_paid", "avg_bill", "utilization", "repay_ratio", "max_delay", "delay_count", "severe_delay",
)
# The 33 columns the boosted trees see.
MODEL_FEATURES = NUMERIC_FEATURES + DUMMY_COLS

# Weight-of-Evidence candidates in their fixed order: eight named features first, then the
# remaining statement and repayment columns. Status codes and the severe flag are never candidates.
CANDIDATES = (
    "limit_bal", "age", "utilization", "repay_ratio", "max_delay", "delay_count", "avg_paid", "avg_bill",
    *BILL_COLS, *PAID_COLS,
)
# The twelve features the study's logistic model uses.
WOE_MODEL_FEATURES = (
    "limit_bal", "utilization", "repay_ratio", "max_delay", "delay_count", "avg_paid", *PAID_COLS,
)

N_BINS = 5
IV_THRESHOLD = 0.02
IV_GRADES = ((0.3, "strong"), (0.1, "medium"), (0.02, "weak"))

# Delinquency bands of max_delay, closed on the left: [lo, hi).
DELAY_BAND_EDGES = (-3, -1, 0, 1, 2, 3, 9)
PROFILE_STATUSES = (-2, -1, 0, 1, 2, 3)

# Scorecard: base score 600 at good:bad odds 19, 50 points to double the odds, clipped to 300..900.
BASE_SCORE = 600.0
PDO = 50.0
BASE_ODDS = 19.0
SCORE_MIN = 300.0
SCORE_MAX = 900.0
APPROVAL_CUTOFF = 580.0

# Watch rule: heavy use of the line with little repayment.
WATCH_UTILIZATION = 0.8
WATCH_REPAY = 0.3

# Rejection thresholds k / 20 for k = 1..18.
SWEEP_THRESHOLDS = tuple(k / 20 for k in range(1, 19))

SEED = 42
TEST_SHARE = 0.3
HIST_BINS = 40

# Code book domains checked by validation: column -> (lowest, highest); None is unbounded.
DOMAINS = {
    "limit_bal": (0, None),
    "sex": (1, 2),
    "education": (0, 6),
    "marriage": (0, 3),
    "age": (18, 100),
    **{c: (-2, 8) for c in STATUS_COLS},
    **{c: (0, None) for c in PAID_COLS},
    "label": (0, 1),
}

GBT_PARAMS = dict(
    maxIter=200, maxDepth=4, stepSize=0.05, subsamplingRate=0.8, featureSubsetStrategy="0.8", seed=SEED,
    lossType="logistic",
)
