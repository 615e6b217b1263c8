"""Reference SQL (DuckDB dialect) for the batch jobs whose result SQL can
state exactly. Each constant is one complete statement over the input tables
registered as views under their own names (payments, payment_messages,
user_profiles, window_scores, events) in a UTC session. Timestamps come out
as zone-less UTC. The test suite runs each against DuckDB and compares it with
the Spark job of the same name.
"""

# Typed export rows: event time from the strict ISO-8601 pattern, read as UTC
# when the text has no offset, and the validity flag.
_PARSED_PAYMENTS = r"""
parsed AS (
  SELECT transaction_id, user_id, "timestamp", amount, currency, country, device, merchant,
         is_fraud_simulated,
         CASE WHEN regexp_full_match("timestamp",
                '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
              THEN timezone('UTC', try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$')
                                             THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ))
         END AS event_time
  FROM payments),
typed AS (
  SELECT *, (user_id IS NOT NULL AND event_time IS NOT NULL AND amount IS NOT NULL
             AND isfinite(amount)) AS valid
  FROM parsed),
valid AS (SELECT * FROM typed WHERE valid)"""


def _windows(unit: str) -> str:
    return f"""
win AS (
  SELECT user_id, date_trunc('{unit}', event_time) AS window_start,
         date_trunc('{unit}', event_time) + INTERVAL 1 {unit} AS window_end,
         CAST(count(*) AS BIGINT) AS tx_count,
         CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS sum_amount
  FROM valid GROUP BY 1, 2, 3),
windows AS (SELECT *, sum_amount / tx_count AS avg_amount FROM win)"""


def _scored(lam: float, t: float, r: float, wv: float, wa: float, wd: float, mu_source: str) -> str:
    return f"""
j AS (
  SELECT w.*, b.mu,
         CASE WHEN b.mu > 0 THEN w.avg_amount / b.mu ELSE 1e0 END AS r
  FROM windows w LEFT JOIN ({mu_source}) b USING (user_id)),
s AS (
  SELECT *,
    CASE WHEN tx_count > {lam} THEN 1 - exp(-pow({lam}e0, tx_count + 1) / (tx_count + 1)) ELSE 0e0 END AS v,
    CASE WHEN mu > 0 THEN 1 / (1 + exp(-1e-2 * (sum_amount - {t}e0))) ELSE 0e0 END AS a,
    CASE WHEN r > {r} THEN (r - {r}e0) / (r + 1) ELSE 0e0 END AS d
  FROM j),
p AS (SELECT *, round(1 - (1 - {wv}e0 * v) * (1 - {wa}e0 * a) * (1 - {wd}e0 * d), 4) AS p FROM s),
scores AS (
  SELECT user_id, window_start, window_end, tx_count, sum_amount, avg_amount,
         r AS amount_deviation_ratio, v AS velocity_prob, a AS amount_prob, d AS deviation_prob,
         p AS fraud_probability,
         CASE WHEN p >= 0.8e0 THEN 'HIGH' WHEN p >= 0.4e0 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
  FROM p)"""


_INPUT_MU = """SELECT user_id, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS mu
                FROM valid GROUP BY 1"""
_STORED_MU = "SELECT user_id, avg_transaction_amount AS mu FROM user_profiles"
_DEFAULT = dict(lam=5, t=1000, r=3, wv=0.4, wa=0.4, wd=0.2)
_SENSITIVE = dict(lam=4, t=300, r=2, wv=0.6, wa=0.6, wd=0.4)

_SCORE_COLS = """user_id, window_start, window_end, tx_count, sum_amount, avg_amount,
       amount_deviation_ratio, velocity_prob, amount_prob, deviation_prob, fraud_probability, risk_level"""

PARSE_PAYMENTS_SQL = f"WITH {_PARSED_PAYMENTS}\nSELECT * FROM typed"

PAYMENT_REJECTS_SQL = f"""WITH {_PARSED_PAYMENTS}
SELECT transaction_id, user_id, "timestamp", amount, currency, country, device, merchant,
       is_fraud_simulated,
       CASE WHEN user_id IS NULL THEN 'user_id' WHEN event_time IS NULL THEN 'event_time'
            ELSE 'amount' END AS reason
FROM typed WHERE NOT valid"""

VELOCITY_WINDOWS_SQL = f"WITH {_PARSED_PAYMENTS},{_windows('minute')}\nSELECT * FROM windows"

VELOCITY_WINDOWS_DAILY_SQL = f"WITH {_PARSED_PAYMENTS},{_windows('day')}\nSELECT * FROM windows"

WINDOWS_WITH_PROFILE_SQL = f"""WITH {_PARSED_PAYMENTS},{_windows('minute')}
SELECT w.*, p.total_transactions, p.total_amount, p.avg_transaction_amount,
       p.max_transaction_amount, p.distinct_locations, timezone('UTC', p.last_updated) AS last_updated
FROM windows w LEFT JOIN user_profiles p USING (user_id)"""

DISTINCT_LOCATIONS_EXACT_SQL = f"""WITH {_PARSED_PAYMENTS}
SELECT user_id, CAST(count(DISTINCT country) AS BIGINT) AS distinct_locations FROM valid GROUP BY 1"""

_STORED_DEFAULT = f"WITH {_PARSED_PAYMENTS},{_windows('minute')},{_scored(**_DEFAULT, mu_source=_STORED_MU)}"

VELOCITY_SIGNAL_SQL = f"{_STORED_DEFAULT}\nSELECT user_id, window_start, tx_count, velocity_prob FROM scores"

AMOUNT_SIGNAL_SQL = f"{_STORED_DEFAULT}\nSELECT user_id, window_start, sum_amount, amount_prob FROM scores"

DEVIATION_SIGNAL_SQL = (
    f"{_STORED_DEFAULT}\nSELECT user_id, window_start, avg_amount, amount_deviation_ratio, deviation_prob FROM scores"
)

BACKFILL_RISK_SCORES_SQL = f"{_STORED_DEFAULT}\nSELECT {_SCORE_COLS} FROM scores"

RISK_SCORES_DEFAULT_SQL = (
    f"WITH {_PARSED_PAYMENTS},{_windows('minute')},{_scored(**_DEFAULT, mu_source=_INPUT_MU)}\n"
    f"SELECT {_SCORE_COLS} FROM scores"
)

RISK_SCORES_DAILY_SQL = (
    f"WITH {_PARSED_PAYMENTS},{_windows('day')},{_scored(**_DEFAULT, mu_source=_INPUT_MU)}\n"
    f"SELECT {_SCORE_COLS} FROM scores"
)

RISK_SCORES_SENSITIVE_SQL = (
    f"WITH {_PARSED_PAYMENTS},{_windows('day')},{_scored(**_SENSITIVE, mu_source=_INPUT_MU)}\n"
    f"SELECT {_SCORE_COLS} FROM scores"
)

LABEL_SCORE_AGREEMENT_SQL = f"""{_STORED_DEFAULT}
SELECT v.is_fraud_simulated AS label, s.risk_level, CAST(count(*) AS BIGINT) AS payments
FROM valid v JOIN scores s
  ON s.user_id = v.user_id AND s.window_start = date_trunc('minute', v.event_time)
GROUP BY 1, 2"""

_BUILT_PROFILES = """
built AS (
  SELECT user_id, CAST(count(*) AS BIGINT) AS total_transactions,
         CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount,
         max(amount) AS max_transaction_amount,
         CAST(count(DISTINCT country) AS BIGINT) AS distinct_locations,
         max(event_time) AS last_updated
  FROM valid GROUP BY 1)"""

BACKFILL_USER_PROFILES_SQL = f"""WITH {_PARSED_PAYMENTS},{_BUILT_PROFILES}
SELECT user_id, total_transactions, total_amount, total_amount / total_transactions AS avg_transaction_amount,
       max_transaction_amount, distinct_locations, last_updated
FROM built"""

REFRESH_PROFILES_FROM_PAYMENTS_SQL = f"""WITH {_PARSED_PAYMENTS},{_BUILT_PROFILES},
m AS (
  SELECT coalesce(s.user_id, n.user_id) AS user_id,
         coalesce(s.total_transactions, 0) + coalesce(n.total_transactions, 0) AS total_transactions,
         coalesce(s.total_amount, 0) + coalesce(n.total_amount, 0) AS total_amount,
         greatest(coalesce(s.max_transaction_amount, 0), coalesce(n.max_transaction_amount, 0)) AS max_transaction_amount,
         greatest(coalesce(s.distinct_locations, 0), coalesce(n.distinct_locations, 0)) AS distinct_locations,
         CASE WHEN n.user_id IS NOT NULL THEN n.last_updated ELSE timezone('UTC', s.last_updated) END AS last_updated
  FROM user_profiles s FULL OUTER JOIN built n ON s.user_id = n.user_id)
SELECT user_id, CAST(total_transactions AS BIGINT) AS total_transactions, total_amount,
       CASE WHEN total_transactions = 0 THEN 0e0 ELSE total_amount / total_transactions END AS avg_transaction_amount,
       max_transaction_amount, CAST(distinct_locations AS BIGINT) AS distinct_locations, last_updated
FROM m"""

_STORED_SCORES = """
stored AS (
  SELECT user_id, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end,
         tx_count, sum_amount, avg_amount, amount_deviation_ratio, velocity_prob, amount_prob,
         deviation_prob, fraud_probability, risk_level
  FROM window_scores)"""

SCORES_IN_RANGE_SQL = f"""WITH {_STORED_SCORES}
SELECT * FROM stored
WHERE window_end >= TIMESTAMP '2025-02-10 00:00:00' AND window_end < TIMESTAMP '2025-02-11 00:00:00'"""

SCORES_BY_LEVEL_SQL = f"WITH {_STORED_SCORES}\nSELECT * FROM stored WHERE risk_level IN ('MEDIUM', 'HIGH')"

USER_SCORE_HISTORY_SQL = f"WITH {_STORED_SCORES}\nSELECT * FROM stored WHERE user_id = 4242"

RECENT_PROFILES_SQL = """SELECT user_id, total_transactions, total_amount, avg_transaction_amount,
       max_transaction_amount, distinct_locations, timezone('UTC', last_updated) AS last_updated
FROM user_profiles WHERE last_updated >= TIMESTAMPTZ '2025-02-21 00:00:00+00'"""

RISK_LEVEL_SUMMARY_SQL = f"""WITH {_STORED_SCORES}
SELECT CAST(window_start AS DATE) AS day, risk_level, CAST(count(*) AS BIGINT) AS windows,
       max(fraud_probability) AS max_probability
FROM stored GROUP BY 1, 2"""

RESCORE_STORED_SIGNALS_SQL = f"""WITH {_STORED_SCORES},
r AS (
  SELECT user_id, window_start, fraud_probability, risk_level,
         round(1 - (1 - 0.4e0 * velocity_prob) * (1 - 0.4e0 * amount_prob) * (1 - 0.2e0 * deviation_prob), 4)
           AS recomputed_probability
  FROM stored
  WHERE velocity_prob IS NOT NULL AND amount_prob IS NOT NULL AND deviation_prob IS NOT NULL),
l AS (
  SELECT *, CASE WHEN recomputed_probability >= 0.8e0 THEN 'HIGH'
                 WHEN recomputed_probability >= 0.4e0 THEN 'MEDIUM' ELSE 'LOW' END AS recomputed_level
  FROM r)
SELECT *, coalesce(abs(fraud_probability - recomputed_probability) <= 0.00005e0
                   AND risk_level = recomputed_level, false) AS consistent
FROM l"""

SCORE_CONTRACT_VIOLATIONS_SQL = """WITH c AS (
  SELECT 'not_null' AS rule, 'user_id' AS "column", count(*) FILTER (WHERE user_id IS NULL) AS rows FROM window_scores
  UNION ALL SELECT 'not_null', 'window_start', count(*) FILTER (WHERE window_start IS NULL) FROM window_scores
  UNION ALL SELECT 'not_null', 'window_end', count(*) FILTER (WHERE window_end IS NULL) FROM window_scores
  UNION ALL SELECT 'not_null', 'tx_count', count(*) FILTER (WHERE tx_count IS NULL) FROM window_scores
  UNION ALL SELECT 'not_null', 'sum_amount', count(*) FILTER (WHERE sum_amount IS NULL) FROM window_scores
  UNION ALL SELECT 'not_null', 'avg_amount', count(*) FILTER (WHERE avg_amount IS NULL) FROM window_scores
  UNION ALL SELECT 'not_null', 'velocity_prob', count(*) FILTER (WHERE velocity_prob IS NULL) FROM window_scores
  UNION ALL SELECT 'not_null', 'amount_prob', count(*) FILTER (WHERE amount_prob IS NULL) FROM window_scores
  UNION ALL SELECT 'not_null', 'deviation_prob', count(*) FILTER (WHERE deviation_prob IS NULL) FROM window_scores
  UNION ALL SELECT 'not_null', 'fraud_probability', count(*) FILTER (WHERE fraud_probability IS NULL) FROM window_scores
  UNION ALL SELECT 'not_null', 'risk_level', count(*) FILTER (WHERE risk_level IS NULL) FROM window_scores
  UNION ALL SELECT 'max_length', 'risk_level', count(*) FILTER (WHERE length(risk_level) > 10) FROM window_scores
  UNION ALL SELECT 'primary_key', 'user_id,window_start', coalesce(sum(n), 0) FROM (
      SELECT count(*) AS n FROM window_scores WHERE user_id IS NOT NULL AND window_start IS NOT NULL
      GROUP BY user_id, window_start HAVING count(*) > 1))
SELECT rule, "column", CAST(rows AS BIGINT) AS rows FROM c WHERE rows > 0"""

PROFILE_CONTRACT_VIOLATIONS_SQL = """WITH c AS (
  SELECT 'not_null' AS rule, 'user_id' AS "column", count(*) FILTER (WHERE user_id IS NULL) AS rows FROM user_profiles
  UNION ALL SELECT 'not_null', 'total_transactions', count(*) FILTER (WHERE total_transactions IS NULL) FROM user_profiles
  UNION ALL SELECT 'not_null', 'total_amount', count(*) FILTER (WHERE total_amount IS NULL) FROM user_profiles
  UNION ALL SELECT 'not_null', 'avg_transaction_amount', count(*) FILTER (WHERE avg_transaction_amount IS NULL) FROM user_profiles
  UNION ALL SELECT 'not_null', 'max_transaction_amount', count(*) FILTER (WHERE max_transaction_amount IS NULL) FROM user_profiles
  UNION ALL SELECT 'not_null', 'distinct_locations', count(*) FILTER (WHERE distinct_locations IS NULL) FROM user_profiles
  UNION ALL SELECT 'not_null', 'last_updated', count(*) FILTER (WHERE last_updated IS NULL) FROM user_profiles
  UNION ALL SELECT 'primary_key', 'user_id', coalesce(sum(n), 0) FROM (
      SELECT count(*) AS n FROM user_profiles WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1))
SELECT rule, "column", CAST(rows AS BIGINT) AS rows FROM c WHERE rows > 0"""

_EVENTS_TX = """
tx AS (
  SELECT CAST(event_id AS VARCHAR) AS transaction_id, CAST(user_id AS INTEGER) AS user_id,
         ts AS event_time, value AS amount, 'GBP' AS currency,
         ['GB','FR','DE','ES','US'][1 + (user_id +
             CASE WHEN try_cast(json_extract_string(props, '$.k') AS INTEGER) < 2
                  THEN 1 + event_id % 4 ELSE 0 END) % 5] AS country,
         ['mobile','desktop','tablet'][1 + user_id % 3] AS device,
         event_type AS merchant, false AS is_fraud_simulated
  FROM events)"""

EVENTS_AS_TRANSACTIONS_SQL = f"WITH {_EVENTS_TX}\nSELECT * FROM tx"

EVENTS_RISK_SCORES_SENSITIVE_SQL = f"""WITH {_EVENTS_TX},
w AS (
  SELECT user_id, date_trunc('day', event_time) AS window_start, CAST(count(*) AS BIGINT) AS tx_count,
         CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS sum_amount, count(amount) AS n_amt
  FROM tx WHERE event_time IS NOT NULL GROUP BY 1, 2),
b AS (
  SELECT user_id, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) / nullif(count(amount), 0) AS mu
  FROM tx GROUP BY 1),
j AS (
  SELECT w.*, mu, sum_amount / nullif(n_amt, 0) AS avg_amount,
         CASE WHEN mu > 0 THEN sum_amount / nullif(n_amt, 0) / mu ELSE 1e0 END AS r
  FROM w LEFT JOIN b USING (user_id)),
s AS (
  SELECT *,
    CASE WHEN tx_count > 4 THEN 1 - exp(-pow(4e0, tx_count + 1) / (tx_count + 1)) ELSE 0e0 END AS v,
    CASE WHEN mu > 0 THEN 1 / (1 + exp(-1e-2 * (sum_amount - 300e0))) ELSE 0e0 END AS a,
    CASE WHEN r > 2 THEN (r - 2e0) / (r + 1) ELSE 0e0 END AS d
  FROM j),
p AS (SELECT *, round(1 - (1 - 0.6e0 * v) * (1 - 0.6e0 * a) * (1 - 0.4e0 * d), 4) AS p FROM s)
SELECT user_id, window_start, window_start + INTERVAL 1 day AS window_end, tx_count, sum_amount,
       avg_amount, r AS amount_deviation_ratio, v AS velocity_prob, a AS amount_prob,
       d AS deviation_prob, p AS fraud_probability,
       CASE WHEN p >= 0.8e0 THEN 'HIGH' WHEN p >= 0.4e0 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM p"""

_U = "CAST(('0x' || substr(md5('42:' || {salt} || ':' || transaction_id), 1, 8)) AS UBIGINT) / 4294967296e0"

INJECT_ANOMALIES_LABELS_SQL = f"""WITH {_PARSED_PAYMENTS},
u AS (
  SELECT *, {_U.format(salt="'flag'")} AS u_flag, {_U.format(salt="'kind'")} AS u_kind FROM valid)
SELECT transaction_id, user_id, event_time,
       coalesce(transaction_id IS NOT NULL AND u_flag < 0.05, false) AS is_fraud_simulated,
       CASE WHEN transaction_id IS NOT NULL AND u_flag < 0.05
            THEN ['burst', 'large_amount', 'geo_jump'][1 + CAST(floor(3 * u_kind) AS INTEGER)] END AS anomaly_kind
FROM u"""

# Job name -> reference SQL.
REFERENCE_SQL = {
    "parse_payments": PARSE_PAYMENTS_SQL,
    "payment_rejects": PAYMENT_REJECTS_SQL,
    "velocity_windows": VELOCITY_WINDOWS_SQL,
    "velocity_windows_daily": VELOCITY_WINDOWS_DAILY_SQL,
    "windows_with_profile": WINDOWS_WITH_PROFILE_SQL,
    "distinct_locations_exact": DISTINCT_LOCATIONS_EXACT_SQL,
    "velocity_signal": VELOCITY_SIGNAL_SQL,
    "amount_signal": AMOUNT_SIGNAL_SQL,
    "deviation_signal": DEVIATION_SIGNAL_SQL,
    "risk_scores_default": RISK_SCORES_DEFAULT_SQL,
    "risk_scores_daily": RISK_SCORES_DAILY_SQL,
    "risk_scores_sensitive": RISK_SCORES_SENSITIVE_SQL,
    "backfill_risk_scores": BACKFILL_RISK_SCORES_SQL,
    "backfill_user_profiles": BACKFILL_USER_PROFILES_SQL,
    "refresh_profiles_from_payments": REFRESH_PROFILES_FROM_PAYMENTS_SQL,
    "label_score_agreement": LABEL_SCORE_AGREEMENT_SQL,
    "scores_in_range": SCORES_IN_RANGE_SQL,
    "scores_by_level": SCORES_BY_LEVEL_SQL,
    "user_score_history": USER_SCORE_HISTORY_SQL,
    "recent_profiles": RECENT_PROFILES_SQL,
    "risk_level_summary": RISK_LEVEL_SUMMARY_SQL,
    "rescore_stored_signals": RESCORE_STORED_SIGNALS_SQL,
    "score_contract_violations": SCORE_CONTRACT_VIOLATIONS_SQL,
    "profile_contract_violations": PROFILE_CONTRACT_VIOLATIONS_SQL,
    "events_as_transactions": EVENTS_AS_TRANSACTIONS_SQL,
    "events_risk_scores_sensitive": EVENTS_RISK_SCORES_SENSITIVE_SQL,
}
