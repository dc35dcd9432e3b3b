"""DuckDB statements that state what several jobs return, used to test them.

Each constant is plain SQL over the feeds registered as views under their own names. The
shared prelude defines valid visits and orders exactly as the jobs do.
"""

VALID_INPUTS = r"""
WITH s_rows AS (SELECT DISTINCT * FROM session_sources),
s_single AS (SELECT session_id FROM s_rows GROUP BY session_id HAVING count(*) = 1),
s_parsed AS (
  SELECT r.*,
    CASE WHEN regexp_matches(event_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
          AND regexp_matches(event_time, '^[0-9]{1,2}:[0-9]{2}:[0-9]{2}$')
         THEN try_cast(event_date || ' ' || lpad(event_time, 8, '0') AS TIMESTAMP) END AS session_datetime
  FROM s_rows r JOIN s_single USING (session_id)
  WHERE channel_name IS NOT NULL
),
valid_sessions AS (
  SELECT *, CAST(session_datetime AS DATE) AS session_date FROM s_parsed WHERE session_datetime IS NOT NULL
),
o_parsed AS (
  SELECT DISTINCT conv_id, user_id, conv_date AS conv_date_text, conv_time, revenue,
    CASE WHEN regexp_matches(conv_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
          AND regexp_matches(conv_time, '^[0-9]{1,2}:[0-9]{2}:[0-9]{2}$')
         THEN try_cast(conv_date || ' ' || lpad(conv_time, 8, '0') AS TIMESTAMP) END AS conversion_datetime
  FROM conversions
),
valid_orders AS (
  SELECT conv_id, user_id, conversion_datetime, CAST(conversion_datetime AS DATE) AS conv_date, revenue,
         CASE WHEN revenue > 0 THEN 1 ELSE 0 END AS conversion
  FROM o_parsed WHERE conversion_datetime IS NOT NULL
),
journeys AS (
  SELECT c.conv_id AS conversion_id, s.session_id, s.channel_name AS channel_label,
         s.impression_interaction, s.holder_engagement, s.closer_engagement, c.conversion,
         s.session_datetime, c.conversion_datetime AS "timestamp",
         s.session_date, c.conv_date, c.user_id
  FROM valid_orders c JOIN valid_sessions s
    ON s.user_id = c.user_id AND s.session_datetime < c.conversion_datetime
),
held_out AS (SELECT DISTINCT conversion_id FROM training_journeys),
to_score AS (SELECT * FROM journeys WHERE conversion_id NOT IN (SELECT conversion_id FROM held_out)),
costs_clean AS (SELECT session_id, max(cost) AS cost FROM session_costs GROUP BY session_id),
accepted AS (
  SELECT r.response_id, r.requested_at, u.pos AS position, u.el.conversion_id AS conv_id,
         u.el.session_id AS session_id, u.el.ihc AS ihc
  FROM scorer_responses r,
       LATERAL (SELECT unnest(r.value) AS el, generate_subscripts(r.value, 1) AS pos) u
  WHERE r.status_code = 200
),
stored_credits AS (
  SELECT conv_id, session_id, arg_max(ihc, (requested_at, response_id, position)) AS ihc
  FROM accepted
  WHERE conv_id IS NOT NULL AND session_id IS NOT NULL AND ihc IS NOT NULL
  GROUP BY conv_id, session_id
)
"""

JOURNEY_SELECT = """
SELECT conversion_id, session_id, channel_label, impression_interaction, holder_engagement,
       closer_engagement, conversion, session_datetime, "timestamp"
"""

CUSTOMER_JOURNEYS = VALID_INPUTS + JOURNEY_SELECT + "FROM journeys"

CUSTOMER_JOURNEYS_DATE_RANGE = VALID_INPUTS + JOURNEY_SELECT + """FROM journeys
WHERE conv_date BETWEEN DATE '2024-10-01' AND DATE '2024-10-31'
  AND session_date BETWEEN DATE '2024-10-01' AND DATE '2024-10-31'"""

JOURNEYS_START_ONLY = VALID_INPUTS + JOURNEY_SELECT + """FROM journeys
WHERE conv_date >= DATE '2024-11-01' AND session_date >= DATE '2024-11-01'"""

JOURNEYS_END_ONLY = VALID_INPUTS + JOURNEY_SELECT + """FROM journeys
WHERE conv_date <= DATE '2024-09-30' AND session_date <= DATE '2024-09-30'"""

JOURNEYS_LOOKBACK = VALID_INPUTS + JOURNEY_SELECT + """FROM journeys
WHERE session_datetime >= "timestamp" - INTERVAL 720 HOURS"""

JOURNEYS_TO_SCORE = VALID_INPUTS + JOURNEY_SELECT + "FROM to_score"

JOURNEYS_TO_SCORE_DATE_RANGE = VALID_INPUTS + JOURNEY_SELECT + """FROM to_score
WHERE conv_date BETWEEN DATE '2024-10-01' AND DATE '2024-10-31'
  AND session_date BETWEEN DATE '2024-10-01' AND DATE '2024-10-31'"""

JOURNEY_TOUCH_ORDER = VALID_INPUTS + """
SELECT conversion_id, session_id,
       CAST(row_number() OVER (PARTITION BY conversion_id ORDER BY session_datetime, session_id) AS INTEGER) AS touch_pos,
       CAST(count(*) OVER (PARTITION BY conversion_id) AS INTEGER) AS journey_len
FROM journeys"""

JOURNEY_LENGTH_DISTRIBUTION = VALID_INPUTS + """
SELECT journey_len, count(*) AS orders FROM (
  SELECT conversion_id, count(*) AS journey_len FROM journeys GROUP BY conversion_id
) GROUP BY journey_len"""

MONTHLY_BACKFILL_JOURNEYS = VALID_INPUTS + """
SELECT strftime(conv_date, '%Y-%m') AS month, conversion_id, session_id, channel_label,
       impression_interaction, holder_engagement, closer_engagement, conversion,
       session_datetime, "timestamp"
FROM journeys
WHERE strftime(conv_date, '%Y-%m') = strftime(session_date, '%Y-%m')
  AND strftime(conv_date, '%Y-%m') BETWEEN '2024-08' AND '2024-12'"""

CONVERSIONS_WITHOUT_JOURNEY = VALID_INPUTS + """
SELECT conv_date, count(*) AS orders, coalesce(sum(revenue), 0) AS revenue
FROM valid_orders
WHERE conv_id NOT IN (SELECT conversion_id FROM journeys)
GROUP BY conv_date"""

USER_JOURNEY_SKEW_TOP = VALID_INPUTS + """
, per_user AS (
  SELECT user_id, count(*) AS journey_rows, count(DISTINCT conversion_id) AS orders
  FROM journeys GROUP BY user_id
), ranked AS (
  SELECT p.*, (SELECT count(*) FROM valid_sessions v WHERE v.user_id = p.user_id) AS sessions,
         row_number() OVER (ORDER BY journey_rows DESC, user_id) AS rank
  FROM per_user p
)
SELECT CAST(rank AS INTEGER) AS rank, user_id, journey_rows, orders, sessions FROM ranked WHERE rank <= 20"""

HOLDOUT_BY_HASH = VALID_INPUTS + """
, pop AS (SELECT DISTINCT conversion_id FROM journeys),
ranked AS (
  SELECT conversion_id, row_number() OVER (ORDER BY md5('42:' || conversion_id), conversion_id) AS rank
  FROM pop
)
SELECT conversion_id, rank FROM ranked WHERE rank <= (SELECT floor(count(*) * 0.25) FROM pop)"""

TRAINING_SET_EXPORT = VALID_INPUTS + """
, pop AS (SELECT DISTINCT conversion_id FROM journeys),
chosen AS (
  SELECT conversion_id FROM (
    SELECT conversion_id, row_number() OVER (ORDER BY md5('42:' || conversion_id), conversion_id) AS rank FROM pop
  ) WHERE rank <= (SELECT floor(count(*) * 0.25) FROM pop)
)
SELECT conversion_id, session_id, strftime("timestamp", '%Y-%m-%d %H:%M:%S') AS "timestamp",
       channel_label, holder_engagement, closer_engagement, conversion, impression_interaction
FROM journeys WHERE conversion_id IN (SELECT conversion_id FROM chosen)"""

SESSIONS_TYPED = VALID_INPUTS + """
SELECT session_id, user_id, channel_name, session_datetime, session_date,
       holder_engagement, closer_engagement, impression_interaction
FROM valid_sessions"""

SESSION_QUARANTINE = VALID_INPUTS + r"""
, conflicted AS (SELECT session_id FROM s_rows GROUP BY session_id HAVING count(*) > 1)
SELECT session_id, user_id, event_date, event_time, channel_name, holder_engagement,
       closer_engagement, impression_interaction,
       CASE WHEN session_id IN (SELECT session_id FROM conflicted) THEN 'conflicting_rows'
            WHEN channel_name IS NULL THEN 'null_channel'
            ELSE 'bad_datetime' END AS reason
FROM s_rows
WHERE session_id IN (SELECT session_id FROM conflicted)
   OR channel_name IS NULL
   OR NOT (regexp_matches(event_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           AND coalesce(regexp_matches(event_time, '^[0-9]{1,2}:[0-9]{2}:[0-9]{2}$'), false)
           AND try_cast(event_date || ' ' || lpad(event_time, 8, '0') AS TIMESTAMP) IS NOT NULL)"""

CONVERSIONS_TYPED = VALID_INPUTS + """
SELECT conv_id, user_id, conversion_datetime, conv_date, revenue, CAST(conversion AS INTEGER) AS conversion
FROM valid_orders"""

SESSION_COSTS_CLEAN = VALID_INPUTS + "SELECT session_id, cost FROM costs_clean"

CHANNEL_LABEL_AUDIT = VALID_INPUTS + r"""
, vocab(label) AS (VALUES ('Affiliate & Partnerships'), ('Direct Traffic'), ('FB & IG Ads'),
  ('Lead Generation'), ('Microsoft Ads'), ('Newsletter & Email'), ('Organic Traffic'),
  ('Paid Search Brand'), ('Paid Search Non Brand'), ('Performance Max'), ('Pinterest Ads'),
  ('Referral'), ('Social Organic'), ('TikTok Ads'), ('Untracked Conversions'), ('YouTube Ads'))
SELECT channel_name, count(*) AS rows,
  (SELECT label FROM vocab
   WHERE lower(label) = lower(regexp_replace(regexp_replace(channel_name, '\s+', ' ', 'g'), '^ | $', '', 'g'))) AS canonical
FROM session_sources
WHERE channel_name IS NOT NULL AND channel_name NOT IN (SELECT label FROM vocab)
GROUP BY channel_name"""

ORPHAN_COSTS = VALID_INPUTS + """
SELECT session_id, cost FROM costs_clean
WHERE session_id NOT IN (SELECT session_id FROM session_sources)"""

TRAINING_FILE_IDS = VALID_INPUTS + """
SELECT conversion_id, count(*) AS touches,
       conversion_id IN (SELECT conv_id FROM conversions) AS known
FROM training_journeys GROUP BY conversion_id"""

TRAINING_FILE_DRIFT = VALID_INPUTS + """
SELECT t.conversion_id, t.session_id,
       CASE WHEN t.conversion_id IN (SELECT conv_id FROM valid_orders) THEN 'not_in_journey'
            ELSE 'unknown_order' END AS reason
FROM training_journeys t
WHERE NOT EXISTS (SELECT 1 FROM journeys j
                  WHERE j.conversion_id = t.conversion_id AND j.session_id = t.session_id)"""

INPUT_CONSTRAINT_VIOLATIONS = VALID_INPUTS + r"""
, s AS (SELECT * FROM session_sources), c AS (SELECT * FROM conversions), k AS (SELECT * FROM session_costs)
SELECT 'session_sources' AS table_name, 'not_null:session_id' AS rule, count(*) FILTER (WHERE session_id IS NULL) AS violations FROM s
UNION ALL SELECT 'session_sources', 'not_null:user_id', count(*) FILTER (WHERE user_id IS NULL) FROM s
UNION ALL SELECT 'session_sources', 'not_null:event_date', count(*) FILTER (WHERE event_date IS NULL) FROM s
UNION ALL SELECT 'session_sources', 'not_null:event_time', count(*) FILTER (WHERE event_time IS NULL) FROM s
UNION ALL SELECT 'session_sources', 'not_null:channel_name', count(*) FILTER (WHERE channel_name IS NULL) FROM s
UNION ALL SELECT 'session_sources', 'not_null:holder_engagement', count(*) FILTER (WHERE holder_engagement IS NULL) FROM s
UNION ALL SELECT 'session_sources', 'not_null:closer_engagement', count(*) FILTER (WHERE closer_engagement IS NULL) FROM s
UNION ALL SELECT 'session_sources', 'not_null:impression_interaction', count(*) FILTER (WHERE impression_interaction IS NULL) FROM s
UNION ALL SELECT 'session_sources', 'unique_key', count(*) - count(DISTINCT session_id) FROM s
UNION ALL SELECT 'session_sources', 'datetime_format', count(*) FILTER (WHERE event_date IS NOT NULL AND event_time IS NOT NULL AND NOT (
    regexp_matches(event_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND regexp_matches(event_time, '^[0-9]{2}:[0-9]{2}:[0-9]{2}$')
    AND try_cast(event_date || ' ' || event_time AS TIMESTAMP) IS NOT NULL)) FROM s
UNION ALL SELECT 'conversions', 'not_null:conv_id', count(*) FILTER (WHERE conv_id IS NULL) FROM c
UNION ALL SELECT 'conversions', 'not_null:user_id', count(*) FILTER (WHERE user_id IS NULL) FROM c
UNION ALL SELECT 'conversions', 'not_null:conv_date', count(*) FILTER (WHERE conv_date IS NULL) FROM c
UNION ALL SELECT 'conversions', 'not_null:conv_time', count(*) FILTER (WHERE conv_time IS NULL) FROM c
UNION ALL SELECT 'conversions', 'not_null:revenue', count(*) FILTER (WHERE revenue IS NULL) FROM c
UNION ALL SELECT 'conversions', 'unique_key', count(*) - count(DISTINCT conv_id) FROM c
UNION ALL SELECT 'conversions', 'datetime_format', count(*) FILTER (WHERE conv_date IS NOT NULL AND conv_time IS NOT NULL AND NOT (
    regexp_matches(conv_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND regexp_matches(conv_time, '^[0-9]{2}:[0-9]{2}:[0-9]{2}$')
    AND try_cast(conv_date || ' ' || conv_time AS TIMESTAMP) IS NOT NULL)) FROM c
UNION ALL SELECT 'session_costs', 'not_null:session_id', count(*) FILTER (WHERE session_id IS NULL) FROM k
UNION ALL SELECT 'session_costs', 'unique_key', count(*) - count(DISTINCT session_id) FROM k"""

EQUAL_SHARE_CREDITS = VALID_INPUTS + """
SELECT conversion_id AS conv_id, session_id,
       1.0 / count(*) OVER (PARTITION BY conversion_id) AS ihc
FROM to_score"""

# Redistribution of equal-share credits, stated pair by pair: every (donor, receiver) pair of
# a journey is listed, which is quadratic but independent of the running-sum formulation.
_REDISTRIBUTION_TEMPLATE = """
, base AS (
  SELECT conversion_id, session_id, channel_label,
         row_number() OVER (PARTITION BY conversion_id ORDER BY session_datetime, session_id) AS pos,
         1.0 / count(*) OVER (PARTITION BY conversion_id) AS credit
  FROM to_score
),
flagged AS (
  SELECT *, coalesce(channel_label IN ({labels}), false) AS donor,
         NOT coalesce(channel_label IN ({labels}), false) AND credit >= {threshold} AS receiver
  FROM base
),
pairs AS (
  SELECT d.conversion_id, d.session_id AS donor_id, r.session_id AS receiver_id, d.credit
  FROM flagged d JOIN flagged r
    ON d.conversion_id = r.conversion_id AND d.donor AND r.receiver AND {direction}
),
gives AS (
  SELECT conversion_id, donor_id, credit / count(*) AS share FROM pairs GROUP BY conversion_id, donor_id, credit
),
received AS (
  SELECT p.conversion_id, p.receiver_id, sum(g.share) AS got
  FROM pairs p JOIN gives g ON p.conversion_id = g.conversion_id AND p.donor_id = g.donor_id
  GROUP BY p.conversion_id, p.receiver_id
)
SELECT f.conversion_id AS conv_id, f.session_id,
       CASE WHEN f.donor AND f.session_id IN (SELECT donor_id FROM gives g WHERE g.conversion_id = f.conversion_id)
            THEN 0.0 ELSE f.credit END + coalesce(r.got, 0.0) AS ihc
FROM flagged f LEFT JOIN received r ON r.conversion_id = f.conversion_id AND r.receiver_id = f.session_id"""

_ALL_LABELS = (
    "'Affiliate & Partnerships', 'Direct Traffic', 'FB & IG Ads', 'Lead Generation', 'Microsoft Ads', "
    "'Newsletter & Email', 'Organic Traffic', 'Paid Search Brand', 'Paid Search Non Brand', "
    "'Performance Max', 'Pinterest Ads', 'Referral', 'Social Organic', 'TikTok Ads', "
    "'Untracked Conversions', 'YouTube Ads'"
)

REDISTRIBUTE_LATER = VALID_INPUTS + _REDISTRIBUTION_TEMPLATE.format(
    labels="'Paid Search Brand', 'Newsletter & Email', 'Performance Max'", threshold="0.1", direction="r.pos > d.pos"
)
REDISTRIBUTE_EARLIER = VALID_INPUTS + _REDISTRIBUTION_TEMPLATE.format(
    labels=_ALL_LABELS, threshold="0", direction="r.pos < d.pos"
)
REDISTRIBUTE_ANY = VALID_INPUTS + _REDISTRIBUTION_TEMPLATE.format(
    labels=_ALL_LABELS, threshold="0", direction="r.pos <> d.pos"
)

CREDIT_UPSERT = VALID_INPUTS + "SELECT conv_id, session_id, ihc FROM stored_credits"

SCORER_RESPONSE_ROWS = """
SELECT r.response_id, r.batch_no, r.status_code, CAST(u.pos AS INTEGER) AS position,
       u.el.conversion_id AS conversion_id, u.el.session_id AS session_id, u.el.ihc AS ihc
FROM scorer_responses r,
     LATERAL (SELECT unnest(r.value) AS el, generate_subscripts(r.value, 1) AS pos) u
WHERE r.value IS NOT NULL"""

SCORER_REJECTS = """
SELECT r.response_id, r.batch_no, r.status_code, r.error,
       CAST(coalesce(len(r.value), 0) AS INTEGER) AS credit_rows,
       EXISTS (SELECT 1 FROM scorer_responses o
               WHERE o.batch_no = r.batch_no AND o.status_code = 200 AND o.requested_at > r.requested_at) AS recovered
FROM scorer_responses r WHERE r.status_code <> 200"""

CREDIT_CONSTRAINT_VIOLATIONS = VALID_INPUTS + """
, el AS (SELECT conv_id AS conversion_id, session_id, ihc FROM accepted)
SELECT 'null_ihc' AS rule, count(*) FILTER (WHERE ihc IS NULL) AS violations FROM el
UNION ALL SELECT 'negative_ihc', count(*) FILTER (WHERE ihc < 0) FROM el
UNION ALL SELECT 'repeated_key', count(*) - (SELECT count(*) FROM (SELECT DISTINCT conversion_id, session_id FROM el)) FROM el
UNION ALL SELECT 'unknown_session', count(*) FILTER (WHERE session_id IS NULL OR session_id NOT IN (SELECT session_id FROM session_sources WHERE session_id IS NOT NULL)) FROM el
UNION ALL SELECT 'unknown_order', count(*) FILTER (WHERE conversion_id IS NULL OR conversion_id NOT IN (SELECT conv_id FROM conversions WHERE conv_id IS NOT NULL)) FROM el
UNION ALL SELECT 'not_in_journey', count(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM journeys j WHERE j.conversion_id = el.conversion_id AND j.session_id = el.session_id)) FROM el"""

HOLDOUT_LEAKAGE = VALID_INPUTS + """
SELECT conv_id, session_id, ihc FROM stored_credits
WHERE conv_id IN (SELECT conversion_id FROM training_journeys)"""

CREDIT_SUM_CHECK = VALID_INPUTS + """
, per_order AS (SELECT conv_id, count(*) AS credit_rows, sum(ihc) AS ihc_sum FROM stored_credits GROUP BY conv_id),
lengths AS (SELECT conversion_id, count(*) AS journey_rows FROM journeys GROUP BY conversion_id)
SELECT p.conv_id, p.credit_rows, p.ihc_sum, coalesce(l.journey_rows, 0) AS journey_rows,
       CASE WHEN abs(p.ihc_sum - 1.0) > 1e-6 THEN 'sum_off'
            WHEN p.credit_rows <> coalesce(l.journey_rows, 0) THEN 'rows_mismatch' ELSE 'ok' END AS status
FROM per_order p LEFT JOIN lengths l ON l.conversion_id = p.conv_id"""

STALE_CREDITS = VALID_INPUTS + """
, credited AS (SELECT DISTINCT conv_id FROM stored_credits),
missing AS (
  SELECT j.conversion_id AS conv_id, count(*) AS n FROM journeys j
  WHERE j.conversion_id IN (SELECT conv_id FROM credited)
    AND NOT EXISTS (SELECT 1 FROM stored_credits c WHERE c.conv_id = j.conversion_id AND c.session_id = j.session_id)
  GROUP BY 1),
extra AS (
  SELECT c.conv_id, count(*) AS n FROM stored_credits c
  WHERE NOT EXISTS (SELECT 1 FROM journeys j WHERE j.conversion_id = c.conv_id AND j.session_id = c.session_id)
  GROUP BY 1)
SELECT k.conv_id, coalesce(m.n, 0) AS missing_sessions, coalesce(e.n, 0) AS extra_sessions
FROM credited k LEFT JOIN missing m USING (conv_id) LEFT JOIN extra e USING (conv_id)
WHERE coalesce(m.n, 0) > 0 OR coalesce(e.n, 0) > 0"""

_ATTRIBUTED = """
, attributed AS (
  SELECT s.session_id, s.channel_name, s.session_date AS date, c.conv_id, c.ihc, o.revenue, k.cost
  FROM valid_sessions s
  LEFT JOIN {credits} c ON c.session_id = s.session_id
  LEFT JOIN costs_clean k ON k.session_id = s.session_id
  LEFT JOIN valid_orders o ON o.conv_id = c.conv_id
),
metrics AS (
  SELECT channel_name, date, count(DISTINCT session_id) AS visits, count(DISTINCT conv_id) AS conversions,
         sum(ihc) AS ihc, coalesce(sum(revenue * ihc), 0) AS ihc_revenue, coalesce(sum(cost), 0) AS cost
  FROM attributed GROUP BY channel_name, date
),
once AS (
  SELECT s.channel_name, s.session_date AS date, coalesce(sum(k.cost), 0) AS cost_once
  FROM valid_sessions s LEFT JOIN costs_clean k ON k.session_id = s.session_id
  GROUP BY 1, 2
)
"""

_EQUAL_SHARE = """
, equal_share AS (
  SELECT conversion_id AS conv_id, session_id, 1.0 / count(*) OVER (PARTITION BY conversion_id) AS ihc FROM to_score
)
"""

_ROUND2 = "CAST(round(CAST({x} AS DECIMAL(38,8)), 2) AS DOUBLE)"
_IN_BAND = "ihc IS NOT NULL AND CAST(ihc AS DECIMAL(38,8)) BETWEEN 0 AND 2"

ATTRIBUTED_SESSIONS = VALID_INPUTS + _ATTRIBUTED.format(credits="stored_credits") + """
SELECT session_id, channel_name, date, conv_id, ihc, revenue, cost FROM attributed"""

CHANNEL_DAY_METRICS = VALID_INPUTS + _ATTRIBUTED.format(credits="stored_credits") + """
SELECT channel_name, date, visits, conversions, ihc, ihc_revenue, cost FROM metrics"""

CHANNEL_REPORT = VALID_INPUTS + _ATTRIBUTED.format(credits="stored_credits") + f"""
SELECT channel_name, date, cost, {_ROUND2.format(x='coalesce(ihc, 0)')} AS ihc,
       {_ROUND2.format(x='ihc_revenue')} AS ihc_revenue
FROM metrics WHERE {_IN_BAND}"""

CHANNEL_REPORT_UNBANDED = VALID_INPUTS + _ATTRIBUTED.format(credits="stored_credits") + f"""
SELECT channel_name, date, cost, {_ROUND2.format(x='coalesce(ihc, 0)')} AS ihc,
       {_ROUND2.format(x='ihc_revenue')} AS ihc_revenue
FROM metrics"""

CHANNEL_REPORT_COST_ONCE = VALID_INPUTS + _ATTRIBUTED.format(credits="stored_credits") + f"""
SELECT m.channel_name, m.date, o.cost_once AS cost, {_ROUND2.format(x='coalesce(m.ihc, 0)')} AS ihc,
       {_ROUND2.format(x='m.ihc_revenue')} AS ihc_revenue
FROM metrics m JOIN once o USING (channel_name, date) WHERE {_IN_BAND.replace('ihc', 'm.ihc')}"""

CHANNEL_REPORT_EQUAL_SHARE = VALID_INPUTS + _EQUAL_SHARE + _ATTRIBUTED.format(credits="equal_share") + f"""
SELECT channel_name, date, cost, {_ROUND2.format(x='coalesce(ihc, 0)')} AS ihc,
       {_ROUND2.format(x='ihc_revenue')} AS ihc_revenue
FROM metrics WHERE {_IN_BAND}"""

CHANNEL_TOTALS_KPIS = VALID_INPUTS + _EQUAL_SHARE + _ATTRIBUTED.format(credits="equal_share") + f"""
, per_channel AS (
  SELECT channel_name, sum(cost) AS cost, {_ROUND2.format(x='sum(coalesce(ihc, 0))')} AS ihc,
         {_ROUND2.format(x='sum(ihc_revenue)')} AS ihc_revenue
  FROM metrics GROUP BY channel_name
)
SELECT channel_name, cost, ihc, ihc_revenue,
       coalesce({_ROUND2.format(x='cost / nullif(ihc, 0)')}, 0) AS cpo,
       coalesce({_ROUND2.format(x='ihc_revenue / nullif(cost, 0)')}, 0) AS roas
FROM per_channel"""

BAND_DROP_AUDIT = VALID_INPUTS + _ATTRIBUTED.format(credits="stored_credits") + """
SELECT channel_name, date,
       CASE WHEN ihc IS NULL THEN 'no_credit'
            WHEN CAST(ihc AS DECIMAL(38,8)) > 2 THEN 'above_band' ELSE 'below_band' END AS reason,
       ihc, cost
FROM metrics WHERE ihc IS NULL OR CAST(ihc AS DECIMAL(38,8)) > 2 OR CAST(ihc AS DECIMAL(38,8)) < 0"""

COST_INFLATION_AUDIT = VALID_INPUTS + _ATTRIBUTED.format(credits="stored_credits") + """
SELECT m.channel_name, m.date, m.cost AS cost_per_credit, o.cost_once AS cost_per_session,
       m.cost / nullif(o.cost_once, 0) AS ratio
FROM metrics m JOIN once o USING (channel_name, date)"""

UNATTRIBUTED_SPEND = VALID_INPUTS + """
SELECT s.channel_name, s.session_date AS date, count(*) AS sessions, coalesce(sum(k.cost), 0) AS cost
FROM valid_sessions s LEFT JOIN costs_clean k ON k.session_id = s.session_id
WHERE s.session_id NOT IN (SELECT session_id FROM stored_credits)
GROUP BY 1, 2"""

REVENUE_RECONCILIATION = VALID_INPUTS + """
, credited AS (
  SELECT c.conv_id, sum(c.ihc * o.revenue) AS attributed FROM stored_credits c
  JOIN valid_orders o ON o.conv_id = c.conv_id GROUP BY c.conv_id
)
SELECT o.conv_date, coalesce(sum(o.revenue), 0) AS total_revenue,
       coalesce(sum(c.attributed), 0) AS attributed_revenue, count(c.conv_id) AS credited_orders
FROM valid_orders o LEFT JOIN credited c ON c.conv_id = o.conv_id
GROUP BY o.conv_date"""

CHANNEL_REPORT_EXPORT = VALID_INPUTS + _ATTRIBUTED.format(credits="stored_credits") + f"""
, report AS (
  SELECT channel_name, date, cost, {_ROUND2.format(x='coalesce(ihc, 0)')} AS ihc,
         {_ROUND2.format(x='ihc_revenue')} AS ihc_revenue
  FROM metrics WHERE {_IN_BAND}
)
SELECT *, coalesce({_ROUND2.format(x='cost / nullif(ihc, 0)')}, 0) AS cpo,
          coalesce({_ROUND2.format(x='ihc_revenue / nullif(cost, 0)')}, 0) AS roas
FROM report"""

STREAMING_CHANNEL_SPEND = VALID_INPUTS + """
SELECT s.channel_name, s.session_date AS date, count(*) AS visits, coalesce(sum(k.cost), 0) AS cost
FROM valid_sessions s LEFT JOIN costs_clean k ON k.session_id = s.session_id
GROUP BY 1, 2"""

RUN_SUMMARY = VALID_INPUTS + _ATTRIBUTED.format(credits="stored_credits") + f"""
, report AS (SELECT * FROM metrics WHERE {_IN_BAND})
SELECT (SELECT count(*) FROM journeys) AS journey_rows,
       (SELECT count(DISTINCT conversion_id) FROM journeys) AS orders_with_journey,
       CAST(floor((SELECT count(DISTINCT conversion_id) FROM journeys) * 0.25) AS BIGINT) AS sample_size,
       (SELECT count(DISTINCT conversion_id) FROM journeys
        WHERE conversion_id IN (SELECT conversion_id FROM held_out)) AS held_out_orders,
       (SELECT count(*) FROM to_score) AS rows_to_score,
       (SELECT count(*) FROM stored_credits) AS credit_rows,
       (SELECT count(*) FROM report) AS report_rows"""

# Phase-model credits with weights 0.5, 0.3 and 0.2, redistributed pair by pair as above.
_GIVEN_WEIGHT_TEMPLATE = """
, touches AS (
  SELECT *, row_number() OVER (PARTITION BY conversion_id ORDER BY session_datetime, session_id) AS pos,
         CASE WHEN impression_interaction <> 0 THEN 0.5::DOUBLE ELSE 1.0::DOUBLE END AS m
  FROM to_score {where}
),
raw AS (
  SELECT *, 'initializer' AS phase, 0.5::DOUBLE AS weight, m / pos AS score FROM touches
  UNION ALL SELECT *, 'holder', 0.3::DOUBLE, CASE WHEN holder_engagement <> 0 THEN m ELSE 0 END FROM touches
  UNION ALL SELECT *, 'closer', 0.2::DOUBLE, CASE WHEN closer_engagement <> 0 THEN m ELSE 0 END FROM touches
),
shares AS (SELECT *, sum(score) OVER (PARTITION BY conversion_id, phase) AS total FROM raw),
base AS (
  SELECT conversion_id, session_id, phase, weight, pos, score / total AS credit,
         CASE phase WHEN 'closer' THEN channel_label IN ('Paid Search Brand', 'Newsletter & Email', 'Performance Max')
                    ELSE channel_label IN ({labels}) END AS donor
  FROM shares WHERE total > 0
),
pairs AS (
  SELECT d.conversion_id, d.phase, d.session_id AS donor_id, r.session_id AS receiver_id,
         d.credit / count(*) OVER (PARTITION BY d.conversion_id, d.phase, d.session_id) AS given
  FROM base d JOIN base r ON d.conversion_id = r.conversion_id AND d.phase = r.phase AND d.donor AND NOT r.donor
   AND CASE d.phase WHEN 'initializer' THEN r.pos < d.pos WHEN 'closer' THEN r.pos > d.pos AND r.credit >= 0.1 ELSE true END
),
received AS (SELECT conversion_id, phase, receiver_id, sum(given) AS got FROM pairs GROUP BY ALL),
gave AS (SELECT DISTINCT conversion_id, phase, donor_id FROM pairs),
given_weights AS (
  SELECT b.conversion_id AS conv_id, b.session_id,
         sum(b.weight * (CASE WHEN g.donor_id IS NULL THEN b.credit ELSE 0 END + coalesce(r.got, 0))) / sum(b.weight) AS ihc
  FROM base b
  LEFT JOIN gave g ON g.conversion_id = b.conversion_id AND g.phase = b.phase AND g.donor_id = b.session_id
  LEFT JOIN received r ON r.conversion_id = b.conversion_id AND r.phase = b.phase AND r.receiver_id = b.session_id
  GROUP BY 1, 2
)
"""
_GIVEN_WEIGHTS = VALID_INPUTS + _GIVEN_WEIGHT_TEMPLATE.format(where="", labels=_ALL_LABELS)

ATTRIBUTION_SCORING_FIXED_WEIGHTS = _GIVEN_WEIGHTS + "SELECT conv_id, session_id, ihc FROM given_weights"

ATTRIBUTION_RUN_REPLACE = VALID_INPUTS + _GIVEN_WEIGHT_TEMPLATE.format(
    where="""WHERE conv_date BETWEEN DATE '2024-10-01' AND DATE '2024-10-31'
    AND session_date BETWEEN DATE '2024-10-01' AND DATE '2024-10-31'""",
    labels=_ALL_LABELS,
) + "SELECT conv_id, session_id, ihc FROM given_weights"

CREDIT_TABLE_COMPACTION = """
SELECT conv_id, session_id, arg_max(ihc, version_no) AS ihc
FROM credit_versions WHERE ihc IS NOT NULL GROUP BY conv_id, session_id"""

CREDIT_CHANGE_HISTORY = VALID_INPUTS + """
, written AS (SELECT DISTINCT version_no, conv_id, session_id, ihc FROM credit_versions WHERE ihc IS NOT NULL),
moves AS (
  SELECT w.version_no, w.session_id, w.conv_id, w.ihc - coalesce((
    SELECT arg_max(o.ihc, o.version_no) FROM written o
    WHERE o.conv_id = w.conv_id AND o.session_id = w.session_id AND o.version_no < w.version_no), 0) AS change
  FROM written w
)
SELECT m.version_no, s.channel_name, count(*) AS credits,
       coalesce(sum(change) FILTER (WHERE change > 0), 0) AS ihc_up,
       coalesce(-sum(change) FILTER (WHERE change < 0), 0) AS ihc_down,
       coalesce(sum(change * o.revenue) FILTER (WHERE change * o.revenue > 0), 0) AS revenue_up,
       coalesce(-sum(change * o.revenue) FILTER (WHERE change * o.revenue < 0), 0) AS revenue_down
FROM moves m LEFT JOIN valid_sessions s USING (session_id) LEFT JOIN valid_orders o ON o.conv_id = m.conv_id
WHERE change <> 0 GROUP BY 1, 2"""

CREDIT_TABLE_REPAIR = _GIVEN_WEIGHTS + """
, expected AS (SELECT conversion_id AS conv_id, count(*) AS touches FROM to_score GROUP BY 1),
judged AS (
  SELECT c.conv_id, count(*) AS credits, count(j.session_id) AS found, min(c.ihc) AS least, sum(c.ihc) AS total
  FROM stored_credits c LEFT JOIN to_score j ON j.conversion_id = c.conv_id AND j.session_id = c.session_id GROUP BY 1
),
sound AS (
  SELECT conv_id FROM expected JOIN judged USING (conv_id)
  WHERE credits = touches AND found = touches AND least >= 0 AND abs(total - 1) <= 1e-6
)
SELECT conv_id, session_id, ihc, false AS rescored FROM stored_credits WHERE conv_id IN (SELECT conv_id FROM sound)
UNION ALL
SELECT conv_id, session_id, ihc, true FROM given_weights WHERE conv_id NOT IN (SELECT conv_id FROM sound)"""

SCHEDULED_REPORT_REFRESH = f"""
WITH one AS ({CHANNEL_REPORT.replace("r.status_code = 200", "r.status_code = 200 AND r.requested_at < TIMESTAMP '2024-12-06'")}),
two AS ({CHANNEL_REPORT})
SELECT two.*,
       CASE WHEN one.date IS NULL THEN DATE '2024-12-06' ELSE DATE '2024-12-05' END AS inserted_date,
       CASE WHEN one.date IS NOT NULL AND one.ihc = two.ihc AND one.ihc_revenue = two.ihc_revenue
                 AND abs(one.cost - two.cost) <= 0.00005
            THEN DATE '2024-12-05' ELSE DATE '2024-12-06' END AS updated_date
FROM two LEFT JOIN one ON one.channel_name = two.channel_name AND one.date = two.date"""

ATTRIBUTION_MODEL_COMPARISON = _GIVEN_WEIGHTS + """
, credited AS (
  SELECT t.channel_label, coalesce(o.revenue, 0) AS revenue,
         CAST(t.pos = 1 AS INT) AS first_touch,
         CAST(t.pos = count(*) OVER (PARTITION BY t.conversion_id) AS INT) AS last_touch,
         1.0 / count(*) OVER (PARTITION BY t.conversion_id) AS equal_share,
         g.ihc AS phase_model
  FROM touches t JOIN given_weights g ON g.conv_id = t.conversion_id AND g.session_id = t.session_id
  JOIN valid_orders o ON o.conv_id = t.conversion_id
)
SELECT channel_label,
       CAST(sum(first_touch) AS DOUBLE) AS first_touch_orders, CAST(sum(last_touch) AS DOUBLE) AS last_touch_orders,
       sum(equal_share) AS equal_share_orders, sum(phase_model) AS phase_model_orders,
       sum(first_touch * revenue) AS first_touch_revenue, sum(last_touch * revenue) AS last_touch_revenue,
       sum(equal_share * revenue) AS equal_share_revenue, sum(phase_model * revenue) AS phase_model_revenue
FROM credited GROUP BY channel_label"""

ATTRIBUTION_SCORING_RETRIES = VALID_INPUTS + """
, counted AS (SELECT conversion_id, session_id, count(*) OVER (PARTITION BY conversion_id) AS touches FROM to_score)
SELECT conversion_id AS conv_id, session_id, CASE WHEN touches % 4 < 3 THEN 1.0 / touches END AS ihc,
       CAST(least(touches % 4 + 1, 3) AS INTEGER) AS attempts
FROM counted"""

CONVERSION_PATHS = VALID_INPUTS + """
, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY conversion_id ORDER BY session_datetime, session_id) AS pos FROM journeys
),
steps AS (
  SELECT conversion_id, channel_label, min(pos) AS pos, min(session_datetime) AS seen, any_value("timestamp") AS bought
  FROM numbered GROUP BY conversion_id, channel_label
),
paths AS (
  SELECT conversion_id, string_agg(channel_label, ' > ' ORDER BY pos) AS path,
         epoch(max(bought) - min(seen)) / 86400 AS days
  FROM steps GROUP BY conversion_id
)
SELECT path, count(*) AS orders, coalesce(sum(revenue), 0) AS revenue, avg(days) AS mean_days
FROM paths JOIN valid_orders ON conv_id = conversion_id GROUP BY path"""
