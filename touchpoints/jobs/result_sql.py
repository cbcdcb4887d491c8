"""Independent SQL statements of what the jobs compute, for checking them.

Each constant is one DuckDB query over the raw tables registered as views
under their own names (session_sources, conversions, session_costs,
score_responses). They state the results plainly -- the many-to-many joins
and per-journey windows as written in the definitions -- with none of the
jobs' plan choices (salting, folding, in-place windows), so agreement is
meaningful. The test suite runs them and compares the rows.
"""

from __future__ import annotations

# Unicode white space (tabs included) and the separators U+001C..U+001F, as
# stripped from journey text. RE2's \s alone covers ASCII only.
_WS = r"[\s\x0b\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _ts(d: str, t: str) -> str:
    text = f"({d} || ' ' || {t})"
    return (
        f"CASE WHEN regexp_full_match({text}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d+)?)?') "
        f"THEN try_cast(regexp_replace({text}, '\\.\\d+$', '') AS TIMESTAMP) END"
    )


def _date(d: str) -> str:
    return f"CASE WHEN regexp_full_match({d}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast({d} AS DATE) END"


def _journeys_cte(conv_filter: str = "TRUE") -> str:
    return f"""
conv AS (
  SELECT conv_id, user_id, revenue, {_ts('conv_date', 'conv_time')} AS cts
  FROM conversions WHERE {conv_filter}
),
sess AS (
  SELECT *, {_ts('event_date', 'event_time')} AS sts FROM session_sources
),
pairs AS (
  SELECT {_strip('c.conv_id')} AS conversion_id,
         {_strip('s.session_id')} AS session_id,
         {_strip("s.event_date || ' ' || s.event_time")} AS timestamp,
         {_strip('s.channel_name')} AS channel_label,
         s.holder_engagement, s.closer_engagement, s.impression_interaction, c.revenue
  FROM conv c JOIN sess s ON c.user_id = s.user_id AND s.sts <= c.cts
),
journeys AS (
  SELECT conversion_id, session_id, timestamp, channel_label,
         holder_engagement, closer_engagement, impression_interaction,
         CASE WHEN row_number() OVER (
           PARTITION BY conversion_id
           ORDER BY timestamp DESC, session_id DESC, holder_engagement DESC, closer_engagement DESC,
                    impression_interaction DESC, channel_label DESC NULLS LAST, revenue DESC NULLS LAST
         ) = 1 THEN 1 ELSE 0 END AS conversion,
         revenue
  FROM pairs
)"""


_JOURNEY_SELECT = """
SELECT conversion_id, session_id, timestamp, channel_label, holder_engagement,
       closer_engagement, impression_interaction, conversion, revenue
FROM journeys"""


def _range(lo: str | None, hi: str | None) -> str:
    d = _date("conv_date")
    parts = []
    if lo:
        parts.append(f"{d} >= DATE '{lo}'")
    if hi:
        parts.append(f"{d} <= DATE '{hi}'")
    return " AND ".join(parts) or "TRUE"


CUSTOMER_JOURNEYS_SQL = "WITH" + _journeys_cte() + _JOURNEY_SELECT
JOURNEYS_BETWEEN_SQL = "WITH" + _journeys_cte(_range("2026-03-01", "2026-03-14")) + _JOURNEY_SELECT
JOURNEYS_FROM_SQL = "WITH" + _journeys_cte(_range("2026-04-01", None)) + _JOURNEY_SELECT
JOURNEYS_UNTIL_SQL = "WITH" + _journeys_cte(_range(None, "2026-02-15")) + _JOURNEY_SELECT


def _native_cte(max_sessions: int | None) -> str:
    limit = f"WHERE n <= {max_sessions}" if max_sessions is not None else ""
    order = (
        "timestamp, session_id, holder_engagement, closer_engagement, impression_interaction, "
        "channel_label NULLS FIRST, revenue NULLS FIRST, conversion"
    )
    return f""",
scored AS (
  SELECT j.*,
         count(*) OVER (PARTITION BY conversion_id) AS n,
         sum(CASE WHEN holder_engagement = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY conversion_id) AS nh,
         sum(CASE WHEN closer_engagement = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY conversion_id) AS nc,
         row_number() OVER (PARTITION BY conversion_id ORDER BY {order}) AS pos
  FROM journeys j
),
terms AS (
  SELECT *, greatest(nh, 1) AS hh, greatest(nc, 1) AS cc FROM scored {limit}
),
nums AS (
  SELECT *,
         (CASE WHEN pos = 1 THEN 1 ELSE 0 END) * hh * cc
         + (CASE WHEN holder_engagement = 1 THEN 1 ELSE 0 END) * cc
         + (CASE WHEN nc > 0 THEN (CASE WHEN closer_engagement = 1 THEN 1 ELSE 0 END)
                 ELSE conversion END) * hh AS num,
         (CASE WHEN nh > 0 THEN 3 ELSE 2 END) * hh * cc AS den
  FROM terms
),
cums AS (
  SELECT *, sum(num) OVER (PARTITION BY conversion_id ORDER BY {order}
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM nums
),
credit AS (
  SELECT conversion_id AS conv_id, session_id,
         CAST((10000 * cum) // den - (10000 * (cum - num)) // den AS DOUBLE) / 10000 AS ihc
  FROM cums
)"""


NATIVE_ATTRIBUTION_SQL = (
    "WITH" + _journeys_cte() + _native_cte(200) + "\nSELECT conv_id, session_id, ihc FROM credit"
)
NATIVE_ATTRIBUTION_UNLIMITED_SQL = (
    "WITH" + _journeys_cte() + _native_cte(None) + "\nSELECT conv_id, session_id, ihc FROM credit"
)


def _report_select(cost: str) -> str:
    return f"""
SELECT ss.channel_name, {_date('ss.event_date')} AS date,
       coalesce(sum({cost}), 0) AS cost,
       coalesce(sum(a.ihc), 0) AS ihc,
       coalesce(sum(a.ihc * c.revenue), 0) AS ihc_revenue
FROM session_sources ss
LEFT JOIN session_costs sc ON ss.session_id = sc.session_id
LEFT JOIN credit a ON ss.session_id = a.session_id
LEFT JOIN conversions c ON a.conv_id = c.conv_id
GROUP BY 1, 2"""


_NATIVE = "WITH" + _journeys_cte() + _native_cte(200)

CHANNEL_REPORT_NATIVE_SQL = _NATIVE + _report_select("sc.cost") + "\nORDER BY date, channel_name"

# Cost counted once per raw session row: fold the cost rows per session id
# first, then the credit side as in the native report.
_COST_ONCE = f""",
cost_once AS (
  SELECT ss.channel_name, {_date('ss.event_date')} AS date, sum(sc.cost) AS cost
  FROM session_sources ss LEFT JOIN session_costs sc ON ss.session_id = sc.session_id
  GROUP BY 1, 2
),
native AS ({_report_select('sc.cost')})"""

CHANNEL_REPORT_COST_ONCE_SQL = (
    _NATIVE
    + _COST_ONCE
    + """
SELECT n.channel_name, n.date, coalesce(o.cost, 0) AS cost, n.ihc, n.ihc_revenue
FROM native n JOIN cost_once o
  ON n.channel_name IS NOT DISTINCT FROM o.channel_name AND n.date IS NOT DISTINCT FROM o.date
ORDER BY n.date, n.channel_name"""
)

_RATIOS = """
SELECT channel_name, date, cost, ihc, ihc_revenue,
       CASE WHEN ihc > 0 THEN cost / ihc END AS CPO,
       CASE WHEN cost > 0 THEN ihc_revenue / cost END AS ROAS
FROM report ORDER BY date, channel_name"""

FINAL_REPORT_SQL = (
    _NATIVE + ",\nreport AS (" + _report_select("sc.cost") + "\n)" + _RATIOS
)
FINAL_REPORT_COST_ONCE_SQL = (
    _NATIVE
    + _COST_ONCE
    + """,
report AS (
  SELECT n.channel_name, n.date, coalesce(o.cost, 0) AS cost, n.ihc, n.ihc_revenue
  FROM native n JOIN cost_once o
    ON n.channel_name IS NOT DISTINCT FROM o.channel_name AND n.date IS NOT DISTINCT FROM o.date
)"""
    + _RATIOS
)


# ---- statements composed from the pieces above ------------------------------

def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip().rstrip(",") for c in ctes)


_J = _journeys_cte().strip()

JOURNEY_SIZES_SQL = _with(_J) + """
SELECT conversion_id, count(*) AS session_count FROM journeys GROUP BY 1"""

OVERSIZED_JOURNEYS_SQL = _with(_J) + """
SELECT conversion_id, count(*) AS session_count FROM journeys GROUP BY 1 HAVING count(*) > 200"""

CONVERSIONS_WITHOUT_JOURNEY_SQL = f"""
WITH conv AS (
  SELECT conv_id, user_id, revenue, {_ts('conv_date', 'conv_time')} AS cts FROM conversions
),
earliest AS (
  SELECT user_id, min(sts) AS fts
  FROM (SELECT user_id, {_ts('event_date', 'event_time')} AS sts FROM session_sources)
  WHERE sts IS NOT NULL GROUP BY 1
)
SELECT c.conv_id, c.user_id, c.revenue,
       CASE WHEN c.cts IS NULL THEN 'no_time' ELSE 'no_session' END AS reason
FROM conv c LEFT JOIN earliest e ON c.user_id = e.user_id
WHERE c.cts IS NULL OR e.fts IS NULL OR e.fts > c.cts"""

SESSION_JOURNEY_FANOUT_SQL = _with(_J) + """
SELECT session_id, count(DISTINCT conversion_id) AS journeys, count(*) AS rows
FROM journeys GROUP BY 1"""

CONVERSION_JOURNEY_SUMMARY_SQL = _with(_J) + """,
firsts AS (
  SELECT conversion_id, channel_label AS first_channel, timestamp AS first_timestamp
  FROM (SELECT *, row_number() OVER (PARTITION BY conversion_id
                                     ORDER BY timestamp, session_id, holder_engagement, closer_engagement,
                                              impression_interaction, channel_label NULLS FIRST) AS rn
        FROM journeys)
  WHERE rn = 1
),
closing AS (
  SELECT conversion_id, channel_label AS closing_channel, timestamp AS closing_timestamp
  FROM journeys WHERE conversion = 1
),
agg AS (
  SELECT conversion_id, count(*) AS session_count,
         sum(CASE WHEN holder_engagement = 1 THEN 1 ELSE 0 END) AS holder_sessions,
         sum(CASE WHEN closer_engagement = 1 THEN 1 ELSE 0 END) AS closer_sessions,
         max(revenue) AS revenue
  FROM journeys GROUP BY 1
)
SELECT a.conversion_id, a.session_count, f.first_channel, f.first_timestamp,
       c.closing_channel, c.closing_timestamp, a.holder_sessions, a.closer_sessions, a.revenue
FROM agg a JOIN firsts f USING (conversion_id) JOIN closing c USING (conversion_id)"""

TIED_CLOSING_SESSIONS_SQL = _with(_J) + """,
top AS (SELECT conversion_id, max(timestamp) AS mts FROM journeys GROUP BY 1),
tied AS (
  SELECT j.conversion_id, count(*) AS tied_rows
  FROM journeys j JOIN top t ON j.conversion_id = t.conversion_id AND j.timestamp = t.mts
  GROUP BY 1 HAVING count(*) > 1
)
SELECT t.conversion_id, t.tied_rows, j.session_id AS closing_session
FROM tied t JOIN journeys j ON j.conversion_id = t.conversion_id AND j.conversion = 1"""

SESSION_TIME_REJECTS_SQL = f"""
SELECT session_id, user_id, event_date, event_time, channel_name, holder_engagement,
       closer_engagement, impression_interaction,
       CASE WHEN event_date IS NULL OR event_time IS NULL THEN 'missing' ELSE 'invalid' END AS reason
FROM session_sources WHERE ({_ts('event_date', 'event_time')}) IS NULL"""


def _profile(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name,
       (SELECT count(*) FROM {table}) AS row_count,
       (SELECT count(DISTINCT {key}) FROM {table}) AS distinct_keys,
       (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows"""


INPUT_TABLES_SCAN_SQL = "\nUNION ALL".join(
    [
        _profile("session_sources", "session_id"),
        _profile("conversions", "conv_id"),
        _profile("session_costs", "session_id"),
        _profile("score_responses", "response_id"),
    ]
)


def _padded(c: str) -> str:
    return f"coalesce(regexp_matches({c}, '^{_WS}|{_WS}$'), false)"


def _check(table: str, check: str, cond: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{check}' AS "check",
       CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS bad_rows FROM {table}"""


INPUT_VALIDATION_SQL = "\nUNION ALL".join(
    [
        _check("session_sources", "bad_time", f"({_ts('event_date', 'event_time')}) IS NULL"),
        _check(
            "session_sources",
            "padded_text",
            f"{_padded('session_id')} OR {_padded('user_id')} OR {_padded('channel_name')}",
        ),
        _check(
            "session_sources",
            "null_flag",
            "holder_engagement IS NULL OR closer_engagement IS NULL OR impression_interaction IS NULL",
        ),
        _check("session_sources", "null_channel", "channel_name IS NULL"),
        _check("conversions", "bad_time", f"({_ts('conv_date', 'conv_time')}) IS NULL"),
        _check("conversions", "padded_text", f"{_padded('conv_id')} OR {_padded('user_id')}"),
        _check("conversions", "null_revenue", "revenue IS NULL"),
        _check("conversions", "negative_revenue", "revenue < 0"),
        _check("session_costs", "null_cost", "cost IS NULL"),
        _check("session_costs", "negative_cost", "cost < 0"),
        _check("session_costs", "padded_text", _padded("session_id")),
        _check(
            "session_costs",
            "orphan",
            "session_id NOT IN (SELECT session_id FROM session_sources WHERE session_id IS NOT NULL)",
        ),
        _check("score_responses", "no_response", "status_code IS NULL"),
        _check("score_responses", "bad_status", "status_code IS NOT NULL AND status_code <> 200"),
        _check("score_responses", "malformed_body", "status_code = 200 AND NOT coalesce(json_valid(body), false)"),
        """
SELECT 'score_responses' AS table_name, 'redelivered' AS "check",
       CAST(count(*) - count(DISTINCT response_id) AS BIGINT) AS bad_rows FROM score_responses""",
    ]
)

REPEATED_SESSION_ROWS_SQL = """
WITH r AS (SELECT session_id, count(*) AS rows FROM session_sources GROUP BY 1 HAVING count(*) > 1),
d AS (SELECT session_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM session_sources) GROUP BY 1)
SELECT r.session_id, r.rows, d.distinct_rows FROM r JOIN d USING (session_id)"""

REPEATED_COST_ROWS_SQL = """
SELECT session_id, count(*) AS rows, count(DISTINCT cost) AS distinct_costs, sum(cost) AS cost_sum
FROM session_costs GROUP BY 1 HAVING count(*) > 1"""

HEAVIEST_VISITORS_SQL = """
SELECT user_id, sessions, sessions / (SELECT count(*) FROM session_sources)::DOUBLE AS share,
       CAST(rank AS INTEGER) AS rank
FROM (SELECT user_id, count(*) AS sessions,
             row_number() OVER (ORDER BY count(*) DESC, user_id ASC) AS rank
      FROM session_sources WHERE user_id IS NOT NULL GROUP BY 1)
WHERE rank <= 20"""

CHANNEL_NAME_VARIANTS_SQL = f"""
WITH names AS (
  SELECT channel_name, count(*) AS sessions,
         lower({_strip('nfc_normalize(channel_name)')}) AS normal_form
  FROM session_sources WHERE channel_name IS NOT NULL GROUP BY channel_name
),
shared AS (SELECT normal_form FROM names GROUP BY 1 HAVING count(*) > 1)
SELECT channel_name, normal_form, sessions FROM names WHERE normal_form IN (SELECT normal_form FROM shared)"""

COST_ORPHANS_SQL = """
SELECT c.session_id, c.cost FROM session_costs c
WHERE NOT EXISTS (SELECT 1 FROM session_sources s WHERE s.session_id = c.session_id)"""

# ---- recorded service answers -------------------------------------------------

_RESPONSES = """
resp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY received_at) AS rn
    FROM score_responses)
  WHERE rn = 1
),
elems AS (
  SELECT response_id, unnest(from_json(json_extract(body, '$.value'), '["JSON"]')) AS e
  FROM resp
  WHERE status_code = 200 AND coalesce(json_valid(body), false)
    AND json_type(json_extract(body, '$.value')) = 'ARRAY'
),
records AS (
  SELECT response_id,
         coalesce(json_extract_string(e, '$.conv_id'), json_extract_string(e, '$.conversion_id')) AS conv_id,
         json_extract_string(e, '$.session_id') AS session_id,
         TRY_CAST(json_extract_string(e, '$.ihc') AS DOUBLE) AS ihc
  FROM elems
),
failures AS (
  SELECT * FROM (
    SELECT response_id, request_no, status_code, error,
           CASE WHEN status_code IS NULL THEN 'transport'
                WHEN status_code <> 200 THEN 'status'
                WHEN NOT coalesce(json_valid(body), false) THEN 'malformed' END AS reason
    FROM resp)
  WHERE reason IS NOT NULL
),
stored AS (SELECT conv_id, session_id, ihc FROM records)"""

SCORE_RESPONSE_RECORDS_SQL = _with(_RESPONSES) + "\nSELECT response_id, conv_id, session_id, ihc FROM records"
FAILED_SCORE_REQUESTS_SQL = _with(_RESPONSES) + "\nSELECT response_id, request_no, status_code, error, reason FROM failures"
STORE_ATTRIBUTION_SQL = _with(_RESPONSES) + "\nSELECT conv_id, session_id, ihc FROM stored"

RESPONSE_BATCH_STATS_SQL = _with(_RESPONSES) + """
SELECT r.response_id, p.request_no, count(*) AS records, count(DISTINCT r.conv_id) AS conversions,
       sum(r.ihc) AS ihc_total
FROM records r JOIN resp p USING (response_id) GROUP BY r.response_id, p.request_no"""

RESPONSE_FAILURE_RATE_SQL = _with(_RESPONSES) + """,
labelled AS (
  SELECT coalesce(f.reason,
                  CASE WHEN r.response_id IS NOT NULL THEN 'ok' ELSE 'empty' END) AS reason
  FROM resp p
  LEFT JOIN failures f USING (response_id)
  LEFT JOIN (SELECT DISTINCT response_id FROM records) r USING (response_id)
),
outcomes AS (SELECT * FROM (VALUES ('ok'), ('empty'), ('transport'), ('status'), ('malformed')) t(reason))
SELECT o.reason, count(l.reason) AS responses,
       count(l.reason) / (SELECT count(*) FROM resp)::DOUBLE AS share
FROM outcomes o LEFT JOIN labelled l USING (reason) GROUP BY o.reason"""

WEIGHT_SUMS_SQL = _with(_RESPONSES) + """
SELECT conv_id, sum(ihc) AS ihc_sum, count(*) AS rows FROM stored GROUP BY conv_id"""

WEIGHT_VIOLATIONS_SQL = _with(_RESPONSES) + """
SELECT conv_id, ihc_sum FROM (SELECT conv_id, sum(ihc) AS ihc_sum FROM stored GROUP BY conv_id)
WHERE ihc_sum < 0.99 OR ihc_sum > 1.01"""

ATTRIBUTION_KEY_VIOLATIONS_SQL = _with(_RESPONSES) + """,
per AS (
  SELECT conv_id, session_id, count(*) AS n,
         sum(CASE WHEN conv_id IS NULL OR session_id IS NULL OR ihc IS NULL THEN 1 ELSE 0 END) AS nn
  FROM stored GROUP BY conv_id, session_id
)
SELECT conv_id, session_id, 'duplicate_key' AS problem, n AS rows FROM per WHERE n > 1
UNION ALL
SELECT conv_id, session_id, 'null_value' AS problem, nn AS rows FROM per WHERE nn > 0"""

_REMOTE_CREDIT = _with(_RESPONSES) + ",\ncredit AS (SELECT conv_id, session_id, ihc FROM stored)"

CHANNEL_REPORTING_SQL = _REMOTE_CREDIT + _report_select("sc.cost") + "\nORDER BY date, channel_name"
FINAL_REPORT_EXPORT_SQL = _REMOTE_CREDIT + ",\nreport AS (" + _report_select("sc.cost") + "\n)" + _RATIOS

UNSCORED_CONVERSIONS_SQL = _with(_J, _RESPONSES) + """
SELECT conversion_id, count(*) AS session_count FROM journeys
WHERE conversion_id NOT IN (SELECT conv_id FROM stored WHERE conv_id IS NOT NULL)
GROUP BY 1 HAVING count(*) <= 200"""

ORPHAN_CREDIT_ROWS_SQL = _with(_RESPONSES) + """
SELECT * FROM (
  SELECT conv_id, session_id, ihc,
         coalesce(session_id IN (SELECT session_id FROM session_sources WHERE session_id IS NOT NULL), false) AS session_known,
         coalesce(conv_id IN (SELECT conv_id FROM conversions WHERE conv_id IS NOT NULL), false) AS conversion_known
  FROM stored)
WHERE NOT session_known OR NOT conversion_known"""

CREDIT_OUTSIDE_JOURNEY_SQL = _with(_J, _RESPONSES) + """
SELECT s.conv_id, s.session_id, s.ihc FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM journeys j
                  WHERE j.conversion_id = s.conv_id AND j.session_id = s.session_id)"""

# ---- reports built on the native report ---------------------------------------

_NATIVE_REPORT = _NATIVE + ",\nreport AS (" + _report_select("sc.cost") + "\n)"

CHANNEL_TOTALS_SQL = _NATIVE_REPORT + """
SELECT channel_name, sum(cost) AS cost, sum(ihc) AS ihc, sum(ihc_revenue) AS ihc_revenue,
       CASE WHEN sum(ihc) > 0 THEN sum(cost) / sum(ihc) END AS CPO,
       CASE WHEN sum(cost) > 0 THEN sum(ihc_revenue) / sum(cost) END AS ROAS
FROM report GROUP BY channel_name ORDER BY channel_name"""

DAILY_TOTALS_SQL = _NATIVE_REPORT + """
SELECT date, sum(cost) AS cost, sum(ihc) AS ihc, sum(ihc_revenue) AS ihc_revenue,
       CASE WHEN sum(ihc) > 0 THEN sum(cost) / sum(ihc) END AS CPO,
       CASE WHEN sum(cost) > 0 THEN sum(ihc_revenue) / sum(cost) END AS ROAS
FROM report GROUP BY date ORDER BY date"""

COST_MODE_COMPARISON_SQL = _NATIVE + _COST_ONCE + """
SELECT n.channel_name, n.date, n.cost AS cost_per_attribution, coalesce(o.cost, 0) AS cost_once,
       n.cost - coalesce(o.cost, 0) AS inflation
FROM native n JOIN cost_once o
  ON n.channel_name IS NOT DISTINCT FROM o.channel_name AND n.date IS NOT DISTINCT FROM o.date
ORDER BY n.date, n.channel_name"""

REPORT_KEY_VIOLATIONS_SQL = _NATIVE_REPORT + """
SELECT channel_name, date, 'null_key' AS problem FROM report WHERE channel_name IS NULL OR date IS NULL"""

SCORER_COMPARISON_BY_CHANNEL_SQL = _NATIVE + ",\n" + _RESPONSES.strip() + """,
native_report AS (""" + _report_select("sc.cost") + """
),
remote_report AS (""" + _report_select("sc.cost").replace("LEFT JOIN credit a", "LEFT JOIN stored a") + """
),
n AS (SELECT channel_name, sum(ihc) AS ihc FROM native_report GROUP BY 1),
r AS (SELECT channel_name, sum(ihc) AS ihc FROM remote_report GROUP BY 1)
SELECT coalesce(n.channel_name, r.channel_name) AS channel_name,
       coalesce(n.ihc, 0) AS ihc_native, coalesce(r.ihc, 0) AS ihc_remote,
       coalesce(n.ihc, 0) - coalesce(r.ihc, 0) AS difference
FROM n FULL JOIN r ON n.channel_name IS NOT DISTINCT FROM r.channel_name"""

REVENUE_BY_OUTCOME_SQL = _with(_J) + f""",
conv_rows AS (
  SELECT conv_id, user_id, revenue, {_ts('conv_date', 'conv_time')} AS cts FROM conversions
),
earliest AS (
  SELECT user_id, min(sts) AS fts
  FROM (SELECT user_id, {_ts('event_date', 'event_time')} AS sts FROM session_sources)
  WHERE sts IS NOT NULL GROUP BY 1
),
sizes AS (SELECT conversion_id, count(*) AS n FROM journeys GROUP BY 1),
labelled AS (
  SELECT c.revenue,
         CASE WHEN c.cts IS NULL THEN 'no_time'
              WHEN e.fts IS NULL OR e.fts > c.cts THEN 'no_session'
              WHEN z.n > 200 THEN 'oversized'
              ELSE 'credited' END AS outcome
  FROM conv_rows c LEFT JOIN earliest e ON c.user_id = e.user_id
  LEFT JOIN sizes z ON z.conversion_id = {_strip('c.conv_id')}
),
outcomes AS (SELECT * FROM (VALUES ('no_time'), ('no_session'), ('oversized'), ('credited')) t(outcome))
SELECT o.outcome, count(l.outcome) AS conversions, coalesce(sum(l.revenue), 0) AS revenue
FROM outcomes o LEFT JOIN labelled l USING (outcome) GROUP BY o.outcome"""


def _pack(limit_sessions: int, limit_conversions: int) -> str:
    return f"""
sizes AS (SELECT conversion_id, count(*) AS session_count FROM journeys GROUP BY 1),
ordered AS (
  SELECT session_count, row_number() OVER (ORDER BY session_count DESC, conversion_id) AS i
  FROM sizes WHERE session_count <= {limit_sessions}
),
pack(i, b, used, k) AS (
  SELECT i, 1, session_count, 1 FROM ordered WHERE i = 1
  UNION ALL
  SELECT o.i,
         CASE WHEN p.used + o.session_count > {limit_sessions} OR p.k >= {limit_conversions} THEN p.b + 1 ELSE p.b END,
         CASE WHEN p.used + o.session_count > {limit_sessions} OR p.k >= {limit_conversions}
              THEN o.session_count ELSE p.used + o.session_count END,
         CASE WHEN p.used + o.session_count > {limit_sessions} OR p.k >= {limit_conversions} THEN 1 ELSE p.k + 1 END
  FROM pack p JOIN ordered o ON o.i = p.i + 1
)"""


BATCH_STATS_SQL = "WITH RECURSIVE " + _J + "," + _pack(200, 100) + """
SELECT CAST(p.b AS INTEGER) AS batch_id, CAST(count(*) AS INTEGER) AS conversions,
       CAST(sum(o.session_count) AS INTEGER) AS sessions
FROM pack p JOIN ordered o USING (i) GROUP BY p.b ORDER BY p.b"""

RUN_SUMMARY_SQL = "WITH RECURSIVE " + _J + _native_cte(200) + "," + _pack(200, 100) + """,
report AS (""" + _report_select("sc.cost") + """
)
SELECT (SELECT count(*) FROM journeys) AS touchpoints,
       (SELECT count(DISTINCT conversion_id) FROM journeys) AS conversions,
       (SELECT count(DISTINCT conv_id) FROM conversions
        WHERE """ + _strip("conv_id") + """ NOT IN (SELECT conversion_id FROM journeys)) AS unmatched_conversions,
       (SELECT count(*) FROM sizes WHERE session_count > 200) AS excluded_journeys,
       (SELECT coalesce(max(b), 0) FROM pack) AS batches,
       (SELECT count(*) FROM credit) AS scored_rows,
       (SELECT count(*) FROM (SELECT conv_id, sum(ihc) AS s FROM credit GROUP BY 1)
        WHERE s < 0.99 OR s > 1.01) AS bad_sums,
       (SELECT count(*) FROM credit
        WHERE session_id NOT IN (SELECT session_id FROM session_sources WHERE session_id IS NOT NULL)) AS orphan_credit,
       (SELECT count(*) FROM report) AS report_rows"""

ATTRIBUTION_RANGED_RUN_SQL = (
    "WITH"
    + _journeys_cte(_range("2026-03-01", "2026-03-14"))
    + _native_cte(200)
    + ",\nreport AS ("
    + _report_select("sc.cost")
    + "\n)"
    + _RATIOS
)
