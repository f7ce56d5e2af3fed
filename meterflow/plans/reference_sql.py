"""Reference SQL for DuckDB, used to test the Spark jobs.

Each constant computes one job's result from the input tables registered as
views under their names, with the default lookback of 10 days. Proration is
done here by a different method than in the Spark jobs: every billing period
is expanded to single days, which are then counted per month.
"""

from __future__ import annotations

# White space trimmed from sheet text: Unicode White_Space plus the ASCII separators.
_WS = r"[\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}\p{Z}]"


def _trim(e: str) -> str:
    return f"regexp_replace({e}, '^{_WS}+|{_WS}+$', '', 'g')"


def _parse(e: str) -> str:
    iso = r"(\d{4})-(\d{2})-(\d{2})( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    us = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
    return (
        f"(CASE WHEN regexp_full_match({e}, '{iso}') THEN try_strptime(substr({e}, 1, 10), '%Y-%m-%d') "
        f"WHEN regexp_matches({e}, '{us}') THEN try_strptime(regexp_extract({e}, '{us}', 3) || '-' || "
        f"lpad(regexp_extract({e}, '{us}', 1), 2, '0') || '-' || lpad(regexp_extract({e}, '{us}', 2), 2, '0'), "
        f"'%Y-%m-%d') "
        f"WHEN regexp_full_match({e}, '\\d{{8}}') THEN try_strptime({e}, '%Y%m%d') END)::DATE"
    )


def _pad(e: str, width: str = "p.width") -> str:
    return f"('E' || lpad({e}, greatest({width}, length({e}))::INTEGER, '0'))"


LOOKBACK_DAYS = 10

SUBMISSION_CTES = f"""
subs_kept AS (
  SELECT s.row_no, s.utility, {_pad(_trim('s.account_raw'))} AS account, {_parse('s.day_raw')} AS day0,
         {_trim("translate(s.rfp_raw, '#,@/?:;', '       ')")} AS rfp0, {_trim('s.broker_raw')} AS broker0
  FROM submissions s LEFT JOIN utility_profiles p USING (utility)
  WHERE s.account_raw IS NOT NULL),
subs_all AS (
  SELECT row_no, utility, account,
         last_value(day0 IGNORE NULLS) OVER w AS day_submitted,
         last_value(rfp0 IGNORE NULLS) OVER w AS rfp_name,
         last_value(broker0 IGNORE NULLS) OVER w AS broker
  FROM subs_kept
  WINDOW w AS (PARTITION BY utility ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
subs_max AS (SELECT utility, max(day_submitted) AS max_day FROM subs_all GROUP BY utility),
subs AS (
  SELECT a.* FROM subs_all a JOIN subs_max m USING (utility)
  WHERE a.day_submitted >= m.max_day - {LOOKBACK_DAYS})"""

USAGE_CTES = f"""
file_order AS (
  SELECT r.utility, f.file_id, min(r.folder_rank) AS folder_rank, f.file_name,
         CASE WHEN regexp_full_match(substr(f.file_name, length(f.file_name) - 18, 8), '\\d{{8}}')
              THEN try_strptime(substr(f.file_name, length(f.file_name) - 18, 8), '%Y%m%d')::DATE END AS name_date
  FROM feed_files f JOIN feed_routes r ON r.folder = f.folder AND r.feed = '867'
  GROUP BY r.utility, f.file_id, f.file_name),
u_ranked AS (
  SELECT u.*, coalesce(u.projected_usage, u.total_usage) AS qty,
         row_number() OVER (PARTITION BY u.utility, u.account_raw, u.from_raw, u.to_raw,
                                         coalesce(u.projected_usage, u.total_usage)
                            ORDER BY o.folder_rank NULLS LAST, o.name_date NULLS LAST, o.file_name, u.row_no,
                                     u.file_id) AS rn
  FROM usage_raw u LEFT JOIN file_order o ON o.utility = u.utility AND o.file_id = u.file_id),
readings AS (
  SELECT u.utility, u.file_id, u.row_no, {_pad('u.account_raw')} AS account,
         {_parse('u.from_raw')} AS from_date, {_parse('u.to_raw')} AS to_date, u.qty,
         coalesce(u.ldc, CAST(p.ldc_code AS VARCHAR)) AS ldc, u.meter_no, p.end_offset,
         u.demand_kw, u.start_read, u.end_read, u.multiplier
  FROM u_ranked u LEFT JOIN utility_profiles p USING (utility)
  WHERE u.rn = 1)"""

JOIN_CTES = """
joined AS (
  SELECT r.utility, r.account, r.file_id, r.row_no, s.row_no AS sub_row_no, s.rfp_name, s.broker,
         r.from_date, r.to_date, r.qty, r.end_offset
  FROM readings r JOIN subs s ON s.utility = r.utility AND s.account = r.account
  WHERE s.rfp_name IS NOT NULL),
valid AS (
  SELECT *, (to_date - end_offset)::DATE AS end_date, (to_date - end_offset) - from_date + 1 AS period_days
  FROM joined
  WHERE from_date IS NOT NULL AND to_date IS NOT NULL AND to_date - end_offset >= from_date),
days AS (
  SELECT v.*, unnest(generate_series(v.from_date::TIMESTAMP, v.end_date::TIMESTAMP, INTERVAL 1 DAY))::DATE AS d
  FROM valid v),
slices AS (
  SELECT utility, account, file_id, row_no, sub_row_no, rfp_name, last_day(d) AS month_end,
         count(*) AS attr_days, any_value(qty) / any_value(period_days) * count(*) AS prorated_use
  FROM days GROUP BY utility, account, file_id, row_no, sub_row_no, rfp_name, last_day(d)),
monthly AS (
  SELECT utility, account, month_end, min(rfp_name) AS rfp_name, sum(attr_days)::BIGINT AS attr_days_sum,
         coalesce(sum(prorated_use), 0.0) AS prorated_use
  FROM slices GROUP BY utility, account, month_end),
complete AS (
  SELECT rfp_name, utility, account, month_end, attr_days_sum, day(month_end)::INTEGER AS month_days, prorated_use
  FROM monthly WHERE attr_days_sum = day(month_end)),
cal AS (
  SELECT utility, account, month(month_end)::INTEGER AS month_no, min(rfp_name) AS rfp_name,
         sum(prorated_use) / sum(attr_days_sum)
           * [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][month(month_end)] AS use
  FROM monthly GROUP BY utility, account, month(month_end))"""

STATUS_CTES = f"""
usage_accounts AS (
  SELECT DISTINCT u.utility, {_pad('u.account_raw')} AS account
  FROM usage_raw u LEFT JOIN utility_profiles p USING (utility) WHERE u.account_raw IS NOT NULL),
first_sub AS (
  SELECT utility, account, rfp_name FROM (
    SELECT utility, account, rfp_name, row_number() OVER (PARTITION BY utility, account ORDER BY row_no) AS rn
    FROM subs) WHERE rn = 1),
status AS (
  SELECT f.utility, f.account, f.rfp_name,
         CASE WHEN a.account IS NOT NULL THEN 'Back' ELSE 'Not Back' END AS status
  FROM first_sub f LEFT JOIN usage_accounts a ON a.utility = f.utility AND a.account = f.account),
rfps AS (SELECT utility, rfp_name, min(row_no) AS first_row_no FROM subs WHERE rfp_name IS NOT NULL
         GROUP BY utility, rfp_name),
missing AS (
  SELECT r.utility, r.rfp_name,
         (SELECT count(*) FROM status s WHERE s.utility = r.utility AND s.rfp_name = r.rfp_name
            AND s.status = 'Not Back')::BIGINT AS missing
  FROM rfps r)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


PREPARE_SUBMISSIONS_SQL = _with(SUBMISSION_CTES) + """
SELECT row_no, utility, account, day_submitted, rfp_name, broker FROM subs"""

LOAD_SUBMISSIONS_SQL = _with(SUBMISSION_CTES) + """
SELECT row_no, utility, account, day_submitted, rfp_name, broker FROM subs_all"""

DISTINCT_RFPS_SQL = _with(SUBMISSION_CTES) + """
SELECT utility, rfp_name, min(row_no) AS first_row_no FROM subs WHERE rfp_name IS NOT NULL GROUP BY ALL"""

PREPARE_USAGE_SQL = _with(USAGE_CTES) + """
SELECT utility, file_id, row_no, account, from_date, to_date, qty, ldc, meter_no FROM readings"""

USAGE_FOR_SUBMISSIONS_SQL = _with(SUBMISSION_CTES, USAGE_CTES, JOIN_CTES) + """
SELECT utility, account, file_id, row_no, sub_row_no, rfp_name, broker, from_date, to_date, qty FROM joined"""

MONTHLY_USAGE_SQL = _with(SUBMISSION_CTES, USAGE_CTES, JOIN_CTES) + """
SELECT utility, account, month_end, rfp_name, attr_days_sum, prorated_use FROM monthly"""

COMPLETE_MONTHS_SQL = _with(SUBMISSION_CTES, USAGE_CTES, JOIN_CTES) + """
SELECT * FROM complete"""

CALENDAR_PROFILE_SQL = _with(SUBMISSION_CTES, USAGE_CTES, JOIN_CTES) + """
SELECT utility, account, month_no, rfp_name, use FROM cal"""

RFP_MONTHLY_TOTALS_SQL = _with(SUBMISSION_CTES, USAGE_CTES, JOIN_CTES) + """
SELECT utility, rfp_name, month_end, sum(prorated_use) AS prorated_use, count(*)::BIGINT AS attr_count,
       count(*)::BIGINT AS acct_count
FROM complete GROUP BY ALL"""

ACCOUNT_STATUS_SQL = _with(SUBMISSION_CTES, STATUS_CTES) + """
SELECT utility, account, rfp_name, status FROM status"""

MISSING_ACCOUNT_COUNT_SQL = _with(SUBMISSION_CTES, STATUS_CTES) + """
SELECT utility, rfp_name, missing FROM missing"""

SHARED_ACCOUNTS_SQL = _with(SUBMISSION_CTES) + """
SELECT utility, account, count(DISTINCT rfp_name)::BIGINT AS deals, arg_min(rfp_name, row_no) AS status_rfp,
       min(rfp_name) AS usage_rfp
FROM subs WHERE rfp_name IS NOT NULL GROUP BY ALL HAVING count(DISTINCT rfp_name) >= 2"""

VALID_PERIODS_SQL = _with(USAGE_CTES) + """
SELECT utility, file_id, row_no, account, from_date, (to_date - end_offset)::DATE AS end_date,
       ((to_date - end_offset) - from_date + 1)::INTEGER AS period_days, qty
FROM readings WHERE from_date IS NOT NULL AND to_date IS NOT NULL AND to_date - end_offset >= from_date"""

NORMALIZE_ACCOUNT_SQL = f"""
SELECT DISTINCT u.utility, u.account_raw, {_pad('u.account_raw')} AS account
FROM usage_raw u LEFT JOIN utility_profiles p USING (utility) WHERE u.account_raw IS NOT NULL"""

SANITIZE_RFP_NAME_SQL = """
SELECT DISTINCT rfp_raw, translate(rfp_raw, '#,@/?:;', '       ') AS cleaned FROM submissions
WHERE rfp_raw IS NOT NULL"""

STRIP_TEXT_SQL = f"""
SELECT DISTINCT account_raw, {_trim('account_raw')} AS trimmed FROM submissions WHERE account_raw IS NOT NULL"""

PARSE_DATE_SQL = f"""
SELECT DISTINCT from_raw, {_parse('from_raw')} AS day FROM usage_raw WHERE from_raw IS NOT NULL"""

REDELIVERY_SUMMARY_SQL = """
WITH g AS (
  SELECT utility, count(*) AS n FROM usage_raw
  GROUP BY utility, account_raw, from_raw, to_raw, coalesce(projected_usage, total_usage))
SELECT utility, sum(n)::BIGINT AS raw_rows, count(*)::BIGINT AS distinct_readings,
       (sum(n) - count(*))::BIGINT AS repeated_rows, count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_groups
FROM g GROUP BY utility"""

QUARANTINE_BAD_FILES_SQL = """
SELECT DISTINCT r.utility, r.feed, f.file_id, f.file_name,
       CASE WHEN len(f.sheets) = 0 THEN 'unreadable' ELSE 'missing_sheet' END AS problem
FROM feed_files f JOIN feed_routes r ON r.folder = f.folder
WHERE length(f.file_name) = r.prefix_len + 19 AND f.file_name LIKE '%.xlsx'
  AND NOT list_contains(f.sheets, CASE r.feed WHEN '867' THEN 'HU867_Export' ELSE 'R814_Export' END)"""

LATEST_FILE_SQL = """
SELECT utility, file_name, modification_time FROM (
  SELECT utility, file_name, modification_time,
         row_number() OVER (PARTITION BY utility ORDER BY modification_time DESC, file_name) AS rn
  FROM (SELECT DISTINCT utility, file_name, modification_time FROM cap_snapshots)) WHERE rn = 1"""

USAGE_QUALITY_REPORT_SQL = f"""
WITH rows AS (
  SELECT DISTINCT ON (u.utility, u.file_id, u.row_no) u.utility, u.account_raw,
         {_parse('u.from_raw')} AS from_date, {_parse('u.to_raw')} AS to_date,
         coalesce(u.projected_usage, u.total_usage) AS qty, p.end_offset
  FROM usage_raw u LEFT JOIN utility_profiles p USING (utility)),
flagged AS (
  SELECT *, CASE WHEN account_raw IS NULL THEN 'no_account'
                 WHEN from_date IS NULL OR to_date IS NULL THEN 'bad_date'
                 WHEN to_date - end_offset < from_date THEN 'empty_period' END AS problem
  FROM rows)
SELECT utility, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE problem = 'no_account')::BIGINT AS no_account,
       count(*) FILTER (WHERE problem = 'bad_date')::BIGINT AS bad_date,
       count(*) FILTER (WHERE problem = 'empty_period')::BIGINT AS empty_period,
       count(*) FILTER (WHERE qty IS NULL)::BIGINT AS null_qty,
       count(*) FILTER (WHERE qty < 0)::BIGINT AS negative_qty,
       count(*) FILTER (WHERE qty = 0)::BIGINT AS zero_qty
FROM flagged GROUP BY utility"""


RESPONSE_CTES = f"""
resp_order AS (
  SELECT r.utility, f.file_id, min(r.folder_rank) AS folder_rank, f.file_name,
         CASE WHEN regexp_full_match(substr(f.file_name, length(f.file_name) - 18, 8), '\\d{{8}}')
              THEN try_strptime(substr(f.file_name, length(f.file_name) - 18, 8), '%Y%m%d')::DATE END AS name_date
  FROM feed_files f JOIN feed_routes r ON r.folder = f.folder AND r.feed = '814'
  GROUP BY r.utility, f.file_id, f.file_name),
resp AS (
  SELECT x.utility, x.file_id, x.row_no, {_pad('x.account_raw')} AS account, x.description, x.reason
  FROM responses x LEFT JOIN utility_profiles p USING (utility)),
first_resp AS (
  SELECT utility, account, file_id, row_no, description, reason FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.utility, r.account
                                   ORDER BY o.folder_rank NULLS LAST, o.name_date NULLS LAST, o.file_name,
                                            r.row_no, r.file_id) AS rn
    FROM resp r LEFT JOIN resp_order o ON o.utility = r.utility AND o.file_id = r.file_id
    WHERE r.account IS NOT NULL) WHERE rn = 1)"""

RUN_DATE_CTES = """
run_date AS (SELECT max(max_day) AS as_of FROM subs_max),
quarter AS (SELECT 'Q' || quarter(as_of) || '_' || lpad(year(as_of)::VARCHAR, 4, '0') AS q FROM run_date)"""

DECISION_CTES = """
decisions AS (
  SELECT m.utility, m.rfp_name, (SELECT q FROM quarter) AS quarter, m.missing,
         CASE WHEN NOT EXISTS (SELECT 1 FROM joined j WHERE j.utility = m.utility AND j.rfp_name = m.rfp_name)
                THEN 'not_back'
              WHEN EXISTS (SELECT 1 FROM report_ledger l WHERE l.utility = m.utility AND l.rfp_name = m.rfp_name
                             AND l.quarter = (SELECT q FROM quarter) AND (l.missing = 0 OR l.missing = m.missing))
                THEN 'exists'
              ELSE 'write' END AS decision
  FROM missing m)"""

WINDOW_CTES = f"""
pull_window AS (
  SELECT utility, unnest(generate_series((max_day - {LOOKBACK_DAYS})::TIMESTAMP,
                                        ((SELECT as_of FROM run_date) + 1)::TIMESTAMP, INTERVAL 1 DAY))::DATE
         AS day
  FROM subs_max WHERE max_day IS NOT NULL),
matched AS (
  SELECT r.utility, r.feed, r.folder_rank, f.file_id, f.file_name, f.sheets,
         CASE WHEN regexp_full_match(substr(f.file_name, length(f.file_name) - 18, 8), '\\d{{8}}')
              THEN try_strptime(substr(f.file_name, length(f.file_name) - 18, 8), '%Y%m%d')::DATE END AS name_date,
         list_contains(f.sheets, CASE r.feed WHEN '867' THEN 'HU867_Export' ELSE 'R814_Export' END) AS readable
  FROM feed_files f JOIN feed_routes r ON r.folder = f.folder
  WHERE length(f.file_name) = r.prefix_len + 19 AND f.file_name LIKE '%.xlsx'),
discovered AS (
  SELECT m.utility, m.feed, m.file_id, any_value(m.file_name) AS file_name, min(m.folder_rank) AS folder_rank,
         any_value(m.name_date) AS name_date, any_value(m.readable) AS readable
  FROM matched m JOIN pull_window w ON w.utility = m.utility AND w.day = m.name_date
  GROUP BY m.utility, m.feed, m.file_id)"""

DEDUPE_USAGE_SQL = _with(USAGE_CTES.replace(
    "AS rn\n  FROM usage_raw u",
    "AS rn,\n         count(*) OVER (PARTITION BY u.utility, u.account_raw, u.from_raw, u.to_raw,"
    " coalesce(u.projected_usage, u.total_usage)) AS copies\n  FROM usage_raw u")) + """
SELECT utility, file_id, row_no, account_raw, from_raw, to_raw, qty, copies::BIGINT AS copies FROM u_ranked
WHERE rn = 1"""

FIRST_PER_KEY_SQL = _with(RESPONSE_CTES) + """
SELECT utility, account, file_id, row_no, description, reason FROM first_resp"""

PREPARE_RESPONSES_SQL = _with(RESPONSE_CTES) + """
SELECT utility, file_id, row_no, account, description, reason FROM resp"""

ATTACH_RESPONSES_SQL = _with(SUBMISSION_CTES, STATUS_CTES, RESPONSE_CTES) + """
SELECT s.utility, s.account, s.rfp_name, s.status, f.description, f.reason
FROM status s LEFT JOIN first_resp f ON f.utility = s.utility AND f.account = s.account"""

CALENDAR_PIVOT_SQL = _with(SUBMISSION_CTES, USAGE_CTES, JOIN_CTES) + """
SELECT utility, account, min(rfp_name) AS rfp_name,
""" + ",\n".join(f"       max(use) FILTER (WHERE month_no = {i}) AS m{i:02d}" for i in range(1, 13)) + """
FROM cal GROUP BY utility, account"""

ANNUAL_USAGE_PER_RFP_SQL = _with(SUBMISSION_CTES, USAGE_CTES, JOIN_CTES) + """
, acct AS (SELECT utility, account, min(rfp_name) AS rfp_name, sum(use) AS annual, 12 - count(*) AS empty
           FROM cal GROUP BY utility, account)
SELECT utility, rfp_name, count(*)::BIGINT AS accounts, sum(annual) AS annual_use, sum(empty)::BIGINT AS empty_cells
FROM acct GROUP BY utility, rfp_name"""

PEAK_MONTH_PER_ACCOUNT_SQL = _with(SUBMISSION_CTES, USAGE_CTES, JOIN_CTES) + """
SELECT utility, account, arg_max(month_no, use * 100 - month_no / 100.0)::INTEGER AS peak_month, max(use) AS peak_use,
       count(*)::BIGINT AS months
FROM (SELECT utility, account, month_no, use,
             row_number() OVER (PARTITION BY utility, account ORDER BY use DESC, month_no) AS rn FROM cal)
GROUP BY utility, account"""

ACCOUNT_MONTH_COVERAGE_SQL = _with(SUBMISSION_CTES, USAGE_CTES, JOIN_CTES) + """
SELECT utility, account, min(month_end) AS first_month, max(month_end) AS last_month, count(*)::BIGINT AS months,
       count(*) FILTER (WHERE attr_days_sum = day(month_end))::BIGINT AS complete
FROM monthly GROUP BY utility, account"""

DROP_EMPTY_MONTHS_SQL = _with(SUBMISSION_CTES, USAGE_CTES, JOIN_CTES) + """
SELECT utility, rfp_name, list_sort(list_distinct(list(month_end))) AS months FROM monthly GROUP BY ALL"""

REPORT_DECISIONS_SQL = _with(SUBMISSION_CTES, USAGE_CTES, JOIN_CTES, STATUS_CTES, RUN_DATE_CTES,
                             DECISION_CTES) + """
SELECT utility, rfp_name, quarter, missing, decision FROM decisions"""

REPORT_NAME_SQL = _with(SUBMISSION_CTES, STATUS_CTES, RUN_DATE_CTES) + """
SELECT m.utility, m.rfp_name, m.missing, p.output_root || '/' || (SELECT q FROM quarter) AS folder,
       CASE WHEN m.missing = 0 THEN m.rfp_name || '.xlsx'
            ELSE m.rfp_name || ' - (' || m.missing || ').xlsx' END AS file_name
FROM missing m LEFT JOIN utility_profiles p USING (utility)"""

RFP_STATUS_SUMMARY_SQL = _with(SUBMISSION_CTES, USAGE_CTES, JOIN_CTES, STATUS_CTES, RUN_DATE_CTES,
                               DECISION_CTES) + """
SELECT d.utility, d.rfp_name,
       (SELECT count(*) FROM status s WHERE s.utility = d.utility AND s.rfp_name = d.rfp_name)::BIGINT AS accounts,
       (SELECT count(*) FROM status s WHERE s.utility = d.utility AND s.rfp_name = d.rfp_name
          AND s.status = 'Back')::BIGINT AS back,
       (SELECT count(*) FROM status s WHERE s.utility = d.utility AND s.rfp_name = d.rfp_name
          AND s.status = 'Not Back')::BIGINT AS not_back,
       (SELECT count(*) FROM joined j WHERE j.utility = d.utility AND j.rfp_name = d.rfp_name)::BIGINT AS readings,
       (SELECT count(*) FROM complete c WHERE c.utility = d.utility AND c.rfp_name = d.rfp_name)::BIGINT
         AS complete_months,
       d.missing, d.decision
FROM decisions d"""

COUNT_ONCE_MONTHLY_USAGE_SQL = _with(SUBMISSION_CTES) + f""",
padded AS (
  SELECT DISTINCT u.utility, {_pad('u.account_raw')} AS account, u.from_raw, u.to_raw,
         coalesce(u.projected_usage, u.total_usage) AS qty
  FROM usage_raw u LEFT JOIN utility_profiles p USING (utility)),
deals AS (SELECT DISTINCT utility, account, rfp_name FROM subs WHERE rfp_name IS NOT NULL),
r AS (
  SELECT d.utility, d.account, d.rfp_name, {_parse('x.from_raw')} AS from_date, {_parse('x.to_raw')} AS to_date,
         x.qty, p.end_offset, x.from_raw, x.to_raw
  FROM padded x JOIN deals d ON d.utility = x.utility AND d.account = x.account
  LEFT JOIN utility_profiles p ON p.utility = x.utility),
v AS (SELECT *, (to_date - end_offset)::DATE AS end_date FROM r
      WHERE from_date IS NOT NULL AND to_date IS NOT NULL AND to_date - end_offset >= from_date),
dd AS (SELECT v.*, unnest(generate_series(from_date::TIMESTAMP, end_date::TIMESTAMP, INTERVAL 1 DAY))::DATE AS d
       FROM v),
sl AS (SELECT utility, rfp_name, account, from_raw, to_raw, qty, last_day(d) AS month_end, count(*) AS attr_days,
              any_value(qty) / any_value(end_date - from_date + 1) * count(*) AS prorated_use
       FROM dd GROUP BY utility, rfp_name, account, from_raw, to_raw, qty, last_day(d))
SELECT utility, rfp_name, account, month_end, sum(attr_days)::BIGINT AS attr_days_sum,
       coalesce(sum(prorated_use), 0.0) AS prorated_use
FROM sl GROUP BY utility, rfp_name, account, month_end"""

PULL_DATES_SQL = _with(SUBMISSION_CTES, RUN_DATE_CTES, WINDOW_CTES) + """
SELECT utility, day, strftime(day, '%Y%m%d') AS date_key FROM pull_window"""

DISCOVER_FILES_SQL = _with(SUBMISSION_CTES, RUN_DATE_CTES, WINDOW_CTES) + """
SELECT utility, feed, file_id, file_name, folder_rank, name_date, readable FROM discovered"""

UNION_FILE_LISTS_SQL = _with(SUBMISSION_CTES, RUN_DATE_CTES, WINDOW_CTES) + """
SELECT utility, feed, file_id, folder_rank, name_date, file_name,
       row_number() OVER (PARTITION BY utility, feed ORDER BY folder_rank, name_date, file_name, file_id)::INTEGER
         AS file_seq
FROM discovered"""

OPTIONAL_FEED_SQL = _with(SUBMISSION_CTES, RUN_DATE_CTES, WINDOW_CTES) + """
, grid AS (SELECT utility, unnest(['867', '814']) AS feed FROM utility_profiles)
SELECT g.utility, g.feed,
       (SELECT count(*) FROM discovered d WHERE d.utility = g.utility AND d.feed = g.feed)::BIGINT AS files_found,
       (SELECT count(*) FROM discovered d WHERE d.utility = g.utility AND d.feed = g.feed AND d.readable)::BIGINT
         AS files_readable,
       CASE g.feed
         WHEN '867' THEN (SELECT count(*) FROM usage_raw u WHERE u.utility = g.utility AND u.file_id IN
                          (SELECT file_id FROM discovered d WHERE d.utility = g.utility AND d.feed = '867'
                             AND d.readable))
         ELSE (SELECT count(*) FROM responses u WHERE u.utility = g.utility AND u.file_id IN
               (SELECT file_id FROM discovered d WHERE d.utility = g.utility AND d.feed = '814' AND d.readable))
       END::BIGINT AS rows
FROM grid g"""

UNION_FEEDS_SQL = _with(SUBMISSION_CTES, RUN_DATE_CTES, WINDOW_CTES) + """
SELECT u.utility, u.file_id, u.row_no, u.account_raw, u.from_raw, u.to_raw, u.projected_usage, u.total_usage,
       u.ldc, u.acct_no
FROM usage_raw u
WHERE EXISTS (SELECT 1 FROM discovered d WHERE d.utility = u.utility AND d.file_id = u.file_id AND d.feed = '867'
              AND d.readable)"""

FEED_HEALTH_SQL = """
WITH matched AS (
  SELECT DISTINCT r.utility, r.feed, f.file_id,
         try_strptime(substr(f.file_name, length(f.file_name) - 18, 8), '%Y%m%d')::DATE AS name_date,
         list_contains(f.sheets, CASE r.feed WHEN '867' THEN 'HU867_Export' ELSE 'R814_Export' END) AS readable
  FROM feed_files f JOIN feed_routes r ON r.folder = f.folder
  WHERE length(f.file_name) = r.prefix_len + 19 AND f.file_name LIKE '%.xlsx'
    AND regexp_full_match(substr(f.file_name, length(f.file_name) - 18, 8), '\\d{8}')),
counts AS (
  SELECT utility, '867' AS feed, file_id, count(*) AS n FROM usage_raw GROUP BY ALL
  UNION ALL SELECT utility, '814', file_id, count(*) FROM responses GROUP BY ALL)
SELECT m.utility, m.feed, m.name_date, count(DISTINCT m.file_id)::BIGINT AS files,
       count(DISTINCT m.file_id) FILTER (WHERE m.readable)::BIGINT AS readable_files,
       coalesce(sum(c.n) FILTER (WHERE m.readable), 0)::BIGINT AS rows
FROM matched m LEFT JOIN counts c ON c.utility = m.utility AND c.feed = m.feed AND c.file_id = m.file_id
WHERE m.name_date IS NOT NULL
GROUP BY m.utility, m.feed, m.name_date"""

METER_CTES = """
metered AS (
  SELECT utility, account, meter_no, file_id, row_no, from_date, (to_date - end_offset)::DATE AS end_date
  FROM readings
  WHERE from_date IS NOT NULL AND to_date IS NOT NULL AND to_date - end_offset >= from_date
    AND account IS NOT NULL AND meter_no IS NOT NULL)"""

PERIOD_OVERLAPS_SQL = _with(USAGE_CTES, METER_CTES) + """
SELECT a.utility, a.account, a.meter_no, a.file_id AS file_id_a, a.row_no AS row_no_a, b.file_id AS file_id_b,
       b.row_no AS row_no_b, (least(a.end_date, b.end_date) - greatest(a.from_date, b.from_date) + 1)::INTEGER
         AS overlap_days
FROM metered a JOIN metered b ON a.utility = b.utility AND a.account = b.account AND a.meter_no = b.meter_no
  AND (a.file_id, a.row_no) < (b.file_id, b.row_no)
  AND greatest(a.from_date, b.from_date) <= least(a.end_date, b.end_date)"""

COVERAGE_GAPS_SQL = _with(USAGE_CTES, METER_CTES) + """
, days AS (SELECT DISTINCT utility, account, meter_no,
                  unnest(generate_series(from_date::TIMESTAMP, end_date::TIMESTAMP, INTERVAL 1 DAY))::DATE AS d
           FROM metered),
bounds AS (SELECT utility, account, meter_no, min(d) AS lo, max(d) AS hi FROM days GROUP BY ALL),
allday AS (SELECT utility, account, meter_no,
                  unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY))::DATE AS d FROM bounds),
missing_days AS (SELECT a.* FROM allday a ANTI JOIN days x USING (utility, account, meter_no, d)),
runs AS (SELECT *, d - row_number() OVER (PARTITION BY utility, account, meter_no ORDER BY d)::INTEGER AS grp
         FROM missing_days)
SELECT utility, account, meter_no, min(d) AS gap_start, max(d) AS gap_end, count(*)::INTEGER AS gap_days
FROM runs GROUP BY utility, account, meter_no, grp"""

BROKER_ACTIVITY_SQL = _with(SUBMISSION_CTES) + """
SELECT utility, broker, count(DISTINCT rfp_name)::BIGINT AS deals, count(DISTINCT account)::BIGINT AS accounts,
       count(*)::BIGINT AS rows
FROM subs_all GROUP BY utility, broker"""

RESPONSE_REASON_COUNTS_SQL = f"""
WITH rows AS (
  SELECT DISTINCT ON (x.utility, x.file_id, x.row_no) x.utility, {_pad('x.account_raw')} AS account,
         lower({_trim('x.description')}) AS answer, x.reason
  FROM responses x LEFT JOIN utility_profiles p USING (utility))
SELECT utility, answer, reason, count(*)::BIGINT AS responses, count(DISTINCT account)::BIGINT AS accounts
FROM rows GROUP BY utility, answer, reason"""

HARMONIZE_USAGE_SQL = """
SELECT u.utility, u.file_id, u.row_no, coalesce(u.projected_usage, u.total_usage) AS qty,
       coalesce(u.ldc, CAST(p.ldc_code AS VARCHAR)) AS ldc
FROM usage_raw u LEFT JOIN utility_profiles p USING (utility)"""

DAILY_RATE_SQL = _with(USAGE_CTES) + """
SELECT utility, file_id, row_no, (to_date - end_offset)::DATE AS end_date,
       ((to_date - end_offset) - from_date + 1)::INTEGER AS period_days,
       qty / ((to_date - end_offset) - from_date + 1) AS daily_use
FROM readings WHERE from_date IS NOT NULL AND to_date IS NOT NULL AND to_date - end_offset >= from_date"""

PRORATE_USAGE_SQL = _with(USAGE_CTES) + """
, v AS (SELECT *, (to_date - end_offset)::DATE AS end_date FROM readings
        WHERE from_date IS NOT NULL AND to_date IS NOT NULL AND to_date - end_offset >= from_date),
dd AS (SELECT v.*, unnest(generate_series(from_date::TIMESTAMP, end_date::TIMESTAMP, INTERVAL 1 DAY))::DATE AS d
       FROM v)
SELECT utility, file_id, row_no, account, last_day(d) AS month_end, count(*)::INTEGER AS attr_days,
       any_value(qty) / any_value(end_date - from_date + 1) * count(*) AS prorated_use
FROM dd GROUP BY utility, file_id, row_no, account, last_day(d)"""

LATEST_SUBMISSION_DAY_SQL = _with(SUBMISSION_CTES) + """
SELECT utility, max_day FROM subs_max"""

FORWARD_FILL_SQL = """
SELECT row_no, utility, account_raw,
       last_value(day_raw IGNORE NULLS) OVER w AS day_raw,
       last_value(rfp_raw IGNORE NULLS) OVER w AS rfp_raw,
       last_value(broker_raw IGNORE NULLS) OVER w AS broker_raw
FROM submissions WHERE account_raw IS NOT NULL
WINDOW w AS (PARTITION BY utility ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

LOOKBACK_FILTER_SQL = _with(SUBMISSION_CTES) + """
SELECT row_no, utility, day_submitted FROM subs"""

READ_LATEST_SNAPSHOT_SQL = f"""
WITH files AS (SELECT DISTINCT utility, file_name, modification_time FROM cap_snapshots),
chosen AS (SELECT utility, file_name, modification_time FROM (
  SELECT *, row_number() OVER (PARTITION BY utility ORDER BY modification_time DESC, file_name) AS rn FROM files)
  WHERE rn = 1)
SELECT c.utility, c.file_name, c.row_idx, c.account_raw, strftime({_parse('c.date_raw')}, '%Y%m%d') AS date_key,
       c.cap_tag, c.trans_tag
FROM cap_snapshots c JOIN chosen USING (utility, file_name, modification_time)"""

UTILITY_PROFILE_LOOKUP_SQL = """
SELECT u.utility, p.width, p.ldc_code, p.end_offset FROM (
  SELECT utility FROM submissions UNION SELECT utility FROM usage_raw UNION SELECT utility FROM responses) u
LEFT JOIN utility_profiles p USING (utility)"""


VALID_READINGS = """
valid_readings AS (
  SELECT *, (to_date - end_offset)::DATE AS end_date FROM readings
  WHERE from_date IS NOT NULL AND to_date IS NOT NULL AND to_date - end_offset >= from_date)"""

MONTHLY_PEAK_DEMAND_SQL = _with(SUBMISSION_CTES, USAGE_CTES, VALID_READINGS) + """
, submitted AS (SELECT DISTINCT utility, account FROM subs WHERE rfp_name IS NOT NULL),
dd AS (
  SELECT v.utility, v.account, v.file_id, v.row_no, v.demand_kw,
         unnest(generate_series(v.from_date::TIMESTAMP, v.end_date::TIMESTAMP, INTERVAL 1 DAY))::DATE AS d
  FROM valid_readings v SEMI JOIN submitted s USING (utility, account)),
m AS (SELECT DISTINCT utility, account, file_id, row_no, demand_kw, last_day(d) AS month_end FROM dd)
SELECT utility, account, month_end, max(demand_kw) AS peak_kw, count(*)::BIGINT AS readings
FROM m GROUP BY utility, account, month_end"""

REGISTER_READ_CHECK_SQL = _with(USAGE_CTES, VALID_READINGS) + """
SELECT utility, file_id, row_no, account, meter_no, from_date, end_date, qty, register_use,
       register_use - qty AS difference
FROM (SELECT *, round((((end_read - start_read) % 100000.0::DOUBLE + 100000.0::DOUBLE) % 100000.0::DOUBLE)
                        * multiplier, 6) AS register_use
      FROM valid_readings
      WHERE start_read IS NOT NULL AND end_read IS NOT NULL AND multiplier IS NOT NULL AND qty IS NOT NULL)
WHERE round(abs(register_use - qty), 6) > round(greatest(0.5, abs(qty) * 0.05::DOUBLE), 6)"""

PARSED_DAYS = f"""
parsed AS (
  SELECT DISTINCT day FROM (SELECT {_parse('from_raw')} AS day FROM usage_raw WHERE from_raw IS NOT NULL)
  WHERE day IS NOT NULL)"""

DATE_KEY_SQL = _with(PARSED_DAYS) + """
SELECT day, strftime(day, '%Y%m%d') AS date_key FROM parsed"""

MONTH_END_SQL = _with(PARSED_DAYS) + """
SELECT day, last_day(day) AS month_end FROM parsed"""

PREVIOUS_MONTH_END_SQL = _with(PARSED_DAYS) + """
SELECT day, (date_trunc('month', day) - INTERVAL 1 DAY)::DATE AS prev_month_end FROM parsed"""

QUARTER_LABEL_SQL = """
SELECT DISTINCT written_at::DATE AS day, 'Q' || quarter(written_at) || '_' || lpad(year(written_at)::VARCHAR, 4, '0')
  AS quarter
FROM report_ledger WHERE written_at IS NOT NULL"""

# Every valid reading's period expanded to single days; months are counted from the days.
READING_DAYS = """
reading_days AS (
  SELECT utility, file_id, row_no,
         unnest(generate_series(from_date::TIMESTAMP, end_date::TIMESTAMP, INTERVAL 1 DAY))::DATE AS d
  FROM valid_readings)"""

EXPAND_MONTHS_SQL = _with(USAGE_CTES, VALID_READINGS, READING_DAYS) + """
SELECT DISTINCT utility, file_id, row_no, last_day(d) AS month_end FROM reading_days"""

OVERLAP_DAYS_SQL = _with(USAGE_CTES, VALID_READINGS, READING_DAYS) + """
SELECT utility, file_id, row_no, last_day(d) AS month_end, count(*)::INTEGER AS overlap_days
FROM reading_days GROUP BY utility, file_id, row_no, last_day(d)"""

DAYS_IN_MONTH_SQL = _with(USAGE_CTES, VALID_READINGS, READING_DAYS) + """
SELECT DISTINCT last_day(d) AS month_end, day(last_day(d))::INTEGER AS month_days FROM reading_days"""

NOMINAL_MONTH_DAYS_SQL = _with(USAGE_CTES, VALID_READINGS, READING_DAYS) + """
SELECT month_end, month(month_end)::INTEGER AS month_no,
       [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][month(month_end)]::INTEGER AS nominal_days
FROM (SELECT DISTINCT last_day(d) AS month_end FROM reading_days)"""

TOP_ACCOUNTS_BY_USAGE_SQL = _with(SUBMISSION_CTES, USAGE_CTES, JOIN_CTES) + """
, acct AS (SELECT utility, account, min(rfp_name) AS rfp_name, sum(use) AS annual_use FROM cal GROUP BY utility, account),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY utility ORDER BY annual_use DESC NULLS LAST, account) AS rank FROM acct)
SELECT utility, rank::INTEGER AS rank, account, rfp_name, annual_use FROM ranked WHERE rank <= 10"""

DROP_NULL_KEYS_SQL = """
SELECT row_no, utility, account_raw, day_raw, rfp_raw, broker_raw FROM submissions WHERE account_raw IS NOT NULL"""

PROJECT_COLUMNS_SQL = """
SELECT row_no, utility, account_raw, day_raw, rfp_raw AS rfp_name, broker_raw AS broker FROM submissions"""

FEED_LATENCY_SQL = _with(USAGE_CTES) + """
, lat AS (
  SELECT r.utility, date_diff('day', r.to_date, o.name_date) AS latency_days
  FROM readings r JOIN file_order o ON o.utility = r.utility AND o.file_id = r.file_id
  WHERE r.to_date IS NOT NULL AND o.name_date IS NOT NULL)
SELECT utility, latency_days::INTEGER AS latency_days, count(*)::BIGINT AS readings,
       count(*) / sum(count(*)) OVER (PARTITION BY utility) AS share
FROM lat GROUP BY utility, latency_days"""

FORWARD_FILL_DATES_SQL = _with(SUBMISSION_CTES) + """
SELECT row_no, utility, day_submitted FROM subs_all"""

LATEST_SNAPSHOT_CTES = f"""
snap_files AS (SELECT DISTINCT utility, file_name, modification_time FROM cap_snapshots),
snap_chosen AS (SELECT utility, file_name, modification_time FROM (
  SELECT *, row_number() OVER (PARTITION BY utility ORDER BY modification_time DESC, file_name) AS rn
  FROM snap_files) WHERE rn = 1),
snap_rows AS (
  SELECT c.utility, c.row_idx, c.account_raw, strftime({_parse('c.date_raw')}, '%Y%m%d') AS date_key,
         c.cap_tag, c.trans_tag
  FROM cap_snapshots c JOIN snap_chosen USING (utility, file_name, modification_time)),
tagged AS (
  SELECT utility, account, cap_tag, trans_tag, date_key FROM (
    SELECT *, row_number() OVER (PARTITION BY utility, account ORDER BY row_idx NULLS FIRST, cap_tag NULLS FIRST,
                                 trans_tag NULLS FIRST, date_key NULLS FIRST) AS rn
    FROM (SELECT s.*, {_pad('s.account_raw')} AS account FROM snap_rows s LEFT JOIN utility_profiles p USING (utility))
    WHERE account IS NOT NULL)
  WHERE rn = 1)"""

CAP_TAGS_FOR_SUBMISSIONS_SQL = _with(SUBMISSION_CTES, STATUS_CTES, LATEST_SNAPSHOT_CTES) + """
SELECT s.utility, s.account, s.rfp_name, t.cap_tag, t.trans_tag, t.date_key
FROM status s LEFT JOIN tagged t ON t.utility = s.utility AND t.account = s.account"""

DEAL_LOAD_FACTOR_SQL = _with(SUBMISSION_CTES, USAGE_CTES, JOIN_CTES, VALID_READINGS) + """
, submitted AS (SELECT DISTINCT utility, account FROM subs WHERE rfp_name IS NOT NULL),
dd AS (
  SELECT v.utility, v.account, v.file_id, v.row_no, v.demand_kw,
         unnest(generate_series(v.from_date::TIMESTAMP, v.end_date::TIMESTAMP, INTERVAL 1 DAY))::DATE AS d
  FROM valid_readings v SEMI JOIN submitted s USING (utility, account)),
m AS (SELECT DISTINCT utility, account, file_id, row_no, demand_kw, last_day(d) AS month_end FROM dd),
peaks AS (SELECT utility, account, month_end, max(demand_kw) AS peak_kw FROM m GROUP BY utility, account, month_end),
dm AS (
  SELECT c.utility, c.rfp_name, c.month_end, sum(c.prorated_use) AS energy, sum(p.peak_kw) AS peak_kw,
         count(*)::BIGINT AS accounts, count(p.peak_kw)::BIGINT AS metered_accounts, any_value(c.month_days) AS month_days
  FROM complete c LEFT JOIN peaks p USING (utility, account, month_end)
  GROUP BY c.utility, c.rfp_name, c.month_end)
SELECT utility, rfp_name, month_end, accounts, metered_accounts, energy, peak_kw,
       CASE WHEN peak_kw > 0 THEN energy / (peak_kw * month_days * 24) END AS load_factor
FROM dm"""


CAP_TAG_HISTORY_SQL = f"""
WITH files AS (
  SELECT utility, modification_time, min(file_name) AS file_name FROM cap_snapshots GROUP BY ALL),
numbered AS (
  SELECT *, row_number() OVER w AS seq, lead(modification_time) OVER w AS next_time
  FROM files WINDOW w AS (PARTITION BY utility ORDER BY modification_time)),
listed AS (
  SELECT c.utility, {_pad('c.account_raw')} AS account, n.seq, n.modification_time, n.next_time, c.cap_tag, c.trans_tag
  FROM cap_snapshots c JOIN numbered n USING (utility, modification_time, file_name) LEFT JOIN utility_profiles p USING (utility)
  WHERE c.account_raw IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.utility, account, n.seq ORDER BY c.row_idx) = 1),
islands AS (
  SELECT *, seq - row_number() OVER (PARTITION BY utility, account, cap_tag, trans_tag ORDER BY seq) AS island FROM listed)
SELECT utility, account, min(modification_time), arg_max(struct_pack(t := next_time), seq).t, cap_tag, trans_tag
FROM islands GROUP BY utility, account, cap_tag, trans_tag, island"""

METER_HISTORY_SQL = f"""
WITH typed AS (
  SELECT u.utility, {_pad('u.account_raw')} AS account, u.meter_no, {_parse('u.from_raw')} AS from_date,
         {_parse('u.to_raw')} - p.end_offset AS end_date, coalesce(u.projected_usage, u.total_usage) AS qty, f.modification_time
  FROM usage_raw u LEFT JOIN utility_profiles p USING (utility) LEFT JOIN feed_files f USING (file_id)),
readings AS (
  SELECT utility, account, meter_no, from_date, end_date, qty, min(modification_time) AS delivered_at
  FROM typed WHERE account IS NOT NULL AND meter_no IS NOT NULL AND qty IS NOT NULL AND end_date >= from_date GROUP BY ALL),
days AS (
  SELECT *, unnest(generate_series(from_date, end_date, INTERVAL 1 DAY))::DATE AS day FROM readings),
owned AS (
  SELECT * FROM days QUALIFY row_number() OVER (PARTITION BY utility, account, meter_no, day
    ORDER BY delivered_at DESC NULLS LAST, from_date DESC, end_date DESC, qty DESC) = 1),
marked AS (
  SELECT *, day - (row_number() OVER (PARTITION BY utility, account, meter_no, from_date, end_date, qty ORDER BY day))::INTEGER AS island
  FROM owned)
SELECT utility, account, meter_no, min(day), max(day), delivered_at, qty / (end_date - from_date + 1) * count(*)
FROM marked GROUP BY utility, account, meter_no, from_date, end_date, qty, delivered_at, island"""

LINKED_DEALS_SQL = _with(SUBMISSION_CTES).replace("WITH", "WITH RECURSIVE", 1) + """,
named AS (SELECT * FROM subs_all WHERE rfp_name <> ''),
listed AS (SELECT DISTINCT utility, rfp_name, account FROM named),
links AS (
  SELECT DISTINCT a.utility, a.rfp_name AS x, b.rfp_name AS y
  FROM listed a JOIN listed b USING (utility, account) WHERE a.rfp_name <> b.rfp_name),
reach AS (
  SELECT utility, x, y FROM links UNION SELECT r.utility, r.x, l.y FROM reach r JOIN links l ON l.utility = r.utility AND l.x = r.y),
grouped AS (SELECT utility, x AS rfp_name, min(y) AS group_name FROM reach GROUP BY utility, x),
sizes AS (
  SELECT utility, group_name, count(DISTINCT rfp_name) AS deals, count(DISTINCT account) AS accounts,
         count(DISTINCT nullif(broker, '')) AS brokers
  FROM named JOIN grouped USING (utility, rfp_name) GROUP BY utility, group_name),
shared AS (
  SELECT utility, rfp_name, count(*) AS shared_accounts FROM (
    SELECT *, count(*) OVER (PARTITION BY utility, account) AS n FROM listed) WHERE n > 1 GROUP BY utility, rfp_name)
SELECT utility, rfp_name, group_name, deals, accounts, brokers, shared_accounts
FROM grouped JOIN sizes USING (utility, group_name) JOIN shared USING (utility, rfp_name)"""


def reference_sql() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "prepare_submissions": PREPARE_SUBMISSIONS_SQL,
        "load_submissions": LOAD_SUBMISSIONS_SQL,
        "distinct_rfps": DISTINCT_RFPS_SQL,
        "prepare_usage": PREPARE_USAGE_SQL,
        "usage_for_submissions": USAGE_FOR_SUBMISSIONS_SQL,
        "monthly_usage": MONTHLY_USAGE_SQL,
        "complete_months": COMPLETE_MONTHS_SQL,
        "calendar_profile": CALENDAR_PROFILE_SQL,
        "rfp_monthly_totals": RFP_MONTHLY_TOTALS_SQL,
        "account_status": ACCOUNT_STATUS_SQL,
        "missing_account_count": MISSING_ACCOUNT_COUNT_SQL,
        "shared_accounts": SHARED_ACCOUNTS_SQL,
        "valid_periods": VALID_PERIODS_SQL,
        "normalize_account": NORMALIZE_ACCOUNT_SQL,
        "sanitize_rfp_name": SANITIZE_RFP_NAME_SQL,
        "strip_text": STRIP_TEXT_SQL,
        "parse_date": PARSE_DATE_SQL,
        "redelivery_summary": REDELIVERY_SUMMARY_SQL,
        "quarantine_bad_files": QUARANTINE_BAD_FILES_SQL,
        "latest_file": LATEST_FILE_SQL,
        "usage_quality_report": USAGE_QUALITY_REPORT_SQL,
        "dedupe_usage": DEDUPE_USAGE_SQL,
        "first_per_key": FIRST_PER_KEY_SQL,
        "prepare_responses": PREPARE_RESPONSES_SQL,
        "attach_responses": ATTACH_RESPONSES_SQL,
        "calendar_pivot": CALENDAR_PIVOT_SQL,
        "annual_usage_per_rfp": ANNUAL_USAGE_PER_RFP_SQL,
        "peak_month_per_account": PEAK_MONTH_PER_ACCOUNT_SQL,
        "account_month_coverage": ACCOUNT_MONTH_COVERAGE_SQL,
        "drop_empty_months": DROP_EMPTY_MONTHS_SQL,
        "report_decisions": REPORT_DECISIONS_SQL,
        "report_name": REPORT_NAME_SQL,
        "rfp_status_summary": RFP_STATUS_SUMMARY_SQL,
        "count_once_monthly_usage": COUNT_ONCE_MONTHLY_USAGE_SQL,
        "pull_dates": PULL_DATES_SQL,
        "discover_files": DISCOVER_FILES_SQL,
        "union_file_lists": UNION_FILE_LISTS_SQL,
        "optional_feed": OPTIONAL_FEED_SQL,
        "union_feeds": UNION_FEEDS_SQL,
        "feed_health": FEED_HEALTH_SQL,
        "period_overlaps": PERIOD_OVERLAPS_SQL,
        "coverage_gaps": COVERAGE_GAPS_SQL,
        "broker_activity": BROKER_ACTIVITY_SQL,
        "response_reason_counts": RESPONSE_REASON_COUNTS_SQL,
        "harmonize_usage": HARMONIZE_USAGE_SQL,
        "daily_rate": DAILY_RATE_SQL,
        "prorate_usage": PRORATE_USAGE_SQL,
        "latest_submission_day": LATEST_SUBMISSION_DAY_SQL,
        "forward_fill": FORWARD_FILL_SQL,
        "lookback_filter": LOOKBACK_FILTER_SQL,
        "read_latest_snapshot": READ_LATEST_SNAPSHOT_SQL,
        "utility_profile_lookup": UTILITY_PROFILE_LOOKUP_SQL,
        "monthly_peak_demand": MONTHLY_PEAK_DEMAND_SQL,
        "register_read_check": REGISTER_READ_CHECK_SQL,
        "date_key": DATE_KEY_SQL,
        "month_end": MONTH_END_SQL,
        "previous_month_end": PREVIOUS_MONTH_END_SQL,
        "quarter_label": QUARTER_LABEL_SQL,
        "expand_months": EXPAND_MONTHS_SQL,
        "overlap_days": OVERLAP_DAYS_SQL,
        "days_in_month": DAYS_IN_MONTH_SQL,
        "nominal_month_days": NOMINAL_MONTH_DAYS_SQL,
        "top_accounts_by_usage": TOP_ACCOUNTS_BY_USAGE_SQL,
        "drop_null_keys": DROP_NULL_KEYS_SQL,
        "project_columns": PROJECT_COLUMNS_SQL,
        "feed_latency": FEED_LATENCY_SQL,
        "forward_fill_dates": FORWARD_FILL_DATES_SQL,
        "cap_tags_for_submissions": CAP_TAGS_FOR_SUBMISSIONS_SQL,
        "deal_load_factor": DEAL_LOAD_FACTOR_SQL,
        "cap_tag_history": CAP_TAG_HISTORY_SQL,
        "meter_history": METER_HISTORY_SQL,
        "linked_deals": LINKED_DEALS_SQL,
    }
