"""DuckDB SQL stating what the reports of :mod:`clickscope.plans.insights` return, where SQL can.

Each constant is a complete query over the shop tables, as in :mod:`clickscope.plans.report_sql`.
"""

from __future__ import annotations

from clickscope.plans.report_sql import _ACTIONS, _half_up

_LOG = f"WITH {_ACTIONS}"

USER_RETENTION = _LOG + f""",
days AS (SELECT DISTINCT user_id, date FROM actions WHERE user_id IS NOT NULL),
firsts AS (SELECT user_id, min(date) AS first_date FROM days GROUP BY user_id),
counts AS (
  SELECT first_date, CAST(date - first_date AS INTEGER) AS days_after, count(*) AS active_users
  FROM days JOIN firsts USING (user_id) GROUP BY 1, 2
),
sized AS (SELECT first_date, count(*) AS new_users FROM firsts GROUP BY 1)
SELECT first_date, days_after, new_users, active_users, {_half_up("(active_users / new_users)")} AS retention
FROM counts JOIN sized USING (first_date)
"""

SEARCH_KEYWORD_CONVERSION = _LOG + f""",
searches AS (
  SELECT search_keyword, session_id, count(*) AS n, min(action_time) AS first_time
  FROM actions WHERE search_keyword IS NOT NULL GROUP BY 1, 2
),
followed AS (
  SELECT s.search_keyword, s.session_id, any_value(s.n) AS n,
         bool_or(a.click_category_id IS NOT NULL) AS clicked,
         bool_or(coalesce(len(a.order_category_ids), 0) > 0) AS ordered,
         bool_or(coalesce(len(a.pay_category_ids), 0) > 0) AS paid
  FROM searches s JOIN actions a ON a.session_id = s.session_id AND a.action_time >= s.first_time
  GROUP BY 1, 2
),
counts AS (
  SELECT search_keyword, CAST(sum(n) AS BIGINT) AS search_count, count(*) AS session_count,
         count_if(clicked) AS click_sessions, count_if(ordered) AS order_sessions, count_if(paid) AS pay_sessions
  FROM followed GROUP BY 1
)
SELECT *, {_half_up("(pay_sessions / session_count)")} AS pay_rate FROM counts
"""

RELATED_CATEGORIES = _LOG + """,
clicked AS (SELECT DISTINCT session_id, click_category_id AS c FROM actions WHERE click_category_id IS NOT NULL),
sizes AS (SELECT c, count(*) AS n FROM clicked GROUP BY 1),
pairs AS (
  SELECT a.c AS category_id, b.c AS related_category_id, count(*) AS both_sessions
  FROM clicked a JOIN clicked b ON a.session_id = b.session_id AND a.c <> b.c GROUP BY 1, 2
),
similar_ AS (
  SELECT p.*, both_sessions / (x.n + y.n - both_sessions) AS similarity
  FROM pairs p JOIN sizes x ON x.c = category_id JOIN sizes y ON y.c = related_category_id
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category_id ORDER BY similarity DESC, related_category_id) AS INTEGER) AS rank
  FROM similar_
)
SELECT category_id, rank, related_category_id, both_sessions, similarity FROM ranked WHERE rank <= 10
"""

AUDIENCE_BREAKDOWN = _LOG + f""",
sessions AS (
  SELECT session_id, min(user_id) AS user_id, bool_or(coalesce(len(pay_category_ids), 0) > 0) AS paid
  FROM actions GROUP BY 1
),
counts AS (
  SELECT grouping(professional) = 1 AS all_professionals, grouping(city) = 1 AS all_cities, grouping(sex) = 1 AS all_sexes,
         professional, city, sex, count(*) AS session_count, count(DISTINCT user_id) AS user_count, count_if(paid) AS pay_sessions
  FROM sessions JOIN user_info USING (user_id) GROUP BY CUBE (professional, city, sex)
)
SELECT *, {_half_up("(pay_sessions / session_count)")} AS pay_rate FROM counts WHERE session_count > 0
"""
