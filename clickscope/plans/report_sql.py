"""DuckDB SQL stating what the named reports return.

Each constant is a complete query over the shop tables registered as views
under their own names (``visit_actions``, ``user_info``, ``tasks``,
``split_rate_reports``), with the standard parameters of
:mod:`clickscope.plans.named`.  The tests run them next to the Spark reports
and compare the rows.
"""

from __future__ import annotations

from clickscope import schemas
from clickscope.plans import named
from clickscope.sources.tasks import PARAM_KEYS

_TIME_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}"
_DAY_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _id_list(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NOT NULL AND {c} <> '' THEN list_filter(list_transform(string_split({c}, ','), "
        f"lambda x: try_cast(trim(x) AS BIGINT)), lambda x: x IS NOT NULL) END AS {c}"
    )


# Typed, valid actions of the raw log.
_ACTIONS = f"""
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(action_time, '{_TIME_RE}')
                 THEN try_strptime(action_time, '%Y-%m-%d %-H:%M:%S') END AS ts
  FROM visit_actions
),
actions AS (
  SELECT COALESCE(CASE WHEN regexp_full_match(date, '{_DAY_RE}') THEN try_cast(date AS DATE) END,
                  CAST(ts AS DATE)) AS date,
         user_id, session_id, page_id, ts AS action_time, NULLIF(search_keyword, '') AS search_keyword,
         click_category_id, click_product_id,
         {_id_list("order_category_ids")}, {_id_list("order_product_ids")},
         {_id_list("pay_category_ids")}, {_id_list("pay_product_ids")}
  FROM parsed
  WHERE session_id IS NOT NULL AND session_id <> '' AND ts IS NOT NULL
)"""


def _task(wanted: int, needs: str = "start_date IS NOT NULL") -> str:
    """The task ``wanted``, or the next by id with readable parameters that fulfil ``needs``."""

    def first(key):
        return f"NULLIF(json_extract_string(param, '$.{key}[0]'), '')"

    def texts(key):
        return f"list_filter(string_split({first(key)}, ','), lambda x: x <> '')"

    def ints(key):
        return f"list_transform(list_filter(string_split({first(key)}, ','), lambda x: trim(x) <> ''), lambda x: TRY_CAST(x AS BIGINT))"

    def day(key):
        return f"CASE WHEN regexp_full_match({first(key)}, '{_DAY_RE}') THEN TRY_CAST({first(key)} AS DATE) END"

    known = [
        f"(COALESCE(json_type(param, '$.{key}'), 'NULL') = 'NULL' OR (json_type(param, '$.{key}') = 'ARRAY' "
        f"AND len(list_filter(json_type(param, '$.{key}[*]'), lambda x: x <> 'VARCHAR')) = 0))"
        for key in PARAM_KEYS
    ]
    typed = [f"({first(key)} IS NULL OR {day(key)} IS NOT NULL)" for key in ("startDate", "endDate")]
    typed += [f"({first(key)} IS NULL OR TRY_CAST({first(key)} AS INTEGER) IS NOT NULL)" for key in ("startAge", "endAge")]
    typed += [f"len(list_filter(COALESCE({ints(key)}, []), lambda x: x IS NULL)) = 0" for key in ("categoryIds", "targetPageFlow")]
    return f"""
stored_tasks AS (
  SELECT task_id, CASE WHEN json_valid(task_param) THEN task_param
                       WHEN json_valid(replace(task_param, '''', '"')) THEN replace(task_param, '''', '"') END AS param
  FROM tasks
),
readable AS (SELECT * FROM stored_tasks WHERE json_type(param) = 'OBJECT' AND {' AND '.join(known + typed)}),
decoded AS (
  SELECT task_id,
         {day('startDate')} AS start_date, {day('endDate')} AS end_date,
         TRY_CAST({first('startAge')} AS INTEGER) AS start_age, TRY_CAST({first('endAge')} AS INTEGER) AS end_age,
         {texts('professionals')} AS professionals, {texts('cities')} AS cities, {first('sex')} AS sex,
         {texts('keywords')} AS keywords, {ints('categoryIds')} AS category_ids,
         {ints('targetPageFlow')} AS target_page_flow
  FROM readable
),
task AS (SELECT * FROM decoded WHERE {needs} ORDER BY task_id < {wanted}, task_id LIMIT 1)"""


def _rollup(source: str) -> str:
    return f"""
  SELECT session_id, min(user_id) AS user_id,
         COALESCE(list_sort(array_agg(DISTINCT search_keyword) FILTER (WHERE search_keyword IS NOT NULL)),
                  []::VARCHAR[]) AS search_keywords,
         COALESCE(list_sort(array_agg(DISTINCT click_category_id) FILTER (WHERE click_category_id IS NOT NULL)),
                  []::BIGINT[]) AS click_category_ids,
         min(action_time) AS start_time,
         CAST(epoch(max(action_time)) - epoch(min(action_time)) AS BIGINT) AS visit_length,
         count(*) AS step_length
  FROM {source} GROUP BY session_id"""


_PROFILE_COLS = (
    "s.session_id, s.user_id, s.search_keywords, s.click_category_ids, s.start_time, s.visit_length, "
    "s.step_length, u.age, u.professional, u.city, u.sex"
)

# The whole log's sessions and profiles.
_WHOLE = f"""WITH {_ACTIONS},
range_actions AS (SELECT * FROM actions WHERE date >= DATE '{named.WHOLE_LOG[0].isoformat()}'),
sessions AS ({_rollup("range_actions")}),
profiles AS (SELECT {_PROFILE_COLS} FROM sessions s JOIN user_info u ON s.user_id = u.user_id)
"""


def _cohort(wanted: int) -> str:
    return f"""WITH {_ACTIONS}, {_task(wanted)},
range_actions AS (
  SELECT a.* FROM actions a, task t
  WHERE a.date >= t.start_date AND (t.end_date IS NULL OR a.date <= t.end_date)
),
sessions AS ({_rollup("range_actions")}),
profiles AS (SELECT {_PROFILE_COLS} FROM sessions s JOIN user_info u ON s.user_id = u.user_id),
cohort AS (
  SELECT p.* FROM profiles p, task t
  WHERE (t.start_age IS NULL OR t.end_age IS NULL OR (p.age IS NOT NULL AND p.age BETWEEN t.start_age AND t.end_age))
    AND (t.professionals IS NULL OR len(t.professionals) = 0 OR COALESCE(list_contains(t.professionals, p.professional), false))
    AND (t.cities IS NULL OR len(t.cities) = 0 OR COALESCE(list_contains(t.cities, p.city), false))
    AND (t.sex IS NULL OR t.sex = '' OR COALESCE(p.sex = t.sex, false))
    AND (t.keywords IS NULL OR len(t.keywords) = 0 OR COALESCE(list_has_any(p.search_keywords, t.keywords), false))
    AND (t.category_ids IS NULL OR len(t.category_ids) = 0
         OR COALESCE(list_has_any(p.click_category_ids, t.category_ids), false))
),
details AS (SELECT * FROM range_actions WHERE session_id IN (SELECT session_id FROM cohort))
"""


_SESSION = _cohort(named.SESSION_TASK)


def _half_up(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} * 8 = floor({x} * 8) THEN round({x}, 2) "
        f"ELSE CAST(printf('%.2f', {x}) AS DOUBLE) END"
    )


_VISIT = schemas.VISIT_LENGTH_BUCKETS
_STEP = schemas.STEP_LENGTH_BUCKETS


def _cond(col: str, lo: int, hi: int | None) -> str:
    return f"{col} >= {lo}" if hi is None else f"{col} BETWEEN {lo} AND {hi}"


def _stat_columns(source: str, keys: str = "") -> str:
    counts = ", ".join(
        [f"count(*) FILTER (WHERE {_cond('visit_length', lo, hi)}) AS v_{n}" for n, lo, hi in _VISIT]
        + [f"count(*) FILTER (WHERE {_cond('step_length', lo, hi)}) AS s_{n}" for n, lo, hi in _STEP]
    )
    ratios = ", ".join(
        [
            _half_up(f"CASE WHEN session_count = 0 THEN NULL ELSE v_{n}::DOUBLE / session_count END")
            + f" AS visit_length_{n}_ratio"
            for n, _, _ in _VISIT
        ]
        + [
            _half_up(f"CASE WHEN session_count = 0 THEN NULL ELSE s_{n}::DOUBLE / session_count END")
            + f" AS step_length_{n}_ratio"
            for n, _, _ in _STEP
        ]
    )
    group = f"GROUP BY {keys}" if keys else ""
    lead = f"{keys}, " if keys else ""
    return f"""SELECT {lead}session_count, {ratios}
FROM (SELECT {lead}count(*) AS session_count, {counts} FROM {source} {group})"""


def _histogram(prefix: str, col: str, buckets) -> str:
    parts = [
        f"SELECT '{n}' AS bucket, {i + 1} AS bucket_order, count(*) FILTER (WHERE {_cond(col, lo, hi)}) AS session_count FROM cohort"
        for i, (n, lo, hi) in enumerate(buckets)
    ]
    return _SESSION + "\n UNION ALL ".join(parts)


SESSION_ROLLUP = _WHOLE + "SELECT * FROM sessions"
WHOLE_LOG_SESSION_ROLLUP = f"WITH {_ACTIONS}, sessions AS ({_rollup('actions')}) SELECT * FROM sessions"
SESSION_PROFILES = _WHOLE + "SELECT * FROM profiles"
FILTER_RANGE = _WHOLE + (
    f"SELECT * FROM profiles WHERE age IS NOT NULL AND age BETWEEN {named.FILTER_AGES[0]} AND {named.FILTER_AGES[1]}"
)
FILTER_IN = _WHOLE + "SELECT * FROM profiles WHERE professional IN ({})".format(
    ", ".join(f"'{p}'" for p in named.FILTER_PROFESSIONALS)
)
FILTER_EQUAL = _WHOLE + f"SELECT * FROM profiles WHERE sex = '{named.FILTER_SEX}'"
FILTER_OVERLAP = _WHOLE + "SELECT * FROM profiles WHERE list_has_any(search_keywords, [{}])".format(
    ", ".join(f"'{k}'" for k in named.FILTER_KEYWORDS)
)
UNMATCHED_SESSION_USERS = _WHOLE + """
SELECT user_id, count(*) AS session_count, CAST(sum(step_length) AS BIGINT) AS action_count
FROM sessions WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM user_info)
GROUP BY user_id"""

SCAN_USER_INFO = "SELECT user_id, username, name, age, professional, city, sex FROM user_info"
VALID_ACTIONS = f"WITH {_ACTIONS} SELECT * FROM actions"
ACTION_LOG_QUARANTINE = f"""WITH {_ACTIONS.split('actions AS')[0].rstrip().rstrip(',')}
SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
       order_category_ids, order_product_ids, pay_category_ids, pay_product_ids,
       CASE WHEN session_id IS NULL OR session_id = '' THEN 'no_session' ELSE 'bad_time' END AS reason
FROM parsed WHERE session_id IS NULL OR session_id = '' OR ts IS NULL"""
_INSTANT = named.TIME_KEY_INSTANT.strftime("%Y-%m-%d %H:%M:%S")
ACTION_TIME_KEYS = f"""WITH {_ACTIONS}
SELECT *, strftime(action_time, '%Y%m%d') AS date_key, strftime(action_time, '%Y-%m-%d_%H') AS date_hour,
       strftime(action_time, '%Y%m%d%H%M') AS minute_key,
       CAST(epoch(action_time) - epoch(TIMESTAMP '{_INSTANT}') AS BIGINT) AS offset_seconds
FROM actions"""

SCAN_ACTIONS_BY_DATE = _SESSION + "SELECT * FROM range_actions"
FILTER_SESSIONS = _SESSION + "SELECT * FROM cohort"
COHORT_DETAILS = _SESSION + "SELECT * FROM details"
VISIT_LENGTH_HISTOGRAM = _histogram("visit_length", "visit_length", _VISIT)
STEP_LENGTH_HISTOGRAM = _histogram("step_length", "step_length", _STEP)
SESSION_AGGR_STAT = _SESSION + (
    f"SELECT (SELECT task_id FROM task) AS task_id, * FROM ({_stat_columns('cohort')})"
)
RESOLVE_TASK = f"WITH {_task(named.SESSION_TASK)} SELECT * FROM task"
TASK_LOOKUP = f"SELECT * FROM tasks WHERE task_id = {named.SESSION_TASK}"

_SAMPLE = f""",
hourly AS (
  SELECT CAST(start_time AS DATE) AS start_date, CAST(hour(start_time) AS INTEGER) AS start_hour,
         count(*) AS session_count
  FROM cohort GROUP BY 1, 2
),
quotas AS (
  SELECT start_date, start_hour, session_count,
         CAST(least(floor(session_count::DOUBLE / sum(session_count) OVER (PARTITION BY start_date)
                          * ({named.SAMPLE_TOTAL} // (SELECT count(DISTINCT start_date) FROM hourly))),
                    session_count) AS BIGINT) AS quota
  FROM hourly
),
ranked AS (
  SELECT c.session_id, CAST(c.start_time AS DATE) AS start_date, CAST(hour(c.start_time) AS INTEGER) AS start_hour,
         c.start_time, c.search_keywords, c.click_category_ids,
         row_number() OVER (PARTITION BY CAST(c.start_time AS DATE), hour(c.start_time)
                            ORDER BY md5('{named.SAMPLE_SEED}:' || c.session_id)) AS rn
  FROM cohort c
),
sample AS (
  SELECT r.session_id, r.start_date, r.start_hour, r.start_time, r.search_keywords, r.click_category_ids
  FROM ranked r JOIN quotas q ON r.start_date = q.start_date AND r.start_hour = q.start_hour
  WHERE r.rn <= q.quota
),
sampled_details AS (SELECT * FROM details WHERE session_id IN (SELECT session_id FROM sample))
"""
HOURLY_SESSION_COUNTS = _SESSION + _SAMPLE + "SELECT * FROM hourly"
HOURLY_SAMPLE_QUOTAS = _SESSION + _SAMPLE + "SELECT * FROM quotas"
STRATIFIED_SESSION_SAMPLE = _SESSION + _SAMPLE + "SELECT * FROM sample"
SESSION_RANDOM_EXTRACT = _SESSION + _SAMPLE + f"""
SELECT (SELECT task_id FROM task) AS task_id, session_id,
       strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_time,
       NULLIF(array_to_string(search_keywords, ','), '') AS search_keywords,
       NULLIF(array_to_string(click_category_ids, ','), '') AS click_category_ids
FROM sample"""
SAMPLED_SESSION_DETAILS = _SESSION + _SAMPLE + "SELECT * FROM sampled_details"

_CATEGORIES = f""",
events AS (
  SELECT session_id, click_category_id AS category_id, 'click' AS kind FROM details
  WHERE click_category_id IS NOT NULL
  UNION ALL SELECT session_id, unnest(order_category_ids) AS category_id, 'order' AS kind FROM details
  UNION ALL SELECT session_id, unnest(pay_category_ids) AS category_id, 'pay' AS kind FROM details
),
counts AS (
  SELECT category_id, count(*) FILTER (WHERE kind = 'click') AS click_count,
         count(*) FILTER (WHERE kind = 'order') AS order_count,
         count(*) FILTER (WHERE kind = 'pay') AS pay_count
  FROM events GROUP BY category_id
),
top AS (
  SELECT (SELECT task_id FROM task) AS task_id,
         CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INTEGER) AS rank,
         category_id, click_count, order_count, pay_count
  FROM counts ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT {named.TOP_CATEGORIES}
),
session_clicks AS (
  SELECT session_id, click_category_id AS category_id, count(*) AS click_count FROM details
  WHERE click_category_id IS NOT NULL GROUP BY 1, 2
),
top_clicks AS (SELECT * FROM session_clicks WHERE category_id IN (SELECT category_id FROM top)),
top_sessions AS (
  SELECT (SELECT task_id FROM task) AS task_id, category_id, CAST(rank AS INTEGER) AS rank, session_id, click_count
  FROM (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS rank
        FROM top_clicks)
  WHERE rank <= {named.TOP_SESSIONS}
),
top_details AS (SELECT d.* FROM details d JOIN top_sessions t ON d.session_id = t.session_id)
"""
CATEGORY_EVENTS = _SESSION + _CATEGORIES + "SELECT * FROM events"
DISTINCT_CATEGORIES = _SESSION + _CATEGORIES + "SELECT DISTINCT category_id FROM events"
CATEGORY_COUNTS = _SESSION + _CATEGORIES + "SELECT * FROM counts"
CATEGORY_CLICK_COUNTS = _SESSION + _CATEGORIES + (
    "SELECT category_id, count(*) AS click_count FROM events WHERE kind = 'click' GROUP BY 1"
)
CATEGORY_ORDER_COUNTS = _SESSION + _CATEGORIES + (
    "SELECT category_id, count(*) AS order_count FROM events WHERE kind = 'order' GROUP BY 1"
)
CATEGORY_PAY_COUNTS = _SESSION + _CATEGORIES + (
    "SELECT category_id, count(*) AS pay_count FROM events WHERE kind = 'pay' GROUP BY 1"
)
TOP_CATEGORIES = _SESSION + _CATEGORIES + "SELECT * FROM top"
SESSION_CATEGORY_CLICKS = _SESSION + _CATEGORIES + "SELECT * FROM session_clicks"
TOP_CATEGORY_SESSION_CLICKS = _SESSION + _CATEGORIES + "SELECT * FROM top_clicks"
TOP_SESSIONS_PER_CATEGORY = _SESSION + _CATEGORIES + "SELECT * FROM top_sessions"
TOP_SESSION_DETAILS = _SESSION + _CATEGORIES + "SELECT * FROM top_details"


def _detail_rows(source: str) -> str:
    lists = ", ".join(
        f"NULLIF(array_to_string({c}, ','), '') AS {c}"
        for c in ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")
    )
    return f"""SELECT (SELECT task_id FROM task) AS task_id, user_id, session_id, page_id,
       strftime(action_time, '%Y-%m-%d %H:%M:%S') AS action_time, search_keyword, click_category_id,
       click_product_id, {lists} FROM {source}"""


SESSION_DETAIL_REPORT = (
    _SESSION
    + _SAMPLE.rstrip()
    + _CATEGORIES
    + _detail_rows("sampled_details")
    + " UNION ALL "
    + _detail_rows("top_details")
)

# --- page flow of the standard page task -----------------------------------

_PAGE = f"""WITH {_ACTIONS}, {_task(named.PAGE_TASK, 'start_date IS NOT NULL AND target_page_flow IS NOT NULL')},
range_actions AS (
  SELECT a.* FROM actions a, task t
  WHERE a.date >= t.start_date AND (t.end_date IS NULL OR a.date <= t.end_date)
),
ordered AS (
  SELECT session_id, page_id AS to_page,
         lag(page_id) OVER w AS from_page, row_number() OVER w AS pos
  FROM range_actions
  WINDOW w AS (PARTITION BY session_id ORDER BY action_time, page_id NULLS FIRST)
),
transitions AS (SELECT session_id, from_page, to_page FROM ordered WHERE pos > 1),
hops AS (
  SELECT CAST(i AS INTEGER) AS step, target_page_flow[i] AS from_page, target_page_flow[i + 1] AS to_page,
         CAST(target_page_flow[i] AS VARCHAR) || '_' || CAST(target_page_flow[i + 1] AS VARCHAR) AS hop
  FROM task, range(1, len(target_page_flow)) r(i)
),
matched AS (
  SELECT * FROM transitions t
  WHERE EXISTS (SELECT 1 FROM hops h WHERE h.from_page = t.from_page AND h.to_page = t.to_page)
),
split_pv AS (
  SELECT h.from_page, h.to_page, count(m.session_id) AS pv
  FROM (SELECT DISTINCT from_page, to_page FROM hops) h
  LEFT JOIN matched m ON m.from_page = h.from_page AND m.to_page = h.to_page
  GROUP BY 1, 2
),
start_pv AS (
  SELECT (SELECT target_page_flow[1] FROM task) AS start_page,
         count(*) FILTER (WHERE page_id = (SELECT target_page_flow[1] FROM task)) AS pv
  FROM range_actions
),
stepped AS (
  SELECT h.step, h.hop, p.pv,
         COALESCE(lag(p.pv) OVER (ORDER BY h.step), (SELECT pv FROM start_pv)) AS prev
  FROM hops h JOIN split_pv p ON p.from_page = h.from_page AND p.to_page = h.to_page
),
rates AS (
  SELECT (SELECT task_id FROM task) AS task_id, step, hop, pv,
         {_half_up("CASE WHEN prev = 0 THEN NULL ELSE pv::DOUBLE / prev END")} AS rate
  FROM stepped
),
packed AS (
  SELECT (SELECT task_id FROM task) AS task_id,
         COALESCE(string_agg(hop || '=' || COALESCE(CAST(rate AS VARCHAR), ''), '|' ORDER BY first_step), '') AS convert_rate
  FROM (SELECT hop, min(step) AS first_step, arg_max(rate, step) AS rate FROM rates GROUP BY hop)
)
"""
PAGE_TRANSITIONS = _PAGE + "SELECT * FROM transitions"
MATCH_PAGE_FLOW = _PAGE + "SELECT * FROM matched"
PAGE_SPLIT_PV = _PAGE + "SELECT * FROM split_pv"
START_PAGE_PV = _PAGE + "SELECT * FROM start_pv"
PAGE_CONVERSION_RATES = _PAGE + "SELECT * FROM rates"
PAGE_SPLIT_CONVERT_RATE = _PAGE + "SELECT * FROM packed"

UNPACK_CONVERSION_REPORTS = """
WITH items AS (
  SELECT task_id, list_filter(string_split(COALESCE(convert_rate, ''), '|'), lambda x: x <> '') AS items
  FROM split_rate_reports
),
flat AS (
  SELECT task_id, CAST(unnest(generate_series(1, len(items))) AS INTEGER) AS position, unnest(items) AS item
  FROM items
)
SELECT task_id, position,
       CASE WHEN instr(item, '=') > 0 THEN split_part(item, '=', 1) ELSE item END AS hop,
       CASE WHEN instr(item, '=') > 0 THEN try_cast(NULLIF(substr(item, instr(item, '=') + 1), '') AS DOUBLE) END AS rate
FROM flat"""

# --- per-day reports ----------------------------------------------------------

_DAILY = f"""WITH {_ACTIONS},
day_sessions AS (
  SELECT date, session_id, min(user_id) AS user_id,
         CAST(epoch(max(action_time)) - epoch(min(action_time)) AS BIGINT) AS visit_length, count(*) AS step_length
  FROM actions GROUP BY date, session_id
),
day_profiles AS (SELECT s.* FROM day_sessions s JOIN user_info u ON s.user_id = u.user_id),
days AS (SELECT DISTINCT date FROM actions)
"""
DAILY_SESSION_DISTRIBUTION = _DAILY + f"""
SELECT d.date, COALESCE(st.session_count, 0) AS session_count,
       {", ".join(f"st.visit_length_{n}_ratio" for n, _, _ in _VISIT)},
       {", ".join(f"st.step_length_{n}_ratio" for n, _, _ in _STEP)}
FROM days d LEFT JOIN ({_stat_columns('day_profiles', 'date')}) st ON st.date = d.date"""

TOP_CATEGORIES_PER_DAY = _DAILY + f""",
day_details AS (
  SELECT a.* FROM actions a JOIN day_profiles p ON a.date = p.date AND a.session_id = p.session_id
),
events AS (
  SELECT date, click_category_id AS category_id, 'click' AS kind FROM day_details WHERE click_category_id IS NOT NULL
  UNION ALL SELECT date, unnest(order_category_ids), 'order' FROM day_details
  UNION ALL SELECT date, unnest(pay_category_ids), 'pay' FROM day_details
),
counts AS (
  SELECT date, category_id, count(*) FILTER (WHERE kind = 'click') AS click_count,
         count(*) FILTER (WHERE kind = 'order') AS order_count, count(*) FILTER (WHERE kind = 'pay') AS pay_count
  FROM events GROUP BY 1, 2
)
SELECT date, CAST(rank AS INTEGER) AS rank, category_id, click_count, order_count, pay_count FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY click_count DESC, order_count DESC, pay_count DESC,
                                category_id) AS rank FROM counts)
WHERE rank <= {named.TOP_CATEGORIES}"""
