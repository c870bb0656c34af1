"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is a standalone query over views named after the stored tables
(``incident_rows``, ``export_lines``, ``delay_messages``, ``reason_messages``).
They are written independently of the Spark code, from the rules the jobs
follow, and the tests compare every job with its statement. Times come out as
naive UTC timestamps. Where a ranking leaves ties at the cut open, the SQL
breaks them the same way the jobs do (by name), so results compare exactly.
"""

from __future__ import annotations

# ------------------------------------------------------------------ fragments

# Java's \s and '.' (which stops at line breaks), spelled out for RE2.
_WS = r"[ \t\n\x0B\f\r]*"
_DOT = r"[^\n\r\x{85}\x{2028}\x{2029}]"
_N = r"([0-9]+)"
_MIN = r"[mM][inutesINUTES]*"
_HR = r"[hH][oursOURS]*"

# Duration shapes 1-13 as full-match RE2 patterns.
_SHAPES = [
    f"{_N}{_WS}[-/]{_WS}{_N}{_WS}([mMhH])[inutesorINUTESOR]{_DOT}*",
    f"{_N}{_WS}[-/]{_WS}{_N}{_WS}",
    f"{_N}{_WS}{_HR}{_WS}/{_N}{_WS}{_HR}{_WS}{_N}{_WS}[mM]*[inutesINUTES]*",
    f"{_N}{_WS}{_HR}{_WS}{_N}{_WS}{_MIN}",
    f"{_N}{_WS}{_MIN}{_WS}/{_WS}{_N}{_WS}{_MIN}",
    f"{_N}{_WS}[hH][oursHOURS]*{_WS}/{_WS}{_N}{_WS}[mM]{_DOT}*",
    f"{_N}{_WS}{_MIN}{_WS}/{_WS}{_N}{_WS}[hH]{_DOT}*",
    f"{_N}{_WS}-*{_WS}([mMhH]){_DOT}*",
    "[0-9]+",
    f"{_N}{_WS}-?(?:to)?{_WS}{_N}{_WS}[mM]{_DOT}*",
    f"{_N}{_WS}:{_WS}{_N}\\??{_WS}[mM]{_DOT}*",
    f"([febotnvdic]*){_WS}-{_WS}{_N}",
    f"{_N}{_WS}-{_WS}([febotnvdic]*)",
]


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _g(i: int, grp: int, txt: str = "txt") -> str:
    return f"CAST(regexp_extract({txt}, {_q('^(?:' + _SHAPES[i - 1] + ')$')}, {grp}) AS DOUBLE)"


def _s(i: int, grp: int, txt: str = "txt") -> str:
    return f"regexp_extract({txt}, {_q('^(?:' + _SHAPES[i - 1] + ')$')}, {grp})"


def _month(expr: str) -> str:
    return f"(CASE {expr} WHEN 'feb' THEN 2 WHEN 'ott' THEN 10 WHEN 'nov' THEN 11 WHEN 'dic' THEN 12 ELSE 0 END)"


def _rule_case(txt: str = "txt") -> str:
    parts = []
    for i, shape in enumerate(_SHAPES, start=1):
        cond = f"regexp_full_match({txt}, {_q(shape)})"
        if i == 9:
            cond += f" AND CAST({txt} AS DOUBLE) <= 60"
        parts.append(f"WHEN {cond} THEN {i}")
    return "CASE " + " ".join(parts) + " ELSE 0 END"


def _minutes_case(txt: str = "txt", rule: str = "rule") -> str:
    m = {
        1: f"({_g(1,1,txt)} + {_g(1,2,txt)}) / 2 * (CASE WHEN lower({_s(1,3,txt)}) = 'h' THEN 60 ELSE 1 END)",
        2: f"(CASE WHEN ({_g(2,1,txt)} + {_g(2,2,txt)}) / 2 <= 3 THEN ({_g(2,1,txt)} + {_g(2,2,txt)}) / 2 * 60 "
        f"ELSE ({_g(2,1,txt)} + {_g(2,2,txt)}) / 2 END)",
        3: f"(60 * {_g(3,1,txt)} + 60 * {_g(3,2,txt)} + {_g(3,3,txt)}) / 2",
        4: f"60 * {_g(4,1,txt)} + {_g(4,2,txt)}",
        5: f"({_g(5,1,txt)} + {_g(5,2,txt)}) / 2",
        6: f"60 * {_g(6,1,txt)} + {_g(6,2,txt)}",
        7: f"({_g(7,1,txt)} + 60 * {_g(7,2,txt)}) / 2",
        8: f"{_g(8,1,txt)} * (CASE WHEN lower({_s(8,2,txt)}) = 'h' THEN 60 ELSE 1 END)",
        9: f"(CASE WHEN CAST({txt} AS DOUBLE) <= 3 THEN 60 * CAST({txt} AS DOUBLE) ELSE CAST({txt} AS DOUBLE) END)",
        10: f"({_g(10,1,txt)} + {_g(10,2,txt)}) / 2",
        11: f"60 * {_g(11,1,txt)} + {_g(11,2,txt)}",
        12: f"({_month(_s(12,1,txt))} + {_g(12,2,txt)}) / 2",
        13: f"({_g(13,1,txt)} + {_month(_s(13,2,txt))}) / 2",
    }
    return "CAST(CASE " + " ".join(f"WHEN {rule} = {i} THEN {e}" for i, e in m.items()) + " ELSE 0 END AS DOUBLE)"


_TIME_SHAPE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}"


def _instant(t: str) -> str:
    """Naive-UTC instant of a New York local time text, NULL when unreadable."""
    return (
        f"(CASE WHEN regexp_full_match({t}, {_q(_TIME_SHAPE)}) "
        f"THEN timezone('UTC', timezone('America/New_York', try_strptime({t}, '%Y-%m-%dT%H:%M:%S.%g'))) END)"
    )


def _win(ts: str, secs: int) -> str:
    return f"make_timestamp((epoch_us({ts}) - (epoch_us({ts}) % {secs * 1_000_000})))"


def _minute(t: str) -> str:
    return f"(CAST(substr({t}, 12, 2) AS INT) * 60 + CAST(substr({t}, 15, 2) AS INT))"


def _slot(t: str) -> str:
    m = _minute(t)
    return f"(CASE WHEN {m} BETWEEN 300 AND 719 THEN 'Slot A' WHEN {m} BETWEEN 720 AND 1140 THEN 'Slot B' END)"


def _present(c: str) -> str:
    return f"(coalesce(length({c}) > 0, false))"


_NOT_HEADER = "(occurred_on IS DISTINCT FROM 'Occurred_On')"

# Binary UTF-8 to text: the bytes 0xFF and 0xFE can never occur in UTF-8, and
# are the only damage the feeds carry; each reads as U+FFFD.
_VALUE_TEXT = (
    "decode(unhex(replace(replace(replace(regexp_replace(hex(value), '(..)', '\\1 ', 'g'), "
    "'FF ', 'EFBFBD '), 'FE ', 'EFBFBD '), ' ', '')))"
)

_DELAY_EVENTS = f"""
msg AS (
  SELECT "partition", "offset", "timestamp",
         string_split(regexp_replace({_VALUE_TEXT}, ';+$', ''), ';') AS f
  FROM delay_messages WHERE value IS NOT NULL
),
dec AS (
  SELECT "partition", "offset", "timestamp", f[1] AS occurred_on, {_instant('f[1]')} AS event_ts,
         f[2] AS area, f[3] AS txt
  FROM msg WHERE len(f) >= 3
),
ruled AS (SELECT *, {_rule_case()} AS rule FROM dec WHERE event_ts IS NOT NULL),
ev AS (SELECT *, {_minutes_case()} AS delay_min FROM ruled)
"""

_REASON_EVENTS = f"""
msg AS (
  SELECT "partition", "offset", string_split(regexp_replace({_VALUE_TEXT}, ';+$', ''), ';') AS f
  FROM reason_messages WHERE value IS NOT NULL
),
ev AS (
  SELECT "partition", "offset", f[1] AS occurred_on, {_instant('f[1]')} AS event_ts, f[2] AS reason
  FROM msg WHERE len(f) >= 2
),
slotted AS (
  SELECT "partition", "offset", event_ts, {_slot('occurred_on')} AS slot, reason
  FROM ev WHERE event_ts IS NOT NULL
)
"""

_EXPORT_DELAY = f"""
acc AS (
  SELECT row_id, occurred_on, upper(boro) AS area, how_long_delayed AS txt, bus_no, bus_company_name,
         {_instant('occurred_on')} AS event_ts
  FROM incident_rows
  WHERE {_NOT_HEADER} AND {_present('occurred_on')} AND {_present('boro')} AND {_present('how_long_delayed')}
),
ruled AS (SELECT *, {_rule_case()} AS rule FROM acc WHERE event_ts IS NOT NULL),
ev AS (SELECT *, {_minutes_case()} AS delay_min FROM ruled)
"""

_EXPORT_REASON = f"""
acc AS (
  SELECT row_id, occurred_on, lower(reason) AS reason, boro, {_instant('occurred_on')} AS event_ts
  FROM incident_rows WHERE {_NOT_HEADER} AND {_present('occurred_on')} AND {_present('reason')}
),
ev AS (SELECT * FROM acc WHERE event_ts IS NOT NULL)
"""


def _means(size: int, src: str = "ev") -> str:
    return f"SELECT {_win('event_ts', size)} AS window_start, area, avg(delay_min) AS mean_delay FROM {src} GROUP BY ALL"


def _horizons_union(sizes, src: str = "ev") -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS horizon, * FROM ({_means(secs, src)})" for name, secs in sizes
    )


_MEAN_SIZES = [("1 day", 86_400), ("7 days", 604_800), ("30 days", 2_592_000)]
_TOP_SIZES = [("1 day", 86_400), ("7 days", 604_800)]


def _counts(sizes) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS horizon, {_win('event_ts', secs)} AS window_start, slot, reason, count(*) AS n "
        f"FROM slotted WHERE slot IS NOT NULL GROUP BY ALL"
        for name, secs in sizes
    )


def _top3(src: str) -> str:
    return (
        f"SELECT horizon, window_start, slot, reason, n FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY horizon, window_start, slot ORDER BY n DESC, reason) AS rk FROM ({src})) WHERE rk <= 3"
    )


# ------------------------------------------------------------------ statements

NORMALIZE_DURATIONS_SQL = f"""
WITH t AS (SELECT row_id, coalesce(how_long_delayed, '') AS txt FROM incident_rows),
r AS (SELECT *, {_rule_case()} AS rule FROM t)
SELECT row_id, txt AS delay_text, {_minutes_case()} AS delay_min, CAST(rule AS INT) AS duration_rule FROM r
"""

ASSIGN_EVENT_TIME_SQL = f"""
WITH t AS (SELECT row_id, occurred_on, {_instant('occurred_on')} AS event_ts FROM incident_rows)
SELECT row_id, occurred_on, event_ts, epoch_ms(event_ts) AS epoch_ms FROM t WHERE event_ts IS NOT NULL
"""

DROP_HEADER_ROWS_SQL = f"SELECT * FROM incident_rows WHERE {_NOT_HEADER}"

CLEAN_DELAY_INCIDENTS_SQL = f"""
SELECT row_id, occurred_on, upper(boro) AS boro, how_long_delayed AS delay_text FROM incident_rows
WHERE {_NOT_HEADER} AND {_present('occurred_on')} AND {_present('boro')} AND {_present('how_long_delayed')}
"""

CLEAN_REASON_INCIDENTS_SQL = f"""
SELECT row_id, occurred_on, lower(reason) AS reason FROM incident_rows
WHERE {_NOT_HEADER} AND {_present('occurred_on')} AND {_present('reason')}
"""

SCAN_INCIDENTS_SQL = """
WITH p AS (
  SELECT line_id, file_name, line_no, string_split(regexp_replace(line, '\\r$', ''), ';') AS f FROM export_lines
)
SELECT line_id, file_name, line_no, CAST(len(f) AS INT) AS n_fields, f[6] AS reason, f[8] AS occurred_on,
       f[10] AS boro, f[12] AS delay_text
FROM p
"""

TYPED_INCIDENTS_SQL = f"""
WITH t AS (
  SELECT row_id, busbreakdown_id, occurred_on, {_instant('occurred_on')} AS event_ts,
         CASE WHEN {_present('boro')} THEN upper(boro) END AS area,
         CASE WHEN {_present('reason')} THEN lower(reason) END AS reason,
         CASE WHEN {_present('how_long_delayed')} THEN how_long_delayed END AS txt
  FROM incident_rows WHERE {_NOT_HEADER}
),
r AS (SELECT *, {_rule_case()} AS rule FROM t WHERE event_ts IS NOT NULL)
SELECT row_id, busbreakdown_id, event_ts, area, reason,
       CASE WHEN txt IS NOT NULL THEN {_minutes_case()} END AS delay_min,
       CASE WHEN txt IS NOT NULL THEN CAST(rule AS INT) END AS duration_rule,
       {_slot('occurred_on')} AS slot
FROM r
"""

DEDUPE_INCIDENT_ROWS_SQL = f"""
SELECT min(row_id) AS row_id, busbreakdown_id FROM incident_rows WHERE {_NOT_HEADER}
GROUP BY school_year, busbreakdown_id, run_type, bus_no, route_number, reason, schools_serviced, occurred_on,
  created_on, boro, bus_company_name, how_long_delayed, number_of_students_on_the_bus,
  has_contractor_notified_schools, has_contractor_notified_parents, have_you_alerted_opt, informed_on,
  incident_number, last_updated_on, breakdown_or_running_late, school_age_or_prek
"""

QUARANTINE_BAD_INCIDENTS_SQL = f"""
WITH t AS (
  SELECT row_id, occurred_on, boro, how_long_delayed, coalesce(how_long_delayed, '') AS txt,
         {_instant('occurred_on')} AS ts
  FROM incident_rows WHERE {_NOT_HEADER}
),
p AS (
  SELECT row_id, CASE
    WHEN NOT {_present('occurred_on')} THEN 'missing_time'
    WHEN ts IS NULL THEN 'bad_time'
    WHEN NOT {_present('boro')} THEN 'missing_area'
    WHEN NOT {_present('how_long_delayed')} THEN 'missing_delay'
    WHEN {_rule_case()} = 0 THEN 'unreadable_delay' END AS problem
  FROM t
)
SELECT * FROM p WHERE problem IS NOT NULL
"""

AREA_SPELLING_VARIANTS_SQL = f"""
SELECT boro AS raw_boro, upper(boro) AS area, count(*) AS n FROM incident_rows
WHERE {_NOT_HEADER} AND {_present('boro')} GROUP BY boro
"""

DURATION_RULE_AUDIT_SQL = f"""
WITH t AS (SELECT coalesce(how_long_delayed, '') AS txt FROM incident_rows WHERE {_NOT_HEADER}),
r AS (SELECT *, {_rule_case()} AS rule FROM t),
m AS (SELECT txt, rule, {_minutes_case()} AS delay_min FROM r)
SELECT CAST(rule AS INT) AS duration_rule, count(*) AS n, count(DISTINCT txt) AS n_texts,
       min(delay_min) AS min_delay, max(delay_min) AS max_delay
FROM m GROUP BY rule
"""

PUBLISH_DELAY_FEED_SQL = f"""
WITH c AS (
  SELECT occurred_on, upper(boro) AS boro, how_long_delayed, {_instant('occurred_on')} AS ts FROM incident_rows
  WHERE {_NOT_HEADER} AND {_present('occurred_on')} AND {_present('boro')} AND {_present('how_long_delayed')}
)
SELECT CAST(epoch_ms(ts) AS VARCHAR) AS key, occurred_on || ';' || boro || ';' || how_long_delayed AS value
FROM c WHERE ts IS NOT NULL
"""

PUBLISH_REASON_FEED_SQL = f"""
WITH c AS (
  SELECT occurred_on, lower(reason) AS reason, {_instant('occurred_on')} AS ts FROM incident_rows
  WHERE {_NOT_HEADER} AND {_present('occurred_on')} AND {_present('reason')}
)
SELECT CAST(epoch_ms(ts) AS VARCHAR) AS key, occurred_on || ';' || reason AS value FROM c WHERE ts IS NOT NULL
"""

PUBLISH_FEEDS_FROM_FILES_SQL = f"""
WITH p AS (SELECT string_split(regexp_replace(line, '\\r$', ''), ';') AS f FROM export_lines),
c AS (
  SELECT f[8] AS occurred_on, f[6] AS reason, f[10] AS boro, f[12] AS txt, {_instant('f[8]')} AS ts FROM p
  WHERE f[8] IS DISTINCT FROM 'Occurred_On' AND {_present('f[8]')}
)
SELECT 'input-query-1' AS topic, CAST(epoch_ms(ts) AS VARCHAR) AS key,
       occurred_on || ';' || upper(boro) || ';' || txt AS value
FROM c WHERE ts IS NOT NULL AND {_present('boro')} AND {_present('txt')}
UNION ALL
SELECT 'input-query-2', CAST(epoch_ms(ts) AS VARCHAR), occurred_on || ';' || lower(reason)
FROM c WHERE ts IS NOT NULL AND {_present('reason')}
"""

DECODE_DELAY_FEED_SQL = f"""
WITH {_DELAY_EVENTS}
SELECT "partition", "offset", occurred_on, event_ts, area, txt AS delay_text, delay_min FROM ev
"""

DECODE_REASON_FEED_SQL = f"""
WITH {_REASON_EVENTS}
SELECT "partition", "offset", occurred_on, event_ts, reason FROM ev WHERE event_ts IS NOT NULL
"""

ASSIGN_TIME_SLOTS_SQL = f"WITH {_REASON_EVENTS} SELECT * FROM slotted WHERE slot IS NOT NULL"

MEAN_DELAY_DAY_SQL = f"WITH {_DELAY_EVENTS} {_means(86_400)}"
MEAN_DELAY_WEEK_SQL = f"WITH {_DELAY_EVENTS} {_means(604_800)}"
MEAN_DELAY_MONTH_SQL = f"WITH {_DELAY_EVENTS} {_means(2_592_000)}"
MEAN_DELAY_HORIZONS_SQL = f"WITH {_DELAY_EVENTS} {_horizons_union(_MEAN_SIZES)}"
EXPORT_MEAN_DELAY_SQL = f"WITH {_EXPORT_DELAY} {_horizons_union(_MEAN_SIZES)}"

MEAN_DELAY_LAST_24H_SQL = f"""
WITH {_DELAY_EVENTS},
h AS (SELECT {_win('event_ts', 3600)} AS hour_start, area, delay_min FROM ev),
w AS (SELECT hour_start - INTERVAL (k) HOUR AS window_start, area, delay_min
      FROM h, range(0, 24) AS r(k))
SELECT window_start, area, count(*) AS n, avg(delay_min) AS mean_delay FROM w GROUP BY ALL
"""

MEAN_DELAY_BY_COMPANY_SQL = f"""
WITH {_EXPORT_DELAY}
SELECT {_win('event_ts', 2_592_000)} AS window_start, bus_company_name AS company, count(*) AS n,
       avg(delay_min) AS mean_delay
FROM ev GROUP BY ALL
"""

DELAY_CUBE_SQL = f"""
WITH {_EXPORT_DELAY.replace("bus_no, bus_company_name", "reason, bus_company_name")},
e AS (SELECT {_win('event_ts', 2_592_000)} AS window_start, area, nullif(lower(reason), '') AS reason,
             bus_company_name AS company, delay_min FROM ev)
SELECT window_start, grouping(area) = 0 AS by_area, grouping(reason) = 0 AS by_reason, grouping(company) = 0 AS by_company,
       area, reason, company, count(*) AS n, avg(delay_min) AS mean_delay
FROM e GROUP BY window_start, CUBE (area, reason, company)
"""

MEAN_DELAY_LOCAL_DAY_SQL = f"""
WITH {_EXPORT_DELAY}
SELECT CAST(substr(occurred_on, 1, 10) AS DATE) AS local_date, area, count(*) AS n, avg(delay_min) AS mean_delay
FROM ev GROUP BY ALL
"""

WINDOW_COUNT_SQL = f"WITH {_REASON_EVENTS} {_counts(_TOP_SIZES)}"

TOP_REASONS_HORIZONS_SQL = f"WITH {_REASON_EVENTS} {_top3(_counts(_TOP_SIZES))}"
TOP_REASONS_DAY_SQL = (
    f"WITH {_REASON_EVENTS} SELECT window_start, slot, reason, n FROM ({_top3(_counts(_TOP_SIZES[:1]))})"
)
TOP_REASONS_WEEK_SQL = (
    f"WITH {_REASON_EVENTS} SELECT window_start, slot, reason, n FROM ({_top3(_counts(_TOP_SIZES[1:]))})"
)

EXPORT_TOP_REASONS_SQL = f"""
WITH {_EXPORT_REASON},
slotted AS (SELECT event_ts, {_slot('occurred_on')} AS slot, reason FROM ev)
{_top3(_counts(_TOP_SIZES))}
"""

TOP_REASONS_BY_AREA_SQL = f"""
WITH {_EXPORT_REASON},
c AS (SELECT {_win('event_ts', 604_800)} AS window_start, upper(boro) AS area, reason, count(*) AS n
      FROM ev WHERE {_present('boro')} GROUP BY ALL)
SELECT window_start, area, reason, n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start, area ORDER BY n DESC, reason) AS rk FROM c
) WHERE rk <= 3
"""

REASON_TREND_BY_AREA_SQL = f"""
WITH {_EXPORT_REASON},
c AS (SELECT {_win('event_ts', 604_800)} AS w, upper(boro) AS area, reason, count(*) AS n
      FROM ev WHERE {_present('boro')} GROUP BY ALL),
t AS (SELECT w, area, sum(n) AS total FROM c GROUP BY ALL),
listed AS (SELECT w, area, reason FROM c UNION SELECT w + INTERVAL 7 DAY, area, reason FROM c)
SELECT listed.w AS window_start, listed.area, listed.reason, coalesce(c.n, 0) AS n, coalesce(c.n, 0) / t.total AS share,
       coalesce(c.n, 0) / t.total - coalesce(b.n, 0) / bt.total AS share_change
FROM listed JOIN t ON t.w = listed.w AND t.area = listed.area
LEFT JOIN c ON c.w = listed.w AND c.area = listed.area AND c.reason = listed.reason
LEFT JOIN c AS b ON b.w = listed.w - INTERVAL 7 DAY AND b.area = listed.area AND b.reason = listed.reason
LEFT JOIN t AS bt ON bt.w = listed.w - INTERVAL 7 DAY AND bt.area = listed.area
"""

REASON_SHARE_BY_SLOT_SQL = f"""
WITH {_REASON_EVENTS},
c AS (SELECT slot, reason, count(*) AS n FROM slotted WHERE slot IS NOT NULL GROUP BY ALL)
SELECT slot, reason, n, n / sum(n) OVER (PARTITION BY slot) AS share FROM c
"""

LATE_REPORT_ENTRIES_SQL = f"""
WITH t AS (
  SELECT bus_company_name AS company, {_instant('occurred_on')} AS o, {_instant('created_on')} AS c
  FROM incident_rows WHERE {_NOT_HEADER}
)
SELECT company, count(*) AS n, count(*) FILTER (WHERE epoch_ms(c) - epoch_ms(o) > 86400000) AS n_over_day,
       max(epoch_ms(c) - epoch_ms(o)) / 3600000.0 AS max_lag_h
FROM t WHERE o IS NOT NULL AND c IS NOT NULL GROUP BY company
"""

INCIDENTS_PER_SCHOOL_SQL = f"""
WITH s AS (
  SELECT DISTINCT busbreakdown_id, trim(unnest(string_split(schools_serviced, ',')), ' ') AS school_code
  FROM incident_rows
  WHERE {_NOT_HEADER} AND {_present('busbreakdown_id')} AND {_present('schools_serviced')}
)
SELECT school_code, count(*) AS n_reports FROM s WHERE length(school_code) > 0 GROUP BY school_code
"""

WORST_ROUTES_SQL = f"""
WITH d AS (
  SELECT DISTINCT school_year, upper(route_number) AS route, busbreakdown_id FROM incident_rows
  WHERE {_NOT_HEADER} AND {_present('route_number')} AND {_present('busbreakdown_id')}
),
c AS (SELECT school_year, route, count(*) AS n FROM d GROUP BY ALL)
SELECT school_year, route, n FROM (
  SELECT *, row_number() OVER (PARTITION BY school_year ORDER BY n DESC, route) AS rk FROM c
) WHERE rk <= 10
"""

DISTINCT_BUSES_DAY_EXACT_SQL = f"""
WITH {_EXPORT_DELAY}
SELECT {_win('event_ts', 86_400)} AS window_start, area, count(*) AS n_rows, count(DISTINCT bus_no) AS n_buses
FROM ev WHERE {_present('bus_no')} GROUP BY ALL
"""

# Exact order statistics the approximate quantile jobs are checked against.
DELAY_VALUES_WEEK_SQL = f"""
WITH {_DELAY_EVENTS}
SELECT {_win('event_ts', 604_800)} AS window_start, area, delay_min FROM ev
"""

ARRIVAL_LAGS_SQL = f"""
WITH {_DELAY_EVENTS}
SELECT "partition", (epoch_us("timestamp") - epoch_us(event_ts)) / 1e6 AS lag_s FROM ev
"""

# Live jobs with one trigger per UTC day of message time: a row arriving on day
# d is dropped for a horizon when its window ends at or before M(d-1), the
# largest event time of earlier days; windows ending after the largest event
# time are never emitted.
_TRIGGER_WATERMARKS = """
dd AS (SELECT *, CAST(floor(epoch("timestamp") / 86400) AS BIGINT) AS day FROM ev),
dm AS (SELECT day, max(event_ts) AS m FROM dd GROUP BY day),
mp AS (SELECT day, max(m) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m_prev FROM dm),
fin AS (SELECT max(event_ts) AS m_final FROM ev)
"""


def _kept(sizes, cols: str, src: str = "dd") -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS horizon, {_win('event_ts', secs)} AS window_start, {cols} "
        f"FROM {src} JOIN mp USING (day), fin "
        f"WHERE (m_prev IS NULL OR {_win('event_ts', secs)} + INTERVAL ({secs}) SECOND > m_prev) "
        f"AND {_win('event_ts', secs)} + INTERVAL ({secs}) SECOND <= m_final"
        for name, secs in sizes
    )


MEAN_DELAY_STREAM_SQL = f"""
WITH {_DELAY_EVENTS}, {_TRIGGER_WATERMARKS},
kept AS ({_kept(_MEAN_SIZES, "area, delay_min")})
SELECT horizon, window_start, area, avg(delay_min) AS mean_delay FROM kept GROUP BY ALL
"""

TOP_REASONS_STREAM_SQL = f"""
WITH {_REASON_EVENTS}, ev2 AS (SELECT ev.*, r."timestamp" FROM ev JOIN reason_messages r USING ("partition", "offset")
                            WHERE ev.event_ts IS NOT NULL),
dd AS (SELECT *, CAST(floor(epoch("timestamp") / 86400) AS BIGINT) AS day, {_slot('occurred_on')} AS slot FROM ev2),
dm AS (SELECT day, max(event_ts) AS m FROM dd GROUP BY day),
mp AS (SELECT day, max(m) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m_prev FROM dm),
fin AS (SELECT max(event_ts) AS m_final FROM ev2),
kept AS ({_kept(_TOP_SIZES, "slot, reason")}),
c AS (SELECT horizon, window_start, slot, reason, count(*) AS n FROM kept WHERE slot IS NOT NULL GROUP BY ALL)
{_top3("SELECT * FROM c")}
"""

LATE_EVENTS_DROPPED_SQL = f"""
WITH {_DELAY_EVENTS},
o AS (SELECT *, max(event_ts) OVER (ORDER BY "timestamp", "partition", "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM ev),
h AS (SELECT * FROM (VALUES ('1 day', 86400), ('7 days', 604800), ('30 days', 2592000)) t(horizon, size)),
x AS (SELECT horizon, make_timestamp(epoch_us(event_ts) - epoch_us(event_ts) % (CAST(size AS BIGINT) * 1000000)) AS window_start,
             size, wm FROM o, h)
SELECT horizon, window_start, count(*) AS n_late FROM x
WHERE window_start + to_seconds(size) <= wm GROUP BY ALL
"""

STUDENTS_ON_DELAYED_BUSES_SQL = f"""
WITH {_EXPORT_DELAY.replace("bus_no, bus_company_name,", "bus_no, bus_company_name, number_of_students_on_the_bus AS students_text,")},
s AS (SELECT *, CASE WHEN regexp_full_match(students_text, '[0-9]+') THEN TRY_CAST(students_text AS BIGINT) END AS st FROM ev)
SELECT {_win('event_ts', 86_400)} AS window_start, area, count(*) AS n, count(st) AS n_counted,
       coalesce(sum(st), 0) AS students
FROM s GROUP BY ALL
"""

BREAKDOWN_SHARE_BY_COMPANY_SQL = f"""
SELECT bus_company_name AS company, school_year, count(*) AS n,
       count(*) FILTER (WHERE breakdown_or_running_late = 'Breakdown') AS n_breakdown,
       count(*) FILTER (WHERE breakdown_or_running_late = 'Breakdown') / count(*) AS share
FROM incident_rows WHERE {_NOT_HEADER} GROUP BY ALL
"""

# Report lines. DuckDB writes a double with the fewest digits that read back,
# which is the report's layout for magnitudes in [0.001, 10 000 000) and zero.
_LABEL = "strftime(window_start, '%Y-%m-%dT%H:%M:%S')"

DELAY_REPORT_SQL = f"""
WITH {_DELAY_EVENTS}, m AS ({_horizons_union(_MEAN_SIZES)})
SELECT horizon, window_start,
       {_LABEL} || string_agg(', ' || area || ', ' || CAST(mean_delay AS VARCHAR), '' ORDER BY area) AS line
FROM m GROUP BY horizon, window_start
"""

REASON_REPORT_SQL = f"""
WITH {_REASON_EVENTS}, t AS ({_top3(_counts(_TOP_SIZES))})
SELECT horizon, window_start,
       {_LABEL} || ', Slot A'
       || coalesce(string_agg(', ' || reason, '' ORDER BY n DESC, reason) FILTER (WHERE slot = 'Slot A'), '')
       || ', Slot B'
       || coalesce(string_agg(', ' || reason, '' ORDER BY n DESC, reason) FILTER (WHERE slot = 'Slot B'), '') AS line
FROM t GROUP BY horizon, window_start
"""

BUS_INCIDENT_SESSIONS_SQL = f"""
WITH {_EXPORT_DELAY},
o AS (SELECT bus_no, event_ts, lag(event_ts) OVER (PARTITION BY bus_no ORDER BY event_ts) AS prev
      FROM ev WHERE {_present('bus_no')}),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_ts) - epoch_us(prev) > 604800000000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY bus_no ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT bus_no, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS n FROM s GROUP BY bus_no, sid
"""

UPSERT_INCIDENT_TABLE_SQL = f"""
SELECT busbreakdown_id, row_id, last_updated_on, how_long_delayed FROM incident_rows
WHERE {_NOT_HEADER} AND {_present('busbreakdown_id')}
QUALIFY row_number() OVER (PARTITION BY busbreakdown_id ORDER BY last_updated_on DESC NULLS LAST, row_id DESC) = 1
"""

INCREMENTAL_EXPORT_MERGE_SQL = f"""
WITH p AS (SELECT line_id, string_split(regexp_replace(line, '\\r$', ''), ';') AS f FROM export_lines),
r AS (SELECT line_id, f[2] AS busbreakdown_id, f[19] AS last_updated_on, f[12] AS how_long_delayed FROM p
      WHERE f[8] IS DISTINCT FROM 'Occurred_On' AND {_present('f[2]')})
SELECT busbreakdown_id, line_id, last_updated_on, how_long_delayed FROM r
QUALIFY row_number() OVER (PARTITION BY busbreakdown_id ORDER BY last_updated_on DESC NULLS LAST, line_id DESC) = 1
"""

READ_FEED_SQL = 'SELECT key, value, "partition", "offset", "timestamp" FROM delay_messages'

EXPORT_REPORT_TEXT_SQL = f"""
SELECT CASE horizon WHEN '1 day' THEN 'output-query-1-day' WHEN '7 days' THEN 'output-query-1-week'
                    ELSE 'output-query-1-month' END AS topic, line FROM ({DELAY_REPORT_SQL})
UNION ALL
SELECT CASE horizon WHEN '1 day' THEN 'output-query-2-day' ELSE 'output-query-2-week' END, line
FROM ({REASON_REPORT_SQL})
"""

# Clusters: every code reaches the smallest code of its record (a star), and
# the closure of those links gives each code's smallest reachable code.
SCHOOL_ROUTE_COMPONENTS_SQL = """
WITH RECURSIVE
codes AS (
  SELECT DISTINCT row_id, trim(unnest(string_split(schools_serviced, ',')), ' ') AS code FROM incident_rows
  WHERE (occurred_on IS DISTINCT FROM 'Occurred_On') AND coalesce(length(schools_serviced) > 0, false)
),
c AS (SELECT * FROM codes WHERE length(code) > 0),
hub AS (SELECT row_id, min(code) AS h FROM c GROUP BY row_id),
e AS (SELECT DISTINCT c.code AS x, hub.h AS y FROM c JOIN hub USING (row_id)
      UNION SELECT hub.h, c.code FROM c JOIN hub USING (row_id)),
reach(x, r) AS (
  SELECT DISTINCT code, code FROM c
  UNION
  SELECT reach.x, e.y FROM reach JOIN e ON e.x = reach.r
)
SELECT x AS school_code, min(r) AS component FROM reach GROUP BY x
"""

# Seasonal forecast: each of the 28 days after the feed's last local date gets
# the mean count of its weekday over the 8 weeks up to that date.
FORECAST_DAILY_INCIDENTS_SQL = f"""
WITH {_DELAY_EVENTS},
daily AS (SELECT area, CAST(substr(occurred_on, 1, 10) AS DATE) AS local_date, count(*) AS n FROM ev GROUP BY ALL),
span AS (SELECT min(local_date) AS f, max(local_date) AS l FROM daily),
fut AS (SELECT l + CAST(k AS INTEGER) AS d FROM span, range(1, 29) AS t(k)),
season AS (
  SELECT d, d - CAST(364 * y + 7 * w AS INTEGER) AS past FROM fut, span, range(1, 100) AS a(y), range(-1, 2) AS b(w)
  WHERE d - CAST(364 * y + 7 * w AS INTEGER) BETWEEN f AND l
),
alike AS (
  SELECT * FROM season UNION ALL
  SELECT d, d - CAST(7 * w AS INTEGER) FROM fut, span, range(1, 5200) AS a(w)
  WHERE d NOT IN (SELECT d FROM season) AND d - CAST(7 * w AS INTEGER) BETWEEN f AND l
),
days AS (SELECT d, count(*) AS c FROM alike GROUP BY d),
found AS (SELECT area, d, sum(n) AS n FROM alike JOIN daily ON local_date = past GROUP BY ALL)
SELECT area, d AS local_date, CAST(coalesce(found.n, 0) / c AS DOUBLE) AS forecast
FROM (SELECT DISTINCT area FROM daily) CROSS JOIN days LEFT JOIN found USING (area, d)
"""
