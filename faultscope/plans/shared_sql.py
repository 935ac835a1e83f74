"""DuckDB SQL fragments shared by the ``*_SQL`` constants."""

SERIES = "instance, request_type"
ERRORS = "CASE WHEN status >= 400 THEN request_count ELSE 0 END"
TRAFFIC = f"sum(request_count)::BIGINT AS requests, sum({ERRORS})::BIGINT AS errors"
MEASURES = """sum(request_count)::BIGINT AS request_count, sum(time_sum) AS time_sum,
    sum(size_sum) AS size_sum"""
SCORE = """count(anomaly_adj) AS significant, count(*) FILTER (anomaly_adj = 1) AS flagged,
    avg(anomaly_adj) AS score"""
DETAIL_METRICS = ("total", "total_time", "success_time", "error_rate", "avg_size")


def clean_rows(log: str) -> str:
    """Build a subquery that drops rows with null keys and adds date and bucket columns."""
    return f"""(
        SELECT * REPLACE (coalesce(request_count, 0) AS request_count,
                          coalesce(time_sum, 0) AS time_sum, coalesce(size_sum, 0) AS size_sum),
               ts::DATE AS log_date, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket_start,
               max(ts::DATE) OVER () AS latest_day
        FROM {log}
        WHERE dc IS NOT NULL AND ts IS NOT NULL AND instance IS NOT NULL
          AND request_type IS NOT NULL AND status IS NOT NULL)"""


def comparison_rows(log: str, incident_day: str = "latest_day") -> str:
    """Build a subquery for a log's target and history rows, labeled with ``weeks_back``."""
    return f"""(
        SELECT *, ({incident_day}) - log_date AS day_offset, (day_offset // 7)::INT AS weeks_back
        FROM {clean_rows(log)} WHERE day_offset BETWEEN 0 AND 57 AND day_offset - 7 * weeks_back < 2)"""


LATEST_DAY = f"(SELECT max(log_date) FROM {clean_rows('simple_log')})"
BOTH_LOGS = f"""(
    SELECT 'simple' AS log_name, * FROM {clean_rows("simple_log")}
    UNION ALL SELECT 'pfe', * FROM {clean_rows("pfe_log")})"""


def ratio(numerator: str, denominator: str) -> str:
    """Build a safe division expression that returns 0 unless the denominator is positive."""
    return f"CASE WHEN {denominator} > 0 THEN ({numerator})::DOUBLE / ({denominator}) ELSE 0 END"


def indicator(expr: str) -> str:
    """Build an expression that parses a work-state indicator string as a boolean."""
    return f"""NOT (lower(trim(coalesce({expr}, ''), ' ')) IN ('', 'false')
        OR regexp_full_match(trim({expr}, ' '), '[+-]?(0+[.]?0*|[.]0+)'))"""


DATED_STATES = f"""(
    SELECT instance, try_cast(state_date AS DATE) AS state_day,
           bool_or({indicator("day_state")}) AS day_state,
           bool_or({indicator("biweek_state")}) AS biweek_state
    FROM work_state
    WHERE instance IS NOT NULL AND strftime(try_cast(state_date AS DATE), '%Y-%m-%d') = state_date
    GROUP BY ALL)"""


def activity(rows: str, parent_keys: str = "instance") -> str:
    """Build a subquery for each series' activity and whether it meets the activity thresholds."""
    return f"""(
        SELECT *, activity / max(activity) OVER parent AS activity_share,
               activity * 10 >= 3 * max(activity) OVER parent
                   AND activity * 10 >= max(activity) OVER () AS active
        FROM (SELECT {parent_keys}, request_type, count(DISTINCT (bucket_start, status)) AS activity
              FROM {rows} WHERE weeks_back > 0 GROUP BY ALL)
        WINDOW parent AS (PARTITION BY {parent_keys}))"""


def active_rows(log: str, parent_keys: str = "instance") -> str:
    """Build a subquery that filters a log's comparison rows to active series."""
    return f"""(
        WITH every_series AS MATERIALIZED {comparison_rows(log)}
        SELECT * FROM every_series
        SEMI JOIN (FROM {activity("every_series", parent_keys)} WHERE active)
        USING ({parent_keys}, request_type))"""


def band(
    rows: str, metric: str, keys: str = SERIES, percent: int = 75, sigmas: int = 2
) -> str:
    """Build SQL for a metric's depth, history, sigma, target, bounds and deviation per series."""
    requests = "sum(request_count)"
    source = rows
    partition_clause = "PARTITION BY incident_day" if "incident_day" in keys else ""
    agg_expr = {
        "total": f"{requests} / count(DISTINCT weeks_back)",
        "error_rate": ratio(f"sum({ERRORS})", requests),
        "avg_size": ratio("sum(size_sum)", requests),
        "avg_time": ratio("sum(time_sum)", requests),
        "avg_success_time": ratio(
            "sum(time_sum) FILTER (status < 400)", f"{requests} FILTER (status < 400)"
        ),
    }.get(metric, f"quantile_cont(latency, {percent / 100})")
    lower = f"history - {sigmas} * sigma"
    upper = f"history + {sigmas} * sigma"
    if metric in ("total_time", "success_time"):
        source = f"""(
            SELECT {keys}, weeks_back, bucket_start,
                   CASE WHEN {requests} = 0 THEN 0 ELSE sum(time_sum) / {requests} END AS latency
            FROM {rows} WHERE status < 400 OR '{metric}' = 'total_time' GROUP BY ALL)"""
        lower = f"CASE WHEN is_full AND history <> 0 THEN greatest({lower}, 1e-6) ELSE 0 END"
    elif metric in ("total", "avg_size"):
        lower = f"CASE WHEN is_full THEN greatest({lower}, 0) ELSE 0 END"
    else:
        lower = f"CASE WHEN history <= 0 THEN 0 WHEN is_full THEN greatest({lower}, 1e-6) ELSE 1e-6 END"
    if metric == "error_rate":
        upper = f"least({upper}, 0.999999e0)"
    return f"""(
        SELECT {keys}, depth, history, sigma, target, {lower} AS band_min, {upper} AS band_max,
               CASE WHEN history <= 0
                        THEN 100 * ('{metric}' = 'error_rate' AND requests > 0 AND target > 0)::INT
                    WHEN target > band_max THEN (target - band_max) / nullif(band_max, 0) * 100
                    WHEN target < band_min THEN (target - band_min) / nullif(band_min, 0) * 100
                    ELSE 0 END AS delta_pct
        FROM (
            SELECT {keys}, depth, requests, depth = max(depth) OVER ({partition_clause}) AS is_full,
                   coalesce(pooled, 0) AS history, coalesce(spread, 0) AS sigma,
                   coalesce(latest, 0) AS target
            FROM (SELECT {keys}, count(DISTINCT weeks_back)::INT AS depth, {requests} AS requests
                  FROM {rows} WHERE weeks_back > 0 GROUP BY ALL)
            LEFT JOIN (SELECT {keys}, {agg_expr} AS pooled FROM {source}
                       WHERE weeks_back > 0 GROUP BY ALL) USING ({keys})
            LEFT JOIN (SELECT {keys}, {agg_expr} AS latest FROM {source}
                       WHERE weeks_back = 0 GROUP BY ALL) USING ({keys})
            LEFT JOIN (SELECT {keys}, sqrt((count(*) * sum(shift * shift) - sum(shift) ** 2)
                                           / (count(*) * (count(*) - 1))) AS spread
                       FROM (SELECT {keys}, weekly - min(weekly) OVER (PARTITION BY {keys}) AS shift
                             FROM (SELECT {keys}, weeks_back, {agg_expr} AS weekly FROM {source}
                                   WHERE weeks_back > 0 GROUP BY {keys}, weeks_back))
                       GROUP BY ALL HAVING count(*) > 1) USING ({keys})))"""


def is_large_deviation(metric: str) -> str:
    """Build a predicate for whether a detail row's metric deviates enough to be flagged."""
    return f"({metric}_delta_pct <= -50 OR {metric}_delta_pct >= 100)"


FLAG_RULES = {
    "total": is_large_deviation("total"),
    "total_time": f"({is_large_deviation('total_time')} AND total_time_target >= 1)",
    "success_time": f"({is_large_deviation('success_time')} AND success_time_target >= 1)",
    "error_rate": (
        "(error_rate_target = 1 OR error_rate_target >= 1e-2 AND error_rate_delta_pct >= 100)"
    ),
    "avg_size": is_large_deviation("avg_size"),
}


def detail(
    rows: str, parent_keys: str = "instance", percent: int = 75, sigmas: int = 2
) -> str:
    """Build the detail table subquery from comparison rows.

    Volumes are scaled by 840 so that they are integers at every history depth up to 8.
    """
    keys = f"{parent_keys}, request_type"
    bands = " NATURAL JOIN ".join(
        f"""(SELECT {keys}, history AS {metric}_history, target AS {metric}_target,
                    band_min AS {metric}_min, band_max AS {metric}_max,
                    delta_pct AS {metric}_delta_pct
             FROM {band("judged_rows", metric, keys, percent, sigmas)})"""
        for metric in DETAIL_METRICS
    )
    return f"""(
        WITH judged_rows AS MATERIALIZED (FROM {rows}),
        banded AS (
            SELECT *, max(total_history) OVER (PARTITION BY {parent_keys}) AS parent_max_total,
                   round(total_history * 840) * 10 >= round(parent_max_total * 840) AS total_in_stat
            FROM {bands})
        SELECT {keys},
               coalesce({is_large_deviation("total")} OR {is_large_deviation("total_time")} OR {is_large_deviation("success_time")}
                        OR {is_large_deviation("avg_size")} OR error_rate_delta_pct > 0, false)::INT AS anomaly,
               CASE WHEN total_in_stat THEN coalesce({" OR ".join(FLAG_RULES.values())}, false)::INT
               END AS anomaly_adj,
               * EXCLUDE ({keys})
        FROM banded)"""


SIMPLE_ROWS = comparison_rows("simple_log")
SIMPLE_DETAIL = detail(SIMPLE_ROWS)


def details_by_day(days_query: str, parent_keys: str = "instance") -> str:
    """Build the Simple log's detail subquery for each ``incident_day`` in ``days_query``."""
    rows = comparison_rows(
        f"simple_log, ({days_query}) AS days (incident_day)", "incident_day"
    )
    return detail(rows, f"incident_day, {parent_keys}")


def both_details(
    parent_keys: str = "instance", simple: str = "simple_log", pfe: str = "pfe_log"
) -> str:
    """Build a subquery that unions both logs' detail tables, labeled with ``log_name``."""
    return f"""(
        SELECT 'simple' AS log_name, * FROM {detail(comparison_rows(simple), parent_keys)}
        UNION ALL SELECT 'pfe', * FROM {detail(active_rows(pfe, parent_keys), parent_keys)})"""


def summary(
    details: str,
    parent_keys: str = "instance",
    states: str = "work_state",
    customers: str = "customer_instances",
) -> str:
    """Build the query for the report's summary table."""
    return f"""
        SELECT {parent_keys}, dc_origin, day_state, biweek_state, anomaly_adj_simple, anomaly_adj_pfe
        FROM (SELECT {parent_keys}, avg(anomaly_adj) FILTER (log_name = 'simple') AS anomaly_adj_simple,
                     avg(anomaly_adj) FILTER (log_name = 'pfe') AS anomaly_adj_pfe
              FROM {details} GROUP BY ALL)
        LEFT JOIN (SELECT {parent_keys}, bool_or({indicator("day_state::VARCHAR")}) AS day_state,
                          bool_or({indicator("biweek_state::VARCHAR")}) AS biweek_state
                   FROM {states} GROUP BY ALL) USING ({parent_keys})
        LEFT JOIN {customers} USING (instance)"""


def split_lines(feeds: str) -> str:
    """Build a subquery that deduplicates, decodes and splits the raw CSV lines of ``feeds``.

    ``fields`` is null if a line's quoting is malformed.
    """
    field_pattern = '"(?:[^"]|"")*"|[^",][^,]*|'
    return f"""(
        SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?:(?:{field_pattern}),)+') THEN [
                   nullif(if(part[1] = '"', replace(part[2:-2], '""', '"'), part), '')
                   FOR part IN regexp_extract_all(line_text || ',', '({field_pattern}),', 1)] END AS fields
        FROM (SELECT file_name, line_no, feed,
                     regexp_replace(coalesce(array_to_string(
                         [chr(('0x' || code)::INT) FOR code IN regexp_extract_all(digits, '..')],
                         ''), ''), '\\r$', '') AS line_text
              FROM (SELECT DISTINCT file_name, line_no, feed, hex(raw_line) AS digits
                    FROM export_lines WHERE feed IN ({feeds}))))"""


LOG_LINES = f"""(
    SELECT file_name, line_no, feed, line_text, fields[1] AS dc,
           try_strptime(fields[2], '%Y-%m-%d %H:%M:%S') AS ts,
           fields[3] AS instance, fields[4] AS request_type,
           try_cast(fields[5] AS INT) AS status, try_cast(fields[6] AS BIGINT) AS request_count,
           try_cast(fields[7] AS DOUBLE) AS time_sum, try_cast(fields[8] AS DOUBLE) AS size_sum,
           CASE WHEN len(fields) IS DISTINCT FROM 8 THEN 'shape'
                WHEN strftime(ts, '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM fields[2] THEN 'ts'
                WHEN NOT regexp_full_match(fields[5], '-?[0-9]+([.]0+)?')
                    OR fields[5] IS NOT NULL AND status IS NULL THEN 'status'
                WHEN NOT regexp_full_match(fields[6], '-?[0-9]+([.]0+)?')
                    OR fields[6] IS NOT NULL AND request_count IS NULL THEN 'request_count'
                WHEN NOT regexp_full_match(fields[7], '-?[0-9]+([.][0-9]+)?') THEN 'time_sum'
                WHEN NOT regexp_full_match(fields[8], '-?[0-9]+([.][0-9]+)?') THEN 'size_sum'
           END AS reason
    FROM {split_lines("'simple', 'pfe'")})"""
