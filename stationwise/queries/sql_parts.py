"""DuckDB SQL fragments shared by multiple queries."""

from __future__ import annotations


def to_decimal_sql(expr: str) -> str:
    """Return SQL that casts `expr` to a decimal with nine decimal places."""
    return f"CAST({expr} AS DECIMAL(38, 9))"


def round_half_away_sql(expr: str, decimals: int) -> str:
    return f"CAST(round({to_decimal_sql(expr)}, {decimals}) AS DOUBLE)"


def round_half_even_sql(expr: str, decimals: int) -> str:
    scaled = f"CAST({expr} AS DECIMAL(30, 9)) * {10**decimals}"
    rounded = f"if(abs({scaled}) % 2 = 0.5, trunc({scaled}), round({scaled}))"
    return f"CAST({rounded} AS DOUBLE) / {10**decimals}"


def trend_arrow_sql(change_expr: str) -> str:
    return f"CASE sign({to_decimal_sql(change_expr)}) WHEN 1 THEN '↑' WHEN -1 THEN '↓' ELSE '→' END"


def with_iqr_fences_sql(relation: str, group_keys: str) -> str:
    """Return SQL that adds group statistics, IQR fences and the outlier `kind` to `relation`."""
    return f"""(
        SELECT *, {IQR_OUTLIER_KIND_SQL} AS kind
        FROM {relation} JOIN {iqr_fences_sql(relation, group_keys)} USING ({group_keys}))"""


def iqr_fences_sql(relation: str, group_keys: str) -> str:
    return f"""(
        SELECT {group_keys}, count(*) AS group_size, avg(value) AS mean, stddev_samp(value) AS sd,
               quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
               q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM {relation} GROUP BY {group_keys})"""


def with_next_reading_sql(relation: str) -> str:
    """Return SQL that adds the next reading in each series and the interval to it in microseconds."""
    return f"""(
        SELECT *, lead(ts) OVER w AS next_ts, lead(value) OVER w AS next_value,
               epoch_us(next_ts) - epoch_us(ts) AS micros
        FROM {relation} WINDOW w AS (PARTITION BY station_id, sensor_id ORDER BY ts, value))"""


def find_gaps_sql(relation: str) -> str:
    return f"""
        SELECT station_id, sensor_id, ts AS gap_start, next_ts AS gap_end,
               micros / 3600e6 AS gap_hours
        FROM {with_next_reading_sql(relation)} WHERE micros > 3 * 3600e6"""


IQR_OUTLIER_KIND_SQL = f"""
    CASE WHEN {to_decimal_sql("value")} < {to_decimal_sql("lower_fence")} THEN 'low'
         WHEN {to_decimal_sql("value")} > {to_decimal_sql("upper_fence")} THEN 'high' END"""
LIMIT_OUTLIER_KIND_SQL = """
    CASE WHEN value < 0 THEN 'below_absolute' WHEN value > 40 THEN 'above_absolute'
         WHEN value < 5 THEN 'below_normal' WHEN value > 35 THEN 'above_normal' END"""
MONTH_START_SQL = "CAST(date_trunc('month', ts) AS DATE)"
WEEK_START_SQL = "CAST(date_trunc('week', ts) AS DATE)"

AUDITED_OBSERVATIONS_SQL = (
    "(SELECT * FROM observations WHERE ts BETWEEN '2025-01-01' AND '2025-11-01')"
)
STATIONS_WITH_MUNICIPALITY_SQL = (
    "(SELECT * FROM stations JOIN municipalities USING (municipality_id))"
)
DIMENSION_JOINS_SQL = f"JOIN {STATIONS_WITH_MUNICIPALITY_SQL} USING (station_id) JOIN sensors USING (sensor_id)"
NAMED_SERIES_COLUMNS_SQL = (
    "station_id, sensor_id, station_name, municipality_name, sensor_name"
)
INTERVALS = f"""(
    SELECT *, micros / 60e6 AS minutes FROM {with_next_reading_sql(AUDITED_OBSERVATIONS_SQL)}
    WHERE micros > 0 AND micros <= 180 * 60e6)"""
VALID_ARRIVALS_SQL = "(SELECT DISTINCT * FROM arrivals WHERE COLUMNS(*) IS NOT NULL)"

PARSED_FEED_SQL = r"""(
    SELECT *,
           list_filter(
               [if(station_id IS NULL, 'station_id', ''), if(sensor_id IS NULL, 'sensor_id', ''),
                if(ts_text IS NULL, 'ts_text', ''), if(value IS NULL, 'value', ''),
                if(station_name IS NULL, 'station_name', ''),
                if(department_name IS NULL, 'department_name', ''),
                if(municipality_name IS NULL, 'municipality_name', ''),
                if(zone_name IS NULL, 'zone_name', ''), if(latitude IS NULL, 'latitude', ''),
                if(longitude IS NULL, 'longitude', ''), if(sensor_name IS NULL, 'sensor_name', ''),
                if(unit IS NULL, 'unit', '')],
               lambda name: name != '')[1] AS null_column,
           if(null_column IS NULL AND regexp_full_match(
                  trim(ts_text, ' '),
                  '(?i)\d{4} [a-z]{3} \d\d? (0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [ap]m'),
              try_strptime(trim(ts_text, ' '), '%Y %b %d %I:%M:%S %p'), NULL) AS ts
    FROM raw_feed)"""
VALID_FEED_SQL = f"(SELECT * FROM {PARSED_FEED_SQL} WHERE ts IS NOT NULL)"

_VALUE_STATS_SQL = f"""
    min(value) AS min_value, max(value) AS max_value, {round_half_away_sql("avg(value)", 2)} AS mean_value,
    {round_half_away_sql("stddev_samp(value)", 2)} AS sd_value"""


def series_rollup_sql(
    relation: str, bucket_expr: str = "CAST(ts AS DATE) AS obs_day"
) -> str:
    return f"""
        SELECT {bucket_expr}, station_id, sensor_id, count(*) AS readings, {_VALUE_STATS_SQL},
               first(value ORDER BY ts, value) AS first_value,
               last(value ORDER BY ts, value) AS last_value
        FROM {relation} GROUP BY ALL"""


def monthly_rollup_sql(relation: str) -> str:
    return f"""
        SELECT {MONTH_START_SQL} AS obs_month, station_id, sensor_id, count(*) AS readings, {_VALUE_STATS_SQL},
               {round_half_away_sql("median(value)", 2)} AS median_value
        FROM {relation} GROUP BY ALL"""


def municipality_rollup_sql(relation: str) -> str:
    return f"""
        SELECT CAST(ts AS DATE) AS obs_day, municipality_id, municipality_name,
               count(*) AS readings, count(DISTINCT station_id) AS stations, {_VALUE_STATS_SQL}
        FROM {relation} JOIN {STATIONS_WITH_MUNICIPALITY_SQL} USING (station_id) GROUP BY ALL"""


def histogram_sql(values_sql: str, num_bins: int, count_alias: str) -> str:
    """Return SQL that computes a histogram of column `x` in the `values_sql` subquery."""
    return f"""
        WITH v AS {values_sql},
        span AS (SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
                        max(x) + if(min(x) = max(x), 0.5, 0) AS hi FROM v HAVING count(*) > 0),
        binned AS (SELECT least(1 + floor({to_decimal_sql(f"{num_bins} * (x - lo) / (hi - lo)")}), {num_bins})
                   AS bin FROM v, span)
        SELECT n::INT AS bin_number, lo + (hi - lo) * (n - 1) / {num_bins} AS lower_edge,
               lo + (hi - lo) * n / {num_bins} AS upper_edge,
               (SELECT count(*) FROM binned WHERE bin = n) AS {count_alias}
        FROM span, range(1, {num_bins} + 1) numbers(n)"""
