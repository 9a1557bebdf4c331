"""Building blocks for the reference SQL (DuckDB dialect) that states what the jobs return.

The jobs' tests run this SQL in DuckDB over the same tables, registered as
views under their table names, and compare results. Labels, formats and
thresholds come from the same presets as the Spark jobs. Means and rates
are computed from integer cents with explicit half-up rounding, so the SQL
states the exact decimal answer rather than a floating-point one.
"""

from __future__ import annotations

from collections.abc import Mapping

from txlake.config import (AMOUNT_CEILING, CALENDAR_END, CALENDAR_START, CARD_TYPE_LABELS, CITY_LABELS, FAIL_LABELS,
                           IN_PROGRESS_LABELS, STATUS_LABELS, SUCCESS_LABELS)


def quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def in_list(values) -> str:
    return "(" + ", ".join(quote(v) for v in values) + ")"


def title_case(x: str) -> str:
    """Spark's initcap: lower-case, then upper-case the first letter of each space-separated word."""
    return f"array_to_string(list_transform(string_split(lower({x}), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')"


def lookup_label(x: str, mapping: Mapping[str, str]) -> str:
    key = f"lower(trim({x}, ' '))"
    by_label: dict[str, list[str]] = {}
    for variant, label in mapping.items():
        by_label.setdefault(label, []).append(variant)
    whens = " ".join(f"WHEN {key} IN {in_list(v)} THEN {quote(label)}" for label, v in by_label.items())
    return f"CASE {whens} ELSE {title_case(f'trim({x}, {quote(' ')})')} END"


def exact_lookup(x: str, mapping: Mapping[str, str]) -> str:
    by_label: dict[str, list[str]] = {}
    for variant, label in mapping.items():
        by_label.setdefault(label, []).append(variant)
    whens = " ".join(f"WHEN {x} IN {in_list(v)} THEN {quote(label)}" for label, v in by_label.items())
    return f"CASE {whens} ELSE {x} END"


ASCII_DIGITS = "0123456789"
# Persian and Arabic-Indic digits, which the amount parser also reads.
PERSIAN_DIGITS = "۰۱۲۳۴۵۶۷۸۹"
ARABIC_INDIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"
NUMBER_RE = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def amount(x: str) -> str:
    a = f"translate(translate({x}, '{PERSIAN_DIGITS}', '{ASCII_DIGITS}'), '{ARABIC_INDIC_DIGITS}', '{ASCII_DIGITS}')"
    return (f"CASE WHEN regexp_full_match({a}, '{NUMBER_RE}') "
            f"THEN try_cast(regexp_replace({a}, '^\\s+|\\s+$', '', 'g') AS DECIMAL(18,2)) END")


def int_id(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '\\s*[+-]?[0-9]+\\s*') THEN try_cast(trim({x}) AS INTEGER) END"


def clock(x: str, fmt: str) -> str:
    """Timestamp for text in exactly a Spark pattern ('yyyy-MM-dd HH:mm:ss' or 'HH:mm yyyy-MM-dd')."""
    shape = fmt.replace("yyyy", "[0-9]{4}").replace("MM", "[0-9]{2}").replace("dd", "[0-9]{2}")
    shape = shape.replace("HH", "[0-9]{2}").replace("mm", "[0-9]{2}").replace("ss", "[0-9]{2}")
    strp = fmt.replace("yyyy", "%Y").replace("MM", "%m").replace("dd", "%d").replace("HH", "%H")
    strp = strp.replace("mm", "%M").replace("ss", "%S")
    return f"CASE WHEN regexp_full_match({x}, '{shape}') THEN try_strptime({x}, '{strp}') END"


def boolean(x: str) -> str:
    k = f"lower(trim({x}, ' '))"
    return f"CASE WHEN {k} IN ('true','t','yes','y','1') THEN true WHEN {k} IN ('false','f','no','n','0') THEN false END"


def unit(scale: int) -> str:
    """The decimal literal 10^-scale (multiplying by it keeps DuckDB in exact decimals)."""
    return f"CAST('0.{'0' * (scale - 1)}1' AS DECIMAL(18,{scale}))"


def cents(x: str) -> str:
    return f"CAST(({x}) * 100 AS HUGEINT)"


def mean(sum_expr: str, n_expr: str, scale: int, precision: int = 22) -> str:
    """Exact mean of a money sum over a count, half away from zero, as DECIMAL(precision, scale)."""
    sc, n, p = cents(sum_expr), f"CAST({n_expr} AS HUGEINT)", 10 ** scale
    q = f"sign({sc}) * ((2 * abs({sc}) * {p} + 100 * {n}) // (200 * {n}))"
    return f"CAST(CASE WHEN {n} > 0 THEN CAST({q} AS DECIMAL(38,0)) * {unit(scale)} END AS DECIMAL({precision},{scale}))"


def pct(count_expr: str, total_expr: str) -> str:
    """count * 100 / total, half up, as DECIMAL(10,2) (non-negative operands)."""
    c, t = f"CAST({count_expr} AS HUGEINT)", f"CAST({total_expr} AS HUGEINT)"
    return f"CAST(CASE WHEN {t} <> 0 THEN CAST((2 * {c} * 10000 + {t}) // (2 * {t}) AS DECIMAL(38,0)) * {unit(2)} END AS DECIMAL(10,2))"


def money_pct(part_expr: str, total_expr: str) -> str:
    """100 * part / total for money values, half away from zero, as DECIMAL(10,2)."""
    p, t = cents(part_expr), cents(total_expr)
    q = f"sign({p}) * sign({t}) * ((2 * abs({p}) * 10000 + abs({t})) // (2 * abs({t})))"
    return f"CAST(CASE WHEN {t} <> 0 THEN CAST({q} AS DECIMAL(38,0)) * {unit(2)} END AS DECIMAL(10,2))"


SMALL_FMT = "HH:mm yyyy-MM-dd"
MAIN_FMT = "yyyy-MM-dd HH:mm:ss"

FEED_ROWS = f"""
feed_rows AS (
  SELECT 'trx_10k' AS source_system, status AS status_raw, "time" AS time_raw, card_type AS card_type_raw,
         city AS city_raw, amount AS amount_raw, CAST(id AS VARCHAR) AS id_raw, id AS id_int, _source_file,
         CAST(NULL AS INTEGER) AS field, CAST(NULL AS INTEGER) AS discount_raw,
         CAST(NULL AS INTEGER) AS balance_before_raw, CAST(NULL AS VARCHAR) AS is_weekend_raw, ingested_at
  FROM brz_txn_main
  UNION ALL
  SELECT 'trx_99', status, "time", card_type, city, amount, CAST(id AS VARCHAR), id, _source_file,
         NULL, NULL, NULL, NULL, ingested_at FROM brz_txn_minute_first
  UNION ALL
  SELECT 'trx_extra_10k', status, "time", card_type, city, amount, id, NULL, _source_file,
         field, discount, balance_before, is_weekend, ingested_at FROM brz_txn_extra
  UNION ALL
  SELECT 'trx_small', status, "time", card_type, city, amount, id, NULL, _source_file,
         NULL, NULL, NULL, NULL, ingested_at FROM brz_txn_small
)"""

PARSED_ROWS = f"""
parsed_rows AS (
  SELECT *,
    {lookup_label('status_raw', STATUS_LABELS)} AS status,
    {lookup_label('card_type_raw', CARD_TYPE_LABELS)} AS card_type,
    {lookup_label('city_raw', CITY_LABELS)} AS city,
    CASE WHEN source_system IN ('trx_10k', 'trx_extra_10k') THEN {clock('time_raw', MAIN_FMT)}
         ELSE {clock('time_raw', SMALL_FMT)} END AS ts,
    {amount('amount_raw')} AS amount,
    COALESCE(id_int, {int_id('id_raw')}) AS id
  FROM feed_rows
)"""

DERIVED_ROWS = f"""
derived_rows AS (
  SELECT *,
    sha256(concat_ws('||', source_system, CAST(id AS VARCHAR), status, card_type, city,
           CAST(transaction_date AS VARCHAR), CAST(hour AS VARCHAR), CAST(minute AS VARCHAR),
           CAST(second AS VARCHAR), CAST(amount AS VARCHAR))) AS transaction_key
  FROM (SELECT *, CAST(ts AS DATE) AS transaction_date, CAST(hour(ts) AS INTEGER) AS hour,
               CAST(minute(ts) AS INTEGER) AS minute, CAST(second(ts) AS INTEGER) AS second,
               amount < 0 AS is_debt FROM parsed_rows)
)"""

FLAGGED_ROWS = f"""
flagged_rows AS (
  SELECT *,
    CASE WHEN time_raw IS NOT NULL AND time_raw <> '' AND transaction_date IS NULL THEN 'invalid_time'
         WHEN amount IS NULL THEN 'missing_amount'
         WHEN abs(amount) > {AMOUNT_CEILING} THEN 'amount_out_of_range'
         WHEN id IS NULL THEN 'missing_id' END AS reject_reason
  FROM derived_rows
)"""

CLEAN_ROWS = f"""
clean_rows AS (
  SELECT transaction_key, source_system, id, status, card_type, city, transaction_date, hour, minute, second,
         amount, is_debt, CAST(NULL AS DECIMAL(18,2)) AS fees, CAST(discount_raw AS DECIMAL(18,2)) AS discount,
         CAST(balance_before_raw AS DECIMAL(18,2)) AS balance_before, {boolean('is_weekend_raw')} AS is_weekend,
         _source_file
  FROM flagged_rows WHERE reject_reason IS NULL
)"""

SILVER = """
silver AS (
  SELECT * FROM clean_rows QUALIFY row_number() OVER (PARTITION BY transaction_key ORDER BY _source_file) = 1
)"""


def members(dim_label: str, name: str) -> str:
    return (f"SELECT DISTINCT trim({dim_label}, ' ') AS {name} FROM silver "
            f"WHERE {dim_label} IS NOT NULL AND trim({dim_label}, ' ') <> ''")


DIMS = f"""
dim_card AS (SELECT CAST(row_number() OVER (ORDER BY card_provider) AS INTEGER) AS card_id, card_provider
             FROM ({members('card_type', 'card_provider')})),
dim_location AS (SELECT CAST(row_number() OVER (ORDER BY city_name) AS INTEGER) AS location_id, city_name
                 FROM ({members('city', 'city_name')})),
dim_status AS (SELECT CAST(row_number() OVER (ORDER BY status_label) AS INTEGER) AS status_id, status_label
               FROM ({members('status', 'status_label')})),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, CAST(d AS DATE) AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
         CAST(day(d) AS INTEGER) AS day, dayname(d) AS day_name, monthname(d) AS month_name,
         CAST(weekofyear(d) AS INTEGER) AS week_of_year, dayofweek(d) IN (0, 6) AS is_weekend
  FROM (SELECT unnest(generate_series(DATE '{CALENDAR_START}', DATE '{CALENDAR_END}', INTERVAL 1 DAY)) AS d)
),
dim_time AS (
  SELECT CAST(h * 100 + m AS INTEGER) AS time_id, CAST(h AS INTEGER) AS hour, CAST(m AS INTEGER) AS minute,
         CASE WHEN h BETWEEN 5 AND 11 THEN 'Morning' WHEN h BETWEEN 12 AND 16 THEN 'Afternoon'
              WHEN h BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS time_of_day
  FROM range(24) t(h), range(60) u(m)
),
fact AS (
  SELECT s.transaction_key, s.source_system, s.id AS source_id, dd.date_sk,
         CASE WHEN s.hour IS NOT NULL AND s.minute IS NOT NULL THEN s.hour * 100 + s.minute END AS time_id,
         c.card_id, l.location_id, st.status_id, s.amount, COALESCE(s.fees, 0) AS fees,
         COALESCE(s.discount, 0) AS discount, COALESCE(s.balance_before, 0) AS balance_before, s.is_debt,
         dd.is_weekend, s._source_file
  FROM silver s
  LEFT JOIN dim_date dd ON s.transaction_date = dd.full_date
  LEFT JOIN dim_card c ON trim(s.card_type, ' ') = c.card_provider
  LEFT JOIN dim_location l ON trim(s.city, ' ') = l.city_name
  LEFT JOIN dim_status st ON trim(s.status, ' ') = st.status_label
)"""


def count_when(cond: str) -> str:
    """Rows where ``cond`` holds; 0 (not NULL) when it never does."""
    return f"count(CASE WHEN {cond} THEN 1 END)"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


FEED_CTES = with_ctes(FEED_ROWS, PARSED_ROWS, DERIVED_ROWS, FLAGGED_ROWS)
CLEAN_CTES = with_ctes(FEED_ROWS, PARSED_ROWS, DERIVED_ROWS, FLAGGED_ROWS, CLEAN_ROWS)
SILVER_CTES = with_ctes(FEED_ROWS, PARSED_ROWS, DERIVED_ROWS, FLAGGED_ROWS, CLEAN_ROWS, SILVER)
STAR_CTES = with_ctes(FEED_ROWS, PARSED_ROWS, DERIVED_ROWS, FLAGGED_ROWS, CLEAN_ROWS, SILVER, DIMS)

SUCCESS_IN = in_list(SUCCESS_LABELS)
FAIL_IN = in_list(FAIL_LABELS)
IN_PROGRESS_IN = in_list(IN_PROGRESS_LABELS)
