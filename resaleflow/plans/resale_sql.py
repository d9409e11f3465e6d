"""The default-order results stated in SQL over the raw tables.

These statements say, independently of the DataFrame code, what several
queries return. They are written for DuckDB with the manifest and the four
extract tables registered as views under their table names, and are used to
check the Spark jobs. Regular expressions use RE2 syntax, so Unicode digits
are ``\\p{Nd}`` and white space is listed explicitly.
"""

from __future__ import annotations

# Unicode white space plus U+001C..U+001F, as a RE2 character class.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num(c: str) -> str:
    s = _strip(c)
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({s} AS DOUBLE) END")


def _tok(c: str) -> str:
    tokens = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
              "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
    listed = ", ".join("'" + t + "'" for t in tokens)
    return f"CASE WHEN {c} IN ({listed}) THEN NULL ELSE {c} END"


_TEXT = ["town", "flat_type", "block", "street_name", "storey_range", "floor_area_sqm", "flat_model",
         "lease_commence_date", "resale_price", "remaining_lease"]
_EXTRACTS = ["resale_2000_2012", "resale_2012_2014", "resale_2015_2016", "resale_2017_on"]
_TOWNS = ", ".join("'" + t + "'" for t in (
    "ANG MO KIO", "BEDOK", "BISHAN", "BUKIT BATOK", "BUKIT MERAH", "BUKIT PANJANG", "BUKIT TIMAH",
    "CENTRAL AREA", "CHOA CHU KANG", "CLEMENTI", "GEYLANG", "HOUGANG", "JURONG EAST", "JURONG WEST",
    "KALLANG/WHAMPOA", "MARINE PARADE", "PASIR RIS", "PUNGGOL", "QUEENSTOWN", "SEMBAWANG", "SENGKANG",
    "SERANGOON", "TAMPINES", "TOA PAYOH", "WOODLANDS", "YISHUN"))
_TYPES = ", ".join("'" + t + "'" for t in (
    "1 ROOM", "2 ROOM", "3 ROOM", "4 ROOM", "5 ROOM", "EXECUTIVE", "MULTI-GENERATION", "MULTI GENERATION"))
_MODELS = ", ".join("'" + t + "'" for t in (
    "IMPROVED", "NEW GENERATION", "MODEL A", "STANDARD", "SIMPLIFIED", "MODEL A-MAISONETTE", "MAISONETTE",
    "APARTMENT", "TERRACE", "ADJOINED FLAT", "TYPE S1", "TYPE S2", "DBSS", "MODEL A2", "PREMIUM APARTMENT",
    "PREMIUM MAISONETTE", "MULTI GENERATION", "PREMIUM APARTMENT LOFT", "2-ROOM", "3GEN",
    "IMPROVED-MAISONETTE"))

_COMBINED_COLS = "month, " + ", ".join(_TEXT)
_CLEANED_COLS = _COMBINED_COLS + ", lease_end_year"
_KEY_COLS = ", ".join(c for c in _CLEANED_COLS.split(", ") if c != "resale_price")

_RAW = " UNION ALL BY NAME ".join(f"SELECT '{t}' AS source_table, * FROM {t}" for t in _EXTRACTS)
_MONTH_OK = "regexp_full_match(month, '[0-9]{4}-(0?[1-9]|1[0-2])')"

# The chain of stages as common table expressions.
STAGES_SQL = f"""
WITH raw AS ({_RAW}),
tok AS (
  SELECT source_table, {_tok('month')} AS month, {', '.join(_tok(c) + ' AS ' + c for c in _TEXT)} FROM raw
),
parsed AS (
  SELECT source_table,
         CASE WHEN {_MONTH_OK} THEN make_date(CAST(substr(month, 1, 4) AS INT),
              CAST(split_part(month, '-', 2) AS INT), 1) END AS month,
         {', '.join(_TEXT)}
  FROM tok
),
cut AS (
  SELECT p.* FROM parsed p JOIN resale_manifest m ON p.source_table = m.source_table
  WHERE m.filter_from IS NULL
     OR p.month >= make_date(CAST(substr(m.filter_from, 1, 4) AS INT), CAST(split_part(m.filter_from, '-', 2) AS INT), 1)
),
combined AS (
  SELECT {_COMBINED_COLS} FROM cut WHERE month BETWEEN DATE '2012-01-01' AND DATE '2016-12-31'
),
flagged AS (
  SELECT *, concat_ws('',
    CASE WHEN coalesce(month BETWEEN DATE '2012-01-01' AND DATE '2016-12-31', false) THEN NULL ELSE 'invalid_date;' END,
    CASE WHEN coalesce(upper(town) IN ({_TOWNS}), false) THEN NULL ELSE 'invalid_town;' END,
    CASE WHEN coalesce(upper(flat_type) IN ({_TYPES}), false) THEN NULL ELSE 'invalid_flat_type;' END,
    CASE WHEN coalesce(upper(flat_model) IN ({_MODELS}), false) THEN NULL ELSE 'invalid_flat_model;' END,
    CASE WHEN coalesce(regexp_full_match(storey_range, '\\p{{Nd}}{{2}} TO \\p{{Nd}}{{2}}\\n?'), false) THEN NULL
         ELSE 'invalid_storey_range;' END) AS fail_reason
  FROM combined
),
validation_rejects AS (SELECT * FROM flagged WHERE fail_reason <> ''),
validated AS (SELECT {_COMBINED_COLS} FROM flagged WHERE fail_reason = ''),
normalised AS (
  SELECT month, {', '.join('upper(' + _strip(c) + ') AS ' + c for c in _TEXT)} FROM validated
),
coerced AS (
  SELECT month, town, flat_type, block, street_name, storey_range, {_num('floor_area_sqm')} AS floor_area_sqm,
         flat_model, lease_commence_date, {_num('resale_price')} AS resale_price, remaining_lease
  FROM normalised
),
cleaning_flag AS (
  SELECT *, (resale_price IS NULL OR resale_price <= 0 OR floor_area_sqm IS NULL
             OR floor_area_sqm < 20 OR floor_area_sqm > 400) AS bad FROM coerced
),
cleaning_rejects AS (
  SELECT {_COMBINED_COLS}, 'additional_cleaning_failed' AS fail_reason FROM cleaning_flag WHERE bad
),
year_typed AS (
  SELECT month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
         TRY_CAST(trunc({_num('lease_commence_date')}) AS INTEGER) AS lease_commence_date, resale_price
  FROM cleaning_flag WHERE NOT bad
),
lease_terms AS (
  SELECT *, CASE
      WHEN month IS NULL OR lease_end_year IS NULL OR lease_end_year NOT BETWEEN 1 AND 9999 THEN NULL
      WHEN date_diff('day', month, make_date(lease_end_year, 1, 1)) <= 0 THEN '0 Years 0 Months'
      ELSE CAST(date_diff('day', month, make_date(lease_end_year, 1, 1)) // 365 AS VARCHAR) || ' Years '
        || CAST((date_diff('day', month, make_date(lease_end_year, 1, 1)) % 365) // 30 AS VARCHAR) || ' Months'
    END AS remaining_lease
  FROM (SELECT *, lease_commence_date + 99 AS lease_end_year FROM year_typed)
),
lease_ordered AS (
  SELECT {_CLEANED_COLS} FROM lease_terms
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {_KEY_COLS} ORDER BY resale_price DESC NULLS LAST) AS rn
  FROM lease_ordered
),
business_key_duplicates AS (
  SELECT {_CLEANED_COLS}, 'duplicate_key_lower_price' AS fail_reason FROM ranked WHERE rn > 1
),
deduplicated AS (SELECT {_CLEANED_COLS} FROM ranked WHERE rn = 1),
group_price_stats AS (
  SELECT flat_type, town, CAST(count(*) AS BIGINT) AS rows, avg(resale_price) AS price_mean,
         stddev_samp(resale_price) AS price_std
  FROM deduplicated WHERE flat_type IS NOT NULL AND town IS NOT NULL GROUP BY flat_type, town
),
price_zscores AS (
  SELECT d.*, s.price_mean, s.price_std,
         (d.resale_price - s.price_mean) / NULLIF(s.price_std, 0) AS price_zscore
  FROM deduplicated d LEFT JOIN group_price_stats s ON d.flat_type = s.flat_type AND d.town = s.town
),
scored AS (
  SELECT *, coalesce(abs(price_zscore) > 3, false) OR coalesce(resale_price <= 10000, false) AS is_anomalous
  FROM price_zscores
),
price_anomaly_rejects AS (
  SELECT {_CLEANED_COLS}, 'anomalous_price' AS fail_reason FROM scored WHERE is_anomalous
),
resale_cleaned AS (SELECT {_CLEANED_COLS} FROM scored WHERE NOT is_anomalous),
monthly_average_price AS (
  SELECT strftime(month, '%Y-%m') AS year_month, town, flat_type, CAST(count(*) AS BIGINT) AS rows,
         avg(resale_price) AS avg_price
  FROM resale_cleaned WHERE month IS NOT NULL AND town IS NOT NULL AND flat_type IS NOT NULL
  GROUP BY 1, 2, 3
),
resale_identifiers AS (
  SELECT c.*, 'S'
    || lpad(substr(coalesce(regexp_extract(c.block, '(\\p{{Nd}}+)', 1), ''), 1, 3), 3, '0')
    || lpad(substr(CAST(CAST(trunc(coalesce(a.avg_price, 0)) AS BIGINT) AS VARCHAR), 1, 2), 2, '0')
    || strftime(c.month, '%m')
    || substr(upper({_strip('c.town')}), 1, 1) AS resale_identifier
  FROM resale_cleaned c LEFT JOIN monthly_average_price a
    ON strftime(c.month, '%Y-%m') = a.year_month AND c.town = a.town AND c.flat_type = a.flat_type
),
id_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY resale_identifier ORDER BY resale_price DESC NULLS LAST,
    {', '.join(c + ' ASC NULLS LAST' for c in _KEY_COLS.split(', '))}) AS rn
  FROM resale_identifiers
),
identifier_duplicates AS (
  SELECT {_CLEANED_COLS}, resale_identifier, 'transform_duplicate_identifier' AS fail_reason
  FROM id_ranked WHERE rn > 1
),
resale_transformed AS (SELECT {_CLEANED_COLS}, resale_identifier FROM id_ranked WHERE rn = 1),
resale_hashed AS (SELECT {_CLEANED_COLS}, sha256(resale_identifier) AS resale_identifier_hashed FROM resale_transformed)
"""


def _select(cte: str) -> str:
    return STAGES_SQL + f"SELECT * FROM {cte}"


COMBINED_SQL = _select("combined")
VALIDATION_REJECTS_SQL = _select("validation_rejects")
CLEANING_REJECTS_SQL = _select("cleaning_rejects")
LEASE_TERMS_SQL = _select("lease_ordered")
BUSINESS_KEY_DUPLICATES_SQL = _select("business_key_duplicates")
GROUP_PRICE_STATS_SQL = _select("group_price_stats")
PRICE_ZSCORES_SQL = STAGES_SQL + f"SELECT {_CLEANED_COLS}, price_mean, price_std, price_zscore, is_anomalous FROM scored"
PRICE_ANOMALY_REJECTS_SQL = _select("price_anomaly_rejects")
RESALE_CLEANED_SQL = _select("resale_cleaned")
MONTHLY_AVERAGE_PRICE_SQL = _select("monthly_average_price")
RESALE_IDENTIFIERS_SQL = _select("resale_identifiers")
IDENTIFIER_DUPLICATES_SQL = _select("identifier_duplicates")
RESALE_TRANSFORMED_SQL = _select("resale_transformed")
RESALE_HASHED_SQL = _select("resale_hashed")

ALL_REJECTS_SQL = STAGES_SQL + f"""
SELECT DISTINCT * FROM (
  SELECT month, town, flat_type, block, street_name, storey_range, {_num('floor_area_sqm')} AS floor_area_sqm,
         flat_model, TRY_CAST(trunc({_num('lease_commence_date')}) AS INTEGER) AS lease_commence_date,
         {_num('resale_price')} AS resale_price, remaining_lease, CAST(NULL AS INTEGER) AS lease_end_year,
         CAST(NULL AS VARCHAR) AS resale_identifier, fail_reason
  FROM validation_rejects
  UNION ALL
  SELECT month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
         TRY_CAST(trunc({_num('lease_commence_date')}) AS INTEGER), resale_price, remaining_lease,
         CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), fail_reason
  FROM cleaning_rejects
  UNION ALL
  SELECT {_CLEANED_COLS}, CAST(NULL AS VARCHAR), fail_reason FROM business_key_duplicates
  UNION ALL
  SELECT {_CLEANED_COLS}, CAST(NULL AS VARCHAR), fail_reason FROM price_anomaly_rejects
  UNION ALL
  SELECT {_CLEANED_COLS}, resale_identifier, fail_reason FROM identifier_duplicates
)
"""

IDENTIFIER_COLLISIONS_SQL = STAGES_SQL + """
SELECT resale_identifier, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT year(month)) AS BIGINT) AS years,
       CAST(count(DISTINCT town) AS BIGINT) AS towns, max(resale_price) AS max_price, min(resale_price) AS min_price
FROM resale_identifiers GROUP BY resale_identifier HAVING count(*) >= 2
"""

RULE_VIOLATION_COUNTS_SQL = STAGES_SQL + """
SELECT rule, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 'invalid_date' AS rule, count_if(fail_reason LIKE '%invalid_date;%') AS rows FROM flagged
  UNION ALL SELECT 'invalid_town', count_if(fail_reason LIKE '%invalid_town;%') FROM flagged
  UNION ALL SELECT 'invalid_flat_type', count_if(fail_reason LIKE '%invalid_flat_type;%') FROM flagged
  UNION ALL SELECT 'invalid_flat_model', count_if(fail_reason LIKE '%invalid_flat_model;%') FROM flagged
  UNION ALL SELECT 'invalid_storey_range', count_if(fail_reason LIKE '%invalid_storey_range;%') FROM flagged
)
"""

DATE_SPAN_SQL = STAGES_SQL + """
SELECT min(month) AS min_month, max(month) AS max_month, CAST(count(*) AS BIGINT) AS rows FROM combined
"""

PROFILE_DUPLICATES_SQL = STAGES_SQL + """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM combined)) AS BIGINT)
       AS distinct_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM combined)) AS BIGINT)
       AS duplicate_rows
FROM combined
"""

SOURCE_ROW_COUNTS_SQL = STAGES_SQL + """
SELECT p.source_table, CAST(count(*) AS BIGINT) AS rows_read,
  CAST(count_if(m.filter_from IS NOT NULL AND NOT coalesce(p.month >= make_date(CAST(substr(m.filter_from, 1, 4) AS INT),
       CAST(split_part(m.filter_from, '-', 2) AS INT), 1), false)) AS BIGINT) AS cutoff_dropped,
  CAST(count_if((m.filter_from IS NULL OR coalesce(p.month >= make_date(CAST(substr(m.filter_from, 1, 4) AS INT),
       CAST(split_part(m.filter_from, '-', 2) AS INT), 1), false))
       AND NOT coalesce(p.month BETWEEN DATE '2012-01-01' AND DATE '2016-12-31', false)) AS BIGINT) AS period_dropped,
  CAST((SELECT count(*) FROM cut c WHERE c.source_table = p.source_table
        AND c.month BETWEEN DATE '2012-01-01' AND DATE '2016-12-31') AS BIGINT) AS rows_combined
FROM parsed p JOIN resale_manifest m ON p.source_table = m.source_table
GROUP BY p.source_table
"""

UNPARSEABLE_NUMBERS_SQL = STAGES_SQL + f"""
SELECT column_name, value_text, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT 'floor_area_sqm' AS column_name, floor_area_sqm AS value_text FROM combined
  UNION ALL SELECT 'resale_price', resale_price FROM combined
  UNION ALL SELECT 'lease_commence_date', lease_commence_date FROM combined
) WHERE value_text IS NOT NULL AND {_num('value_text')} IS NULL
GROUP BY 1, 2
"""

MONTHLY_ROW_COUNTS_BY_SOURCE_SQL = STAGES_SQL + """
SELECT source_table, month, CAST(count(*) AS BIGINT) AS rows FROM parsed GROUP BY 1, 2
"""

RAW_VALIDATION_REASON_COUNTS_SQL = STAGES_SQL + f"""
SELECT source_table, fail_reason, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT source_table, concat_ws('',
    CASE WHEN coalesce(month BETWEEN DATE '2012-01-01' AND DATE '2016-12-31', false) THEN NULL ELSE 'invalid_date;' END,
    CASE WHEN coalesce(upper(town) IN ({_TOWNS}), false) THEN NULL ELSE 'invalid_town;' END,
    CASE WHEN coalesce(upper(flat_type) IN ({_TYPES}), false) THEN NULL ELSE 'invalid_flat_type;' END,
    CASE WHEN coalesce(upper(flat_model) IN ({_MODELS}), false) THEN NULL ELSE 'invalid_flat_model;' END,
    CASE WHEN coalesce(regexp_full_match(storey_range, '\\p{{Nd}}{{2}} TO \\p{{Nd}}{{2}}\\n?'), false) THEN NULL
         ELSE 'invalid_storey_range;' END) AS fail_reason
  FROM parsed
) WHERE fail_reason <> '' GROUP BY 1, 2
"""

MONTH_PARSE_FAILURES_SQL = STAGES_SQL + f"""
SELECT source_table, month AS month_text, CAST(count(*) AS BIGINT) AS rows FROM tok
WHERE month IS NOT NULL AND NOT {_MONTH_OK} GROUP BY 1, 2
"""

PROFILE_NULLS_SQL = STAGES_SQL + "SELECT column_name, CAST(nulls AS BIGINT) AS nulls FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL) AS nulls FROM combined"
    for c in ["month"] + _TEXT) + ")"

NORMALIZED_COMBINED_SQL = STAGES_SQL + f"""
SELECT month, {', '.join('upper(' + _strip(c) + ') AS ' + c for c in _TEXT)} FROM combined
"""

UNION_ALL_SOURCES_SQL = STAGES_SQL + f"SELECT {_COMBINED_COLS}, source_table FROM parsed"

NUMERIC_COLUMNS_OF_CLEANED_SQL = STAGES_SQL + """
SELECT floor_area_sqm, lease_commence_date, resale_price, lease_end_year FROM resale_cleaned
"""

PROFILE_SHAPE_SQL = STAGES_SQL + "SELECT CAST(count(*) AS BIGINT) AS rows, 11 AS columns FROM combined"

IDENTIFIER_FORMAT_CHECK_SQL = STAGES_SQL + """
SELECT coalesce(bool_and(starts_with(resale_identifier, 'S')), true) AS all_start_with_s,
       (SELECT coalesce(bool_and(length(resale_identifier_hashed) = 64), true) FROM resale_hashed) AS all_hash_64
FROM resale_transformed
"""

IDENTIFIER_LENGTH_DISTRIBUTION_SQL = STAGES_SQL + """
SELECT 'transformed' AS output, CAST(length(resale_identifier) AS INTEGER) AS length, CAST(count(*) AS BIGINT) AS rows
FROM resale_transformed WHERE resale_identifier IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'hashed', CAST(length(resale_identifier_hashed) AS INTEGER), CAST(count(*) AS BIGINT)
FROM resale_hashed WHERE resale_identifier_hashed IS NOT NULL GROUP BY 2
"""

IDENTIFIER_UNIQUENESS_SQL = STAGES_SQL + """
SELECT 'transformed' AS output, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT resale_identifier) AS BIGINT) AS distinct_values,
       count(*) = count(DISTINCT resale_identifier) AS all_unique FROM resale_transformed
UNION ALL
SELECT 'hashed', CAST(count(*) AS BIGINT), CAST(count(DISTINCT resale_identifier_hashed) AS BIGINT),
       count(*) = count(DISTINCT resale_identifier_hashed) FROM resale_hashed
"""


def _numeric_profile(col: str, value: str, with_std: bool) -> str:
    std = f"stddev_samp({value})" if with_std else "CAST(NULL AS DOUBLE)"
    return (f"SELECT '{col}' AS column_name, CAST(count({value}) AS BIGINT) AS count, avg({value}) AS mean, "
            f"{std} AS std, CAST(min({value}) AS DOUBLE) AS min, quantile_cont({value}, 0.25) AS p25, "
            f"quantile_cont({value}, 0.5) AS p50, quantile_cont({value}, 0.75) AS p75, "
            f"CAST(max({value}) AS DOUBLE) AS max FROM resale_cleaned")


PROFILE_NUMERIC_SQL = STAGES_SQL + " UNION ALL ".join([
    _numeric_profile("floor_area_sqm", "floor_area_sqm", True),
    _numeric_profile("resale_price", "resale_price", True),
    _numeric_profile("lease_commence_date", "CAST(lease_commence_date AS DOUBLE)", True),
    _numeric_profile("lease_end_year", "CAST(lease_end_year AS DOUBLE)", True),
    _numeric_profile("month", "CAST(date_diff('day', DATE '1970-01-01', month) AS DOUBLE)", False),
])

PROFILE_CATEGORIES_SQL = STAGES_SQL + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values, "
    f"coalesce(list_sort(list(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL))[1:20], []) AS first_values FROM combined"
    for c in _TEXT)

DISTINCT_TOWNS_FLAT_TYPES_SQL = STAGES_SQL + """
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) AS INTEGER) AS position
FROM (SELECT DISTINCT 'town' AS column_name, town AS value FROM resale_cleaned WHERE town IS NOT NULL
      UNION SELECT DISTINCT 'flat_type', flat_type FROM resale_cleaned WHERE flat_type IS NOT NULL)
"""

PREVIEW_ROWS_SQL = STAGES_SQL + f"""
, numbered AS (
  SELECT *, row_number() OVER (ORDER BY month ASC NULLS LAST, town ASC NULLS LAST, block ASC NULLS LAST,
                                        resale_identifier ASC NULLS LAST) AS position,
         count(*) OVER () AS total
  FROM resale_transformed
)
SELECT {_CLEANED_COLS}, resale_identifier, 'head' AS part, CAST(position AS BIGINT) AS position FROM numbered WHERE position <= 5
UNION ALL
SELECT {_CLEANED_COLS}, resale_identifier, 'tail', CAST(position AS BIGINT) FROM numbered WHERE position > total - 5
"""

RESALE_RUN_SUMMARY_SQL = STAGES_SQL + """
, counts AS (
  SELECT 'validation' AS stage, 1 AS position, (SELECT count(*) FROM validation_rejects) AS rejected
  UNION ALL SELECT 'cleaning', 2, (SELECT count(*) FROM cleaning_rejects)
  UNION ALL SELECT 'lease', 3, 0
  UNION ALL SELECT 'duplicates', 4, (SELECT count(*) FROM business_key_duplicates)
  UNION ALL SELECT 'anomalies', 5, (SELECT count(*) FROM price_anomaly_rejects)
  UNION ALL SELECT 'identifier', 6, (SELECT count(*) FROM identifier_duplicates)
)
SELECT stage, CAST(position AS INTEGER) AS position,
       CAST((SELECT count(*) FROM combined) - coalesce(sum(rejected) OVER (ORDER BY position
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS rows_in,
       CAST(rejected AS BIGINT) AS rows_rejected,
       CAST((SELECT count(*) FROM combined) - sum(rejected) OVER (ORDER BY position
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rows_out
FROM counts
"""

PRICE_PER_SQM_TREND_SQL = STAGES_SQL + """
SELECT strftime(month, '%Y-%m') AS year_month, town, CAST(count(*) AS BIGINT) AS rows,
       avg(resale_price / floor_area_sqm) AS mean_price_per_sqm, min(resale_price / floor_area_sqm) AS min_price_per_sqm,
       max(resale_price / floor_area_sqm) AS max_price_per_sqm
FROM resale_cleaned WHERE month IS NOT NULL AND town IS NOT NULL GROUP BY 1, 2
"""

ANOMALY_RATE_BY_GROUP_SQL = STAGES_SQL + """
SELECT flat_type, town, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(is_anomalous) AS BIGINT) AS anomalous_rows,
       count_if(is_anomalous) / count(*) AS anomalous_share
FROM scored WHERE flat_type IS NOT NULL AND town IS NOT NULL GROUP BY 1, 2
"""

# Query name to statement, for the queries that one statement describes.
QUERY_SQL = {
    "combine_sources": COMBINED_SQL,
    "validation_rejects": VALIDATION_REJECTS_SQL,
    "cleaning_rejects": CLEANING_REJECTS_SQL,
    "lease_terms": LEASE_TERMS_SQL,
    "business_key_duplicates": BUSINESS_KEY_DUPLICATES_SQL,
    "group_price_stats": GROUP_PRICE_STATS_SQL,
    "price_zscores": PRICE_ZSCORES_SQL,
    "price_anomaly_rejects": PRICE_ANOMALY_REJECTS_SQL,
    "resale_cleaned": RESALE_CLEANED_SQL,
    "monthly_average_price": MONTHLY_AVERAGE_PRICE_SQL,
    "resale_identifiers": RESALE_IDENTIFIERS_SQL,
    "identifier_duplicates": IDENTIFIER_DUPLICATES_SQL,
    "resale_transformed": RESALE_TRANSFORMED_SQL,
    "resale_hashed": RESALE_HASHED_SQL,
    "all_rejects": ALL_REJECTS_SQL,
    "identifier_collisions": IDENTIFIER_COLLISIONS_SQL,
    "rule_violation_counts": RULE_VIOLATION_COUNTS_SQL,
    "date_span": DATE_SPAN_SQL,
    "profile_duplicates": PROFILE_DUPLICATES_SQL,
    "source_row_counts": SOURCE_ROW_COUNTS_SQL,
    "unparseable_numbers": UNPARSEABLE_NUMBERS_SQL,
    "monthly_row_counts_by_source": MONTHLY_ROW_COUNTS_BY_SOURCE_SQL,
    "raw_validation_reason_counts": RAW_VALIDATION_REASON_COUNTS_SQL,
    "month_parse_failures": MONTH_PARSE_FAILURES_SQL,
    "profile_nulls": PROFILE_NULLS_SQL,
    "normalized_combined": NORMALIZED_COMBINED_SQL,
    "union_all_sources": UNION_ALL_SOURCES_SQL,
    "numeric_columns_of_cleaned": NUMERIC_COLUMNS_OF_CLEANED_SQL,
    "profile_shape": PROFILE_SHAPE_SQL,
    "identifier_format_check": IDENTIFIER_FORMAT_CHECK_SQL,
    "identifier_length_distribution": IDENTIFIER_LENGTH_DISTRIBUTION_SQL,
    "identifier_uniqueness": IDENTIFIER_UNIQUENESS_SQL,
    "profile_numeric": PROFILE_NUMERIC_SQL,
    "profile_categories": PROFILE_CATEGORIES_SQL,
    "distinct_towns_flat_types": DISTINCT_TOWNS_FLAT_TYPES_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "resale_run_summary": RESALE_RUN_SUMMARY_SQL,
    "price_per_sqm_trend": PRICE_PER_SQM_TREND_SQL,
    "anomaly_rate_by_group": ANOMALY_RATE_BY_GROUP_SQL,
}
