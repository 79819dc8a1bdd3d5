"""DuckDB reference queries for the plans in ``preparation``."""

from cutline.plans.inputs_sql import (
    COMPLETE_SAMPLES,
    LABELLED_ROWS,
    SWEEP_ROWS,
    X7,
    complete,
    parse_fields_sql,
    finite,
    number,
    threshold_indicator,
)

READ_LABELLED_SAMPLES = f"SELECT x0, x1, x2, label FROM {LABELLED_ROWS}"

READ_SWEEP_FOLDERS = f"SELECT folder, {X7} FROM {SWEEP_ROWS}"

QUARANTINE_MALFORMED_LINES = " UNION ALL ".join(
    rf"""
SELECT '{table}' AS source, line_id, file_name, line_no, line,
       CASE WHEN regexp_full_match(line, '[\x00-\x20]*') THEN 'blank'
            WHEN len(numbers) < {num_fields} THEN 'too_few_fields'
            ELSE 'not_a_number' END AS reason,
       [j FOR j IN range({num_fields}) IF numbers[j + 1] IS NULL][1]::INTEGER AS bad_field
FROM {parse_fields_sql(table, num_fields)} WHERE NOT {complete("numbers", num_fields)}"""
    for table, num_fields in (("sweep_lines", 7), ("labelled_lines", 4))
)

VALIDATE_FILES_STRICT = f"""
SELECT folder, file_name, count(*) AS n_lines, count(*) FILTER (bad) AS n_malformed,
       min(line_no) FILTER (bad) AS first_bad_line, NOT bool_or(bad) AS accepted
FROM (SELECT *, NOT {complete("numbers")} AS bad FROM {parse_fields_sql("sweep_lines", 7)})
GROUP BY folder, file_name"""

READ_FILES_STRICT = f"""
SELECT line_id, folder, file_name, {X7}
FROM {SWEEP_ROWS} JOIN sweep_lines USING (line_id, folder)
JOIN ({VALIDATE_FILES_STRICT}) USING (folder, file_name) WHERE accepted"""

PROFILES_TO_SAMPLES = f"""
SELECT subject_id,
       [1e0, age::DOUBLE, baseline::DOUBLE, is_member::DOUBLE, {number("intake_score")}]
           AS features,
       label::DOUBLE AS label
FROM subject_profiles"""

VALIDATE_SAMPLES = f"""
SELECT sample_id,
       CASE WHEN features IS NULL THEN 'no_features'
            WHEN len(features) <> 7 THEN 'wrong_length'
            WHEN list_count(features) < 7 THEN 'null_feature'
            WHEN label IS NULL THEN 'no_label'
            ELSE 'valid' END AS verdict,
       coalesce({finite("features")} AND isfinite(label), false) AS finite
FROM samples"""

LABEL_BY_CUTOFF = f"""
SELECT sample_id, x2 AS age, {threshold_indicator("x2", "15")} AS label FROM {COMPLETE_SAMPLES}"""

CUTOFF_CLASS_BALANCE = f"""
SELECT cutoff::INTEGER AS cutoff, count(*) AS n,
       sum({threshold_indicator("x2", "cutoff")})::BIGINT AS positives,
       n - positives AS negatives, least(positives, negatives) / n AS baseline_mse
FROM {SWEEP_ROWS}, range(46) AS cutoffs(cutoff)
GROUP BY cutoff"""

FEATURE_HEALTH = """
SELECT feature_no::INTEGER AS feature_no,
       count(*) FILTER (x IS NULL) AS n_null,
       count(*) FILTER (NOT isfinite(x)) AS n_non_finite,
       count(v) AS n_finite, count(*) FILTER (v < 0) AS n_negative,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value, stddev_pop(v) AS std_value
FROM (SELECT *, CASE WHEN isfinite(x) THEN x END AS v
      FROM (SELECT unnest(range(7)) AS feature_no, unnest(features) AS x
            FROM samples WHERE len(features) = 7))
GROUP BY feature_no"""

FOLDER_FEATURE_SHIFT = f"""
WITH cells AS (
    SELECT folder, feature_no, CASE WHEN isfinite(x) THEN x + 0 END AS v, count(v) AS here
    FROM (SELECT folder, unnest(range(7))::INTEGER AS feature_no, unnest([{X7}]) AS x
          FROM {SWEEP_ROWS})
    GROUP BY folder, feature_no, v),
steps AS (
    SELECT folder, feature_no, sum(coalesce(here, 0)) OVER up_to AS own,
           sum(everywhere) OVER up_to - own AS others
    FROM (SELECT feature_no, v, sum(here) AS everywhere FROM cells GROUP BY ALL)
    CROSS JOIN (SELECT DISTINCT folder FROM cells) LEFT JOIN cells USING (folder, feature_no, v)
    WINDOW up_to AS (PARTITION BY folder, feature_no ORDER BY v)),
sizes AS (
    SELECT folder, feature_no, max(own)::BIGINT AS n, max(others)::BIGINT AS n_others
    FROM steps GROUP BY ALL)
SELECT folder, feature_no, n, n_others,
       max(abs(own / nullif(n, 0) - others / nullif(n_others, 0))) AS distance
FROM steps JOIN sizes USING (folder, feature_no) GROUP BY ALL"""
