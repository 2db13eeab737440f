"""Reference SQL for the queries in `files`."""

from __future__ import annotations

from corater.plans.inputs_sql import lsh_ctes, similarity_ctes


def parsed(table: str) -> str:
    """Build the `parsed` CTE: each line's field count and typed values, with null for invalid ids or numbers."""
    return f"""
parsed AS (
    SELECT * EXCLUDE (f), len(f) AS width,
           line = (SELECT arg_min(line, line_id) FROM {table}) AS is_header,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS item_id,
           CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+([.][0-9]+)?') AND isfinite(try_cast(f[3] AS DOUBLE))
                THEN try_cast(f[3] AS DOUBLE) END AS rating
    FROM (SELECT *, string_split(rtrim(line, ','), ',') AS f FROM {table}))"""


def _search_sql(metric: str, width: int) -> str:
    return f"""
WITH {parsed("rating_lines")}, {similarity_ctes("(FROM parsed WHERE NOT is_header)")}, {lsh_ctes(width)}
SELECT least(item_a::VARCHAR, item_b::VARCHAR)::BIGINT AS item_a,
       greatest(item_a::VARCHAR, item_b::VARCHAR)::BIGINT AS item_b, {metric} AS similarity
FROM scores JOIN candidates USING (item_a, item_b) WHERE {metric} >= 0.5"""


def _ratings_sql(table: str, width: int) -> str:
    return f"""
WITH {parsed(table)}
SELECT line_id, user_id, item_id, rating FROM parsed
WHERE NOT is_header AND width = {width} AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL"""


def _file_summary_sql(table: str, width: int) -> str:
    return f"""(
WITH {parsed(table)},
classed AS (
    SELECT *, CASE WHEN is_header THEN 'header' WHEN width <> {width} THEN 'bad_width'
                   WHEN user_id IS NULL OR item_id IS NULL THEN 'bad_id'
                   WHEN rating IS NULL THEN 'bad_rating' ELSE 'good' END AS status
    FROM parsed)
SELECT '{table}' AS source, file_name, count(*) AS n_lines,
       count(*) FILTER (status = 'header') AS n_header, count(*) FILTER (status = 'bad_width') AS n_bad_width,
       count(*) FILTER (status = 'bad_id') AS n_bad_id, count(*) FILTER (status = 'bad_rating') AS n_bad_rating,
       count(*) FILTER (status = 'good') AS n_good, min(line_id) FILTER (status LIKE 'bad%') AS first_bad_line_id,
       count(*) FILTER (status LIKE 'bad%') = 0 AS passes
FROM classed GROUP BY file_name)"""


JACCARD_SIMILAR_ITEMS = _search_sql("jaccard", width=5)

COSINE_SIMILAR_ITEMS = _search_sql("cosine", width=3)

DROP_HEADER_LINES = """
SELECT line_id, file_name, line FROM rating_lines WHERE line <> (SELECT arg_min(line, line_id) FROM rating_lines)"""

READ_INTERACTIONS = f"""
WITH {parsed("rating_lines")}
SELECT user_id, item_id, count(*) AS n_lines FROM parsed
WHERE NOT is_header AND user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL"""

READ_TRAIN_RATINGS = _ratings_sql("rating_lines", width=4)

READ_TEST_RATINGS = _ratings_sql("holdout_lines", width=3)

READ_TRUTH_PAIRS = f"""
WITH {parsed("pair_lines")}
SELECT metric, user_id AS item_a, item_id AS item_b, count(*) AS n_lines FROM parsed
WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL"""

VALIDATE_INPUT_FILES = f"{_file_summary_sql('rating_lines', width=4)} UNION ALL {_file_summary_sql('holdout_lines', width=3)}"
