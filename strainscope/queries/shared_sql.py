"""Shared DuckDB expressions and CTEs used to compose each query's reference SQL.

They define the expected semantics and are written for clarity, not performance.
"""

FAMILY = "array_to_string(string_split(rtrim(split_part(signature, '.', 1), '_'), '_')[1:2], '_')"
INDUSTRY = "coalesce(nullif(industry, '-'), 'Not specified')"
COUNTRY = "coalesce(nullif(country, ''), 'XXX')"
KNOWN_COUNTRY = "nullif(nullif(country, ''), 'XXX')"
IS_GENERIC = (
    "family IN ('TROJ_GEN', 'TROJ_GE', 'TROJ_GENERIC', 'TROJ_SPNR', 'Malware', 'HI')"
)
DAY = "(ts // 86400 - (ts % 86400 < 0)::BIGINT)"
SPREAD = f"""
count(DISTINCT {INDUSTRY}) FILTER (signature IS NOT NULL) AS n_industries,
count(DISTINCT {KNOWN_COUNTRY}) AS n_countries"""
IS_TARGETED = "(n_industries = 1 OR n_countries = 1)"

IDENTIFIED_DETECTIONS = f"""
seen AS (
    SELECT *, {FAMILY} AS family FROM detections WHERE guid IS NOT NULL AND signature IS NOT NULL
)"""

CELLS = f"{IDENTIFIED_DETECTIONS}, cells AS (SELECT DISTINCT guid, family FROM seen)"

SHARED_HOSTS = f"""{CELLS},
sized AS (SELECT *, count(*) OVER (PARTITION BY family) AS n FROM cells),
shared AS (
    SELECT a.family AS family_a, b.family AS family_b, a.n AS n_a, b.n AS n_b, count(*) AS n_both,
           count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM sized a JOIN sized b ON a.guid = b.guid AND a.family < b.family
    GROUP BY a.family, b.family, a.n, b.n
    HAVING count(*) >= 3
)"""

VALIDATED_LINES = """
split_lines AS (SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM log_lines),
checked AS (
    SELECT shard, line, len(f) AS n_fields, f[1] AS guid, f[3] AS country, f[4] AS signature,
           f[5] AS industry,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS ts,
           CASE WHEN len(f) < 5 THEN 'too_few_fields' WHEN ts IS NULL THEN 'bad_ts' END AS reason
    FROM split_lines
)"""

PARSED_DETECTIONS = f"""{VALIDATED_LINES},
delivered AS (
    SELECT guid, ts, {COUNTRY} AS country, signature, industry, {FAMILY} AS family
    FROM checked WHERE reason IS NULL
)"""

MEMBERS = r"""
clusters AS (
    SELECT line_no, line,
           list_sort(list_distinct(regexp_extract_all(line, '\(([A-Za-z0-9_-]*),[0-9]*\)', 1)))
               AS families
    FROM report_lines
),
members AS (SELECT line_no, unnest(families) AS member FROM clusters)"""


def build_matches_sql(log_table: str) -> str:
    """Build the matches, profiles and evidence CTEs by joining reported clusters to ``log_table``."""
    return f"""{MEMBERS},
bridge AS (
    SELECT line_no, signature, count(*) AS n_members_found
    FROM (SELECT DISTINCT signature FROM {log_table}) JOIN members ON contains(signature, member)
    GROUP BY ALL
),
matches AS (SELECT * FROM {log_table} JOIN bridge USING (signature)),
profiles AS (
    SELECT line_no, count(*) AS n_detections, count(DISTINCT guid) AS n_hosts, {SPREAD}
    FROM matches GROUP BY line_no
),
targeted AS (SELECT * FROM profiles WHERE {IS_TARGETED}),
evidence AS (SELECT * FROM matches SEMI JOIN targeted USING (line_no))"""


MATCHES = f"{IDENTIFIED_DETECTIONS}, {build_matches_sql('seen')}"
PARSED_MATCHES = f"{PARSED_DETECTIONS}, {build_matches_sql('delivered')}"

SCORED = """
scored AS (
    SELECT host_id, family_id, list_dot_product(h.features, f.features) AS prediction,
           (prediction - 1) * (prediction - 1) AS sq_error
    FROM ratings JOIN host_factors h USING (host_id) JOIN family_factors f USING (family_id)
    WHERE is_test
)"""

ASSIGNED = """
nearest AS (
    SELECT family_id, min({'distance': list_distance(features, center), 'id': cluster_id}) AS best
    FROM family_factors, centers GROUP BY family_id
),
assigned AS (
    SELECT family_id, best.id AS cluster_id, best.distance * best.distance AS sq_dist FROM nearest
)"""

SUMMARY = f"""{ASSIGNED},
cluster_members AS (
    SELECT * FROM assigned JOIN family_index USING (family_id)
    JOIN (SELECT family_id, count(*) AS n_hosts FROM ratings GROUP BY family_id) USING (family_id)
),
summary AS (
    SELECT cluster_id, count(*) AS n_families, sum(sq_dist) AS sse,
           count(*) FILTER ({IS_GENERIC}) AS n_generic, count(*) FILTER (n_hosts < 3) AS n_rare,
           CASE WHEN n_generic + n_rare > 0 THEN 'noisy' WHEN n_families = 1 THEN 'single'
                ELSE 'kept' END AS verdict,
           list(family ORDER BY family) AS families, list(n_hosts ORDER BY family) AS host_counts
    FROM cluster_members GROUP BY cluster_id
)"""

EPISODES = f"""{IDENTIFIED_DETECTIONS},
moments AS (
    SELECT guid, family, ts, count(*) AS n,
           ts::HUGEINT - lag(ts) OVER (PARTITION BY guid, family ORDER BY ts) AS pause
    FROM seen WHERE ts IS NOT NULL GROUP BY guid, family, ts
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY guid, family ORDER BY ts) AS episode
    FROM moments
),
episodes AS (
    SELECT guid, family, min(ts) AS start_ts, max(ts) AS end_ts, sum(n)::BIGINT AS n_detections
    FROM numbered GROUP BY guid, family, episode
)"""
