"""Reference SQL (DuckDB dialect) stating what some jobs return, used as tests.

Each statement runs over the stored tables registered as views under their
own names (``stored_log``, ``log_entries``, ``span_phases``). They are written
plainly, one row at a time in spirit, so that they state results rather than
mirror how the Spark jobs compute them.
"""

# One row per (entry, token) of stored_log, with the token's position in its list.
_INCIDENCE = """
incidence AS (
  SELECT id AS log_id, span_id, created_at, employee_code, token_pos, trace_id
  FROM (
    SELECT id, span_id, created_at, employee_code,
           unnest(generate_series(1, len(string_split(trace_ids, ' ')))) AS token_pos,
           unnest(string_split(trace_ids, ' ')) AS trace_id
    FROM stored_log WHERE trace_ids IS NOT NULL
  ) WHERE trace_id <> ''
)"""

# Distinct lists holding a space, numbered in byte order.
_LINES = """
lines AS (
  SELECT row_number() OVER (ORDER BY trace_ids) AS line_no, trace_ids
  FROM (SELECT DISTINCT trace_ids FROM stored_log WHERE trace_ids LIKE '% %')
)"""

# Co-occurring pairs of distinct tokens.
_EDGES = """
list_tokens AS (
  SELECT DISTINCT trace_ids, trace_id FROM incidence JOIN stored_log ON stored_log.id = incidence.log_id
),
list_counts AS (SELECT trace_ids, count(*) AS n FROM stored_log GROUP BY trace_ids),
edges AS (
  SELECT a.trace_id AS src, b.trace_id AS dst, count(*) AS n_lines, CAST(sum(c.n) AS BIGINT) AS n_entries
  FROM list_tokens a JOIN list_tokens b ON a.trace_ids = b.trace_ids AND a.trace_id < b.trace_id
  JOIN list_counts c ON c.trace_ids = a.trace_ids
  GROUP BY 1, 2
)"""

# Instants readable by the monitors: ISO date, 'T' or a space, time, up to six fractional digits, offset.
_PARSED = """
CASE WHEN regexp_full_match(created_at, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?(Z|[+-]\\d{2}:\\d{2})')
     THEN try_cast(created_at AS TIMESTAMPTZ) END"""

ORACLE_SQL: dict[str, str] = {
    "traced_entries": """
SELECT id, span_id, trace_ids, created_at FROM stored_log
WHERE trace_ids IS NOT NULL AND trace_ids <> ''
ORDER BY created_at NULLS FIRST""",
    "trace_incidence": f"""
WITH {_INCIDENCE}
SELECT log_id, span_id, created_at, employee_code, trace_id FROM incidence
ORDER BY created_at NULLS FIRST""",
    "log_lookup": """
SELECT id, level, created_at, employee_code, trace_ids, location, span_id FROM stored_log
WHERE span_id = 'api.files.list' AND created_at >= '2025-11-01' AND created_at < '2025-11-08'""",
    "distinct_trace_ids": f"""
WITH {_INCIDENCE}
SELECT DISTINCT trace_id FROM incidence ORDER BY trace_id""",
    "entity_cardinality": f"""
WITH {_INCIDENCE}
SELECT CAST(count(DISTINCT trace_id) AS BIGINT) AS n_entities FROM incidence""",
    "trace_summary": f"""
WITH {_INCIDENCE}
SELECT trace_id, count(*) AS entry_count, min(created_at) AS first_seen, max(created_at) AS last_seen
FROM incidence GROUP BY trace_id""",
    "lifecycle_timeline": f"""
WITH {_INCIDENCE},
counts AS (SELECT trace_id, count(*) AS entry_count FROM incidence GROUP BY trace_id)
SELECT i.trace_id AS hash_id, c.entry_count, i.span_id, i.created_at, i.employee_code
FROM incidence i JOIN counts c USING (trace_id)
ORDER BY c.entry_count DESC, i.trace_id, i.created_at NULLS FIRST""",
    "entry_links": f"""
WITH {_INCIDENCE},
keys AS (SELECT DISTINCT log_id, trace_id FROM incidence)
SELECT a.log_id AS src_id, b.log_id AS dst_id, count(*) AS shared
FROM keys a JOIN keys b ON a.trace_id = b.trace_id AND a.log_id < b.log_id
GROUP BY 1, 2""",
    "entry_links_by_employee": f"""
WITH {_INCIDENCE},
keys AS (
  SELECT DISTINCT log_id, trace_id AS k, true AS is_trace FROM incidence
  UNION
  SELECT DISTINCT id, 'employee_code:' || employee_code, false FROM stored_log WHERE employee_code IS NOT NULL
)
SELECT a.log_id AS src_id, b.log_id AS dst_id, count(*) AS shared,
       count(*) FILTER (WHERE a.is_trace) AS trace_shared
FROM keys a JOIN keys b ON a.k = b.k AND a.is_trace = b.is_trace AND a.log_id < b.log_id
GROUP BY 1, 2""",
    "employee_pairs": f"""
WITH {_INCIDENCE},
handled AS (SELECT DISTINCT trace_id, employee_code FROM incidence WHERE employee_code IS NOT NULL)
SELECT a.employee_code AS employee_a, b.employee_code AS employee_b, count(*) AS n_trace_ids
FROM handled a JOIN handled b ON a.trace_id = b.trace_id AND a.employee_code < b.employee_code
GROUP BY 1, 2""",
    "hot_trace_ids": f"""
WITH {_INCIDENCE},
s AS (SELECT trace_id, count(*) AS entry_count, min(created_at) AS first_seen, max(created_at) AS last_seen
      FROM incidence GROUP BY trace_id)
SELECT CAST(row_number() OVER (ORDER BY entry_count DESC, trace_id) AS INTEGER) AS rank, *
FROM s ORDER BY entry_count DESC, trace_id LIMIT 10""",
    "employee_activity": f"""
WITH {_INCIDENCE},
ids AS (SELECT employee_code, count(DISTINCT trace_id) AS n FROM incidence GROUP BY employee_code)
SELECT s.employee_code, count(*) AS n_entries,
       count(*) FILTER (WHERE regexp_matches(coalesce(s.trace_ids, ''), '[^ ]')) AS n_traced,
       coalesce(any_value(ids.n), 0) AS n_trace_ids,
       min(s.created_at) AS first_seen, max(s.created_at) AS last_seen
FROM stored_log s LEFT JOIN ids ON s.employee_code IS NOT DISTINCT FROM ids.employee_code
GROUP BY s.employee_code""",
    "span_summary": f"""
WITH {_INCIDENCE},
ids AS (SELECT span_id, count(DISTINCT trace_id) AS n FROM incidence GROUP BY span_id),
flags AS (
  SELECT span_id, regexp_matches(coalesce(trace_ids, ''), '[^ ]') AS traced,
         len(list_filter(string_split(coalesce(trace_ids, ''), ' '), lambda x: x <> '')) AS n_tokens
  FROM stored_log
)
SELECT f.span_id, count(*) AS n_entries, count(*) FILTER (WHERE traced) AS n_traced,
       avg(n_tokens) FILTER (WHERE traced) AS avg_tokens, coalesce(any_value(ids.n), 0) AS n_trace_ids
FROM flags f LEFT JOIN ids ON f.span_id IS NOT DISTINCT FROM ids.span_id
GROUP BY f.span_id""",
    "trace_span_matrix": f"""
WITH {_INCIDENCE}
SELECT trace_id, span_id, count(*) AS n_entries, count(DISTINCT employee_code) AS n_employees
FROM incidence GROUP BY trace_id, span_id""",
    "top_lines_by_frequency": """
WITH c AS (SELECT trace_ids, count(*) AS n_entries FROM stored_log WHERE trace_ids LIKE '% %' GROUP BY trace_ids)
SELECT CAST(row_number() OVER (ORDER BY n_entries DESC, trace_ids) AS INTEGER) AS rank, trace_ids, n_entries
FROM c ORDER BY n_entries DESC, trace_ids LIMIT 10""",
    "metro_lines": """
SELECT DISTINCT trace_ids FROM stored_log WHERE trace_ids LIKE '% %' ORDER BY trace_ids LIMIT 10""",
    "metro_lines_all": f"""
WITH {_LINES}
SELECT line_no, trace_ids FROM lines""",
    "metro_segments": f"""
WITH {_LINES},
stops AS (
  SELECT line_no, list_filter(string_split(trace_ids, ' '), lambda x: x <> '') AS s FROM lines
)
SELECT line_no, CAST(h AS INTEGER) AS hop, s[h] AS src, s[h + 1] AS dst
FROM (SELECT line_no, s, unnest(generate_series(1, len(s) - 1)) AS h FROM stops WHERE len(s) >= 2)""",
    "cooccurrence_edges": f"""
WITH {_INCIDENCE}, {_EDGES}
SELECT src, dst, n_lines, n_entries FROM edges""",
    "station_degree": f"""
WITH {_INCIDENCE}, {_EDGES},
both_ways AS (SELECT src AS trace_id, n_entries FROM edges UNION ALL SELECT dst, n_entries FROM edges)
SELECT trace_id, count(*) AS degree, CAST(sum(n_entries) AS BIGINT) AS weighted_degree
FROM both_ways GROUP BY trace_id""",
    "log_key_violations": """
SELECT id, count(*) AS n FROM log_entries GROUP BY id HAVING count(*) > 1 OR id IS NULL""",
    "stage_transitions": f"""
WITH {_INCIDENCE},
ordered AS (
  SELECT trace_id, span_id,
         lag(span_id) OVER w AS prev_span, row_number() OVER w AS rn
  FROM incidence
  WINDOW w AS (PARTITION BY trace_id ORDER BY created_at NULLS FIRST, log_id, token_pos)
)
SELECT prev_span AS from_span, span_id AS to_span, count(*) AS n_transitions,
       count(DISTINCT trace_id) AS n_traces
FROM ordered WHERE rn > 1 GROUP BY 1, 2""",
    "lifecycle_start_stages": f"""
WITH {_INCIDENCE},
ordered AS (
  SELECT trace_id, span_id,
         row_number() OVER (PARTITION BY trace_id ORDER BY created_at NULLS FIRST, log_id, token_pos) AS rn
  FROM incidence
)
SELECT span_id AS first_span, count(*) AS n_traces FROM ordered WHERE rn = 1 GROUP BY 1""",
    "trace_handoffs": f"""
WITH {_INCIDENCE},
ordered AS (
  SELECT trace_id, employee_code,
         lag(employee_code) OVER (PARTITION BY trace_id ORDER BY created_at NULLS FIRST, log_id, token_pos) AS prev
  FROM incidence WHERE employee_code IS NOT NULL
)
SELECT trace_id, count(DISTINCT employee_code) AS n_employees,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> employee_code) AS n_handoffs
FROM ordered GROUP BY trace_id""",
    "lifecycle_phases": f"""
WITH {_INCIDENCE},
phased AS (
  SELECT i.*, coalesce(p.phase, i.span_id) AS phase
  FROM incidence i LEFT JOIN span_phases p ON p.span_id = i.span_id
),
flagged AS (
  SELECT *, CASE WHEN lag(phase) OVER w IS NOT DISTINCT FROM phase AND row_number() OVER w > 1
                 THEN 0 ELSE 1 END AS new_run
  FROM phased
  WINDOW w AS (PARTITION BY trace_id ORDER BY created_at NULLS FIRST, log_id, token_pos)
),
numbered AS (
  SELECT *, sum(new_run) OVER (PARTITION BY trace_id ORDER BY created_at NULLS FIRST, log_id, token_pos
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS phase_no
  FROM flagged
)
SELECT trace_id, CAST(phase_no AS INTEGER) AS phase_no, any_value(phase) AS phase, count(*) AS n_entries,
       first(created_at ORDER BY created_at NULLS FIRST, log_id, token_pos) AS started_at,
       last(created_at ORDER BY created_at NULLS FIRST, log_id, token_pos) AS ended_at
FROM numbered GROUP BY trace_id, phase_no""",
    "duplicate_entries": """
WITH v AS (
  SELECT id, level, created_at, employee_code, trace_ids, location, span_id, details, _bulk_data, _bulk_data_error,
         count(*) AS r, min(received_at) AS f, max(received_at) AS l
  FROM log_entries WHERE id IS NOT NULL
  GROUP BY ALL
)
SELECT id, CAST(sum(r) AS BIGINT) AS n_rows, count(*) AS n_versions,
       CASE WHEN count(*) = 1 THEN 'resend' ELSE 'conflict' END AS kind,
       min(f) AS first_received, max(l) AS last_received
FROM v GROUP BY id HAVING sum(r) >= 2""",
    "similar_lines": f"""
WITH {_LINES},
sets AS (
  SELECT line_no, list_distinct(list_filter(string_split(trace_ids, ' '), lambda x: x <> '')) AS st FROM lines
),
multi AS (SELECT * FROM sets WHERE len(st) >= 2),
scored AS (
  SELECT a.line_no AS line_a, b.line_no AS line_b,
         len(list_intersect(a.st, b.st)) / (len(a.st) + len(b.st) - len(list_intersect(a.st, b.st))) AS jaccard
  FROM multi a JOIN multi b ON a.line_no < b.line_no
)
SELECT line_a, line_b, jaccard FROM scored WHERE jaccard >= 0.8 - 1e-12""",
    "timestamp_validation": f"""
SELECT id, created_at,
       CASE WHEN created_at IS NULL THEN 'null'
            WHEN ({_PARSED}) IS NULL THEN 'unparseable'
            WHEN NOT (created_at LIKE '%+00:00' OR created_at LIKE '%Z') THEN 'non_utc_offset'
            ELSE 'non_canonical' END AS problem
FROM log_entries
WHERE created_at IS NULL
   OR NOT regexp_full_match(created_at, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{6}}\\+00:00')
   OR ({_PARSED}) IS NULL""",
    "late_entries": f"""
SELECT id, span_id, created, received_at,
       (epoch_us(received_at) - epoch_us(created)) / 1e6 AS delay_seconds
FROM (SELECT *, {_PARSED} AS created FROM log_entries)
WHERE created IS NOT NULL AND (epoch_us(received_at) - epoch_us(created)) / 1e6 > 3600""",
    "daily_trace_activity": f"""
WITH {_INCIDENCE},
timed AS (SELECT trace_id, CAST(timezone('UTC', {_PARSED}) AS DATE) AS day FROM incidence WHERE {_PARSED} IS NOT NULL),
firsts AS (SELECT trace_id, min(day) AS day FROM timed GROUP BY trace_id)
SELECT t.day, count(*) AS n_entries, count(DISTINCT t.trace_id) AS n_trace_ids,
       coalesce(any_value(f.n), 0) AS n_new_trace_ids
FROM timed t LEFT JOIN (SELECT day, count(*) AS n FROM firsts GROUP BY day) f ON f.day = t.day
GROUP BY t.day""",
    "polling_sessions": f"""
WITH {_INCIDENCE},
timed AS (SELECT trace_id, log_id, token_pos, {_PARSED} AS inst FROM incidence),
flagged AS (
  SELECT *, CASE WHEN lag(inst) OVER w IS NULL OR epoch_us(inst) - epoch_us(lag(inst) OVER w) > 1800 * 1000000
                 THEN 1 ELSE 0 END AS new_burst
  FROM timed WHERE inst IS NOT NULL
  WINDOW w AS (PARTITION BY trace_id ORDER BY inst, log_id, token_pos)
),
numbered AS (
  SELECT *, sum(new_burst) OVER (PARTITION BY trace_id ORDER BY inst, log_id, token_pos
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM flagged
)
SELECT trace_id, CAST(session_no AS INTEGER) AS session_no, min(inst) AS started_at, max(inst) AS ended_at,
       count(*) AS n_entries
FROM numbered GROUP BY trace_id, session_no""",
    "trace_gaps": f"""
WITH {_INCIDENCE},
timed AS (SELECT trace_id, log_id, token_pos, {_PARSED} AS inst FROM incidence),
gaps AS (
  SELECT trace_id, lag(inst) OVER w AS gap_start, inst AS gap_end,
         (epoch_us(inst) - epoch_us(lag(inst) OVER w)) / 1e6 AS gap
  FROM timed WHERE inst IS NOT NULL
  WINDOW w AS (PARTITION BY trace_id ORDER BY inst, log_id, token_pos)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trace_id ORDER BY gap DESC, gap_start) AS rn
  FROM gaps WHERE gap_start IS NOT NULL
)
SELECT trace_id, gap AS max_gap_seconds, gap_start, gap_end FROM ranked WHERE rn = 1""",
    "upload_to_finalize_latency": f"""
WITH {_INCIDENCE},
timed AS (
  SELECT i.trace_id, p.phase, {_PARSED} AS inst FROM incidence i JOIN span_phases p ON p.span_id = i.span_id
),
up AS (SELECT trace_id, min(inst) AS uploaded_at FROM timed WHERE phase = 'upload' AND inst IS NOT NULL GROUP BY 1),
fin AS (
  SELECT u.trace_id, u.uploaded_at, min(t.inst) AS finalized_at
  FROM up u JOIN timed t ON t.trace_id = u.trace_id AND t.phase = 'finalize' AND t.inst >= u.uploaded_at
  GROUP BY 1, 2
)
SELECT trace_id, uploaded_at, finalized_at, (epoch_us(finalized_at) - epoch_us(uploaded_at)) / 1e6 AS latency_seconds
FROM fin""",
    "line_density": f"""
WITH {_LINES},
stops AS (SELECT line_no, list_filter(string_split(trace_ids, ' '), lambda x: x <> '') AS s FROM lines),
seg AS (
  SELECT line_no, s[h] AS a, s[h + 1] AS b
  FROM (SELECT line_no, s, unnest(generate_series(1, len(s) - 1)) AS h FROM stops WHERE len(s) >= 2)
)
SELECT least(a, b) AS src, greatest(a, b) AS dst, count(DISTINCT line_no) AS n_lines
FROM seg WHERE a <> b GROUP BY 1, 2""",
    "metro_stops": f"""
WITH {_LINES},
stops AS (
  SELECT line_no, CAST(p AS INTEGER) AS pos, s[p] AS trace_id
  FROM (
    SELECT line_no, s, unnest(generate_series(1, len(s))) AS p
    FROM (SELECT line_no, list_filter(string_split(trace_ids, ' '), lambda x: x <> '') AS s FROM lines)
    WHERE len(s) >= 2
  )
),
stations AS (
  SELECT trace_id, row_number() OVER (ORDER BY min(line_no * 100000 + pos)) AS station_no
  FROM stops GROUP BY trace_id
)
SELECT line_no, pos, trace_id, station_no FROM stops JOIN stations USING (trace_id)""",
    "top_partners": f"""
WITH {_INCIDENCE}, {_EDGES},
both_ways AS (
  SELECT src AS trace_id, dst AS partner, n_entries, n_lines FROM edges
  UNION ALL SELECT dst, src, n_entries, n_lines FROM edges
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trace_id ORDER BY n_entries DESC, partner) AS rank FROM both_ways
)
SELECT trace_id, CAST(rank AS INTEGER) AS rank, partner, n_entries, n_lines FROM ranked WHERE rank <= 5""",
    "stage_transition_model": f"""
WITH {_INCIDENCE},
ordered AS (
  SELECT span_id, lag(span_id) OVER w AS prev_span, row_number() OVER w AS rn
  FROM incidence
  WINDOW w AS (PARTITION BY trace_id ORDER BY created_at NULLS FIRST, log_id, token_pos)
),
t AS (SELECT prev_span AS from_span, span_id AS to_span, count(*) AS n FROM ordered WHERE rn > 1 GROUP BY 1, 2)
SELECT from_span, to_span, n / sum(n) OVER (PARTITION BY from_span) AS probability FROM t""",
}

# Steps between consecutive timed rows of each trace id, summed per stage pair,
# with every step's seconds in order so quantiles can be checked by rank.
STAGE_DWELL_STEPS_SQL = f"""
WITH {_INCIDENCE},
timed AS (SELECT trace_id, span_id, log_id, token_pos, {_PARSED} AS inst FROM incidence),
steps AS (
  SELECT lag(span_id) OVER w AS from_span, span_id AS to_span,
         (epoch_us(inst) - epoch_us(lag(inst) OVER w)) / 1e6 AS seconds,
         row_number() OVER w AS step_no
  FROM timed WHERE inst IS NOT NULL
  WINDOW w AS (PARTITION BY trace_id ORDER BY inst, log_id, token_pos, span_id NULLS FIRST)
)
SELECT from_span, to_span, count(*) AS n_steps, min(seconds) AS min_seconds, avg(seconds) AS mean_seconds,
       max(seconds) AS max_seconds, list(seconds ORDER BY seconds) AS all_seconds
FROM steps WHERE step_no > 1 GROUP BY 1, 2"""
