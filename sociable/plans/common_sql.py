"""DuckDB reference definitions shared by the query oracles.

Each constant is a list of common table expressions over the raw tables,
stating the base relations in plain SQL:

* ``fe``: one (source_file, line_no, src, dst) row per valid friend line;
* ``fg``: distinct canonical friend pairs without loops (src < dst);
* ``fgv``: every id of ``fe``; ``fdeg``: FG degree of every ``fgv`` id;
* ``cm``: current members with cleaned role and age;
* ``te``: trust events deduplicated by event_id with both endpoints;
* ``tv``: trust-graph vertices (members plus trust endpoints with defaults);
* ``cl``: the circle label of every member with an open membership.
"""

FRIEND_EDGES_CTE = r"""
fl_ AS (
  SELECT source_file, line_no, line,
         trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t_
  FROM friend_lines),
fs_ AS (SELECT *, regexp_split_to_array(t_, '[ \t,]+') AS f_ FROM fl_),
fv_ AS (
  SELECT source_file, line_no, line, f_,
         COALESCE(t_ <> '' AND NOT starts_with(t_, '#') AND len(f_) >= 2
           AND regexp_full_match(f_[1], '-?[0-9]+') AND regexp_full_match(f_[2], '-?[0-9]+')
           AND TRY_CAST(f_[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f_[2] AS BIGINT) IS NOT NULL,
           false) AS valid
  FROM fs_),
fe AS (
  SELECT source_file, line_no, CAST(f_[1] AS BIGINT) AS src, CAST(f_[2] AS BIGINT) AS dst
  FROM fv_ WHERE valid)
"""

FRIEND_GRAPH_CTE = FRIEND_EDGES_CTE + r""",
fg AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM fe WHERE src <> dst),
fgv AS (SELECT src AS id FROM fe UNION SELECT dst FROM fe),
fadj AS (SELECT src AS id, dst AS nbr FROM fg UNION ALL SELECT dst, src FROM fg),
fdeg AS (
  SELECT v.id, COALESCE(d.k, 0) AS k
  FROM fgv v LEFT JOIN (SELECT id, count(*) AS k FROM fadj GROUP BY id) d USING (id))
"""

CURRENT_MEMBERS_CTE = r"""
lv_ AS (
  SELECT member_id, arg_max(struct_pack(version, name, role, age, updated_at, deleted), version) AS p
  FROM members GROUP BY member_id),
cm AS (
  SELECT member_id, p.version AS version, p.name AS name,
         nullif(lower(trim(p.role, ' ' || chr(9) || chr(13) || chr(10))), '') AS role,
         CASE WHEN p.age BETWEEN 0 AND 130 THEN p.age END AS age,
         p.updated_at AS updated_at
  FROM lv_ WHERE NOT p.deleted)
"""

TRUST_EDGES_CTE = r"""
te AS (
  SELECT event_id, any_value(src) AS src, any_value(dst) AS dst, any_value(label) AS label,
         any_value(weight) AS weight, any_value(event_time) AS event_time,
         any_value(ingest_time) AS ingest_time
  FROM trust_events WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY event_id)
"""

TRUST_VERTICES_CTE = CURRENT_MEMBERS_CTE + "," + TRUST_EDGES_CTE + r""",
tids_ AS (SELECT src AS id FROM te UNION SELECT dst FROM te),
tv AS (
  SELECT member_id AS id, name, role, age, true AS known FROM cm
  UNION ALL
  SELECT id, 'unknown', 'missing', 0, false FROM tids_ WHERE id NOT IN (SELECT member_id FROM cm))
"""

CIRCLE_LABELS_CTE = r"""
cl AS (
  SELECT member_id AS id, arg_min(circle_id, (joined_at, circle_id)) AS community
  FROM circle_members WHERE left_at IS NULL GROUP BY member_id)
"""


def with_ctes(*ctes: str) -> str:
    """``WITH`` clause joining the given CTE lists."""
    return "WITH " + ",".join(c.strip() for c in ctes) + "\n"
