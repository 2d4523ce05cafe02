"""DuckDB SQL that states, independently of the Spark code, what each report returns.

Each constant is a complete query over the raw export tables registered as
views under their own names (``resident_census``, ``unit_inventory``, ...). The
cleaning rules appear once as common table expressions and are shared by the
queries below; the tests run both engines on the same tables and compare.
"""

from __future__ import annotations

# Missing-value markers, compared exactly.
_TOKENS = (
    "'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', "
    "'<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)
_VALID_COMMUNITY = r"regexp_full_match(community_id, 'C(00[1-9]|01[0-4])')"
_DICT_PAIR = r"""'[''"]([^''"]*)[''"]\s*:\s*(''[^'']*''|"[^"]*"|[^,}]*)'"""


def _date(c: str) -> str:
    return rf"CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}') THEN TRY_CAST({c} AS DATE) END"


def _num(c: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({c}, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') "
        rf"THEN TRY_CAST(trim({c}) AS DOUBLE) END"
    )


def _care(c: str) -> str:
    s = rf"lower(regexp_replace({c}, '^\s+|\s+$', '', 'g'))"
    return (
        f"CASE WHEN {s} IN ('il', 'independent', 'independent living') THEN 'Independent Living' "
        f"WHEN {s} IN ('al', 'assisted', 'assisted living') THEN 'Assisted Living' "
        f"WHEN {s} IN ('mc', 'memory', 'memory care') THEN 'Memory Care' ELSE {s} END"
    )


def _rate(c: str, role: str) -> str:
    keys = f"regexp_extract_all({c}, {_DICT_PAIR}, 1)"
    vals = f"regexp_extract_all({c}, {_DICT_PAIR}, 2)"
    idx = f"list_filter(range(1, len({keys}) + 1), lambda i: {keys}[i] = {role})"
    raw = f"{vals}[{idx}[-1]]"
    unq = rf"""regexp_replace(regexp_replace({raw}, '^\s+|\s+$', '', 'g'), '^''(.*)''$|^"(.*)"$', '\1\2')"""
    return (
        f"CASE WHEN {_num(c)} > 0 THEN {_num(c)} "
        rf"WHEN regexp_full_match({c}, '\s*\{{.*\}}\s*') AND len({idx}) > 0 THEN {_num(unq)} END"
    )


# Columns of each source in file order with their kind: s text, d date,
# n number, c care level, h hourly rate.
_SOURCES = {
    "resident_census": [
        ("resident_id", "s"), ("community_id", "s"), ("first_name", "s"), ("last_name", "s"), ("dob", "d"),
        ("gender", "s"), ("admit_date", "d"), ("discharge_date", "d"), ("care_level", "c"),
        ("acuity_score", "n"), ("mobility_status", "s"),
    ],
    "unit_inventory": [
        ("unit_id", "s"), ("community_id", "s"), ("unit_type", "s"), ("monthly_rent", "n"),
        ("snapshot_date", "d"), ("square_feet", "s"),
    ],
    "incident_reports": [
        ("incident_id", "s"), ("resident_id", "s"), ("community_id", "s"), ("incident_date", "d"),
        ("incident_type", "s"), ("severity", "n"), ("reported_by", "s"),
    ],
    "care_level_changes": [
        ("resident_id", "s"), ("change_date", "d"), ("previous_level", "c"), ("new_level", "c"), ("reason", "s"),
    ],
    "lease_register": [
        ("lease_id", "s"), ("resident_id", "s"), ("unit_id", "s"), ("community_id", "s"), ("move_in_date", "d"),
        ("move_out_date", "d"), ("move_out_reason", "s"), ("monthly_rate", "n"),
    ],
    "payroll_shifts": [
        ("shift_id", "s"), ("community_id", "s"), ("employee_id", "s"), ("role", "s"), ("shift_date", "d"),
        ("hours_worked", "n"), ("hourly_rate", "h"),
    ],
    "online_reviews": [
        ("review_id", "s"), ("community_id", "s"), ("review_date", "d"), ("rating", "n"), ("review_text", "s"),
        ("response_text", "s"), ("responded_at", "d"),
    ],
    "crm_leads": [
        ("lead_id", "s"), ("community_id", "s"), ("lead_source", "s"), ("created_date", "d"), ("tour_date", "d"),
        ("deposit_date", "d"), ("move_in_date", "d"), ("status", "s"), ("lost_reason", "s"),
    ],
}


def _typed(c: str, kind: str) -> str:
    if kind == "d":
        return f"{_date(c)} AS {c}"
    if kind == "n":
        return f"{_num(c)} AS {c}"
    if kind == "c":
        return f"{_care(c)} AS {c}"
    if kind == "h":
        return f"{_rate(c, 'role')} AS {c}"
    return c


def _flagged_cte(source: str) -> str:
    """Bronze (tokens NULL), exact duplicates removed, typed, acuity and community flags."""
    cols = _SOURCES[source]
    names = [c for c, _ in cols]
    bronze = ", ".join(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in names)
    typed = ", ".join(_typed(c, k) for c, k in cols)
    bad_acuity = (
        "COALESCE(acuity_score IS NOT NULL AND NOT (acuity_score BETWEEN 1 AND 10), false)"
        if "acuity_score" in names else "false"
    )
    bad_comm = (
        f"COALESCE(community_id IS NOT NULL AND NOT {_VALID_COMMUNITY}, false)" if "community_id" in names else "false"
    )
    return (
        f"flagged_{source} AS (SELECT *, {bad_acuity} AS bad_acuity, {bad_comm} AS bad_community FROM ("
        f"SELECT {typed}, source_file FROM (SELECT DISTINCT {bronze}, source_file FROM {source})))"
    )


def _silver_cte(source: str) -> str:
    names = [c for c, _ in _SOURCES[source]]
    out = ", ".join(
        "CASE WHEN bad_acuity THEN NULL ELSE acuity_score END AS acuity_score" if c == "acuity_score" else c
        for c in names
    )
    return f"silver_{source} AS (SELECT {out}, source_file FROM flagged_{source} WHERE NOT bad_community)"


def _with(*sources: str, extra: str = "") -> str:
    parts = []
    for s in sources:
        parts += [_flagged_cte(s), _silver_cte(s)]
    if extra:
        parts.append(extra)
    return "WITH " + ",\n".join(parts) + "\n"


def _silver_select(source: str) -> str:
    return _with(source) + f"SELECT * FROM silver_{source}"


SILVER_RESIDENT_CENSUS_SQL = _silver_select("resident_census")
SILVER_UNIT_INVENTORY_SQL = _silver_select("unit_inventory")
SILVER_INCIDENT_REPORTS_SQL = _silver_select("incident_reports")
SILVER_CARE_LEVEL_CHANGES_SQL = _silver_select("care_level_changes")
SILVER_LEASE_REGISTER_SQL = _silver_select("lease_register")
SILVER_PAYROLL_SHIFTS_SQL = _silver_select("payroll_shifts")
SILVER_ONLINE_REVIEWS_SQL = _silver_select("online_reviews")
SILVER_CRM_LEADS_SQL = _silver_select("crm_leads")

# Star tables -------------------------------------------------------------------

_FRM = (
    "fact_resident_month AS (SELECT resident_id, community_id, care_level, acuity_score, "
    r"regexp_extract(source_file, '_(\d{4}_\d{2})', 1) AS snapshot_month, "
    r"strptime(regexp_extract(source_file, '_(\d{4}_\d{2})', 1), '%Y_%m')::DATE AS snapshot_date "
    "FROM silver_resident_census)"
)
_FUS = (
    "fact_unit_snapshot AS (SELECT unit_id, community_id, unit_type, monthly_rent, snapshot_date "
    "FROM silver_unit_inventory)"
)
_FI = (
    "fact_incident AS (SELECT incident_id, resident_id, community_id, incident_date, incident_type, severity, "
    "reported_by FROM silver_incident_reports)"
)
_FL = (
    "fact_lease AS (SELECT lease_id, resident_id, unit_id, community_id, move_in_date, move_out_date, "
    "move_out_reason, monthly_rate FROM silver_lease_register)"
)
_FS = (
    "fact_shift AS (SELECT shift_id, community_id, employee_id, role, shift_date, hours_worked, hourly_rate, "
    "hours_worked * hourly_rate AS labor_cost FROM silver_payroll_shifts)"
)
_DR = (
    "dim_resident AS (SELECT resident_id, "
    + ", ".join(
        f"min({{'f': source_file, 'v': {a}}}) FILTER (WHERE {a} IS NOT NULL).v AS {a}"
        for a in ["community_id", "first_name", "last_name", "dob", "gender"]
    )
    + ", min(admit_date) AS admit_date, max(discharge_date) AS discharge_date "
    "FROM silver_resident_census GROUP BY resident_id)"
)
_DC_BODY = " UNION ".join(
    f"SELECT community_id FROM silver_{s} WHERE community_id IS NOT NULL"
    for s in ["resident_census", "incident_reports", "unit_inventory", "lease_register", "payroll_shifts",
              "online_reviews", "crm_leads"]
)
_DC = (
    "dim_community AS (SELECT community_id, "
    "CASE WHEN community_id IN ('C001','C002','C003','C004','C005') THEN 'Oregon' "
    "WHEN community_id IN ('C006','C007','C008','C009') THEN 'Arizona' "
    "WHEN community_id IN ('C010','C011','C012','C013','C014') THEN 'Texas' END AS state, "
    "CASE WHEN community_id IN ('C001','C002','C003','C004','C005') THEN 'Pacific Northwest' "
    "WHEN community_id IN ('C006','C007','C008','C009') THEN 'Southwest' "
    "WHEN community_id IN ('C010','C011','C012','C013','C014') THEN 'South' END AS region "
    f"FROM ({_DC_BODY}))"
)
_DD = (
    "dim_date AS (SELECT d::DATE AS date, year(d)::INT AS year, month(d)::INT AS month_number, "
    "strftime(d, '%B') AS month_name, date_trunc('month', d)::DATE AS month_start FROM ("
    "SELECT unnest(generate_series(make_date(min(y), 1, 1), make_date(max(y), 12, 31), INTERVAL 1 DAY)) AS d "
    r"FROM (SELECT TRY_CAST(substr(regexp_extract(source_file, '_(\d{4}_\d{2})', 1), 1, 4) AS INT) AS y "
    "FROM resident_census UNION ALL "
    r"SELECT TRY_CAST(substr(regexp_extract(source_file, '_(\d{4}_\d{2})', 1), 1, 4) AS INT) FROM unit_inventory)))"
)

_ALL_COMMUNITY = ["resident_census", "incident_reports", "unit_inventory", "lease_register", "payroll_shifts",
                  "online_reviews", "crm_leads"]

DIM_COMMUNITY_SQL = _with(*_ALL_COMMUNITY, extra=_DC) + "SELECT * FROM dim_community"
DIM_DATE_SQL = "WITH " + _DD + "\nSELECT * FROM dim_date"
DIM_RESIDENT_SQL = _with("resident_census", extra=_DR) + "SELECT * FROM dim_resident"
DIM_UNIT_SQL = _with("unit_inventory") + (
    "SELECT unit_id, min({'f': source_file, 'v': community_id}) FILTER (WHERE community_id IS NOT NULL).v "
    "AS community_id, min({'f': source_file, 'v': unit_type}) FILTER (WHERE unit_type IS NOT NULL).v AS unit_type "
    "FROM silver_unit_inventory GROUP BY unit_id"
)
FACT_RESIDENT_MONTH_SQL = _with("resident_census", extra=_FRM) + "SELECT * FROM fact_resident_month"
FACT_UNIT_SNAPSHOT_SQL = _with("unit_inventory", extra=_FUS) + "SELECT * FROM fact_unit_snapshot"
FACT_INCIDENT_SQL = _with("incident_reports", extra=_FI) + "SELECT * FROM fact_incident"
FACT_LEASE_SQL = _with("lease_register", extra=_FL) + "SELECT * FROM fact_lease"
FACT_SHIFT_SQL = _with("payroll_shifts", extra=_FS) + "SELECT * FROM fact_shift"
FACT_REVIEW_SQL = _with("online_reviews") + (
    "SELECT review_id, community_id, review_date, rating, review_text, response_text, responded_at "
    "FROM silver_online_reviews"
)
FACT_LEAD_SQL = _with("crm_leads") + (
    "SELECT lead_id, community_id, lead_source, created_date, tour_date, deposit_date, move_in_date, status, "
    "lost_reason FROM silver_crm_leads"
)


def _pct(n: str, d: str) -> str:
    """Half-up rounding to 2 places of n * 100 / d, exact on integers."""
    return f"CAST(((({n}) * 20000 + ({d})) // (2 * NULLIF({d}, 0))) AS DOUBLE) / 100"


# Business reports ------------------------------------------------------------------

MONTHLY_OCCUPANCY_SQL = _with("resident_census", "unit_inventory", extra=_FRM + ",\n" + _FUS) + f"""
, u AS (SELECT community_id, snapshot_date, count(DISTINCT unit_id) AS total_units
        FROM fact_unit_snapshot GROUP BY ALL),
  r AS (SELECT community_id, snapshot_date, count(DISTINCT resident_id) AS occupied
        FROM fact_resident_month GROUP BY ALL)
SELECT u.community_id, u.snapshot_date AS month_start, COALESCE(r.occupied, 0)::BIGINT AS occupied_residents,
       u.total_units::BIGINT AS total_units, {_pct('COALESCE(r.occupied, 0)', 'u.total_units')} AS occupancy_rate_pct
FROM u LEFT JOIN r ON u.community_id = r.community_id AND u.snapshot_date = r.snapshot_date
"""


def _top_reasons(distinct: bool) -> str:
    """Three most frequent reasons per community, over lease rows or over distinct leases."""
    counted = "count(DISTINCT lease_id)" if distinct else "count(*)"
    total = (
        "(SELECT count(DISTINCT lease_id) FROM fact_lease l WHERE l.move_out_date IS NOT NULL AND l.community_id IS NOT DISTINCT FROM r.community_id)"
        if distinct else "sum(n) OVER (PARTITION BY community_id)"
    )
    return _with("lease_register", extra=_FL) + f"""
, r AS (SELECT community_id, move_out_reason, {counted} AS n FROM fact_lease WHERE move_out_date IS NOT NULL GROUP BY ALL),
  s AS (SELECT r.*, {total} AS total FROM r)
SELECT community_id, (row_number() OVER (PARTITION BY community_id ORDER BY n DESC, move_out_reason NULLS LAST))::INT AS reason_rank,
  move_out_reason, n::BIGINT AS move_out_count, total::BIGINT AS total_moveouts, {_pct('n', 'total')} AS pct_of_moveouts
FROM s QUALIFY reason_rank <= 3
"""


TOP_MOVE_OUT_REASONS_SQL = _top_reasons(False)
TOP_MOVE_OUT_REASONS_DISTINCT_LEASES_SQL = _top_reasons(True)

_RDM = """rdm AS (SELECT s.community_id, s.care_level, s.snapshot_date AS month_start,
    sum(greatest(0, date_diff('day', greatest(d.admit_date, s.snapshot_date),
        least(COALESCE(d.discharge_date, s.snapshot_date + INTERVAL 1 MONTH), s.snapshot_date + INTERVAL 1 MONTH)::DATE)))::BIGINT
      AS resident_days
  FROM (SELECT DISTINCT resident_id, community_id, care_level, snapshot_date FROM fact_resident_month) s
  JOIN dim_resident d ON s.resident_id = d.resident_id
  WHERE d.admit_date IS NOT NULL AND d.admit_date < s.snapshot_date + INTERVAL 1 MONTH
    AND (d.discharge_date IS NULL OR d.discharge_date >= s.snapshot_date)
  GROUP BY ALL)"""

_IBC = """ibc AS (SELECT s.community_id, s.care_level, s.snapshot_date AS month_start, count(*)::BIGINT AS incident_count
  FROM fact_incident i JOIN fact_resident_month s
    ON i.resident_id = s.resident_id AND i.community_id = s.community_id
   AND date_trunc('month', i.incident_date)::DATE = s.snapshot_date
  GROUP BY ALL)"""

RESIDENT_DAYS_BY_MONTH_SQL = _with("resident_census", extra=_FRM + ",\n" + _DR + ",\n" + _RDM) + "SELECT * FROM rdm"
INCIDENTS_BY_CARE_LEVEL_SQL = _with(
    "resident_census", "incident_reports", extra=_FRM + ",\n" + _FI + ",\n" + _IBC
) + "SELECT * FROM ibc"
INCIDENT_RATE_BY_CARE_LEVEL_SQL = _with(
    "resident_census", "incident_reports", extra=",\n".join([_FRM, _FI, _DR, _RDM, _IBC])
) + f"""SELECT r.community_id, r.care_level, r.month_start, COALESCE(i.incident_count, 0)::BIGINT AS incident_count,
  r.resident_days, {_pct('COALESCE(i.incident_count, 0)', 'r.resident_days')} AS incidents_per_100_resident_days
FROM rdm r LEFT JOIN ibc i
  ON r.community_id = i.community_id AND r.care_level = i.care_level AND r.month_start = i.month_start
"""

OCCUPANCY_BY_MONTH_SQL = _with("resident_census", "unit_inventory", extra=_FRM + ",\n" + _FUS) + """
, r AS (SELECT snapshot_date, count(DISTINCT resident_id) AS n FROM fact_resident_month
        WHERE snapshot_date IS NOT NULL GROUP BY ALL),
  u AS (SELECT snapshot_date, count(DISTINCT unit_id) AS n FROM fact_unit_snapshot
        WHERE snapshot_date IS NOT NULL GROUP BY ALL)
SELECT COALESCE(r.snapshot_date, u.snapshot_date) AS month_start, COALESCE(r.n, 0)::BIGINT AS occupied_residents,
  COALESCE(u.n, 0)::BIGINT AS total_units,
  CASE WHEN COALESCE(r.n, 0) > 0 AND COALESCE(u.n, 0) > 0 THEN r.n / u.n END AS occupancy
FROM r FULL JOIN u ON r.snapshot_date = u.snapshot_date
"""

MOVE_OUTS_BY_MONTH_SQL = _with("lease_register", extra=_FL) + """
SELECT community_id, date_trunc('month', move_out_date)::DATE AS month_start,
  count(DISTINCT resident_id)::BIGINT AS move_outs
FROM fact_lease WHERE move_out_date IS NOT NULL GROUP BY ALL
"""

CENSUS_BY_CARE_LEVEL_MONTH_SQL = _with("resident_census", extra=_FRM) + """
SELECT community_id, care_level, snapshot_date, count(DISTINCT resident_id)::BIGINT AS residents,
  avg(acuity_score) AS avg_acuity
FROM fact_resident_month GROUP BY ALL
"""

RESIDENT_DAYS_MEASURE_SQL = _with("resident_census", extra=_FRM + ",\n" + _DR) + """
SELECT s.community_id, s.care_level, s.snapshot_date AS month_start,
  sum(greatest(0, date_diff('day', greatest(COALESCE(d.admit_date, s.snapshot_date), s.snapshot_date),
      least(COALESCE(d.discharge_date, s.snapshot_date + INTERVAL 1 MONTH), s.snapshot_date + INTERVAL 1 MONTH)::DATE)))::BIGINT
    AS resident_days
FROM fact_resident_month s LEFT JOIN dim_resident d ON s.resident_id = d.resident_id
GROUP BY ALL
"""

AVG_OCCUPIED_RESIDENTS_BY_COMMUNITY_SQL = _with("resident_census", extra=_FRM) + """
, m AS (SELECT community_id, snapshot_date, count(DISTINCT resident_id) AS n FROM fact_resident_month
        WHERE community_id IS NOT NULL GROUP BY ALL
        UNION ALL
        SELECT NULL, snapshot_date, count(DISTINCT resident_id) FROM fact_resident_month
        WHERE community_id IS NOT NULL GROUP BY ALL)
SELECT community_id, count(*)::BIGINT AS months, avg(n) AS avg_occupied_residents FROM m GROUP BY ALL
"""

INCIDENT_COUNT_BY_CARE_LEVEL_SQL = _with("resident_census", "incident_reports", extra=_FRM + ",\n" + _FI) + """
, lv AS (SELECT DISTINCT care_level, resident_id FROM fact_resident_month)
SELECT lv.care_level, false AS total, count(*)::BIGINT AS incident_count
FROM lv JOIN fact_incident i ON lv.resident_id = i.resident_id GROUP BY ALL
UNION ALL
SELECT NULL, true, count(*)::BIGINT FROM fact_incident
WHERE resident_id IN (SELECT resident_id FROM fact_resident_month) HAVING count(*) > 0
"""

LABOR_COST_BY_COMMUNITY_MONTH_SQL = _with("payroll_shifts", extra=_FS) + """
SELECT community_id, date_trunc('month', shift_date)::DATE AS month_start, role, count(*)::BIGINT AS shifts,
  sum(hours_worked) AS hours, sum(labor_cost) AS labor_cost,
  count(*) FILTER (WHERE labor_cost IS NULL)::BIGINT AS unpriced_shifts
FROM fact_shift GROUP BY ALL
"""

EMPLOYEE_HOURS_BY_MONTH_SQL = _with("payroll_shifts", extra=_FS) + """
SELECT employee_id, date_trunc('month', shift_date)::DATE AS month_start, count(*)::BIGINT AS shifts,
  sum(hours_worked) AS hours, sum(labor_cost) AS labor_cost, count(DISTINCT community_id)::BIGINT AS communities
FROM fact_shift GROUP BY ALL
"""

REVIEW_SCORES_BY_COMMUNITY_MONTH_SQL = _with("online_reviews") + """
SELECT community_id, date_trunc('month', review_date)::DATE AS month_start, count(*)::BIGINT AS reviews,
  avg(rating) AS avg_rating, count(response_text)::BIGINT AS responded,
  count(response_text) / count(*) AS response_rate,
  avg(date_diff('day', review_date, responded_at)) AS avg_response_days
FROM silver_online_reviews GROUP BY ALL
"""

CARE_LEVEL_TRANSITIONS_SQL = _with("care_level_changes") + """
SELECT date_trunc('month', change_date)::DATE AS month_start, previous_level, new_level, reason,
  count(*)::BIGINT AS changes, count(DISTINCT resident_id)::BIGINT AS residents
FROM silver_care_level_changes GROUP BY ALL
"""

RENT_BY_UNIT_TYPE_MONTH_SQL = _with("unit_inventory", extra=_FUS) + """
SELECT community_id, unit_type, snapshot_date, count(DISTINCT unit_id)::BIGINT AS units, avg(monthly_rent) AS avg_rent,
  min(monthly_rent) AS min_rent, max(monthly_rent) AS max_rent
FROM fact_unit_snapshot GROUP BY ALL
"""

INCIDENT_MIX_BY_TYPE_SEVERITY_SQL = _with("incident_reports", extra=_FI) + """
SELECT community_id, incident_type, severity, count(*)::BIGINT AS rows, count(DISTINCT incident_id)::BIGINT AS incidents
FROM fact_incident GROUP BY ALL
"""

LEASE_REPEAT_EXPORTS_SQL = _with("lease_register") + """
SELECT lease_id, count(*)::BIGINT AS exports, count(DISTINCT source_file)::BIGINT AS files,
  count(move_out_date)::BIGINT AS moveout_rows,
  count(DISTINCT (resident_id, unit_id, community_id, move_in_date, move_out_date, move_out_reason, monthly_rate)) > 1
    AS changed
FROM silver_lease_register GROUP BY lease_id HAVING count(*) > 1
"""

LEAD_ID_COLLISIONS_SQL = _with("crm_leads") + """
SELECT lead_id, count(DISTINCT (community_id, created_date))::BIGINT AS leads, count(*)::BIGINT AS rows
FROM silver_crm_leads GROUP BY lead_id HAVING count(DISTINCT (community_id, created_date)) > 1
"""

_LATEST_LEADS = """latest AS (SELECT DISTINCT l.* FROM silver_crm_leads l
  JOIN (SELECT lead_id, community_id, created_date, max(source_file) AS last_file FROM silver_crm_leads GROUP BY ALL) m
    ON l.lead_id IS NOT DISTINCT FROM m.lead_id AND l.community_id IS NOT DISTINCT FROM m.community_id
   AND l.created_date IS NOT DISTINCT FROM m.created_date AND l.source_file = m.last_file)"""

UPSERT_LEADS_LATEST_SQL = _with("crm_leads", extra=_LATEST_LEADS) + "SELECT * FROM latest"

LEAD_FUNNEL_BY_COMMUNITY_MONTH_SQL = _with("crm_leads", extra=_LATEST_LEADS) + """
SELECT community_id, date_trunc('month', created_date)::DATE AS month_start, count(*)::BIGINT AS leads,
  count(tour_date)::BIGINT AS tours, count(deposit_date)::BIGINT AS deposits, count(move_in_date)::BIGINT AS move_ins,
  count(*) FILTER (WHERE status = 'Won')::BIGINT AS won, count(*) FILTER (WHERE status = 'Lost')::BIGINT AS lost,
  count(*) FILTER (WHERE status = 'Open')::BIGINT AS open,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Won', 'Lost', 'Open'))::BIGINT AS other_status
FROM latest GROUP BY ALL
"""

LEAD_FUNNEL_DATE_ANOMALIES_SQL = _with("crm_leads") + """
SELECT lead_id, source_file, 'tour_before_created' AS problem, tour_date AS first_date, created_date AS second_date
  FROM silver_crm_leads WHERE tour_date < created_date
UNION ALL SELECT lead_id, source_file, 'deposit_before_tour', deposit_date, tour_date
  FROM silver_crm_leads WHERE deposit_date < tour_date
UNION ALL SELECT lead_id, source_file, 'move_in_before_deposit', move_in_date, deposit_date
  FROM silver_crm_leads WHERE move_in_date < deposit_date
UNION ALL SELECT lead_id, source_file, 'deposit_without_tour', deposit_date, tour_date
  FROM silver_crm_leads WHERE deposit_date IS NOT NULL AND tour_date IS NULL
UNION ALL SELECT lead_id, source_file, 'move_in_without_deposit', move_in_date, deposit_date
  FROM silver_crm_leads WHERE move_in_date IS NOT NULL AND deposit_date IS NULL
"""

_LEASES_BY_FILE = _with("lease_register") + """
SELECT lease_id, max({'f': source_file, 'r': resident_id, 'u': unit_id, 'c': community_id, 'i': move_in_date,
  'o': move_out_date, 'why': move_out_reason, 'rate': monthly_rate}) AS b
FROM silver_lease_register GROUP BY lease_id
"""
UPSERT_LEASES_LATEST_SQL = f"""SELECT lease_id, b.r AS resident_id, b.u AS unit_id, b.c AS community_id,
  b.i AS move_in_date, b.o AS move_out_date, b.why AS move_out_reason, b.rate AS monthly_rate, b.f AS source_file
FROM ({_LEASES_BY_FILE})"""

_LATE = " UNION ALL ".join(
    f"""SELECT '{s}' AS source_name, regexp_extract(source_file, '_(\\d{{4}}_\\d{{2}})', 1) AS export_month,
  strftime({col}, '%Y_%m') AS ev, {col} IS NULL AS undated FROM silver_{s}"""
    for s, col in [("unit_inventory", "snapshot_date"), ("incident_reports", "incident_date"),
                   ("care_level_changes", "change_date"), ("payroll_shifts", "shift_date"),
                   ("online_reviews", "review_date"), ("crm_leads", "created_date")]
)
LATE_ARRIVALS_BY_SOURCE_SQL = _with(
    "unit_inventory", "incident_reports", "care_level_changes", "payroll_shifts", "online_reviews", "crm_leads"
) + f"""SELECT source_name, export_month, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE ev < export_month)::BIGINT AS late_rows,
  count(*) FILTER (WHERE ev > export_month)::BIGINT AS future_rows,
  count(*) FILTER (WHERE undated)::BIGINT AS undated_rows
FROM ({_LATE}) GROUP BY ALL
"""

OCCUPANCY_BY_COMMUNITY_SQL = _with(
    *_ALL_COMMUNITY, extra=",\n".join([_FRM, _FUS, _DC])
) + """
, r AS (SELECT community_id, count(DISTINCT resident_id) AS n FROM fact_resident_month
        WHERE community_id IN (SELECT community_id FROM dim_community) GROUP BY ALL
        UNION ALL SELECT NULL, count(DISTINCT resident_id) FROM fact_resident_month
        WHERE community_id IN (SELECT community_id FROM dim_community)),
  u AS (SELECT community_id, count(DISTINCT unit_id) AS n FROM fact_unit_snapshot
        WHERE community_id IN (SELECT community_id FROM dim_community) GROUP BY ALL
        UNION ALL SELECT NULL, count(DISTINCT unit_id) FROM fact_unit_snapshot
        WHERE community_id IN (SELECT community_id FROM dim_community)),
  k AS (SELECT community_id FROM dim_community UNION ALL SELECT NULL)
SELECT k.community_id, COALESCE(r.n, 0)::BIGINT AS occupied_residents, COALESCE(u.n, 0)::BIGINT AS total_units,
  CASE WHEN COALESCE(r.n, 0) > 0 AND COALESCE(u.n, 0) > 0 THEN r.n / u.n END AS occupancy
FROM k LEFT JOIN r ON k.community_id IS NOT DISTINCT FROM r.community_id
       LEFT JOIN u ON k.community_id IS NOT DISTINCT FROM u.community_id
"""

OCCUPANCY_BY_REGION_MONTH_SQL = _with(
    *_ALL_COMMUNITY, extra=",\n".join([_FRM, _FUS, _DC])
) + """
, r AS (SELECT d.region, date_trunc('month', f.snapshot_date)::DATE AS month_start, count(DISTINCT f.resident_id) AS n
        FROM fact_resident_month f JOIN dim_community d USING (community_id)
        WHERE f.snapshot_date IS NOT NULL AND d.region IS NOT NULL GROUP BY ALL),
  u AS (SELECT d.region, date_trunc('month', f.snapshot_date)::DATE AS month_start, count(DISTINCT f.unit_id) AS n
        FROM fact_unit_snapshot f JOIN dim_community d USING (community_id)
        WHERE f.snapshot_date IS NOT NULL AND d.region IS NOT NULL GROUP BY ALL)
SELECT COALESCE(r.region, u.region) AS region, COALESCE(r.month_start, u.month_start) AS month_start,
  COALESCE(r.n, 0)::BIGINT AS occupied_residents, COALESCE(u.n, 0)::BIGINT AS total_units,
  CASE WHEN COALESCE(r.n, 0) > 0 AND COALESCE(u.n, 0) > 0 THEN r.n / u.n END AS occupancy
FROM r FULL JOIN u ON r.region = u.region AND r.month_start = u.month_start
"""

LABOR_HOURS_PER_RESIDENT_DAY_SQL = _with(
    "resident_census", "payroll_shifts", extra=",\n".join([_FRM, _DR, _FS])
) + """
, days AS (SELECT s.community_id, s.snapshot_date AS month_start,
    sum(greatest(0, date_diff('day', greatest(COALESCE(d.admit_date, s.snapshot_date), s.snapshot_date),
      least(COALESCE(d.discharge_date, s.snapshot_date + INTERVAL 1 MONTH), s.snapshot_date + INTERVAL 1 MONTH)::DATE)))::BIGINT
      AS resident_days
  FROM fact_resident_month s LEFT JOIN dim_resident d ON s.resident_id = d.resident_id
  WHERE s.community_id IS NOT NULL GROUP BY ALL),
  h AS (SELECT community_id, date_trunc('month', shift_date)::DATE AS month_start, sum(hours_worked) AS hours
        FROM fact_shift GROUP BY ALL)
SELECT days.community_id, days.month_start, COALESCE(h.hours, 0.0) AS hours, days.resident_days,
  CASE WHEN days.resident_days <> 0 THEN COALESCE(h.hours, 0.0) / days.resident_days END AS hours_per_resident_day
FROM days LEFT JOIN h ON days.community_id = h.community_id AND days.month_start = h.month_start
"""

# Query name -> reference SQL, for every report whose result DuckDB can state.
REFERENCE_SQL = {
    "silver_resident_census": SILVER_RESIDENT_CENSUS_SQL,
    "silver_unit_inventory": SILVER_UNIT_INVENTORY_SQL,
    "silver_incident_reports": SILVER_INCIDENT_REPORTS_SQL,
    "silver_care_level_changes": SILVER_CARE_LEVEL_CHANGES_SQL,
    "silver_lease_register": SILVER_LEASE_REGISTER_SQL,
    "silver_payroll_shifts": SILVER_PAYROLL_SHIFTS_SQL,
    "silver_online_reviews": SILVER_ONLINE_REVIEWS_SQL,
    "silver_crm_leads": SILVER_CRM_LEADS_SQL,
    "dim_community": DIM_COMMUNITY_SQL,
    "dim_date": DIM_DATE_SQL,
    "dim_resident": DIM_RESIDENT_SQL,
    "dim_unit": DIM_UNIT_SQL,
    "fact_resident_month": FACT_RESIDENT_MONTH_SQL,
    "fact_unit_snapshot": FACT_UNIT_SNAPSHOT_SQL,
    "fact_incident": FACT_INCIDENT_SQL,
    "fact_lease": FACT_LEASE_SQL,
    "fact_shift": FACT_SHIFT_SQL,
    "fact_review": FACT_REVIEW_SQL,
    "fact_lead": FACT_LEAD_SQL,
    "monthly_occupancy": MONTHLY_OCCUPANCY_SQL,
    "top_move_out_reasons": TOP_MOVE_OUT_REASONS_SQL,
    "top_move_out_reasons_distinct_leases": TOP_MOVE_OUT_REASONS_DISTINCT_LEASES_SQL,
    "resident_days_by_month": RESIDENT_DAYS_BY_MONTH_SQL,
    "incidents_by_care_level": INCIDENTS_BY_CARE_LEVEL_SQL,
    "incident_rate_by_care_level": INCIDENT_RATE_BY_CARE_LEVEL_SQL,
    "occupancy_by_month": OCCUPANCY_BY_MONTH_SQL,
    "occupancy_by_community": OCCUPANCY_BY_COMMUNITY_SQL,
    "occupancy_by_region_month": OCCUPANCY_BY_REGION_MONTH_SQL,
    "move_outs_by_month": MOVE_OUTS_BY_MONTH_SQL,
    "census_by_care_level_month": CENSUS_BY_CARE_LEVEL_MONTH_SQL,
    "resident_days_measure": RESIDENT_DAYS_MEASURE_SQL,
    "avg_occupied_residents_by_community": AVG_OCCUPIED_RESIDENTS_BY_COMMUNITY_SQL,
    "incident_count_by_care_level": INCIDENT_COUNT_BY_CARE_LEVEL_SQL,
    "labor_cost_by_community_month": LABOR_COST_BY_COMMUNITY_MONTH_SQL,
    "employee_hours_by_month": EMPLOYEE_HOURS_BY_MONTH_SQL,
    "labor_hours_per_resident_day": LABOR_HOURS_PER_RESIDENT_DAY_SQL,
    "review_scores_by_community_month": REVIEW_SCORES_BY_COMMUNITY_MONTH_SQL,
    "care_level_transitions": CARE_LEVEL_TRANSITIONS_SQL,
    "rent_by_unit_type_month": RENT_BY_UNIT_TYPE_MONTH_SQL,
    "incident_mix_by_type_severity": INCIDENT_MIX_BY_TYPE_SEVERITY_SQL,
    "lease_repeat_exports": LEASE_REPEAT_EXPORTS_SQL,
    "lead_id_collisions": LEAD_ID_COLLISIONS_SQL,
    "upsert_leads_latest": UPSERT_LEADS_LATEST_SQL,
    "upsert_leases_latest": UPSERT_LEASES_LATEST_SQL,
    "lead_funnel_by_community_month": LEAD_FUNNEL_BY_COMMUNITY_MONTH_SQL,
    "lead_funnel_date_anomalies": LEAD_FUNNEL_DATE_ANOMALIES_SQL,
    "late_arrivals_by_source": LATE_ARRIVALS_BY_SOURCE_SQL,
}

STREAM_INCIDENT_COUNTS_SQL = _with("incident_reports") + """
SELECT community_id, date_trunc('month', incident_date)::DATE AS month_start,
  count(DISTINCT incident_id)::BIGINT AS incidents
FROM silver_incident_reports WHERE community_id IS NOT NULL AND incident_date IS NOT NULL GROUP BY ALL
"""

STREAM_LABOR_BY_DAY_SQL = _with("payroll_shifts") + """
, l AS (SELECT shift_id, max({'f': source_file, 'c': community_id, 'd': shift_date, 'h': hours_worked,
          'lc': hours_worked * hourly_rate}) AS v
        FROM silver_payroll_shifts GROUP BY shift_id)
SELECT v.c AS community_id, v.d AS shift_date, count(DISTINCT shift_id)::BIGINT AS shifts, sum(v.h) AS hours,
  sum(v.lc) AS labor_cost
FROM l GROUP BY ALL
"""

UPSERT_DIM_RESIDENT_SQL = DIM_RESIDENT_SQL

REFERENCE_SQL.update({
    "stream_incident_counts": STREAM_INCIDENT_COUNTS_SQL,
    "stream_labor_by_day": STREAM_LABOR_BY_DAY_SQL,
    "upsert_dim_resident": UPSERT_DIM_RESIDENT_SQL,
})


def _secure(scope: str, email: str) -> str:
    """Visible communities of one user; the Spark job fails where this finds two values."""
    if scope == "region":
        return (f"visible AS (SELECT * FROM dim_community WHERE region = (SELECT min(region) FROM region_access "
                f"WHERE lower(email) = lower('{email}') AND region IS NOT NULL))")
    return (f"visible AS (SELECT * FROM dim_community WHERE community_id = (SELECT min(community_id) "
            f"FROM community_access WHERE lower(email) = lower('{email}') AND community_id IS NOT NULL))")


# The example users the security reports are shown for.
_REGION_USER = "ops.sw@example.com"
_COMMUNITY_USER = "ed.c007@example.com"

SECURE_BY_REGION_SQL = _with(*_ALL_COMMUNITY, extra=_DC + ",\n" + _secure("region", _REGION_USER)) + (
    "SELECT * FROM visible")
SECURE_BY_COMMUNITY_SQL = _with(*_ALL_COMMUNITY, extra=_DC + ",\n" + _secure("community", _COMMUNITY_USER)) + (
    "SELECT * FROM visible")
SECURE_RESIDENT_ROSTER_SQL = _with(
    *_ALL_COMMUNITY, extra=",\n".join([_DC, _DR, _secure("region", _REGION_USER)])
) + "SELECT * FROM dim_resident WHERE community_id IN (SELECT community_id FROM visible)"

REFERENCE_SQL.update({
    "secure_by_region": SECURE_BY_REGION_SQL,
    "secure_by_community": SECURE_BY_COMMUNITY_SQL,
    "secure_resident_roster": SECURE_RESIDENT_ROSTER_SQL,
})

# Trailing 90-day move-out rate, per community of dim_community and for all together.
TRAILING_MOVE_OUT_RATE_SQL = _with(
    *_ALL_COMMUNITY, extra=",\n".join([_FRM, _FL, _DC, _DD])
) + """
, w AS (SELECT least((SELECT max(date) FROM dim_date), (SELECT max(move_out_date) FROM fact_lease)) AS window_end),
  b AS (SELECT (window_end - INTERVAL 89 DAY)::DATE AS window_start, window_end FROM w),
  k AS (SELECT community_id FROM dim_community UNION ALL SELECT NULL),
  mo AS (SELECT l.community_id, count(DISTINCT l.resident_id) AS n FROM fact_lease l, b
         WHERE l.move_out_date BETWEEN b.window_start AND b.window_end
           AND l.community_id IN (SELECT community_id FROM dim_community) GROUP BY ALL
         UNION ALL
         SELECT NULL, count(DISTINCT l.resident_id) FROM fact_lease l, b
         WHERE l.move_out_date BETWEEN b.window_start AND b.window_end
           AND l.community_id IN (SELECT community_id FROM dim_community)),
  mm AS (SELECT f.community_id, f.snapshot_date, count(DISTINCT f.resident_id) AS n FROM fact_resident_month f, b
         WHERE f.snapshot_date BETWEEN b.window_start AND b.window_end
           AND f.community_id IN (SELECT community_id FROM dim_community) GROUP BY ALL
         UNION ALL
         SELECT NULL, f.snapshot_date, count(DISTINCT f.resident_id) FROM fact_resident_month f, b
         WHERE f.snapshot_date BETWEEN b.window_start AND b.window_end
           AND f.community_id IN (SELECT community_id FROM dim_community) GROUP BY ALL),
  av AS (SELECT community_id, avg(n) AS a FROM mm GROUP BY ALL)
SELECT k.community_id, b.window_start, b.window_end, COALESCE(mo.n, 0)::BIGINT AS move_outs,
  av.a AS avg_occupied_residents,
  CASE WHEN COALESCE(mo.n, 0) <> 0 AND av.a IS NOT NULL AND av.a <> 0 THEN mo.n / av.a END AS move_out_rate
FROM k CROSS JOIN b
LEFT JOIN mo ON k.community_id IS NOT DISTINCT FROM mo.community_id
LEFT JOIN av ON k.community_id IS NOT DISTINCT FROM av.community_id
"""

REFERENCE_SQL["trailing_move_out_rate"] = TRAILING_MOVE_OUT_RATE_SQL

_SNAPSHOT_DAYS = """(greatest(0, date_diff('day', greatest(COALESCE(d.admit_date, s.snapshot_date), s.snapshot_date),
      least(COALESCE(d.discharge_date, s.snapshot_date + INTERVAL 1 MONTH), s.snapshot_date + INTERVAL 1 MONTH)::DATE)))"""

OCCUPANCY_MONTH_OVER_MONTH_SQL = _with(
    *_ALL_COMMUNITY, extra=",\n".join([_FRM, _FUS, _DC, _DD])
) + """
, r AS (SELECT community_id, date_trunc('month', snapshot_date)::DATE AS m, count(DISTINCT resident_id) AS n
        FROM fact_resident_month WHERE snapshot_date IS NOT NULL GROUP BY ALL),
  u AS (SELECT community_id, date_trunc('month', snapshot_date)::DATE AS m, count(DISTINCT unit_id) AS n
        FROM fact_unit_snapshot WHERE snapshot_date IS NOT NULL GROUP BY ALL),
  occ AS (SELECT COALESCE(r.community_id, u.community_id) AS c, COALESCE(r.m, u.m) AS m,
            CASE WHEN COALESCE(r.n, 0) > 0 AND COALESCE(u.n, 0) > 0 THEN r.n / u.n END AS occ
          FROM r FULL JOIN u ON r.community_id = u.community_id AND r.m = u.m),
  grid AS (SELECT dc.community_id, dd.date AS m FROM dim_community dc CROSS JOIN dim_date dd WHERE day(dd.date) = 1)
SELECT g.community_id, g.m AS month_start, cur.occ AS occupancy, prev.occ AS previous_occupancy,
  COALESCE(cur.occ, 0) - prev.occ AS occupancy_mom
FROM grid g
LEFT JOIN occ cur ON cur.c = g.community_id AND cur.m = g.m
LEFT JOIN occ prev ON prev.c = g.community_id AND prev.m = (g.m - INTERVAL 1 MONTH)::DATE
WHERE prev.occ IS NOT NULL
"""

INCIDENT_RATE_BY_CARE_LEVEL_PERIOD_SQL = _with(
    "resident_census", "incident_reports", extra=",\n".join([_FRM, _FI, _DR])
) + f"""
, days AS (SELECT s.care_level, sum({_SNAPSHOT_DAYS})::BIGINT AS rd
           FROM fact_resident_month s LEFT JOIN dim_resident d ON s.resident_id = d.resident_id GROUP BY ALL),
  cnt AS (SELECT lv.care_level, count(*) AS n
          FROM (SELECT DISTINCT care_level, resident_id FROM fact_resident_month) lv
          JOIN fact_incident i ON lv.resident_id = i.resident_id GROUP BY ALL)
SELECT days.care_level, COALESCE(cnt.n, 0)::BIGINT AS incident_count, days.rd AS resident_days,
  CASE WHEN COALESCE(cnt.n, 0) <> 0 AND days.rd <> 0 THEN cnt.n * 100.0 / days.rd END AS incident_rate
FROM days LEFT JOIN cnt ON days.care_level IS NOT DISTINCT FROM cnt.care_level
"""


REFERENCE_SQL.update({
    "occupancy_month_over_month": OCCUPANCY_MONTH_OVER_MONTH_SQL,
    "incident_rate_by_care_level_period": INCIDENT_RATE_BY_CARE_LEVEL_PERIOD_SQL,
})

_KPI_FACTS = ",\n".join([_FRM, _FUS, _FI, _FL, _DR, _DC, _DD])

def _executive_kpis(visible: str | None = None) -> str:
    """Headline KPIs over all rows, or over the rows of the communities in CTE ``visible``."""
    def t(name: str) -> str:
        if visible is None:
            return name
        return f"(SELECT * FROM {name} WHERE community_id IN (SELECT community_id FROM visible))"

    extra = _KPI_FACTS if visible is None else _KPI_FACTS + ",\n" + visible
    return _with(
        "resident_census", "unit_inventory", "incident_reports", "lease_register", "payroll_shifts",
        "online_reviews", "crm_leads", extra=extra,
    ) + f"""
, b AS (SELECT (e - INTERVAL 89 DAY)::DATE AS lo, e AS hi FROM (
        SELECT least((SELECT max(date) FROM dim_date), (SELECT max(move_out_date) FROM {t('fact_lease')})) AS e)),
  occ AS (SELECT count(DISTINCT resident_id) AS n FROM {t('fact_resident_month')}),
  uni AS (SELECT count(DISTINCT unit_id) AS n FROM {t('fact_unit_snapshot')}),
  rd AS (SELECT sum({_SNAPSHOT_DAYS}) AS n FROM {t('fact_resident_month')} s
         LEFT JOIN {t('dim_resident')} d ON s.resident_id = d.resident_id),
  inc AS (SELECT count(*) AS n FROM {t('fact_incident')} WHERE resident_id IN
          (SELECT resident_id FROM {t('fact_resident_month')})),
  mo AS (SELECT count(DISTINCT resident_id) AS n FROM {t('fact_lease')}, b WHERE move_out_date BETWEEN b.lo AND b.hi),
  mm AS (SELECT avg(n) AS a FROM (SELECT snapshot_date, count(DISTINCT resident_id) AS n
         FROM {t('fact_resident_month')}, b WHERE snapshot_date BETWEEN b.lo AND b.hi GROUP BY ALL))
SELECT CASE WHEN occ.n > 0 AND uni.n > 0 THEN occ.n / uni.n END AS occupancy,
  CASE WHEN mo.n <> 0 AND mm.a IS NOT NULL AND mm.a <> 0 THEN mo.n / mm.a END AS trailing_move_out_rate,
  CASE WHEN inc.n <> 0 AND rd.n <> 0 THEN inc.n * 100.0 / rd.n END AS incident_rate,
  occ.n::BIGINT AS occupied_residents
FROM occ, uni, rd, inc, mo, mm
"""


EXECUTIVE_KPIS_SQL = _executive_kpis()
EXECUTIVE_KPIS_FOR_USER_SQL = _executive_kpis(_secure("region", _REGION_USER))

KPIS_BY_REGION_FOR_PERIOD_SQL = _with(
    "resident_census", "unit_inventory", "incident_reports", "lease_register", "payroll_shifts", "online_reviews",
    "crm_leads", extra=_KPI_FACTS,
) + f"""
, p AS (SELECT min(date) AS lo, max(date) AS hi FROM dim_date),
  b AS (SELECT (e - INTERVAL 89 DAY)::DATE AS lo, e AS hi FROM (
        SELECT least((SELECT hi FROM p), (SELECT max(move_out_date) FROM fact_lease)) AS e)),
  s AS (SELECT f.*, c.region FROM fact_resident_month f JOIN dim_community c USING (community_id), p
        WHERE f.snapshot_date BETWEEN p.lo AND p.hi AND c.region IS NOT NULL),
  u AS (SELECT f.*, c.region FROM fact_unit_snapshot f JOIN dim_community c USING (community_id), p
        WHERE f.snapshot_date BETWEEN p.lo AND p.hi AND c.region IS NOT NULL),
  i AS (SELECT f.*, c.region FROM fact_incident f JOIN dim_community c USING (community_id), p
        WHERE f.incident_date BETWEEN p.lo AND p.hi AND c.region IS NOT NULL),
  occ AS (SELECT region, count(DISTINCT resident_id) AS n FROM s GROUP BY ALL),
  uni AS (SELECT region, count(DISTINCT unit_id) AS n FROM u GROUP BY ALL),
  rd AS (SELECT s.region, sum({_SNAPSHOT_DAYS}) AS n FROM s LEFT JOIN dim_resident d ON s.resident_id = d.resident_id
         GROUP BY ALL),
  inc AS (SELECT i.region, count(*) AS n FROM i JOIN (SELECT DISTINCT region, resident_id FROM s) k
          ON i.region = k.region AND i.resident_id = k.resident_id GROUP BY ALL),
  mo AS (SELECT c.region, count(DISTINCT l.resident_id) AS n FROM fact_lease l JOIN dim_community c USING (community_id), b
         WHERE l.move_out_date BETWEEN b.lo AND b.hi GROUP BY ALL),
  mm AS (SELECT region, avg(n) AS a FROM (SELECT c.region, f.snapshot_date, count(DISTINCT f.resident_id) AS n
         FROM fact_resident_month f JOIN dim_community c USING (community_id), b
         WHERE f.snapshot_date BETWEEN b.lo AND b.hi GROUP BY ALL) GROUP BY ALL),
  regions AS (SELECT DISTINCT region FROM dim_community WHERE region IS NOT NULL)
SELECT r.region,
  CASE WHEN COALESCE(occ.n, 0) > 0 AND COALESCE(uni.n, 0) > 0 THEN occ.n / uni.n END AS occupancy,
  CASE WHEN COALESCE(mo.n, 0) <> 0 AND mm.a IS NOT NULL AND mm.a <> 0 THEN mo.n / mm.a END AS trailing_move_out_rate,
  CASE WHEN COALESCE(inc.n, 0) <> 0 AND COALESCE(rd.n, 0) <> 0 THEN inc.n * 100.0 / rd.n END AS incident_rate,
  COALESCE(occ.n, 0)::BIGINT AS occupied_residents
FROM regions r LEFT JOIN occ USING (region) LEFT JOIN uni USING (region) LEFT JOIN rd USING (region)
LEFT JOIN inc USING (region) LEFT JOIN mo USING (region) LEFT JOIN mm USING (region)
"""

REFERENCE_SQL.update({
    "executive_kpis": EXECUTIVE_KPIS_SQL,
    "executive_kpis_for_user": EXECUTIVE_KPIS_FOR_USER_SQL,
    "kpis_by_region_for_period": KPIS_BY_REGION_FOR_PERIOD_SQL,
})

INCIDENT_RATE_BY_REGION_MONTH_SQL = _with(
    *_ALL_COMMUNITY, extra=",\n".join([_FRM, _FI, _DR, _DC, _IBC])
) + f"""
, days AS (SELECT c.region, s.snapshot_date AS month_start, sum({_SNAPSHOT_DAYS})::BIGINT AS rd
           FROM fact_resident_month s LEFT JOIN dim_resident d ON s.resident_id = d.resident_id
           JOIN dim_community c ON s.community_id = c.community_id WHERE c.region IS NOT NULL GROUP BY ALL),
  cnt AS (SELECT c.region, ibc.month_start, sum(ibc.incident_count) AS n FROM ibc
          JOIN dim_community c ON ibc.community_id = c.community_id WHERE c.region IS NOT NULL GROUP BY ALL)
SELECT days.region, days.month_start, COALESCE(cnt.n, 0)::BIGINT AS incident_count, days.rd AS resident_days,
  {_pct('COALESCE(cnt.n, 0)', 'days.rd')} AS incidents_per_100_resident_days
FROM days LEFT JOIN cnt ON days.region = cnt.region AND days.month_start = cnt.month_start
"""

LABOR_COST_PER_RESIDENT_DAY_SQL = _with(
    "resident_census", "payroll_shifts", extra=",\n".join([_FRM, _DR, _FS])
) + f"""
, days AS (SELECT s.community_id, s.snapshot_date AS month_start, sum({_SNAPSHOT_DAYS})::BIGINT AS rd
           FROM fact_resident_month s LEFT JOIN dim_resident d ON s.resident_id = d.resident_id
           WHERE s.community_id IS NOT NULL GROUP BY ALL),
  c AS (SELECT community_id, date_trunc('month', shift_date)::DATE AS month_start, sum(labor_cost) AS cost,
          count(*) FILTER (WHERE labor_cost IS NULL) AS unpriced FROM fact_shift GROUP BY ALL)
SELECT days.community_id, days.month_start, COALESCE(c.cost, 0.0) AS labor_cost,
  COALESCE(c.unpriced, 0)::BIGINT AS unpriced_shifts, days.rd AS resident_days,
  CASE WHEN days.rd <> 0 THEN COALESCE(c.cost, 0.0) / days.rd END AS cost_per_resident_day
FROM days LEFT JOIN c ON days.community_id = c.community_id AND days.month_start = c.month_start
"""

REFERENCE_SQL.update({
    "incident_rate_by_region_month": INCIDENT_RATE_BY_REGION_MONTH_SQL,
    "labor_cost_per_resident_day": LABOR_COST_PER_RESIDENT_DAY_SQL,
})

# Load and clean reports --------------------------------------------------------------

_SOURCES_ALL = list(_SOURCES)
_SOURCE_NAME = r"regexp_replace(regexp_replace(source_file, '\.[^./]*$', ''), '_\d{4}_\d{2}$', '')"

LOAD_BRONZE_SQL = f"""SELECT {_SOURCE_NAME} AS source_name, source_file, count(*)::BIGINT AS rows
FROM ({" UNION ALL ".join(f"SELECT source_file FROM {s}" for s in _SOURCES_ALL)}) GROUP BY ALL
"""

CLEAN_SILVER_SQL = _with(*_SOURCES_ALL) + "\nUNION ALL\n".join(
    f"""SELECT '{s}' AS source_name, (SELECT count(*) FROM {s})::BIGINT AS bronze_rows,
  ((SELECT count(*) FROM {s}) - (SELECT count(*) FROM flagged_{s}))::BIGINT AS duplicate_rows,
  (SELECT count(*) FILTER (WHERE bad_acuity) FROM flagged_{s})::BIGINT AS acuity_quarantined,
  (SELECT count(*) FILTER (WHERE bad_community) FROM flagged_{s})::BIGINT AS community_dropped,
  (SELECT count(*) FROM silver_{s})::BIGINT AS silver_rows"""
    for s in _SOURCES_ALL
)

QUARANTINED_ACUITY_ROWS_SQL = _with("resident_census") + (
    "SELECT " + ", ".join(c for c, _ in _SOURCES["resident_census"])
    + ", source_file FROM flagged_resident_census WHERE bad_acuity"
)

QUARANTINED_COMMUNITY_ROWS_SQL = _with(*_ALL_COMMUNITY) + "\nUNION ALL\n".join(
    f"SELECT '{s}' AS source_name, source_file, {_SOURCES[s][0][0]} AS record_id, community_id "
    f"FROM flagged_{s} WHERE bad_community"
    for s in _ALL_COMMUNITY
)

_DU = (
    "dim_unit AS (SELECT unit_id, min({'f': source_file, 'v': community_id}) FILTER (WHERE community_id IS NOT NULL).v "
    "AS community_id, min({'f': source_file, 'v': unit_type}) FILTER (WHERE unit_type IS NOT NULL).v AS unit_type "
    "FROM silver_unit_inventory GROUP BY unit_id)"
)
_STAR_COUNTS = [
    ("dim_community", "dim_community"), ("dim_date", "dim_date"), ("dim_resident", "dim_resident"),
    ("dim_unit", "dim_unit"), ("dim_care_level", "(SELECT 1 UNION ALL SELECT 2 UNION ALL SELECT 3)"),
    ("fact_resident_month", "fact_resident_month"), ("fact_incident", "fact_incident"), ("fact_lease", "fact_lease"),
    ("fact_shift", "fact_shift"), ("fact_review", "silver_online_reviews"), ("fact_lead", "silver_crm_leads"),
    ("fact_unit_snapshot", "fact_unit_snapshot"),
]
_STAR_CTES = ",\n".join([_FRM, _FUS, _FI, _FL, _FS, _DR, _DU, _DC, _DD])

BUILD_GOLD_STAR_SQL = _with(*_SOURCES_ALL, extra=_STAR_CTES) + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {src})::BIGINT AS rows" for name, src in _STAR_COUNTS
)

REBUILD_ALL_LAYERS_SQL = _with(*_SOURCES_ALL, extra=_STAR_CTES) + "\nUNION ALL\n".join(
    [f"SELECT 'Bronze' AS layer, 'bronze_{s}' AS table_name, (SELECT count(*) FROM {s})::BIGINT AS rows"
     for s in _SOURCES_ALL]
    + [f"SELECT 'Silver', 'silver_{s}', (SELECT count(*) FROM silver_{s})::BIGINT" for s in _SOURCES_ALL]
    + [f"SELECT 'Gold', '{name}', (SELECT count(*) FROM {src})::BIGINT" for name, src in _STAR_COUNTS]
)

INCREMENTAL_MONTHLY_LOAD_SQL = REBUILD_ALL_LAYERS_SQL


def _headers(source: str) -> str:
    cols = [c for c, _ in _SOURCES[source]]
    present = ", ".join(f"CASE WHEN count({c}) > 0 THEN '{c}' END" for c in cols)
    return (f"SELECT {_SOURCE_NAME} AS source_name, source_file, concat_ws(',', {present}) AS columns "
            f"FROM {source} GROUP BY source_file")


SCHEMA_VERSIONS_SQL = f"""WITH h AS ({" UNION ALL ".join(_headers(s) for s in _SOURCES_ALL)}),
  v AS (SELECT source_name, columns, min(source_file) AS first_file, count(*)::BIGINT AS n_files,
          string_agg(source_file, ',' ORDER BY source_file) AS files FROM h GROUP BY ALL)
SELECT source_name, (row_number() OVER (PARTITION BY source_name ORDER BY first_file))::INT AS version, columns,
  n_files, files FROM v
"""

REFERENCE_SQL.update({
    "load_bronze": LOAD_BRONZE_SQL,
    "clean_silver": CLEAN_SILVER_SQL,
    "quarantined_acuity_rows": QUARANTINED_ACUITY_ROWS_SQL,
    "quarantined_community_rows": QUARANTINED_COMMUNITY_ROWS_SQL,
    "build_gold_star": BUILD_GOLD_STAR_SQL,
    "rebuild_all_layers": REBUILD_ALL_LAYERS_SQL,
    "incremental_monthly_load": INCREMENTAL_MONTHLY_LOAD_SQL,
    "schema_versions": SCHEMA_VERSIONS_SQL,
})

# Stays, leases, leads and reviews ------------------------------------------------------

_LATEST_LEASES = (
    "leases AS (SELECT DISTINCT l.* FROM silver_lease_register l JOIN (SELECT lease_id, max(source_file) AS f "
    "FROM silver_lease_register GROUP BY ALL) x ON l.lease_id = x.lease_id AND l.source_file = x.f)"
)

_ANY_DATE = {
    c: f"COALESCE({_date(c)}, CASE WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') "
       f"THEN TRY_CAST(substr({c}, 7, 4) || '-' || substr({c}, 1, 2) || '-' || substr({c}, 4, 2) AS DATE) END)"
    for c in ("admit_date", "discharge_date")
}
LENGTH_OF_STAY_SQL = f"""WITH b AS (SELECT resident_id, source_file,
    CASE WHEN community_id IN ({_TOKENS}) THEN NULL ELSE community_id END AS community_id,
    CASE WHEN care_level IN ({_TOKENS}) THEN NULL ELSE {_care('care_level')} END AS care_level,
    {_ANY_DATE['admit_date']} AS a, {_ANY_DATE['discharge_date']} AS d FROM resident_census),
  s AS (SELECT * FROM b WHERE community_id IS NULL OR {_VALID_COMMUNITY}),
  r AS (SELECT resident_id, min(a) AS a, max(d) AS d,
    (SELECT community_id FROM s x WHERE x.resident_id = s.resident_id AND community_id IS NOT NULL
     ORDER BY source_file DESC, community_id LIMIT 1) AS community_id,
    (SELECT care_level FROM s x WHERE x.resident_id = s.resident_id AND care_level IS NOT NULL
     ORDER BY source_file DESC, care_level LIMIT 1) AS care_level
    FROM s GROUP BY resident_id)
SELECT community_id, care_level, count(*)::BIGINT AS residents, count(*) FILTER (WHERE d >= a)::BIGINT AS completed,
  avg(d - a) FILTER (WHERE d >= a) AS avg_days, quantile_cont((d - a)::DOUBLE, 0.5) FILTER (WHERE d >= a) AS median_days
FROM r GROUP BY ALL
"""

CENSUS_LEASE_CONFLICTS_SQL = _with("resident_census", "lease_register", extra=",\n".join([_FRM, _DR, _LATEST_LEASES])) + """
, m AS (SELECT resident_id, max(move_out_date) AS o FROM leases GROUP BY ALL),
  b AS (SELECT COALESCE(d.resident_id, m.resident_id) AS resident_id, d.resident_id IS NULL AS unlisted,
          d.discharge_date AS d, m.o FROM dim_resident d FULL JOIN m ON d.resident_id = m.resident_id),
  n AS (SELECT b.*, (SELECT count(DISTINCT snapshot_date) FROM fact_resident_month f WHERE f.resident_id = b.resident_id
          AND f.snapshot_date > greatest(b.d, b.o)) AS later FROM b WHERE d IS NOT NULL OR o IS NOT NULL)
SELECT resident_id, CASE WHEN unlisted THEN 'not_in_census' WHEN d IS NULL THEN 'no_discharge' WHEN o IS NULL THEN 'no_move_out'
    WHEN d <> o THEN 'dates_differ' ELSE 'listed_after_leaving' END AS problem,
  d AS discharge_date, o AS move_out_date, later::BIGINT AS months_after
FROM n WHERE unlisted OR d IS NULL OR o IS NULL OR d <> o OR later > 0
"""

MOVE_OUT_REASONS_BY_CARE_LEVEL_SQL = _with("resident_census", "lease_register", extra=",\n".join([_FRM, _LATEST_LEASES])) + f"""
, j AS (SELECT DISTINCT l.lease_id, l.move_out_reason, f.care_level FROM leases l LEFT JOIN fact_resident_month f
        ON f.resident_id = l.resident_id AND f.care_level IS NOT NULL AND f.snapshot_date = date_trunc('month', l.move_out_date)
        WHERE l.move_out_date IS NOT NULL),
  t AS (SELECT care_level, count(DISTINCT lease_id) AS total FROM j GROUP BY ALL),
  c AS (SELECT care_level, move_out_reason, count(DISTINCT lease_id) AS n FROM j GROUP BY ALL)
SELECT c.care_level, c.move_out_reason, c.n::BIGINT AS move_outs, t.total::BIGINT AS total_moveouts, {_pct('c.n', 't.total')} AS pct_of_moveouts
FROM c JOIN t ON c.care_level IS NOT DISTINCT FROM t.care_level
"""

LEASE_RATE_VS_ASKING_RENT_SQL = _with("unit_inventory", "lease_register", extra=",\n".join([_FUS, _DU, _LATEST_LEASES])) + """
, j AS (SELECT l.community_id, date_trunc('month', l.move_in_date)::DATE AS month_start, l.monthly_rate AS rate,
    (SELECT unit_type FROM dim_unit u WHERE u.unit_id = l.unit_id) AS unit_type,
    (SELECT avg(monthly_rent) FROM fact_unit_snapshot s WHERE s.unit_id = l.unit_id
     AND s.snapshot_date = date_trunc('month', l.move_in_date)) AS asking
    FROM leases l WHERE l.move_in_date IS NOT NULL AND l.monthly_rate IS NOT NULL)
SELECT community_id, unit_type, month_start, count(*)::BIGINT AS leases, avg(rate) AS avg_rate, avg(asking) AS avg_asking_rent,
  avg(rate - asking) AS avg_difference, count(*) FILTER (WHERE rate < asking)::BIGINT AS below_asking
FROM j WHERE asking IS NOT NULL GROUP BY ALL
"""

LEAD_CONVERSION_BY_SOURCE_SQL = _with("crm_leads", extra=_LATEST_LEADS) + """
, q AS (SELECT *, date_trunc('quarter', created_date)::DATE AS quarter_start, {'i': lead_id, 'c': community_id, 'd': created_date} AS lead FROM latest),
  n AS (SELECT lead_source, quarter_start, count(DISTINCT lead) AS leads, count(DISTINCT lead) FILTER (WHERE tour_date IS NOT NULL) AS tours,
    count(DISTINCT lead) FILTER (WHERE deposit_date IS NOT NULL) AS deposits,
    count(DISTINCT lead) FILTER (WHERE move_in_date IS NOT NULL) AS move_ins FROM q GROUP BY ALL)
SELECT *, tours / leads AS tour_rate, deposits / leads AS deposit_rate, move_ins / leads AS move_in_rate FROM n
"""

REVIEW_RESPONSE_BACKLOG_SQL = _with("online_reviews") + """
, e AS (SELECT last_day(unnest(generate_series(date_trunc('month', min(review_date)), date_trunc('month', max(review_date)), INTERVAL 1 MONTH))::DATE) AS month_end
        FROM silver_online_reviews),
  c AS (SELECT DISTINCT community_id FROM silver_online_reviews),
  o AS (SELECT r.community_id, e.month_end, date_diff('day', r.review_date, e.month_end) AS age FROM silver_online_reviews r JOIN e
        ON r.review_date <= e.month_end AND (r.response_text IS NULL OR r.responded_at > e.month_end))
SELECT c.community_id, e.month_end, count(o.age)::BIGINT AS open_reviews, avg(o.age) AS avg_age_days, max(o.age)::INT AS max_age_days
FROM c CROSS JOIN e LEFT JOIN o ON o.community_id IS NOT DISTINCT FROM c.community_id AND o.month_end = e.month_end GROUP BY ALL
"""


# Checks of the data ------------------------------------------------------------------------

def _lost(source: str) -> str:
    """One row per file and typed column of a source, from its distinct rows."""
    columns = [(c, k) for c, k in _SOURCES[source] if k in "dn"]
    names = ", ".join(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c, _ in _SOURCES[source])
    american = "regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') AND TRY_CAST(substr({c}, 7) || '-' || substr({c}, 1, 2) || '-' || substr({c}, 4, 2) AS DATE) IS NOT NULL"
    parts = []
    for c, kind in columns:
        read = _date(c) if kind == "d" else _num(c)
        other = f"count(*) FILTER (WHERE ({read}) IS NULL AND {american.format(c=c)})" if kind == "d" else "0"
        parts.append(f"SELECT {_SOURCE_NAME} AS source_name, source_file, '{c}' AS column_name, count({c})::BIGINT AS filled, "
                     f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({read}) IS NULL)::BIGINT AS lost, ({other})::BIGINT AS other_format "
                     f"FROM (SELECT DISTINCT {names}, source_file FROM {source}) GROUP BY source_file HAVING count({c}) > 0")
    return " UNION ALL ".join(parts)


VALUES_LOST_IN_TYPING_SQL = " UNION ALL ".join(_lost(s) for s in _SOURCES_ALL)


def _key_check(table: str, source: str, columns: str) -> str:
    names = columns.split(",")
    null = " OR ".join(f"{c} IS NULL" for c in names)
    return (f"SELECT '{table}' AS table_name, '{columns}' AS column_name, NULL::VARCHAR AS refers_to, count(*)::BIGINT AS rows, "
            f"count(*) FILTER (WHERE {null})::BIGINT AS null_rows, count(*) FILTER (WHERE NOT ({null}) AND copies > 1)::BIGINT AS bad_rows "
            f"FROM (SELECT {columns}, count(*) OVER (PARTITION BY {columns}) AS copies FROM {source})")


def _relationship(table: str, source: str, column: str, dimension: str, key: str) -> str:
    return (f"SELECT '{table}', '{column}', '{dimension}', count(*)::BIGINT, count(*) FILTER (WHERE {column} IS NULL)::BIGINT, "
            f"count(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {dimension} WHERE {key} IS NOT NULL))::BIGINT FROM {source}")


_FACTS = {
    "fact_resident_month": ("fact_resident_month", "snapshot_date"), "fact_unit_snapshot": ("fact_unit_snapshot", "snapshot_date"),
    "fact_incident": ("fact_incident", "incident_date"), "fact_lease": ("fact_lease", "move_out_date"), "fact_shift": ("fact_shift", "shift_date"),
    "fact_review": ("silver_online_reviews", "review_date"), "fact_lead": ("silver_crm_leads", "created_date"),
}
_LEVELS = "dim_care_level AS (SELECT unnest(['Independent Living', 'Assisted Living', 'Memory Care']) AS care_level)"
VALIDATE_STAR_SQL = _with(*_SOURCES_ALL, extra=_STAR_CTES + ",\n" + _LEVELS) + " UNION ALL ".join(
    [_key_check(t, _FACTS.get(t, (t,))[0], c) for t, c in (
        ("dim_community", "community_id"), ("dim_date", "date"), ("dim_resident", "resident_id"), ("dim_unit", "unit_id"),
        ("dim_care_level", "care_level"), ("fact_incident", "incident_id"), ("fact_lease", "lease_id"), ("fact_shift", "shift_id"),
        ("fact_review", "review_id"), ("fact_lead", "lead_id"), ("fact_resident_month", "resident_id,snapshot_date"),
        ("fact_unit_snapshot", "unit_id,snapshot_date"))]
    + [_relationship(t, s, "community_id", "dim_community", "community_id") for t, (s, _) in _FACTS.items()]
    + [_relationship(t, s, d, "dim_date", "date") for t, (s, d) in _FACTS.items()]
    + [_relationship(t, t, "resident_id", "dim_resident", "resident_id") for t in ("fact_resident_month", "fact_incident", "fact_lease")]
    + [_relationship(t, t, "unit_id", "dim_unit", "unit_id") for t in ("fact_unit_snapshot", "fact_lease")]
    + [_relationship("fact_resident_month", "fact_resident_month", "care_level", "dim_care_level", "care_level")]
)

REFERENCE_SQL.update({
    "length_of_stay": LENGTH_OF_STAY_SQL,
    "census_lease_conflicts": CENSUS_LEASE_CONFLICTS_SQL,
    "move_out_reasons_by_care_level": MOVE_OUT_REASONS_BY_CARE_LEVEL_SQL,
    "lease_rate_vs_asking_rent": LEASE_RATE_VS_ASKING_RENT_SQL,
    "lead_conversion_by_source": LEAD_CONVERSION_BY_SOURCE_SQL,
    "review_response_backlog": REVIEW_RESPONSE_BACKLOG_SQL,
    "values_lost_in_typing": VALUES_LOST_IN_TYPING_SQL,
    "validate_star": VALIDATE_STAR_SQL,
})

UNIT_VACANCIES_SQL = _with("unit_inventory", "lease_register", extra=",\n".join([_DU, _LATEST_LEASES])) + r"""
, h AS (SELECT unit_id, move_in_date AS i, move_out_date AS o FROM leases
        WHERE unit_id IS NOT NULL AND move_in_date IS NOT NULL AND (move_out_date IS NULL OR move_out_date > move_in_date)),
  v AS (SELECT DISTINCT unit_id, o FROM h WHERE o IS NOT NULL AND NOT EXISTS
        (SELECT 1 FROM h x WHERE x.unit_id = h.unit_id AND x.i <= h.o AND (x.o IS NULL OR x.o > h.o))),
  n AS (SELECT v.*, (SELECT min(i) FROM h WHERE h.unit_id = v.unit_id AND h.i > v.o) AS next_in FROM v),
  e AS (SELECT (strptime(max(regexp_extract(source_file, '_(\d{4}_\d{2})', 1)), '%Y_%m') + INTERVAL 1 MONTH)::DATE AS e FROM lease_register)
SELECT n.unit_id, n.o AS vacant_from, u.community_id, u.unit_type, n.next_in AS next_move_in,
  greatest(0, date_diff('day', n.o, COALESCE(n.next_in, e.e)))::INT AS days_vacant
FROM n CROSS JOIN e LEFT JOIN dim_unit u ON u.unit_id = n.unit_id
"""
REFERENCE_SQL["unit_vacancies"] = UNIT_VACANCIES_SQL

DIM_RESIDENT_HISTORY_SQL = _with("resident_census", extra=_FRM) + """
, m AS (SELECT resident_id, snapshot_date AS d, min(community_id) AS c, min(care_level) AS l FROM fact_resident_month GROUP BY ALL),
  k AS (SELECT resident_id, d,
          (SELECT arg_max(x.c, x.d) FROM m x WHERE x.resident_id = m.resident_id AND x.d <= m.d AND x.c IS NOT NULL) AS c,
          (SELECT arg_max(x.l, x.d) FROM m x WHERE x.resident_id = m.resident_id AND x.d <= m.d AND x.l IS NOT NULL) AS l FROM m),
  s AS (SELECT * FROM k WHERE NOT EXISTS (SELECT 1 FROM k p WHERE p.resident_id = k.resident_id
          AND p.d = k.d - INTERVAL 1 MONTH AND p.c IS NOT DISTINCT FROM k.c AND p.l IS NOT DISTINCT FROM k.l)),
  e AS (SELECT * FROM k WHERE NOT EXISTS (SELECT 1 FROM k n WHERE n.resident_id = k.resident_id
          AND n.d = k.d + INTERVAL 1 MONTH AND n.c IS NOT DISTINCT FROM k.c AND n.l IS NOT DISTINCT FROM k.l))
SELECT s.resident_id, s.d AS valid_from, last_day(min(e.d)) AS valid_to, s.c AS community_id, s.l AS care_level,
  min(e.d) = (SELECT max(d) FROM m) AS is_current
FROM s JOIN e ON e.resident_id = s.resident_id AND e.d >= s.d
GROUP BY s.resident_id, s.d, s.c, s.l
"""
REFERENCE_SQL["dim_resident_history"] = DIM_RESIDENT_HISTORY_SQL
