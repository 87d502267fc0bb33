"""The jobs restated as plain SQL for DuckDB, used by the tests to check the Spark plans.

Each constant is one SELECT over the project tables registered as views under their
names (``survey_rows``, ``sighting_rows``, ``landing_files``, ``organism_versions``).
They are written the direct way - the location fan-out is materialized, the date key is
looked up in the date dimension - so that the shortcuts the Spark plans take are
checked, not copied.  Timestamps are compared in UTC.
"""

from __future__ import annotations

from apiary import domain

# ---------------------------------------------------------------------------
# Expressions
# ---------------------------------------------------------------------------


def _pct(column: str) -> str:
    rest = f"regexp_replace({column}, '^<', '')"
    return f"CASE WHEN regexp_full_match({rest}, '[0-9]+(\\.[0-9]+)?') THEN CAST({rest} AS FLOAT) END"


def _state(code: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in domain.STATE_NAMES.items())
    return f"(CASE {code} {whens} ELSE 'Unknown' END)"


def _organism_type(name: str) -> str:
    viruses = ", ".join(f"'{v}'" for v in domain.VIRUS_LABELS)
    return (
        f"(CASE WHEN {name} = 'Apis mellifera' THEN 'bee' WHEN {name} IN ('Varroa', 'Nosema') THEN 'pest' "
        f"WHEN {name} IN ({viruses}) THEN 'virus' ELSE 'Unknown' END)"
    )


def _organism_unit(name: str) -> str:
    viruses = ", ".join(f"'{v}'" for v in domain.VIRUS_LABELS)
    return (
        f"(CASE WHEN {name} = 'Apis mellifera' THEN 'individuals' "
        f"WHEN {name} = 'Varroa' THEN 'individuals per 100 bees' "
        f"WHEN {name} = 'Nosema' THEN 'million spores per bee' "
        f"WHEN {name} IN ({viruses}) THEN '% of infected bees' ELSE 'Unknown' END)"
    )


_DT = "([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2})(:[0-9]{2})?(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"


def _event_date(column: str) -> str:
    s = f"split_part({column}, '/', 1)"
    zone = f"regexp_extract({s}, '^{_DT}$', 5)"
    offset_minutes = (
        f"(CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE "
        f"(CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(substr({zone}, 5, 2) AS INTEGER)) END)"
    )
    local = (
        f"try_strptime(regexp_extract({s}, '^{_DT}$', 1) || ' ' || regexp_extract({s}, '^{_DT}$', 2) || "
        f"coalesce(nullif(regexp_extract({s}, '^{_DT}$', 3), ''), ':00'), '%Y-%m-%d %H:%M:%S')"
    )
    return f"""(CASE
        WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match({s}, '{_DT}') AND NOT regexp_matches({s}, 'T[0-9]{{2}}:[0-9]{{2}}\\.')
            THEN CAST({local} - to_minutes({offset_minutes}) AS DATE)
        WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}') THEN CAST(try_strptime({s} || '-01', '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match({s}, '[0-9]{{4}}') THEN CAST(try_strptime({s} || '-01-01', '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match({s}, '[0-9]{{8}}') THEN CAST(try_strptime({s}, '%Y%m%d') AS DATE)
    END)"""


def _season(month: str) -> str:
    return (
        f"(CASE WHEN {month} IN (12, 1, 2) THEN 'winter' WHEN {month} IN (3, 4, 5) THEN 'spring' "
        f"WHEN {month} IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END)"
    )


# ---------------------------------------------------------------------------
# Loads
# ---------------------------------------------------------------------------

_SAMPLE_REQUIRED = " AND ".join(f"{c} IS NOT NULL" for c in domain.SURVEY_ID_COLUMNS)


def _typed_sample_select(fill: bool) -> str:
    cols = [
        "CAST(sample_year AS INTEGER) AS sample_year",
        "CAST(sample_month_number AS INTEGER) AS sample_month_number",
        "sample_month",
        "state_code",
        "sampling_county",
    ]
    for c in (domain.VARROA_COLUMN, domain.NOSEMA_COLUMN):
        cols.append(f"CAST(coalesce(CAST({c} AS FLOAT), 0) AS FLOAT) AS {c}" if fill else f"CAST({c} AS FLOAT) AS {c}")
    for v in domain.VIRUS_LABELS:
        flag, pct = domain.virus_column(v), domain.percentile_column(v)
        cols.append(flag)
        cols.append(f"{_pct(pct)} AS {pct}")
    cols.append("coalesce(pesticides, '') AS pesticides" if fill else "pesticides")
    return ",\n  ".join(cols)


SAMPLES = f"SELECT DISTINCT\n  {_typed_sample_select(True)}\nFROM survey_rows WHERE {_SAMPLE_REQUIRED}"

_SIGHTING_KEPT = """year IS NOT NULL AND month IS NOT NULL AND county IS NOT NULL
  AND regexp_full_match(individualCount, '[+-]?[0-9]+') AND TRY_CAST(individualCount AS BIGINT) > 0
  AND countryCode = 'US'
  AND TRY_CAST(decimalLatitude AS DOUBLE) > -91 AND TRY_CAST(decimalLatitude AS DOUBLE) < 91
  AND TRY_CAST(decimalLongitude AS DOUBLE) > -181 AND TRY_CAST(decimalLongitude AS DOUBLE) < 181
  AND species = 'Apis mellifera'"""

OCCURRENCES = f"""SELECT DISTINCT
  CAST(gbifID AS BIGINT) AS gbifID, coalesce(eventDate, '') AS eventDate,
  CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, coalesce(CAST(day AS INTEGER), 0) AS day,
  CAST(individualCount AS BIGINT) AS individualCount, coalesce(continent, '') AS continent, countryCode,
  coalesce(stateProvince, '') AS stateProvince, county,
  CAST(decimalLatitude AS DOUBLE) AS decimalLatitude, CAST(decimalLongitude AS DOUBLE) AS decimalLongitude,
  coalesce(scientificName, '') AS scientificName, species
FROM sighting_rows WHERE {_SIGHTING_KEPT}"""

SAMPLES_LONG_FROM = "\nUNION ALL\n".join(
    f"SELECT sample_year, sample_month_number, sample_month, state_code, sampling_county, "
    f"'{label}' AS pest_name, {column} AS value FROM samples"
    for label, column in domain.MEASURES
)

# The star, as a chain of CTEs over the feeds (organism state: organism_versions).
_AS_OF = "TIMESTAMP '2026-01-01 00:00:00'"


def _star_ctes(state: str = "organism_versions_utc") -> str:
    return f"""
samples AS ({SAMPLES}),
occ AS ({OCCURRENCES}),
long AS ({SAMPLES_LONG_FROM}),
organism_versions_utc AS (
  SELECT OrganismKey, Type, Name, ScientificName, Unit,
         timezone('UTC', valid_from) AS valid_from, timezone('UTC', valid_to) AS valid_to, is_current
  FROM organism_versions),
empty_state AS (SELECT * FROM organism_versions_utc WHERE false),
dim_date AS (
  SELECT md5(strftime(FullDate, '%Y-%m-%d')) AS DateKey, FullDate, Year, Month,
         {_season('Month')} AS Season, Year - Year % 10 AS Decade
  FROM (
    SELECT CASE WHEN sample_month_number BETWEEN 1 AND 12 THEN make_date(sample_year, sample_month_number, 1) END AS FullDate,
           sample_year AS Year, sample_month_number AS Month FROM samples
    UNION
    SELECT {_event_date('eventDate')}, year, month FROM occ
  ) WHERE FullDate IS NOT NULL),
loc_rows AS (
  SELECT CASE WHEN {_state('state_code')} <> 'Unknown' THEN 'North America' ELSE 'Unknown' END AS Continent,
         CASE WHEN {_state('state_code')} <> 'Unknown' THEN 'US' ELSE 'Unknown' END AS Country,
         {_state('state_code')} AS State, sampling_county AS County,
         CAST(NULL AS DOUBLE) AS Latitude, CAST(NULL AS DOUBLE) AS Longitude
  FROM samples
  UNION
  SELECT replace(continent, '_', ' '), countryCode, stateProvince, county, decimalLatitude, decimalLongitude FROM occ),
dim_location AS (
  SELECT md5(Continent || '-' || Country || '-' || State || '-' || County) AS LocationKey, * FROM loc_rows),
members AS (
  SELECT DISTINCT {_organism_type('Name')} AS Type, Name, ScientificName, {_organism_unit('Name')} AS Unit
  FROM (SELECT species AS Name, scientificName AS ScientificName FROM occ
        UNION SELECT DISTINCT pest_name, 'NA' FROM long)),
source AS (
  SELECT {_organism_type('Name')} AS Type, Name, max(ScientificName) AS ScientificName, {_organism_unit('Name')} AS Unit
  FROM members GROUP BY Name),
state AS (SELECT * FROM {state}),
cur AS (SELECT * FROM state WHERE is_current = 1),
changes AS (
  SELECT * FROM (
    SELECT s.Name, s.Type, s.ScientificName, s.Unit,
      CASE WHEN NOT EXISTS (SELECT 1 FROM cur c WHERE c.Name = s.Name) THEN 'new'
           WHEN EXISTS (SELECT 1 FROM cur c WHERE c.Name = s.Name AND (c.Type IS DISTINCT FROM s.Type
                OR c.ScientificName IS DISTINCT FROM s.ScientificName OR c.Unit IS DISTINCT FROM s.Unit)) THEN 'changed'
      END AS change_kind
    FROM source s) WHERE change_kind IS NOT NULL),
closing AS (SELECT Name FROM changes WHERE change_kind = 'changed'),
organisms AS (
  SELECT OrganismKey, Type, Name, ScientificName, Unit, valid_from,
         CASE WHEN is_current = 1 AND Name IN (SELECT Name FROM closing) THEN {_AS_OF} ELSE valid_to END AS valid_to,
         CASE WHEN is_current = 1 AND Name IN (SELECT Name FROM closing) THEN 0 ELSE is_current END AS is_current
  FROM state
  UNION ALL
  SELECT md5(Name || '-' || '2026-01-01 00:00:00'), Type, Name, ScientificName, Unit, {_AS_OF}, CAST(NULL AS TIMESTAMP), 1
  FROM changes),
current_org AS (SELECT * FROM organisms WHERE is_current = 1),
fact AS (
  SELECT DISTINCT * FROM (
    SELECT o.OrganismKey, p.LocationKey, d.DateKey, CAST(s.individualCount AS DOUBLE) AS Occurrence
    FROM (SELECT *, {_event_date('eventDate')} AS ev FROM occ) s
    LEFT JOIN (SELECT DISTINCT ScientificName, OrganismKey FROM current_org) o ON o.ScientificName = s.scientificName
    LEFT JOIN (SELECT DISTINCT Latitude, Longitude, LocationKey FROM dim_location) p
      ON p.Latitude = s.decimalLatitude AND p.Longitude = s.decimalLongitude
    LEFT JOIN (SELECT DISTINCT FullDate, DateKey FROM dim_date) d ON d.FullDate = s.ev
    UNION ALL
    SELECT o.OrganismKey, p.LocationKey, d.DateKey, CAST(l.value AS DOUBLE)
    FROM long l
    LEFT JOIN (SELECT DISTINCT Name, OrganismKey FROM current_org) o ON o.Name = l.pest_name
    LEFT JOIN (SELECT DISTINCT County, LocationKey FROM dim_location) p ON p.County = l.sampling_county
    LEFT JOIN (SELECT DISTINCT FullDate, DateKey FROM dim_date) d
      ON d.FullDate = CASE WHEN l.sample_month_number BETWEEN 1 AND 12 THEN make_date(l.sample_year, l.sample_month_number, 1) END
  )),
star_rows AS (
  SELECT f.*, o.Type, o.Name, l.State, l.County
  FROM fact f JOIN organisms o ON o.OrganismKey = f.OrganismKey JOIN dim_location l ON l.LocationKey = f.LocationKey)
"""


def _with_star(select: str, state: str = "organism_versions_utc") -> str:
    return f"WITH {_star_ctes(state)}{select}"


# ---------------------------------------------------------------------------
# Queries
# ---------------------------------------------------------------------------

INGESTED_SAMPLES = SAMPLES
INGESTED_OCCURRENCES = OCCURRENCES
STAGED_OCCURRENCES = OCCURRENCES

QUARANTINED_SAMPLES = """SELECT landing_file, line_no,
  CASE WHEN sample_year IS NULL THEN 'missing_year' WHEN sample_month_number IS NULL THEN 'missing_month_number'
       WHEN sample_month IS NULL THEN 'missing_month_name' WHEN state_code IS NULL THEN 'missing_state_code'
       ELSE 'missing_county' END AS reason
FROM survey_rows WHERE NOT (""" + _SAMPLE_REQUIRED + ")"

QUARANTINED_SIGHTINGS = """SELECT landing_file, line_no, gbifID, reason FROM (
  SELECT landing_file, line_no, gbifID, CASE
    WHEN year IS NULL THEN 'missing_year'
    WHEN month IS NULL THEN 'missing_month'
    WHEN NOT coalesce(regexp_full_match(individualCount, '[+-]?[0-9]+') AND TRY_CAST(individualCount AS BIGINT) > 0, false) THEN 'bad_count'
    WHEN countryCode IS NULL OR countryCode <> 'US' THEN 'not_us'
    WHEN county IS NULL THEN 'missing_county'
    WHEN NOT coalesce(TRY_CAST(decimalLatitude AS DOUBLE) > -91 AND TRY_CAST(decimalLatitude AS DOUBLE) < 91, false) THEN 'bad_latitude'
    WHEN NOT coalesce(TRY_CAST(decimalLongitude AS DOUBLE) > -181 AND TRY_CAST(decimalLongitude AS DOUBLE) < 181, false) THEN 'bad_longitude'
    WHEN species IS NULL OR species <> 'Apis mellifera' THEN 'not_honey_bee'
  END AS reason FROM sighting_rows) WHERE reason IS NOT NULL"""

RELOAD_QUEUE = """SELECT file_name, feed, timezone('UTC', arrived_at) AS arrived_at,
  CASE WHEN load_started_at IS NOT NULL THEN 'interrupted' ELSE 'new' END AS reason,
  CAST(row_number() OVER (PARTITION BY feed ORDER BY arrived_at, file_name) AS INTEGER) AS reload_order
FROM landing_files WHERE load_finished_at IS NULL"""

_STORED_FILES = "SELECT file_name FROM landing_files WHERE feed = 'aphis' AND load_finished_at IS NOT NULL"
_TYPED_KEPT_SAMPLES = f"SELECT landing_file, {_typed_sample_select(True)} FROM survey_rows WHERE {_SAMPLE_REQUIRED}"
NEW_SURVEY_ROWS = f"""WITH kept AS ({_TYPED_KEPT_SAMPLES})
SELECT * EXCLUDE (landing_file) FROM kept WHERE landing_file NOT IN ({_STORED_FILES})
EXCEPT
SELECT * EXCLUDE (landing_file) FROM kept WHERE landing_file IN ({_STORED_FILES})"""

_ALL_PCT = "\nUNION ALL\n".join(f"SELECT {c} AS raw FROM survey_rows" for c in domain.PERCENTILE_COLUMNS)
CENSORED_PERCENTILES = f"SELECT DISTINCT raw, {_pct('raw')} AS percentile FROM ({_ALL_PCT}) WHERE raw IS NOT NULL"

DECODED_STATES = f"""SELECT state_code, {_state('state_code')} AS State,
  CASE WHEN {_state('state_code')} <> 'Unknown' THEN 'US' ELSE 'Unknown' END AS Country,
  CASE WHEN {_state('state_code')} <> 'Unknown' THEN 'North America' ELSE 'Unknown' END AS Continent
FROM (SELECT DISTINCT state_code FROM survey_rows)"""

EVENT_DATES = f"SELECT eventDate, {_event_date('eventDate')} AS event_date FROM (SELECT DISTINCT eventDate FROM sighting_rows WHERE eventDate IS NOT NULL)"

_VIOLATIONS = "\nUNION ALL\n".join(
    [
        f"SELECT landing_file, line_no, '{c}' AS field, 'missing' AS problem, CAST(NULL AS VARCHAR) AS value "
        f"FROM survey_rows WHERE {c} IS NULL"
        for c in domain.SURVEY_ID_COLUMNS
    ]
    + [
        f"SELECT landing_file, line_no, '{c}', 'not_numeric', {c} FROM survey_rows "
        f"WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '{pattern}')"
        for c, pattern in (
            ("sample_year", "[+-]?[0-9]+"),
            ("sample_month_number", "[+-]?[0-9]+"),
            (domain.VARROA_COLUMN, "[+-]?[0-9]+(\\.[0-9]+)?"),
            (domain.NOSEMA_COLUMN, "[+-]?[0-9]+(\\.[0-9]+)?"),
        )
    ]
)
CONTRACT_VIOLATIONS = _VIOLATIONS

SURVEY_SNAPSHOT = f"""WITH latest AS (
  SELECT file_name FROM landing_files WHERE feed = 'aphis' ORDER BY arrived_at DESC, file_name DESC LIMIT 1)
SELECT {_typed_sample_select(False)}, line_no
FROM survey_rows WHERE landing_file IN (SELECT file_name FROM latest) AND {_SAMPLE_REQUIRED}"""

SAMPLES_LONG = f"WITH samples AS ({SAMPLES}) {SAMPLES_LONG_FROM}"

DIM_DATE = _with_star("SELECT * FROM dim_date")
DIM_LOCATION = _with_star("SELECT LocationKey, Continent, Country, State, County, Latitude, Longitude FROM dim_location")
DIM_LOCATION_PLACES = _with_star(
    "SELECT LocationKey, Continent, Country, State, County, count(*) AS point_rows FROM dim_location "
    "GROUP BY ALL"
)
ORGANISM_MEMBERS = _with_star("SELECT * FROM members")
ORGANISM_CHANGES = _with_star("SELECT Name, Type, ScientificName, Unit, change_kind FROM changes")
ORGANISMS_MERGED = _with_star("SELECT * FROM organisms")
ORGANISMS_MERGED_PREVIOUS = _with_star(
    """SELECT * FROM organisms WHERE NOT (Name IN (SELECT Name FROM changes) AND valid_to IS NOT NULL AND valid_to < TIMESTAMP '2026-01-01 00:00:00')"""
)
CURRENT_ORGANISMS = """SELECT OrganismKey, Type, Name, ScientificName, Unit,
  timezone('UTC', valid_from) AS valid_from, timezone('UTC', valid_to) AS valid_to, is_current
FROM organism_versions WHERE is_current = 1
QUALIFY row_number() OVER (PARTITION BY Name ORDER BY valid_from DESC, OrganismKey DESC) = 1"""
FACT_OBSERVATIONS = _with_star("SELECT * FROM fact")
FACT_BY_ORGANISM_NAME = _with_star(
    """SELECT o.Name AS OrganismName, f.LocationKey, f.DateKey, f.Occurrence
FROM fact f LEFT JOIN (SELECT DISTINCT OrganismKey, Name FROM organisms) o ON o.OrganismKey = f.OrganismKey"""
)

MISSING_FACT_KEYS = _with_star(
    "\nUNION ALL\n".join(
        f"SELECT '{k}' AS column, OrganismKey, LocationKey, DateKey, Occurrence FROM fact WHERE {k} IS NULL"
        for k in ("OrganismKey", "LocationKey", "DateKey")
    )
)
NEGATIVE_OCCURRENCES = _with_star("SELECT * FROM fact WHERE Occurrence < 0")
REPEATED_ORGANISM_KEYS = _with_star("SELECT OrganismKey, count(*) AS rows FROM organisms GROUP BY 1 HAVING count(*) > 1")
REPEATED_LOCATION_KEYS = _with_star("SELECT LocationKey, count(*) AS rows FROM dim_location GROUP BY 1 HAVING count(*) > 1")
UNACCEPTED_SEASONS = _with_star(
    "SELECT * FROM dim_date WHERE Season IS NULL OR Season NOT IN ('winter', 'spring', 'summer', 'autumn')"
)
WAREHOUSE_QUALITY = _with_star(
    """SELECT "check", failures, failures <> 0 AS should_warn, failures <> 0 AS should_error FROM (
  SELECT 'not_null_DateKey' AS "check", (SELECT count(*) FROM fact WHERE DateKey IS NULL) AS failures
  UNION ALL SELECT 'not_null_LocationKey', (SELECT count(*) FROM fact WHERE LocationKey IS NULL)
  UNION ALL SELECT 'not_null_OrganismKey', (SELECT count(*) FROM fact WHERE OrganismKey IS NULL)
  UNION ALL SELECT 'non_negative_Occurrence', (SELECT count(*) FROM fact WHERE Occurrence < 0)
  UNION ALL SELECT 'unique_OrganismKey', (SELECT count(*) FROM (SELECT OrganismKey FROM organisms GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'accepted_Season', (SELECT count(*) FROM dim_date WHERE Season IS NULL OR Season NOT IN ('winter', 'spring', 'summer', 'autumn')))"""
)

LOOKUP_ORPHANS = _with_star(
    f"""SELECT 'sightings' AS feed, 'organism' AS dimension,
  (SELECT count(*) FROM occ WHERE scientificName NOT IN (SELECT ScientificName FROM current_org)) AS unmatched_rows
UNION ALL SELECT 'sightings', 'location', (SELECT count(*) FROM occ s WHERE NOT EXISTS (
  SELECT 1 FROM dim_location l WHERE l.Latitude = s.decimalLatitude AND l.Longitude = s.decimalLongitude))
UNION ALL SELECT 'sightings', 'date', (SELECT count(*) FROM occ WHERE {_event_date('eventDate')} IS NULL)
UNION ALL SELECT 'samples', 'organism', (SELECT count(*) FROM long WHERE pest_name NOT IN (SELECT Name FROM current_org))
UNION ALL SELECT 'samples', 'location', (SELECT count(*) FROM long l WHERE NOT EXISTS (
  SELECT 1 FROM dim_location d WHERE d.County = l.sampling_county))
UNION ALL SELECT 'samples', 'date', (SELECT count(*) FROM long WHERE NOT (sample_month_number BETWEEN 1 AND 12))"""
)

TOP_VIRUS_COUNTIES = _with_star(
    """SELECT County, avg(Occurrence) FILTER (WHERE Type = 'virus') AS virus_count,
       sum(Occurrence) FILTER (WHERE Type = 'bee') AS bee_count
FROM star_rows r JOIN dim_date d ON d.DateKey = r.DateKey WHERE d.Year = 2024
GROUP BY County HAVING sum(Occurrence) FILTER (WHERE Type = 'bee') IS NOT NULL
ORDER BY virus_count DESC NULLS LAST, County LIMIT 3"""
)
TOP_VIRUS_COUNTIES_FROM_FEEDS = _with_star(
    """SELECT County, avg(Occurrence) FILTER (WHERE Type = 'virus') AS virus_count,
       sum(Occurrence) FILTER (WHERE Type = 'bee') AS bee_count
FROM star_rows r JOIN dim_date d ON d.DateKey = r.DateKey WHERE d.Year = 2024
GROUP BY County HAVING sum(Occurrence) FILTER (WHERE Type = 'bee') IS NOT NULL
ORDER BY virus_count DESC NULLS LAST, County LIMIT 3""",
    state="empty_state",
)


def _pest_ranking(pest: str, k: int, descending: bool) -> str:
    measure = f"average_{pest.lower()}"
    direction = "DESC" if descending else "ASC"
    return _with_star(
        f"""SELECT p.County AS county, p.a AS {measure}, b.bees AS bee_occurrences
FROM (SELECT County, avg(Occurrence) AS a FROM star_rows WHERE Type = 'pest' AND Name = '{pest}' GROUP BY County) p
JOIN (SELECT County, sum(Occurrence) AS bees FROM star_rows WHERE Type = 'bee' GROUP BY County) b USING (County)
ORDER BY {measure} {direction} NULLS LAST, county LIMIT {k}"""
    )


FEWEST_VARROA_COUNTIES = _pest_ranking("Varroa", 5, False)
MOST_VARROA_COUNTIES = _pest_ranking("Varroa", 5, True)
FEWEST_NOSEMA_COUNTIES = _pest_ranking("Nosema", 5, False)
MOST_NOSEMA_COUNTIES = _pest_ranking("Nosema", 5, True)
VARROA_CHART_TEN_COUNTIES = _pest_ranking("Varroa", 10, False)


def _scorecard(places: str, where: str = "") -> str:
    keys = ", ".join(places)
    return _with_star(
        f"""SELECT {keys}, b.bee_count, pv.avg_varroa, pv.avg_nosema, pv.virus_sum,
       pv.avg_varroa + pv.avg_nosema + pv.virus_sum AS pest_score
FROM (SELECT {keys}, sum(Occurrence) AS bee_count FROM star_rows WHERE Type = 'bee' GROUP BY ALL) b
JOIN (SELECT {keys},
        avg(CASE WHEN Name = 'Varroa' THEN Occurrence ELSE 0 END) AS avg_varroa,
        avg(CASE WHEN Name = 'Nosema' THEN Occurrence ELSE 0 END) AS avg_nosema,
        coalesce(sum(CASE WHEN Type = 'virus' THEN Occurrence ELSE 0 END), 0) AS virus_sum
      FROM star_rows WHERE Type IN ('pest', 'virus') GROUP BY ALL) pv USING ({keys})
{where}
ORDER BY bee_count DESC, pest_score ASC NULLS LAST, {keys}"""
    )


COUNTY_SCORECARD = _scorecard(["County"])
SCORECARD_IN_RANGE = _scorecard(["County"], "WHERE pv.avg_varroa + pv.avg_nosema + pv.virus_sum BETWEEN 0 AND 1000")
STATE_COUNTY_SCORECARD = _scorecard(["State", "County"])

_FULL_VIEW = """SELECT f.OrganismKey, f.LocationKey, f.DateKey, f.Occurrence, d.FullDate AS observation_date,
  d.Year, d.Month, d.Season, d.Decade, l.Continent, {country} AS Country, {state} AS State, {county} AS County,
  o.Type AS OrganismType, o.Name AS OrganismName, o.ScientificName, o.Unit
FROM fact f JOIN organisms o ON o.OrganismKey = f.OrganismKey
JOIN dim_location l ON l.LocationKey = f.LocationKey JOIN dim_date d ON d.DateKey = f.DateKey"""
OBSERVATIONS_FULL = _with_star(_FULL_VIEW.format(country="l.Country", state="l.State", county="l.County"))
OBSERVATIONS_LIMITED = _with_star(
    _FULL_VIEW.format(country="sha256('' || l.Country)", state="sha256('' || l.State)", county="sha256('' || l.County)")
)
OBSERVATIONS_FLAT = _with_star(
    """SELECT o.Name AS OrganismName, o.ScientificName, o.Type, o.is_current, o.Unit, l.Country, l.County, l.State,
  l.Latitude, l.Longitude, d.FullDate, d.Year, d.Month, d.Season, f.Occurrence
FROM fact f LEFT JOIN organisms o ON o.OrganismKey = f.OrganismKey
LEFT JOIN dim_location l ON l.LocationKey = f.LocationKey LEFT JOIN dim_date d ON d.DateKey = f.DateKey"""
)

REVISED_RECORDS = f"""SELECT gbifID, count(*) AS versions, min(individualCount) AS min_count, max(individualCount) AS max_count
FROM ({OCCURRENCES}) GROUP BY gbifID HAVING count(*) >= 2"""
COUNTY_COLLISIONS = _with_star(
    """SELECT County, count(DISTINCT State) AS states, count(*) AS location_keys
FROM (SELECT DISTINCT LocationKey, Continent, Country, State, County FROM dim_location)
GROUP BY County HAVING count(DISTINCT State) >= 2"""
)
SEASONAL_LEVELS = _with_star(
    f"""SELECT {_season('month(d.FullDate)')} AS Season, o.Name AS OrganismName, count(*) AS fact_rows,
       avg(f.Occurrence) AS mean_occurrence
FROM fact f JOIN organisms o ON o.OrganismKey = f.OrganismKey
JOIN (SELECT DISTINCT DateKey, FullDate FROM dim_date) d ON d.DateKey = f.DateKey
WHERE o.Type IN ('pest', 'virus') GROUP BY ALL"""
)
DECADE_SIGHTINGS = f"""SELECT stateProvince, CAST(year(ev) - year(ev) % 10 AS INTEGER) AS Decade,
  count(*) AS sightings, sum(individualCount) AS individuals
FROM (SELECT *, {_event_date('eventDate')} AS ev FROM ({OCCURRENCES})) GROUP BY ALL"""
MONTHLY_SIGHTINGS = f"""SELECT stateProvince, date_trunc('month', ev)::DATE AS month_start,
  count(*) AS sightings, sum(individualCount) AS individuals
FROM (SELECT *, {_event_date('eventDate')} AS ev FROM ({OCCURRENCES})) WHERE ev IS NOT NULL GROUP BY ALL"""
STATE_TREND = f"""SELECT {_state('state_code')} AS State, sample_year, count(*) AS samples,
  avg(varroa_per_100_bees) AS mean_varroa, avg(million_spores_per_bee) AS mean_nosema
FROM ({SAMPLES}) GROUP BY ALL"""
VIRUS_PROFILE = f"""WITH samples AS ({SAMPLES})
SELECT {_state('state_code')} AS State, sampling_county, pest_name, count(value) AS measured, avg(value) AS mean_percentile
FROM ({SAMPLES_LONG_FROM}) WHERE pest_name IN ({", ".join(f"'{v}'" for v in domain.VIRUS_LABELS)}) GROUP BY ALL"""


def _file_counts(table: str, reason_sql: str, typed: str, feed: str) -> str:
    return f"""SELECT landing_file AS file_name, '{feed}' AS feed, count(*) AS lines, count(reason) AS rejected,
  (SELECT count(*) FROM (SELECT DISTINCT {typed} FROM {table} t2 WHERE t2.landing_file = t.landing_file AND NOT ({reason_sql}))) AS distinct_kept
FROM (SELECT *, CASE WHEN {reason_sql} THEN 'x' END AS reason FROM {table}) t GROUP BY landing_file"""


FILE_REPORT = f"""WITH counts AS (
  {_file_counts('survey_rows', f"NOT ({_SAMPLE_REQUIRED})", _typed_sample_select(True), 'aphis')}
  UNION ALL
  {_file_counts('sighting_rows', f"NOT coalesce({_SIGHTING_KEPT}, false)", OCCURRENCES.split('SELECT DISTINCT', 1)[1].split('FROM sighting_rows', 1)[0], 'gbif')})
SELECT f.file_name, f.feed, coalesce(c.lines, 0) AS lines, coalesce(c.rejected, 0) AS rejected,
  coalesce(c.lines, 0) - coalesce(c.rejected, 0) AS kept, coalesce(c.distinct_kept, 0) AS distinct_kept,
  coalesce(c.lines, 0) - coalesce(c.rejected, 0) - coalesce(c.distinct_kept, 0) AS repeated
FROM landing_files f LEFT JOIN counts c ON c.file_name = f.file_name AND c.feed = f.feed"""

REPLAYED_HISTORY = f"""WITH steps AS (
  SELECT file_name, arrived_at, date_trunc('second', timezone('UTC', arrived_at)) AS as_of FROM landing_files
  WHERE file_name IN (SELECT landing_file FROM survey_rows UNION SELECT landing_file FROM sighting_rows)),
members AS (
  SELECT landing_file, unnest([{", ".join(f"'{label}'" for label, _ in domain.MEASURES)}]) AS Name, 'NA' AS sci
  FROM (SELECT DISTINCT landing_file FROM survey_rows WHERE {_SAMPLE_REQUIRED})
  UNION ALL
  SELECT landing_file, species, coalesce(scientificName, '') FROM sighting_rows WHERE {_SIGHTING_KEPT}),
per_file AS (
  SELECT m.landing_file, m.Name, max(m.sci) AS sci, s.arrived_at, s.as_of
  FROM members m JOIN steps s ON s.file_name = m.landing_file GROUP BY ALL),
running AS (
  SELECT *, max(sci) OVER (PARTITION BY Name ORDER BY arrived_at, landing_file ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ScientificName
  FROM per_file),
opened AS (
  SELECT *, lag(ScientificName) OVER (PARTITION BY Name ORDER BY arrived_at, landing_file) AS prev FROM running),
versions AS (
  SELECT *, lead(as_of) OVER (PARTITION BY Name ORDER BY arrived_at, landing_file) AS valid_to
  FROM opened WHERE prev IS NULL OR prev <> ScientificName)
SELECT md5(Name || '-' || strftime(as_of, '%Y-%m-%d %H:%M:%S')) AS OrganismKey, {_organism_type('Name')} AS Type, Name,
  ScientificName, {_organism_unit('Name')} AS Unit, as_of AS valid_from, valid_to,
  CASE WHEN valid_to IS NULL THEN 1 ELSE 0 END AS is_current
FROM versions"""

COUNTY_TREND = f"""SELECT stateProvince, county, year, count(*) AS sightings, CAST(sum(individualCount) AS BIGINT) AS individuals
FROM ({OCCURRENCES}) GROUP BY ALL"""

PEST_CORRELATION = f"""WITH samples AS ({SAMPLES}),
levels AS (
  SELECT {_state('state_code')} AS State, sampling_county, sample_year, pest_name, avg(CAST(value AS DOUBLE)) AS level
  FROM ({SAMPLES_LONG_FROM}) GROUP BY ALL),
bees AS (SELECT stateProvince, county, year, CAST(sum(individualCount) AS DOUBLE) AS bees FROM ({OCCURRENCES}) GROUP BY ALL),
pairs AS (
  SELECT pest_name, level, bees FROM levels
  JOIN bees ON stateProvince = State AND county = sampling_county AND year = sample_year
  WHERE State <> 'Unknown' AND level IS NOT NULL)
SELECT p.pest_name, count(level) AS pairs,
  CASE WHEN min(level) < max(level) AND min(bees) < max(bees) THEN corr(level, bees) END AS correlation
FROM (VALUES {', '.join(f"('{label}')" for label, _ in domain.MEASURES)}) p(pest_name)
LEFT JOIN pairs ON pairs.pest_name = p.pest_name GROUP BY 1"""

LATE_SIGHTINGS = f"""SELECT f.file_name, CAST(year(timezone('UTC', f.arrived_at)) AS INTEGER) AS arrival_year, count(k.year) AS kept,
  count(CASE WHEN k.year < year(timezone('UTC', f.arrived_at)) THEN 1 END) AS late
FROM landing_files f
LEFT JOIN (SELECT landing_file, CAST(year AS INTEGER) AS year FROM sighting_rows WHERE {_SIGHTING_KEPT}) k ON k.landing_file = f.file_name
WHERE f.feed = 'gbif' GROUP BY ALL"""

_FILE_SIGHTINGS = OCCURRENCES.replace("SELECT DISTINCT", "SELECT DISTINCT landing_file,").replace("FROM sighting_rows", "FROM all_sightings")
_FILE_SAMPLES = _TYPED_KEPT_SAMPLES.replace("FROM survey_rows", "FROM all_surveys")
REPEATED_LANDINGS = f"""WITH files AS (
  SELECT file_name, feed, arrived_at FROM landing_files UNION ALL SELECT file_name, feed, arrived_at FROM resent_files),
all_sightings AS (SELECT * FROM sighting_rows UNION ALL BY NAME SELECT * FROM resent_sighting_rows),
all_surveys AS (SELECT * FROM survey_rows UNION ALL BY NAME SELECT * FROM resent_survey_rows),
content AS (
  SELECT 'gbif' AS feed, landing_file, CAST(row({', '.join(domain.OCCURRENCE_COLUMNS)}) AS VARCHAR) AS content FROM ({_FILE_SIGHTINGS})
  UNION
  SELECT 'aphis', landing_file, CAST(row({', '.join(domain.SAMPLE_COLUMNS)}) AS VARCHAR) FROM ({_FILE_SAMPLES})),
held AS (SELECT f.*, c.content FROM files f JOIN content c ON c.landing_file = f.file_name AND c.feed = f.feed),
sizes AS (SELECT file_name, feed, arrived_at, count(*) AS distinct_rows FROM held GROUP BY ALL),
shared AS (
  SELECT a.file_name, b.file_name AS other, b.arrived_at AS other_arrived, count(*) AS n
  FROM held a JOIN held b ON a.feed = b.feed AND a.content = b.content
    AND (b.arrived_at, b.file_name) < (a.arrived_at, a.file_name) GROUP BY ALL)
SELECT s.file_name, s.feed, s.distinct_rows, arg_min(h.other, (h.other_arrived, h.other)) AS repeats_file
FROM sizes s JOIN shared h ON h.file_name = s.file_name AND h.n = s.distinct_rows GROUP BY ALL"""

CURRENT_SIGHTINGS = f"""WITH kept AS ({OCCURRENCES.replace('SELECT DISTINCT', 'SELECT landing_file, line_no,')}),
delivered AS (
  SELECT kept.*, coalesce(f.arrived_at, TIMESTAMPTZ '0001-01-01 00:00:00+00') AS arrived_at
  FROM kept LEFT JOIN landing_files f ON f.file_name = kept.landing_file),
versions AS (
  SELECT {', '.join(domain.OCCURRENCE_COLUMNS)}, min((arrived_at, landing_file, line_no)) AS first_delivery
  FROM delivered GROUP BY {', '.join(domain.OCCURRENCE_COLUMNS)})
SELECT {', '.join(domain.OCCURRENCE_COLUMNS)} FROM versions
QUALIFY row_number() OVER (PARTITION BY gbifID ORDER BY first_delivery DESC) = 1"""

SAVED_TABLES = _with_star(" UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM {cte}"
    for name, cte in {
        "raw_samples": "samples", "raw_occurrences": "occ", "samples_long": "long", "occurrences": "occ", "dim_date": "dim_date",
        "dim_location": "dim_location", "dim_organism": "organisms", "fact_observations": "fact"}.items()))


# The fact after the files that were sent again have been added.
def _with_resent_files(query: str) -> str:
    return query.replace("FROM survey_rows", "FROM all_surveys").replace("FROM sighting_rows", "FROM all_sightings").replace(
        "WITH ", """WITH all_surveys AS (SELECT * FROM survey_rows UNION ALL BY NAME SELECT * FROM resent_survey_rows),
all_sightings AS (SELECT * FROM sighting_rows UNION ALL BY NAME SELECT * FROM resent_sighting_rows),
""", 1)


EXTENDED_FACT = _with_resent_files(FACT_BY_ORGANISM_NAME)
EXTENDED_SCORECARD = _with_resent_files(COUNTY_SCORECARD)

# The fact without the newest file of each feed; organisms are those of all files.
_NEWEST = "SELECT max_by(file_name, (arrived_at, file_name)) FROM landing_files GROUP BY feed"
_OTHER_FILES = f"landing_file IS NULL OR landing_file NOT IN ({_NEWEST})"
WITHDRAWN_FACT = f"""WITH all_organisms AS ({ORGANISMS_MERGED}),
other_surveys AS (SELECT * FROM survey_rows WHERE {_OTHER_FILES}),
other_sightings AS (SELECT * FROM sighting_rows WHERE {_OTHER_FILES}),
""" + FACT_OBSERVATIONS.removeprefix("WITH ").replace("FROM survey_rows", "FROM other_surveys").replace(
    "FROM sighting_rows", "FROM other_sightings").replace("FROM organisms WHERE is_current", "FROM all_organisms WHERE is_current")
