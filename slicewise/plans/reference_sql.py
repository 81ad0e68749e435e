"""Reference SQL (DuckDB dialect) stating what each named analysis returns.

Each constant is one self-contained query over the landed tables registered
as views under their names (player_game_stats, stored_team_weeks, ...).
Tests run them with DuckDB and compare the rows with the Spark plans.
One-slice analyses use the default slice, season 2029 week 4.  Ties are
broken exactly as the Spark plans break them, so rankings compare row for
row.
"""

# Rankings read the unified view, which the tests register under its name.
_MART = "mart AS (FROM mart_team_week)"

_NUMBER = r"'^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$'"


def _yards(column: str) -> str:
    text = f"regexp_extract({column}, {_NUMBER}, 1)"
    return (
        f"COALESCE(CASE WHEN regexp_matches({text}, '^[+-]?[0-9]+$') THEN TRY_CAST({text} AS BIGINT) "
        f"ELSE TRY_CAST(trunc(TRY_CAST({text} AS DOUBLE)) AS BIGINT) END, 0)"
    )


# Distinct conformed player lines of weeks 1..18.
_LINES = f"""
conformed AS (
  SELECT season, week, game_id, recent_team AS team, opponent_team AS opponent, player_id,
         player_display_name AS player_name, position,
         {_yards('passing_yards')} AS passing_yards, COALESCE(passing_tds, 0) AS passing_tds,
         COALESCE(rushing_attempts, 0) AS rushing_attempts,
         {_yards('rushing_yards')} AS rushing_yards, COALESCE(rushing_tds, 0) AS rushing_tds,
         COALESCE(receptions, 0) AS receptions,
         {_yards('receiving_yards')} AS receiving_yards, COALESCE(receiving_tds, 0) AS receiving_tds,
         loaded_at
  FROM player_game_stats
  WHERE season IS NOT NULL AND week BETWEEN 1 AND 18
),
lines AS (
  SELECT DISTINCT * EXCLUDE (loaded_at), passing_yards + rushing_yards AS player_total_yards_official FROM conformed
)"""

_METRICS = """
metrics AS (
  SELECT season, week, team, opponent,
         CAST(SUM(passing_yards) AS BIGINT) AS team_pass_yards,
         CAST(SUM(rushing_yards) AS BIGINT) AS team_rush_yards,
         CAST(SUM(receiving_yards) AS BIGINT) AS team_receiving_yards,
         CAST(SUM(passing_tds) AS BIGINT) AS team_pass_tds,
         CAST(SUM(rushing_tds) AS BIGINT) AS team_rush_tds,
         CAST(SUM(receiving_tds) AS BIGINT) AS team_receiving_tds,
         CAST(SUM(passing_yards) + SUM(rushing_yards) AS BIGINT) AS team_total_yards
  FROM lines
  WHERE team IS NOT NULL AND opponent IS NOT NULL
  GROUP BY season, week, team, opponent
)"""

_LEADERS = """
leaders AS (
  SELECT season, week, team, player_id, player_name, player_total_yards_official
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY season, week, team
      ORDER BY player_total_yards_official DESC, player_name ASC NULLS LAST, player_id ASC NULLS LAST) AS rn
    FROM lines WHERE team IS NOT NULL)
  WHERE rn = 1
)"""


def _one_slice(order: str, columns: str, where: str = "TRUE", k: int = 10) -> str:
    return f"""
WITH {_MART}
SELECT CAST(row_number() OVER (ORDER BY {order}, team ASC NULLS LAST, opponent ASC NULLS LAST) AS INTEGER) AS rank,
       {columns}
FROM mart
WHERE season = 2029 AND week = 4 AND {where}
ORDER BY rank
LIMIT {k}
"""


def _every_slice(source_ctes: str, source: str, order: str, columns: str, where: str = "TRUE", k: int = 10) -> str:
    return f"""
WITH {source_ctes}
SELECT season, week, CAST(rank AS INTEGER) AS rank, {columns}
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY season, week ORDER BY {order}, team ASC NULLS LAST, opponent ASC NULLS LAST) AS rank
  FROM {source}
  WHERE {where})
WHERE rank <= {k}
"""


TOP_OFFENSES_OF_SLICE = _one_slice("team_total_yards DESC", "team, opponent, team_total_yards")
MOST_CONSISTENT_OF_SLICE = _one_slice(
    "rolling_std_total_yards ASC", "team, rolling_std_total_yards", "rolling_std_total_yards IS NOT NULL"
)
MOST_VOLATILE_OF_SLICE = _one_slice(
    "rolling_std_total_yards DESC", "team, rolling_std_total_yards", "rolling_std_total_yards IS NOT NULL"
)
HIGH_DEPENDENCY_OF_SLICE = _one_slice(
    "top_player_share DESC",
    "team, opponent, top_player_name, top_player_yards, top_player_share",
    "top_player_share IS NOT NULL",
)
TOP_PLAYER_IMPACT_OF_SLICE = _one_slice(
    "top_player_share DESC",
    "team, opponent, top_player_name, top_player_share",
    "top_player_share IS NOT NULL",
)
MOST_BALANCED_OF_SLICE = _one_slice(
    "abs(pass_share - 0.5) ASC", "team, opponent, pass_share", "pass_share IS NOT NULL"
)
ONE_DIMENSIONAL_OF_SLICE = _one_slice(
    "abs(pass_share - 0.5) DESC", "team, opponent, pass_share", "pass_share IS NOT NULL"
)

SUMMARY_PACK_OF_SLICE = f"""
WITH {_MART}
SELECT team, opponent, team_total_yards, pass_share, top_player_name, top_player_share,
       rolling_std_total_yards
FROM mart WHERE season = 2029 AND week = 4
"""

_AVERAGES = f"""{_MART},
averages AS (
  SELECT season, team, COUNT(*) AS view_rows,
         CAST(SUM(team_total_yards) AS DOUBLE) / COUNT(team_total_yards) AS avg_total_yards
  FROM mart GROUP BY season, team
)"""

SEASON_TEAM_AVERAGES = f"WITH {_AVERAGES} SELECT season, team, view_rows, avg_total_yards FROM averages"

TOP_AVERAGES_EVERY_SEASON = f"""
WITH {_AVERAGES}
SELECT season, CAST(rank AS INTEGER) AS rank, team, avg_total_yards
FROM (SELECT *, row_number() OVER (PARTITION BY season ORDER BY avg_total_yards DESC, team ASC) AS rank
      FROM averages)
WHERE rank <= 10
"""

TOP_AVERAGES_OF_SEASON = f"""
WITH {_AVERAGES}
SELECT CAST(row_number() OVER (ORDER BY avg_total_yards DESC, team ASC) AS INTEGER) AS rank, team, avg_total_yards
FROM averages WHERE season = 2029
ORDER BY rank LIMIT 10
"""

_CHANGES = f"""{_MART},
changes AS (
  SELECT season, week, team, opponent, team_total_yards,
         LAG(team_total_yards) OVER (
           PARTITION BY season, team
           ORDER BY week, opponent ASC NULLS LAST, team_total_yards ASC NULLS LAST) AS prev_week_yards
  FROM mart
)"""

BIGGEST_CHANGES_EVERY_SEASON = f"""
WITH {_CHANGES}
SELECT season, CAST(rank AS INTEGER) AS rank, team, week, team_total_yards, prev_week_yards,
       team_total_yards - prev_week_yards AS wow_change
FROM (SELECT *, row_number() OVER (
        PARTITION BY season
        ORDER BY abs(team_total_yards - prev_week_yards) DESC, week ASC, team ASC, opponent ASC NULLS LAST) AS rank
      FROM changes WHERE prev_week_yards IS NOT NULL)
WHERE rank <= 20
"""

BIGGEST_CHANGES_OF_SEASON = f"""
WITH {_CHANGES}
SELECT CAST(row_number() OVER (
         ORDER BY abs(team_total_yards - prev_week_yards) DESC, week ASC, team ASC, opponent ASC NULLS LAST)
       AS INTEGER) AS rank,
       team, week, team_total_yards, prev_week_yards, team_total_yards - prev_week_yards AS wow_change
FROM changes WHERE season = 2029 AND prev_week_yards IS NOT NULL
ORDER BY rank LIMIT 20
"""

CHANGES_OF_STORED_TEAM_WEEKS = """
SELECT season, week, team, opponent, team_total_yards, prev_week_yards,
       team_total_yards - prev_week_yards AS wow_change
FROM (SELECT *, LAG(team_total_yards) OVER (
        PARTITION BY season, team ORDER BY week, opponent ASC NULLS LAST, team_total_yards ASC NULLS LAST)
        AS prev_week_yards
      FROM stored_team_weeks)
"""

TOP_OFFENSES_EVERY_SLICE = _every_slice(_MART, "mart", "team_total_yards DESC", "team, opponent, team_total_yards")
CONSISTENCY_EVERY_SLICE = _every_slice(
    _MART, "mart", "rolling_std_total_yards ASC", "team, rolling_std_total_yards", "rolling_std_total_yards IS NOT NULL"
)
VOLATILITY_EVERY_SLICE = _every_slice(
    _MART, "mart", "rolling_std_total_yards DESC", "team, rolling_std_total_yards", "rolling_std_total_yards IS NOT NULL"
)
DEPENDENCY_EVERY_SLICE = _every_slice(
    _MART,
    "mart",
    "top_player_share DESC",
    "team, opponent, top_player_name, top_player_yards, top_player_share",
    "top_player_share IS NOT NULL",
)
BALANCE_EVERY_SLICE = _every_slice(
    _MART, "mart", "abs(pass_share - 0.5) ASC", "team, opponent, pass_share", "pass_share IS NOT NULL"
)
ONE_DIMENSIONAL_EVERY_SLICE = _every_slice(
    _MART, "mart", "abs(pass_share - 0.5) DESC", "team, opponent, pass_share", "pass_share IS NOT NULL"
)

_STORED = "tw AS (SELECT * FROM stored_team_weeks), ins AS (SELECT * FROM stored_insights)"

BOARD_TOP_OFFENSES = _every_slice(_STORED, "tw", "team_total_yards DESC", "team, opponent, team_total_yards", k=5)
BOARD_PASS_HEAVY = _every_slice(
    _STORED, "ins", "pass_share DESC", "team, opponent, pass_share", "pass_share IS NOT NULL", k=5
)
BOARD_RUN_HEAVY = _every_slice(
    _STORED, "ins", "pass_share ASC", "team, opponent, pass_share", "pass_share IS NOT NULL", k=5
)
BOARD_DEPENDENCY = _every_slice(
    _STORED,
    "ins",
    "top_player_share DESC",
    "team, opponent, top_player_share, top_player_name, top_player_yards, team_total_yards",
    "top_player_share IS NOT NULL",
    k=5,
)


def _top1(source: str, order: str, where: str) -> str:
    return f"""(SELECT * FROM (
      SELECT *, row_number() OVER (
        PARTITION BY season, week ORDER BY {order}, team ASC NULLS LAST{', opponent ASC NULLS LAST' if source != 'stored_volatility' else ''}) AS rn
      FROM {source} WHERE {where}) WHERE rn = 1)"""


_PCT = "printf('%.0f', {x} * 100) || '%'"

INSIGHT_DEPENDENCY = f"""
SELECT season, week, team, opponent, top_player_share, top_player_name,
       '**' || team || '** had high dependency vs ' || opponent || ' (' || {_PCT.format(x='top_player_share')}
       || ' of offense via ' || COALESCE(top_player_name, 'None') || ').' AS finding
FROM {_top1('stored_insights', 'top_player_share DESC', 'top_player_share IS NOT NULL')}
WHERE top_player_share >= 0.45
"""

INSIGHT_PASS_HEAVY = f"""
SELECT season, week, team, opponent, pass_share,
       '**' || team || '** was pass-heavy vs ' || opponent || ' (pass share ' || {_PCT.format(x='pass_share')} || ').'
       AS finding
FROM {_top1('stored_insights', 'pass_share DESC', 'pass_share IS NOT NULL')}
WHERE pass_share >= 0.75
"""

INSIGHT_RUN_HEAVY = f"""
SELECT season, week, team, opponent, pass_share,
       '**' || team || '** leaned run-heavy vs ' || opponent || ' (pass share ' || {_PCT.format(x='pass_share')} || ').'
       AS finding
FROM {_top1('stored_insights', 'pass_share ASC', 'pass_share IS NOT NULL')}
WHERE pass_share <= 0.45
"""

INSIGHT_CONSISTENT = f"""
SELECT season, week, team, rolling_std_total_yards,
       '**' || team || '** has been very consistent over the last 3 weeks (stddev '
       || printf('%.1f', rolling_std_total_yards) || ' yards).' AS finding
FROM {_top1('stored_volatility', 'rolling_std_total_yards ASC', 'rolling_std_total_yards IS NOT NULL')}
WHERE rolling_std_total_yards <= 15
"""

INSIGHT_BULLETS = f"""
WITH fired AS (
  SELECT season, week, 1 AS priority, 'dependency' AS rule, team
  FROM {_top1('stored_insights', 'top_player_share DESC', 'top_player_share IS NOT NULL')}
  WHERE top_player_share >= 0.45
  UNION ALL
  SELECT season, week, 2, 'pass_heavy', team
  FROM {_top1('stored_insights', 'pass_share DESC', 'pass_share IS NOT NULL')} WHERE pass_share >= 0.75
  UNION ALL
  SELECT season, week, 3, 'run_heavy', team
  FROM {_top1('stored_insights', 'pass_share ASC', 'pass_share IS NOT NULL')} WHERE pass_share <= 0.45
  UNION ALL
  SELECT season, week, 4, 'consistent', team
  FROM {_top1('stored_volatility', 'rolling_std_total_yards ASC', 'rolling_std_total_yards IS NOT NULL')}
  WHERE rolling_std_total_yards <= 15
)
SELECT season, week, CAST(position AS INTEGER) AS position, rule, team
FROM (SELECT *, row_number() OVER (PARTITION BY season, week ORDER BY priority) AS position FROM fired)
WHERE position <= 3
"""

TEAM_WEEK_METRICS = f"WITH {_LINES}, {_METRICS} SELECT * FROM metrics"

TEAM_WEEK_INSIGHTS = f"""
WITH {_LINES}, {_METRICS}, {_LEADERS}
SELECT m.season, m.week, m.team, m.opponent, m.team_total_yards,
       CASE WHEN m.team_pass_yards + m.team_rush_yards <> 0
            THEN m.team_pass_yards / (m.team_pass_yards + m.team_rush_yards) END AS pass_share,
       l.player_name AS top_player_name, l.player_total_yards_official AS top_player_yards,
       CASE WHEN m.team_total_yards <> 0 THEN l.player_total_yards_official / m.team_total_yards END
         AS top_player_share,
       COALESCE(CASE WHEN m.team_total_yards <> 0
                     THEN l.player_total_yards_official / m.team_total_yards END >= 0.45, FALSE)
         AS high_dependency_flag
FROM metrics m LEFT JOIN leaders l ON l.season = m.season AND l.week = m.week AND l.team = m.team
"""

ROLLING_DEVIATION_OF_STORED_TEAM_WEEKS = """
SELECT season, week, team,
       STDDEV_SAMP(team_total_yards) OVER (
         PARTITION BY season, team ORDER BY week, opponent ASC NULLS LAST
         ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_std_total_yards
FROM stored_team_weeks
"""

_TEXTS = """
texts AS (
  SELECT season, week, 'passing_yards' AS measure, CAST(passing_yards AS VARCHAR) AS t FROM player_game_stats
  UNION ALL SELECT season, week, 'rushing_yards', CAST(rushing_yards AS VARCHAR) FROM player_game_stats
  UNION ALL SELECT season, week, 'receiving_yards', CAST(receiving_yards AS VARCHAR) FROM player_game_stats
)"""

MEASURE_PARSE_AUDIT = f"""
WITH {_TEXTS}
SELECT season, week, measure, COUNT(*) AS rows,
       CAST(SUM(CASE WHEN t IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_values,
       CAST(SUM(CASE WHEN t IS NOT NULL AND NOT regexp_matches(t, {_NUMBER}) THEN 1 ELSE 0 END) AS BIGINT)
         AS unreadable_values,
       CAST(SUM(CASE WHEN regexp_matches(t, {_NUMBER})
                      AND TRY_CAST(regexp_extract(t, {_NUMBER}, 1) AS DOUBLE)
                          <> floor(TRY_CAST(regexp_extract(t, {_NUMBER}, 1) AS DOUBLE))
                     THEN 1 ELSE 0 END) AS BIGINT) AS fractional_values
FROM texts GROUP BY season, week, measure
"""

UNMATCHED_LINES = f"""
WITH {_LINES}
SELECT season, week, game_id, team, opponent, player_id, player_name, player_total_yards_official
FROM lines WHERE team IS NULL OR opponent IS NULL
"""

MULTI_OPPONENT_TEAM_WEEKS = f"""
WITH {_LINES}
SELECT season, week, team, COUNT(DISTINCT opponent) AS opponent_count,
       list_sort(list(DISTINCT opponent)) AS opponents
FROM lines WHERE team IS NOT NULL AND opponent IS NOT NULL
GROUP BY season, week, team
HAVING COUNT(DISTINCT opponent) >= 2
"""

PLAYER_SEASON_TOTALS = f"""
WITH {_LINES}
SELECT season, player_id, COUNT(*) AS lines,
       CAST(SUM(passing_yards) AS BIGINT) AS passing_yards,
       CAST(SUM(rushing_yards) AS BIGINT) AS rushing_yards,
       CAST(SUM(receiving_yards) AS BIGINT) AS receiving_yards,
       CAST(SUM(passing_yards) + SUM(rushing_yards) AS BIGINT) AS total_yards_official
FROM lines GROUP BY season, player_id
"""

LEADER_FREQUENCY = f"""
WITH {_LINES}, {_LEADERS}
SELECT season, player_id, COUNT(*) AS weeks_led FROM leaders GROUP BY season, player_id
"""

PLAYER_LINES_OF_ALL_SLICES = f"""
WITH {_LINES}
SELECT season, week, game_id, team, opponent, player_id, player_name, position,
       passing_yards, passing_tds, rushing_attempts, rushing_yards, rushing_tds, receptions,
       receiving_yards, receiving_tds, player_total_yards_official
FROM lines
"""

GAMES_OF_ALL_SLICES = """
WITH g AS (
  SELECT season, week, game_id, gameday AS game_date, home_team, away_team, home_score, away_score
  FROM game_schedule WHERE season IS NOT NULL AND week BETWEEN 1 AND 18
),
ids AS (SELECT season, week FROM g WHERE game_id IS NOT NULL GROUP BY season, week)
SELECT DISTINCT g.season, g.week,
       CASE WHEN ids.season IS NOT NULL THEN g.game_id
            ELSE CAST(g.season AS VARCHAR) || '_W' || CAST(g.week AS VARCHAR) || '_'
                 || COALESCE(g.away_team, 'AWAY') || '_at_' || COALESCE(g.home_team, 'HOME') END AS game_id,
       g.game_date, g.home_team, g.away_team, g.home_score, g.away_score
FROM g LEFT JOIN ids ON ids.season = g.season AND ids.week = g.week
"""

_RANGE = r"'^\s*(\+?[0-9]+)\s*-\s*([+-]?[0-9]+)\s*$'"

VALIDATED_LOAD_REQUESTS = f"""
WITH r AS (
  SELECT request_id, season, week, weeks,
         CASE WHEN week IS NOT NULL THEN CAST(week AS DECIMAL(38,0))
              ELSE TRY_CAST(regexp_extract(weeks, {_RANGE}, 1) AS DECIMAL(38,0)) END AS s,
         CASE WHEN week IS NOT NULL THEN CAST(week AS DECIMAL(38,0))
              ELSE TRY_CAST(regexp_extract(weeks, {_RANGE}, 2) AS DECIMAL(38,0)) END AS e
  FROM load_requests
),
c AS (
  SELECT *,
    CASE WHEN week IS NOT NULL AND weeks IS NOT NULL THEN 'both_set'
         WHEN week IS NULL AND weeks IS NULL THEN 'none_set'
         WHEN week IS NULL AND (NOT regexp_matches(weeks, {_RANGE}) OR s IS NULL OR e IS NULL) THEN 'malformed'
         WHEN s > e THEN 'reversed'
         WHEN s < 1 OR e > 18 THEN 'out_of_range' END AS reason
  FROM r
)
SELECT request_id, season, reason IS NULL AS valid,
       CASE WHEN reason IS NULL THEN CAST(range(CAST(s AS INTEGER), CAST(e AS INTEGER) + 1) AS INTEGER[]) END
         AS weeks_list,
       reason
FROM c
"""

# Replacing every slice of the seasons in the raw feed, weeks 1..18, with
# sums rebuilt from the raw lines; other slices keep their stored rows.
TEAM_WEEKS_AFTER_SLICE_REPLACE = f"""
WITH {_LINES}, {_METRICS},
requested AS (SELECT DISTINCT season FROM player_game_stats WHERE season IS NOT NULL)
SELECT * FROM stored_team_weeks t
WHERE NOT (t.season IN (SELECT season FROM requested) AND t.week BETWEEN 1 AND 18)
UNION ALL
SELECT * FROM metrics WHERE season IN (SELECT season FROM requested)
"""

# Load requests replayed: every slice named by a valid request holds the
# sums rebuilt from raw lines; other slices keep their stored rows.
TEAM_WEEKS_AFTER_REQUEST_REPLAY = f"""
WITH {_LINES}, {_METRICS},
checked AS ({VALIDATED_LOAD_REQUESTS}),
requested AS (SELECT DISTINCT season, unnest(weeks_list) AS week FROM checked WHERE valid)
SELECT t.* FROM stored_team_weeks t
WHERE NOT EXISTS (SELECT 1 FROM requested q WHERE q.season = t.season AND q.week = t.week)
UNION ALL
SELECT m.* FROM metrics m
WHERE EXISTS (SELECT 1 FROM requested q WHERE q.season = m.season AND q.week = m.week)
"""

# The stream ingests every arrival; its final tables equal the batch loads.
STREAMED_PLAYER_LINES = PLAYER_LINES_OF_ALL_SLICES
STREAMED_TEAM_WEEKS = TEAM_WEEK_METRICS

TEAM_WEEK_LEADERS = f"""
WITH {_LINES}, {_LEADERS}
SELECT season, week, team, player_id AS top_player_id, player_name AS top_player_name,
       player_total_yards_official AS top_player_yards
FROM leaders
"""

FEED_CORRECTIONS = f"""
WITH {_LINES}
SELECT season, week, game_id, team, opponent, player_id, COUNT(*) AS versions,
       MIN(player_total_yards_official) AS min_total_yards, MAX(player_total_yards_official) AS max_total_yards
FROM lines WHERE player_id IS DISTINCT FROM '00-0000000'
GROUP BY season, week, game_id, team, opponent, player_id
HAVING COUNT(*) >= 2
"""

STORED_SLICE_DRIFT = f"""
WITH {_LINES}, {_METRICS},
stored AS (
  SELECT * FROM stored_team_weeks
),
s AS (SELECT *, row_number() OVER (PARTITION BY COLUMNS(*)) AS copy FROM stored),
r AS (SELECT *, row_number() OVER (PARTITION BY COLUMNS(*)) AS copy FROM metrics),
matched AS (
  SELECT s.season, s.week FROM s JOIN r
    ON s.season IS NOT DISTINCT FROM r.season AND s.week IS NOT DISTINCT FROM r.week
   AND s.team IS NOT DISTINCT FROM r.team AND s.opponent IS NOT DISTINCT FROM r.opponent
   AND s.team_pass_yards IS NOT DISTINCT FROM r.team_pass_yards
   AND s.team_rush_yards IS NOT DISTINCT FROM r.team_rush_yards
   AND s.team_receiving_yards IS NOT DISTINCT FROM r.team_receiving_yards
   AND s.team_pass_tds IS NOT DISTINCT FROM r.team_pass_tds
   AND s.team_rush_tds IS NOT DISTINCT FROM r.team_rush_tds
   AND s.team_receiving_tds IS NOT DISTINCT FROM r.team_receiving_tds
   AND s.team_total_yards IS NOT DISTINCT FROM r.team_total_yards
   AND s.copy = r.copy
),
counts AS (
  SELECT COALESCE(a.season, b.season) AS season, COALESCE(a.week, b.week) AS week,
         COALESCE(a.n, 0) AS stored_rows, COALESCE(b.n, 0) AS rebuilt_rows
  FROM (SELECT season, week, COUNT(*) AS n FROM stored GROUP BY ALL) a
  FULL JOIN (SELECT season, week, COUNT(*) AS n FROM metrics GROUP BY ALL) b
    ON a.season = b.season AND a.week = b.week
)
SELECT c.season, c.week, c.stored_rows, c.rebuilt_rows, COALESCE(m.n, 0) AS equal_rows,
       CASE WHEN c.rebuilt_rows = 0 THEN 'stored_only'
            WHEN c.stored_rows = 0 THEN 'rebuilt_only'
            WHEN COALESCE(m.n, 0) = c.stored_rows AND COALESCE(m.n, 0) = c.rebuilt_rows THEN 'same'
            ELSE 'differs' END AS status
FROM counts c LEFT JOIN (SELECT season, week, COUNT(*) AS n FROM matched GROUP BY ALL) m
  ON m.season = c.season AND m.week = c.week
"""

SLICE_COMPLETENESS = """
WITH t AS (SELECT season, week, COUNT(*) AS n FROM stored_team_weeks GROUP BY ALL),
     i AS (SELECT season, week, COUNT(*) AS n FROM stored_insights GROUP BY ALL),
     v AS (SELECT season, week, COUNT(*) AS n FROM stored_volatility GROUP BY ALL),
     k AS (SELECT season, week FROM t UNION SELECT season, week FROM i UNION SELECT season, week FROM v)
SELECT k.season, k.week, COALESCE(t.n, 0) AS team_week_rows, COALESCE(i.n, 0) AS insight_rows,
       COALESCE(v.n, 0) AS volatility_rows,
       COALESCE(t.n, 0) > 0 AND COALESCE(i.n, 0) > 0 AND COALESCE(v.n, 0) > 0 AS complete
FROM k
LEFT JOIN t ON t.season = k.season AND t.week = k.week
LEFT JOIN i ON i.season = k.season AND i.week = k.week
LEFT JOIN v ON v.season = k.season AND v.week = k.week
"""

SCHEDULE_CORRECTIONS = """
WITH scored AS (
  SELECT * FROM game_schedule
  WHERE game_id IS NOT NULL AND (home_score IS NOT NULL OR away_score IS NOT NULL)
),
latest AS (
  SELECT season, week, game_id, home_score, away_score, loaded_at,
         row_number() OVER (PARTITION BY season, week, game_id
                            ORDER BY loaded_at DESC, home_score DESC NULLS LAST, away_score DESC NULLS LAST) AS rn
  FROM scored
)
SELECT s.season, s.week, s.game_id, COUNT(DISTINCT (s.home_score, s.away_score)) AS score_versions,
       l.home_score AS latest_home_score, l.away_score AS latest_away_score
FROM scored s JOIN latest l ON l.season = s.season AND l.week = s.week AND l.game_id = s.game_id AND l.rn = 1
GROUP BY s.season, s.week, s.game_id, l.home_score, l.away_score, l.loaded_at
HAVING COUNT(DISTINCT (s.home_score, s.away_score)) >= 2
"""

# --- games, corrected lines and shipments ---------------------------------------------

_GAMES = """
games AS (
  SELECT * FROM game_schedule
  WHERE week BETWEEN 1 AND 18 AND season IS NOT NULL AND away_team IS NOT NULL AND home_team IS NOT NULL
),
scores AS (
  SELECT season, week, away_team, home_team, away_score, home_score
  FROM games WHERE away_score IS NOT NULL AND home_score IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY season, week, away_team, home_team
    ORDER BY loaded_at DESC NULLS LAST, away_score DESC, home_score DESC) = 1
)"""

SEASON_STANDINGS = f"""
WITH {_GAMES},
sides AS (
  SELECT season, away_team AS team, away_score AS own, home_score AS other FROM scores
  UNION ALL SELECT season, home_team, home_score, away_score FROM scores
),
summed AS (
  SELECT season, team, COUNT(*) AS games, COUNT(*) FILTER (own > other) AS wins, COUNT(*) FILTER (own < other) AS losses,
         COUNT(*) FILTER (own = other) AS ties, CAST(SUM(own) AS BIGINT) AS points_for, CAST(SUM(other) AS BIGINT) AS points_against
  FROM sides GROUP BY season, team
)
SELECT *, (wins + ties / 2) / games AS win_share,
       rank() OVER (PARTITION BY season ORDER BY (wins + ties / 2) / games DESC) AS place
FROM summed
"""

GAME_RESULTS_WITH_YARDS = f"""
WITH {_GAMES}, yards AS ({TEAM_WEEK_METRICS})
SELECT s.season, s.week, away_team, home_team, away_score, home_score,
       a.team_total_yards AS away_yards, h.team_total_yards AS home_yards,
       CASE WHEN a.team_total_yards <> h.team_total_yards AND away_score <> home_score
            THEN (a.team_total_yards > h.team_total_yards) = (away_score > home_score) END AS more_yards_won
FROM scores s
LEFT JOIN yards a ON (a.season, a.week, a.team, a.opponent) = (s.season, s.week, away_team, home_team)
LEFT JOIN yards h ON (h.season, h.week, h.team, h.opponent) = (s.season, s.week, home_team, away_team)
"""

UPCOMING_GAME_PREVIEW = f"""
WITH {_GAMES},
upcoming AS (
  SELECT season, week, away_team, home_team FROM games GROUP BY ALL
  HAVING COUNT(*) FILTER (away_score IS NOT NULL AND home_score IS NOT NULL) = 0
),
totals AS (SELECT season, week, team, SUM(team_total_yards) AS total FROM ({TEAM_WEEK_METRICS}) GROUP BY ALL),
form AS (
  SELECT season, week, team, COUNT(total) AS weeks, AVG(total) AS mean, stddev_samp(total) AS std
  FROM (
    SELECT g.season, g.week, g.team, t.total
    FROM (SELECT season, week, away_team AS team FROM upcoming UNION SELECT season, week, home_team FROM upcoming) g
    JOIN totals t ON t.season = g.season AND t.team = g.team AND t.week < g.week
    QUALIFY row_number() OVER (PARTITION BY g.season, g.week, g.team ORDER BY t.week DESC) <= 3)
  GROUP BY ALL
)
SELECT u.season, u.week, away_team, home_team,
       COALESCE(a.weeks, 0) AS away_weeks, a.mean AS away_avg_yards, a.std AS away_std_yards,
       COALESCE(h.weeks, 0) AS home_weeks, h.mean AS home_avg_yards, h.std AS home_std_yards
FROM upcoming u
LEFT JOIN form a ON (a.season, a.week, a.team) = (u.season, u.week, away_team)
LEFT JOIN form h ON (h.season, h.week, h.team) = (u.season, u.week, home_team)
"""


def _latest(value: str, usable: str) -> str:
    return f"(MAX({{'at': loaded_at, 'value': {value}}}) FILTER ({usable})).value"


def _latest_yards(column: str) -> str:
    return f"COALESCE({_latest(_yards(column), f'regexp_matches({column}, {_NUMBER})')}, 0) AS {column}"


def _latest_count(column: str) -> str:
    return f"COALESCE({_latest(column, f'{column} IS NOT NULL')}, 0) AS {column}"


CURRENT_PLAYER_LINES = f"""
WITH current AS (
  SELECT season, week, player_id,
         {_latest('recent_team', 'recent_team IS NOT NULL')} AS team,
         {_latest('opponent_team', 'opponent_team IS NOT NULL')} AS opponent,
         {_latest('player_display_name', 'player_display_name IS NOT NULL')} AS player_name,
         {_latest('position', 'position IS NOT NULL')} AS position,
         {_latest_yards('passing_yards')}, {_latest_count('passing_tds')}, {_latest_count('rushing_attempts')},
         {_latest_yards('rushing_yards')}, {_latest_count('rushing_tds')}, {_latest_count('receptions')},
         {_latest_yards('receiving_yards')}, {_latest_count('receiving_tds')},
         COUNT(DISTINCT loaded_at) AS versions
  FROM player_game_stats
  WHERE week BETWEEN 1 AND 18 AND player_id <> '00-0000000'
  GROUP BY season, week, player_id
)
SELECT * EXCLUDE (versions), passing_yards + rushing_yards AS player_total_yards_official, versions FROM current
"""

SUPPLIER_MONTH_INSIGHTS = """
WITH shipped AS (
  SELECT year(l_shipdate) AS year, month(l_shipdate) AS month, n_name AS nation, l_suppkey AS supplier,
         CASE WHEN isnan(l_quantity) THEN 0 ELSE COALESCE(l_quantity, 0) END AS quantity, l_returnflag AS flag
  FROM (SELECT DISTINCT * FROM lineitem)
  JOIN supplier ON s_suppkey = l_suppkey
  JOIN nation ON n_nationkey = s_nationkey
  WHERE l_shipdate IS NOT NULL AND n_name IS NOT NULL
),
by_supplier AS (
  SELECT year, month, nation, supplier, COALESCE(SUM(quantity) FILTER (flag = 'R'), 0) AS returned, SUM(quantity) AS total
  FROM shipped GROUP BY ALL
),
by_nation AS (
  SELECT year, month, nation, SUM(returned) AS returned_quantity, SUM(total) AS total_quantity, MAX(total) AS top_supplier_quantity
  FROM by_supplier GROUP BY ALL
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, nation, returned_quantity, total_quantity,
       returned_quantity / NULLIF(total_quantity, 0) AS return_share, top_supplier_quantity,
       top_supplier_quantity / NULLIF(total_quantity, 0) AS top_supplier_share,
       COALESCE(top_supplier_quantity / NULLIF(total_quantity, 0) >= 0.45, FALSE) AS high_dependency_flag,
       stddev_samp(total_quantity) OVER (PARTITION BY nation, year ORDER BY month ROWS 2 PRECEDING) AS rolling_std_total
FROM by_nation
"""

# --- history, repair and outcomes -----------------------------------------------------

# Every state is summed anew from the lines loaded until then.
TEAM_WEEK_HISTORY = f"""
WITH {_LINES},
dated AS (
  SELECT * EXCLUDE (loaded_at), MIN(loaded_at) AS since
  FROM conformed WHERE team IS NOT NULL AND opponent IS NOT NULL GROUP BY ALL
),
instants AS (SELECT DISTINCT season, week, team, opponent, since AS valid_from FROM dated),
states AS (
  SELECT season, week, team, opponent,
         CAST(SUM(passing_yards) AS BIGINT) AS team_pass_yards, CAST(SUM(rushing_yards) AS BIGINT) AS team_rush_yards,
         CAST(SUM(receiving_yards) AS BIGINT) AS team_receiving_yards, CAST(SUM(passing_tds) AS BIGINT) AS team_pass_tds,
         CAST(SUM(rushing_tds) AS BIGINT) AS team_rush_tds, CAST(SUM(receiving_tds) AS BIGINT) AS team_receiving_tds,
         CAST(SUM(passing_yards) + SUM(rushing_yards) AS BIGINT) AS team_total_yards, valid_from
  FROM instants JOIN dated USING (season, week, team, opponent)
  WHERE since <= valid_from
  GROUP BY season, week, team, opponent, valid_from
),
compared AS (
  SELECT *, [team_pass_yards, team_rush_yards, team_receiving_yards, team_pass_tds, team_rush_tds, team_receiving_tds] AS measures
  FROM states
),
periods AS (
  SELECT * EXCLUDE (measures) FROM compared
  QUALIFY measures IS DISTINCT FROM lag(measures) OVER (PARTITION BY season, week, team, opponent ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY season, week, team, opponent ORDER BY valid_from) AS valid_to FROM periods
"""

REPAIRED_TEAM_WEEKS = f"""
WITH {_LINES},
fixtures AS (SELECT DISTINCT season, week, away_team, home_team FROM game_schedule WHERE away_team <> home_team),
sides AS (
  SELECT season, week, away_team AS code, home_team AS met FROM fixtures
  UNION ALL SELECT season, week, home_team, away_team FROM fixtures
),
placed AS (SELECT season, week, code, MIN(met) AS met FROM sides GROUP BY season, week, code HAVING COUNT(*) = 1),
resolved AS (
  SELECT l.* EXCLUDE (game_id, team, opponent), COALESCE(l.team, o.met) AS team,
         CASE WHEN l.team IS NULL THEN l.opponent ELSE t.met END AS opponent,
         l.team IS NULL OR l.opponent IS DISTINCT FROM t.met AS corrected
  FROM lines l
  LEFT JOIN placed t ON (t.season, t.week, t.code) = (l.season, l.week, l.team)
  LEFT JOIN placed o ON (o.season, o.week, o.code) = (l.season, l.week, l.opponent)
  WHERE l.team IS NOT NULL OR o.code IS NOT NULL
),
merged AS (SELECT * EXCLUDE (corrected), COUNT(*) FILTER (corrected) AS corrected FROM resolved GROUP BY ALL)
SELECT season, week, team, MIN(opponent) AS opponent,
       CAST(SUM(passing_yards) AS BIGINT) AS team_pass_yards, CAST(SUM(rushing_yards) AS BIGINT) AS team_rush_yards,
       CAST(SUM(receiving_yards) AS BIGINT) AS team_receiving_yards,
       CAST(SUM(passing_yards) + SUM(rushing_yards) AS BIGINT) AS team_total_yards, CAST(SUM(corrected) AS BIGINT) AS corrected_lines
FROM merged GROUP BY season, week, team
"""

INSIGHTS_AGAINST_RESULTS = f"""
WITH {_GAMES}, found AS ({TEAM_WEEK_INSIGHTS}),
judged AS (
  SELECT season, week, team, opponent, top_player_share >= 0.45 AS dependency, pass_share >= 0.75 AS pass_heavy,
         pass_share <= 0.45 AS run_heavy,
         round(STDDEV_SAMP(team_total_yards) OVER (
           PARTITION BY season, team ORDER BY week, opponent ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 6) <= 15 AS consistent
  FROM found
),
sides AS (
  SELECT season, week, away_team AS team, home_team AS opponent, (sign(away_score - home_score) + 1) / 2 AS won FROM scores
  UNION ALL SELECT season, week, home_team, away_team, (sign(home_score - away_score) + 1) / 2 FROM scores
),
met AS (FROM sides LEFT JOIN judged USING (season, week, team, opponent)),
ruled AS (
  SELECT season, won, 'dependency' AS rule, dependency AS holds FROM met
  UNION ALL SELECT season, won, 'pass_heavy', pass_heavy FROM met
  UNION ALL SELECT season, won, 'run_heavy', run_heavy FROM met
  UNION ALL SELECT season, won, 'consistent', consistent FROM met
)
SELECT season, rule, COUNT(*) FILTER (holds) AS sides, AVG(won) FILTER (holds) AS win_share,
       COUNT(*) FILTER (NOT holds) AS other_sides, AVG(won) FILTER (NOT holds) AS other_win_share
FROM ruled GROUP BY season, rule
"""

LEADER_ABSENCE_IMPACT = f"""
WITH {_LINES}, {_METRICS},
totals AS (SELECT season, team, week, SUM(team_total_yards) AS yards FROM metrics GROUP BY season, team, week),
summed AS (
  SELECT season, team, player_id, SUM(player_total_yards_official) AS total
  FROM lines WHERE team IS NOT NULL AND player_id <> '00-0000000' GROUP BY season, team, player_id
),
leader AS (FROM summed QUALIFY row_number() OVER (PARTITION BY season, team ORDER BY total DESC, player_id) = 1),
played AS (SELECT DISTINCT season, team, player_id, week, TRUE AS present FROM lines),
weeks AS (
  SELECT season, team, player_id, yards, COALESCE(present, FALSE) AS present
  FROM leader LEFT JOIN totals USING (season, team) LEFT JOIN played USING (season, team, player_id, week)
)
SELECT season, team, player_id, COUNT(yards) FILTER (present) AS weeks_with, COUNT(yards) FILTER (NOT present) AS weeks_without,
       AVG(yards) FILTER (present) AS avg_yards_with, AVG(yards) FILTER (NOT present) AS avg_yards_without,
       AVG(yards) FILTER (present) - AVG(yards) FILTER (NOT present) AS yards_lost
FROM weeks GROUP BY season, team, player_id
"""
