"""DuckDB SQL building blocks that state, independently of Spark, what trade queries return.

Queries that have such a statement keep it as a module-level constant next to
their code; the test suite runs it with DuckDB over the same tables and
compares the results.  These fragments define the shared row sets: valid
rows, rows that are not test symbols at their SIP instant, and rows eligible
for bars.
"""

CONDITIONS_INNER = r"regexp_replace(conditions, '[\[\]\s]', '', 'g')"

VALID_TRADES_CTE = rf"""
valid AS (
  SELECT *,
    CASE WHEN conditions IS NULL OR {CONDITIONS_INNER} = '' THEN []::SMALLINT[]
         ELSE list_transform(string_split({CONDITIONS_INNER}, ','), lambda x: TRY_CAST(x AS SMALLINT)) END AS conds,
    CAST(timezone('America/New_York', to_timestamp(sip_timestamp // 1000000000)) AS DATE) AS trade_date,
    CAST(trunc(size) AS BIGINT) AS shares,
    CAST(substr(file_name, 1, 10) AS DATE) AS file_date
  FROM trade_prints
  WHERE (exchange BETWEEN 0 AND 21 OR exchange = 62)
    AND (trf_id IS NULL OR trf_id BETWEEN 0 AND 21 OR trf_id = 62)
    AND tape BETWEEN 1 AND 3
    AND (conditions IS NULL OR conditions = ''
         OR (regexp_full_match(conditions, '\[\s*([0-9]+\s*(,\s*[0-9]+\s*)*)?\]')
             AND NOT list_contains(list_transform(string_split({CONDITIONS_INNER}, ','),
                                                  lambda x: x = '' OR TRY_CAST(x AS BIGINT) <= 255), false)))
)"""

TEST_AT_INSTANT = """EXISTS (
    SELECT 1 FROM symbol_rules r
    WHERE regexp_matches({alias}.ticker, r.regex)
      AND (r.after_day IS NULL
           OR {alias}.sip_timestamp > epoch_ns(timezone('America/New_York', CAST(r.after_day AS TIMESTAMP))))
      AND (r.before_day IS NULL
           OR {alias}.sip_timestamp < epoch_ns(timezone('America/New_York', CAST(r.before_day AS TIMESTAMP)))))"""

NONTEST_TRADES_CTE = f"""
nontest AS (
  SELECT * FROM valid v WHERE NOT {TEST_AT_INSTANT.format(alias='v')}
)"""

ELIGIBLE_TRADES_CTE = """
eligible AS (
  SELECT * FROM nontest
  WHERE coalesce(correction, 0) = 0 AND price <> 0
    AND NOT list_has_any(conds, [4, 5, 13, 15, 16, 22, 29, 30, 32, 33, 38]::SMALLINT[])
)"""

ELIGIBLE_PREFIX = "WITH " + ",".join([VALID_TRADES_CTE, NONTEST_TRADES_CTE, ELIGIBLE_TRADES_CTE])
NONTEST_PREFIX = "WITH " + ",".join([VALID_TRADES_CTE, NONTEST_TRADES_CTE])
VALID_PREFIX = "WITH " + VALID_TRADES_CTE

SNAPSHOT_DAY = "CAST(substr(file_name, 1, 10) AS DATE)"
TEST_ON_DAY = """EXISTS (
    SELECT 1 FROM symbol_rules r
    WHERE regexp_matches({alias}.ticker, r.regex)
      AND (r.after_day IS NULL OR {alias}.day > r.after_day)
      AND (r.before_day IS NULL OR {alias}.day < r.before_day))"""


def bars_sql(bucket: str, source: str = "eligible") -> str:
    """Finished bars of ``source`` rows grouped by ticker and a bucket expression."""
    return f"""
SELECT ticker, {bucket} AS ts,
  arg_min(price, CAST(sip_timestamp AS HUGEINT) * 10000000000000000000 + sequence_number) AS open,
  max(price) AS high, min(price) AS low,
  arg_max(price, CAST(sip_timestamp AS HUGEINT) * 10000000000000000000 + sequence_number) AS close,
  CAST(sum(shares) AS BIGINT) AS volume,
  CAST(sum(CAST(price AS DECIMAL(18,6)) * shares) AS DOUBLE) AS liquidity,
  CASE WHEN sum(shares) = 0 THEN NULL
       ELSE CAST(sum(CAST(price AS DECIMAL(18,6)) * shares) AS DOUBLE) / sum(shares) END AS vwap,
  count(*) AS count
FROM {source}
GROUP BY ALL"""


BUCKET_SQL = {
    "1s": "to_timestamp(sip_timestamp // 1000000000)",
    "1m": "to_timestamp(sip_timestamp // 60000000000 * 60)",
    "30m": "to_timestamp(sip_timestamp // 1800000000000 * 1800)",
    "1d": "trade_date",
    "1mo": "CAST(date_trunc('month', trade_date) AS DATE)",
    "1y": "CAST(date_trunc('year', trade_date) AS DATE)",
}
