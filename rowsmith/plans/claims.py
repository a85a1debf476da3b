"""Insurance claim history: current versions, lags, codes and provider totals.

Each claims row is one version of a claim; ``(claim_id, updated_at)``
identifies a row.  The current version is chosen with ``max_by`` in one
aggregation per claim, which combines partially before the shuffle, instead
of a window that sorts every claim's versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.functions.dates import days_between
from rowsmith.operators.joins import join_null_safe
from rowsmith.operators.running import add_running
from rowsmith.session import materialize
from rowsmith.sources.tables import read_table

CLAIM_COLUMNS = [
    "claim_id",
    "policy_no",
    "claim_type",
    "status",
    "claim_amount",
    "paid_amount",
    "service_date",
    "submitted_at",
    "updated_at",
    "provider",
    "diagnosis_codes",
    "notes",
    "is_reopened",
]

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def latest_versions(
    claims: DataFrame, with_count: bool = False, columns: Sequence[str] = tuple(CLAIM_COLUMNS)
) -> DataFrame:
    """One row per claim: ``columns`` of its version with the greatest ``updated_at``."""
    aggs = [F.max_by(F.struct(*columns), F.col("updated_at")).alias("_row")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_versions"))
    latest = claims.groupBy("claim_id").agg(*aggs)
    cols = [F.col(f"_row.{c}").alias(c) for c in columns]
    return latest.select(*cols, *(["n_versions"] if with_count else []))


def claims_latest_version_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every claim and how many versions it has."""
    return latest_versions(read_table(spark, tables_dir, "claims"), with_count=True)


def claim_lag_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per claim version: signed days from service date to the UTC submission date."""
    claims = read_table(spark, tables_dir, "claims")
    submitted = utc_date(F.col("submitted_at"))
    return claims.select(
        "claim_id",
        "updated_at",
        "service_date",
        submitted.alias("submitted_date"),
        days_between(F.col("service_date"), submitted).alias("lag_days"),
    )


def claim_diagnosis_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per diagnosis code of each claim's current version, with position."""
    latest = latest_versions(read_table(spark, tables_dir, "claims"), columns=["claim_id", "diagnosis_codes"])
    return latest.select("claim_id", F.posexplode("diagnosis_codes").alias("_p", "code")).select(
        "claim_id", (F.col("_p") + 1).cast("int").alias("position"), "code"
    )


def provider_claim_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider: current claims and their exact claimed and paid totals."""
    claims = read_table(spark, tables_dir, "claims").withColumn("provider_id", F.col("provider.provider_id"))
    latest = latest_versions(claims, columns=["provider_id", "claim_amount", "paid_amount"])
    return latest.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("claim_amount").cast("decimal(22,2)").alias("claimed"),
        F.sum("paid_amount").cast("decimal(22,2)").alias("paid"),
    )


MICROS_PER_DAY_D = float(MICROS_PER_DAY)


def with_next_update(versions: DataFrame) -> DataFrame:
    """Add ``next_update``: when the claim's next later version came, null for its latest one.

    Versions are windowed per (claim, UTC day of update) and a small
    per-(claim, day) summary carries the next day's first update across day
    boundaries, so a claim with a very long history is never sorted in one task.
    """
    v = versions.withColumn("_day", utc_date(F.col("updated_at")))
    part = ["claim_id", "_day"]
    v = v.withColumn("_next_in_day", F.lead("updated_at").over(Window.partitionBy(*part).orderBy("updated_at")))
    days = v.groupBy(*part).agg(F.min("updated_at").alias("_first"))
    days = days.select(
        *part, F.lead("_first").over(Window.partitionBy("claim_id").orderBy("_day")).alias("_next_day_first")
    )
    return join_null_safe(v, days, part, "left").select(
        *versions.columns, F.coalesce("_next_in_day", "_next_day_first").alias("next_update")
    )


def with_validity(versions: DataFrame) -> DataFrame:
    """Add when each claim version became valid, when the next one replaced it, and whether none has yet."""
    return with_next_update(versions).select(
        *versions.columns,
        F.col("updated_at").alias("valid_from"),
        F.col("next_update").alias("valid_to"),
        F.col("next_update").isNull().alias("is_current"),
    )


def status_durations(claims: DataFrame) -> DataFrame:
    """Per claim and status: how many versions held that status before being
    superseded, and the days (fractional) until the next version.

    Each version's status lasts from its ``updated_at`` to the next version's;
    the latest version is still open and is not counted.  Durations are
    summed as exact microseconds and divided once.
    """
    rows, nxt = with_next_update(claims.select("claim_id", "status", "updated_at")), F.col("next_update")
    spans = rows.where(nxt.isNotNull()).select(
        "claim_id", "status", (F.unix_micros(nxt) - F.unix_micros(F.col("updated_at"))).alias("_us")
    )
    per_status = spans.groupBy("claim_id", "status").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("_us").alias("_us")
    )
    return per_status.select(
        "claim_id", "status", "versions", (F.col("_us") / F.lit(MICROS_PER_DAY_D)).alias("days_in_status")
    )


def claim_status_durations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time every claim spent in each status over its whole version history."""
    return status_durations(read_table(spark, tables_dir, "claims"))


OPEN_STATUSES = ("SUBMITTED", "IN_REVIEW", "REOPENED")


def provider_peak_open_claims(claims: DataFrame, open_statuses: Sequence[str] = OPEN_STATUSES) -> DataFrame:
    """Per provider, the most of its claims that were open at once, since when, and how many still are.

    A claim is open while its valid version has one of ``open_statuses``, and counts for that version's provider.
    Each such version opens one claim and closes it when the next version comes; what opens and closes at the same
    moment cancels out.  Claims without a provider or its id count together.  The sweep over these moments runs month by
    month and carries the open claims over, so that a provider with a large share of all claims is spread over tasks.
    """
    versions = with_next_update(claims.select("claim_id", "status", "updated_at", F.col("provider.provider_id").alias("id")))
    change = F.struct(F.col("updated_at").alias("at"), F.lit(1).alias("change"))
    end = F.struct(F.col("next_update").alias("at"), F.lit(-1).alias("change"))
    moments = (
        versions.where(F.col("status").isin(*open_statuses))
        .select(F.col("id").isNotNull().alias("known"), F.coalesce("id", F.lit(0)).alias("id"), F.inline(F.array(change, end)))
        .where(F.col("at").isNotNull())
        .groupBy("known", "id", "at")
        .agg(F.sum("change").alias("change"))
        .withColumn("month", F.trunc(utc_date(F.col("at")), "month"))
    )
    moments = materialize(moments, "open-claim-changes")
    swept = add_running(moments, ["known", "id"], "month", [F.col("at")], {"open": ("sum", F.col("change"))})
    peak = F.max(F.struct(F.col("open"), (-F.unix_micros("at")).alias("before")))
    return swept.groupBy("known", "id").agg(peak.alias("peak"), F.sum("change").alias("open_now")).select(
        F.when(F.col("known"), F.col("id")).alias("provider_id"),
        F.col("peak.open").alias("peak_open"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_since"),
        "open_now",
    )


def provider_peak_open_claims_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every provider's heaviest backlog of open claims."""
    return provider_peak_open_claims(read_table(spark, tables_dir, "claims"))


# --------------------------------------------------------------------------
# Expected results as DuckDB SQL, used by the tests
# --------------------------------------------------------------------------

_LATEST_SQL = """
latest AS (
  SELECT * EXCLUDE (rn, n_versions), n_versions FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY updated_at DESC) AS rn,
           count(*) OVER (PARTITION BY claim_id) AS n_versions
    FROM claims
  ) WHERE rn = 1
)
"""

CLAIMS_LATEST_VERSION_SQL = "WITH " + _LATEST_SQL + "SELECT * FROM latest"

CLAIM_LAG_DAYS_SQL = """
SELECT claim_id, updated_at, service_date, CAST(timezone('UTC', submitted_at) AS DATE) AS submitted_date,
       CAST(date_diff('day', service_date, CAST(timezone('UTC', submitted_at) AS DATE)) AS INTEGER) AS lag_days
FROM claims
"""

CLAIM_DIAGNOSIS_CODES_SQL = (
    "WITH "
    + _LATEST_SQL
    + """
SELECT claim_id, CAST(generate_subscripts(diagnosis_codes, 1) AS INTEGER) AS position, unnest(diagnosis_codes) AS code
FROM latest WHERE diagnosis_codes IS NOT NULL AND len(diagnosis_codes) > 0
"""
)

PROVIDER_CLAIM_TOTALS_SQL = (
    "WITH "
    + _LATEST_SQL
    + """
SELECT provider.provider_id AS provider_id, count(*) AS claims,
       CAST(sum(claim_amount) AS DECIMAL(22,2)) AS claimed, CAST(sum(paid_amount) AS DECIMAL(22,2)) AS paid
FROM latest GROUP BY 1
"""
)

CLAIM_STATUS_DURATIONS_SQL = """
WITH v AS (
  SELECT claim_id, status, updated_at, lead(updated_at) OVER (PARTITION BY claim_id ORDER BY updated_at) AS nxt
  FROM claims
)
SELECT claim_id, status, count(*) AS versions,
       sum(epoch_us(nxt) - epoch_us(updated_at)) / 86400000000.0 AS days_in_status
FROM v WHERE nxt IS NOT NULL GROUP BY claim_id, status
"""

CLAIMS_VALIDITY_HISTORY_SQL = """
SELECT *, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current
FROM claims WINDOW w AS (PARTITION BY claim_id ORDER BY updated_at)
"""

PROVIDER_PEAK_OPEN_CLAIMS_SQL = """
WITH v AS (
  SELECT *, provider.provider_id AS provider_id, lead(updated_at) OVER (PARTITION BY claim_id ORDER BY updated_at) AS nxt
  FROM claims
),
opened AS (SELECT provider_id, updated_at, nxt FROM v WHERE status IN ('SUBMITTED', 'IN_REVIEW', 'REOPENED')),
counted AS (
  SELECT m.provider_id, m.updated_at AS moment,
         (SELECT count(*) FROM opened o WHERE o.provider_id IS NOT DISTINCT FROM m.provider_id
            AND o.updated_at <= m.updated_at AND (o.nxt IS NULL OR o.nxt > m.updated_at)) AS n
  FROM (SELECT DISTINCT provider_id, updated_at FROM opened) m
),
peaks AS (SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY n DESC, moment) AS r FROM counted)
SELECT provider_id, n AS peak_open, moment AS peak_since,
       (SELECT count(*) FROM opened o WHERE o.provider_id IS NOT DISTINCT FROM p.provider_id AND o.nxt IS NULL) AS open_now
FROM peaks p WHERE r = 1
"""
