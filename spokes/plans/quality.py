"""Data checks over the modelled tables.

A check returns its offending rows or values and passes when there are none;
NULL passes every check except not-null.  Row-level checks of one table (not
null and predicates) are fused into a single aggregate pass over it, and the
results of all checks are small (one row per check or per offending value).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.operators.joins import small_side

MATCH_RATE_FLOOR = 0.95
MESSAGE_LIMIT = 200


@dataclass(frozen=True)
class RowCheck:
    """A check counted row by row: a NULL test, or a predicate that must not be false."""

    kind: str  # 'not_null' or 'expression'
    model: str
    name: str  # the column for not-null, the check name for expressions
    predicate: str | None = None
    severity: str = "error"

    @property
    def test_name(self) -> str:
        return f"{self.kind}:{self.model}:{self.name}"

    def failing(self):
        if self.kind == "not_null":
            return F.col(self.name).isNull()
        return ~F.coalesce(F.expr(self.predicate), F.lit(True))


# The configured not-null checks: (model, column, severity).
NOT_NULL_CHECKS = [
    RowCheck("not_null", "stage_trips", "ride_id"),
    RowCheck("not_null", "stage_trips", "started_at"),
    RowCheck("not_null", "stage_trips", "ended_at"),
    RowCheck("not_null", "stage_station_status", "station_id"),
    RowCheck("not_null", "stage_station_status", "observed_at_utc"),
    RowCheck("not_null", "dim_date", "date_key"),
    RowCheck("not_null", "dim_date", "date_day"),
    RowCheck("not_null", "dim_station", "station_key"),
    RowCheck("not_null", "dim_station", "station_id"),
    RowCheck("not_null", "dim_station", "short_name"),
    RowCheck("not_null", "dim_time", "time_key"),
    RowCheck("not_null", "dim_member_type", "member_type"),
    RowCheck("not_null", "dim_rideable_type", "rideable_type"),
    RowCheck("not_null", "fct_trip", "ride_id"),
    RowCheck("not_null", "fct_station_status", "station_id"),
    RowCheck("not_null", "fct_station_status", "observed_at_utc"),
    RowCheck("not_null", "health_mart", "invocation_id", severity="warn"),
]

# The configured predicate checks: (name, model, predicate that must hold, severity).
EXPRESSION_CHECKS = [
    RowCheck("expression", "stage_trips", "trips_end_after_start", "ended_at > started_at"),
    RowCheck("expression", "stage_station_status", "bikes_nonnegative", "num_bikes_available >= 0"),
    RowCheck("expression", "fct_trip", "trip_duration_range", "trip_duration_sec BETWEEN 60 AND 86400", "warn"),
    RowCheck("expression", "fct_station_status", "lag_nonnegative", "ingestion_lag_minutes >= 0"),
    RowCheck("expression", "health_mart", "error_rate_nonnegative", "test_error_rate >= 0"),
]

# The configured uniqueness checks: (model, column).
UNIQUE_CHECKS = [
    ("stage_trips", "ride_id"),
    ("dim_date", "date_key"),
    ("dim_date", "date_day"),
    ("dim_station", "station_key"),
    ("dim_time", "time_key"),
    ("dim_member_type", "member_type"),
    ("dim_rideable_type", "rideable_type"),
    ("fct_trip", "ride_id"),
]

# Accepted values of the trip enums (exact text).
ACCEPTED_VALUES = [
    ("stage_trips", "rideable_type", ["classic_bike", "electric_bike"]),
    ("stage_trips", "member_casual", ["member", "casual"]),
]

# Foreign keys: (child model, column, parent model, parent column).
RELATIONSHIP_CHECKS = [
    ("fct_trip", "start_station_key", "dim_station", "station_key"),
    ("fct_trip", "end_station_key", "dim_station", "station_key"),
]

# Checks that gate the gold build: the silver ones.
SILVER_MODELS = ("stage_trips", "stage_station_status")


def status_of(failures, severity):
    """'pass' without failures, else 'warn' for warn severity and 'fail' otherwise."""
    return F.when(failures == 0, "pass").when(severity == "warn", "warn").otherwise("fail")


def row_check_counts(models: Mapping[str, DataFrame], checks: list[RowCheck]) -> DataFrame:
    """Failure counts of row-level checks, one aggregate pass per model.

    Columns: test_name, kind, model, name, severity, failures.
    """
    parts = []
    for model in dict.fromkeys(c.model for c in checks):
        mine = [c for c in checks if c.model == model]
        counts = models[model].agg(*[F.count_if(c.failing()).alias(f"c{i}") for i, c in enumerate(mine)])
        rows = F.array(
            *[
                F.struct(
                    F.lit(c.test_name).alias("test_name"),
                    F.lit(c.kind).alias("kind"),
                    F.lit(c.model).alias("model"),
                    F.lit(c.name).alias("name"),
                    F.lit(c.severity).alias("severity"),
                    F.col(f"c{i}").cast("bigint").alias("failures"),
                )
                for i, c in enumerate(mine)
            ]
        )
        parts.append(counts.select(F.inline(rows)))
    return reduce(DataFrame.unionByName, parts)


def not_null_report(models: Mapping[str, DataFrame]) -> DataFrame:
    counts = row_check_counts(models, NOT_NULL_CHECKS)
    return counts.select(
        "model", F.col("name").alias("column_name"), "failures", status_of(F.col("failures"), F.col("severity")).alias("status")
    )


def expression_report(models: Mapping[str, DataFrame]) -> DataFrame:
    counts = row_check_counts(models, EXPRESSION_CHECKS)
    return counts.select(
        F.col("name").alias("check_name"), "model", "failures", status_of(F.col("failures"), F.col("severity")).alias("status")
    )


def duplicate_values(models: Mapping[str, DataFrame]) -> DataFrame:
    """Non-NULL values occurring more than once: model, column_name, value, occurrences."""
    parts = [
        models[model]
        .filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(
            F.lit(model).alias("model"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"),
            "occurrences",
        )
        for model, column in UNIQUE_CHECKS
    ]
    return reduce(DataFrame.unionByName, parts)


def accepted_value_violations(staged_trips: DataFrame) -> DataFrame:
    """Distinct non-NULL enum values outside their lists, with their trip counts; one pass."""
    stacked = staged_trips.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(column).alias("column_name"),
                        F.col(column).alias("value"),
                        (F.col(column).isNotNull() & ~F.col(column).isin(*allowed)).alias("bad"),
                    )
                    for _, column, allowed in ACCEPTED_VALUES
                ]
            )
        )
    )
    return stacked.filter("bad").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def orphan_station_keys(fct_trip: DataFrame, dim_station: DataFrame, station_rows: int | None = None) -> DataFrame:
    """Trip-fact rows whose non-NULL station key is not any version's key."""
    keys = small_side(dim_station.select(F.col("station_key").alias("_key")).distinct(), station_rows)
    parts = [
        fct_trip.filter(F.col(column).isNotNull())
        .join(keys, F.col(column) == F.col("_key"), "left_anti")
        .select(F.lit(column).alias("column_name"), "ride_id", F.col(column).alias("station_key"))
        for _, column, _, _ in RELATIONSHIP_CHECKS
    ]
    return reduce(DataFrame.unionByName, parts)


def several_current_versions(dim_station: DataFrame) -> DataFrame:
    """Stations with more than one current version."""
    return (
        dim_station.filter("is_current")
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("current_versions"))
        .filter(F.col("current_versions") > 1)
    )


def over_capacity(fct_status: DataFrame, dim_station: DataFrame, station_rows: int | None = None) -> DataFrame:
    """Observations with negative bikes or more bikes than their station version's capacity.

    Inner join on the key, so observations without a station key escape.
    """
    caps = small_side(dim_station.select(F.col("station_key").alias("_key"), "capacity"), station_rows)
    bikes = F.col("num_bikes_available")
    return (
        fct_status.join(caps, F.col("station_key") == F.col("_key"))
        .filter((bikes < 0) | (bikes > F.col("capacity")))
        .select("station_id", "observed_at_utc", "num_bikes_available", "capacity")
    )


def trip_codes(staged_trips: DataFrame) -> DataFrame:
    """Distinct non-NULL, non-empty start and end codes, pooled."""
    codes = staged_trips.select(F.explode(F.array("start_station_id", "end_station_id")).alias("code"))
    return codes.filter(F.col("code").isNotNull() & (F.col("code") != "")).distinct()


def xref_match_rate(staged_trips: DataFrame, dim_station: DataFrame, station_rows: int | None = None) -> DataFrame:
    """Share of distinct trip codes matching a current short name; fails below 0.95."""
    current = small_side(
        dim_station.filter("is_current").select(F.col("short_name").alias("_code")).distinct(), station_rows
    )
    codes = trip_codes(staged_trips).join(
        current.withColumn("_hit", F.lit(True)), F.col("code") == F.col("_code"), "left"
    )
    totals = codes.agg(F.count(F.lit(1)).alias("codes"), F.count_if(F.col("_hit").isNotNull()).alias("matched"))
    rate = F.try_divide(F.col("matched").cast("double"), F.col("codes").cast("double"))
    return totals.select(
        "codes",
        "matched",
        rate.alias("rate"),
        F.when(rate < MATCH_RATE_FLOOR, "fail").otherwise("pass").alias("status"),
    )


def _counted(df: DataFrame, test_name: str, severity: str = "error") -> DataFrame:
    """One outcome row whose failure count is the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(test_name).alias("test_name"), F.lit(severity).alias("severity"), "failures"
    )


def check_outcomes(models: Mapping[str, DataFrame], station_rows: int | None = None, silver: bool = True) -> DataFrame:
    """All 37 checks as one small table: test_name, severity, failures.

    Without ``silver``, the ten of ``silver_outcomes`` are left out, for callers that have run them.

    Failures count rows for not-null, relationship, predicate and the two list
    checks, offending values for uniqueness and accepted values, and 1 or 0
    for the match rate.
    """
    one = _counted

    def wanted(model: str) -> bool:
        return silver or model not in SILVER_MODELS

    row_checks = [c for c in NOT_NULL_CHECKS + EXPRESSION_CHECKS if wanted(c.model)]
    rows = row_check_counts(models, row_checks).select("test_name", "severity", "failures")
    dup = duplicate_values(models)
    uniq = [
        one(dup.filter((F.col("model") == m) & (F.col("column_name") == c)), f"unique:{m}:{c}")
        for m, c in UNIQUE_CHECKS
        if wanted(m)
    ]
    acc = []
    if silver:
        bad = accepted_value_violations(models["stage_trips"])
        acc = [one(bad.filter(F.col("column_name") == c), f"accepted_values:{m}:{c}") for m, c, _ in ACCEPTED_VALUES]
    orphans = orphan_station_keys(models["fct_trip"], models["dim_station"], station_rows)
    rel = [one(orphans.filter(F.col("column_name") == c), f"relationships:{m}:{c}") for m, c, _, _ in RELATIONSHIP_CHECKS]
    several = one(several_current_versions(models["dim_station"]), "one_current_version")
    capacity = one(over_capacity(models["fct_station_status"], models["dim_station"], station_rows), "within_capacity")
    rate = xref_match_rate(models["stage_trips"], models["dim_station"], station_rows).select(
        F.lit("xref_match_rate").alias("test_name"),
        F.lit("error").alias("severity"),
        F.when(F.col("status") == "fail", 1).otherwise(0).cast("bigint").alias("failures"),
    )
    return reduce(DataFrame.unionByName, [rows, *uniq, *acc, *rel, several, capacity, rate])


def outcome_rows(outcomes: DataFrame) -> DataFrame:
    """Status and message for each check outcome."""
    failures = F.col("failures")
    message = F.when(failures == 0, F.lit("")).otherwise(
        F.substring(F.format_string("%d offending rows found; severity %s", failures, F.col("severity")), 1, MESSAGE_LIMIT)
    )
    return outcomes.select(
        "test_name", status_of(failures, F.col("severity")).alias("status"), "failures", message.alias("message")
    )


def silver_outcomes(models: Mapping[str, DataFrame]) -> DataFrame:
    """Status and message of each of the ten silver checks."""
    silver_rows = [c for c in NOT_NULL_CHECKS + EXPRESSION_CHECKS if c.model in SILVER_MODELS]
    rows = row_check_counts(models, silver_rows).select("test_name", "severity", "failures")
    trips = models["stage_trips"]
    dup = trips.filter(F.col("ride_id").isNotNull()).groupBy("ride_id").count().filter(F.col("count") > 1)
    uniq = _counted(dup, "unique:stage_trips:ride_id")
    bad = accepted_value_violations(trips)
    acc = [_counted(bad.filter(F.col("column_name") == c), f"accepted_values:{m}:{c}") for m, c, _ in ACCEPTED_VALUES]
    return outcome_rows(reduce(DataFrame.unionByName, [rows, uniq, *acc]))


def silver_gate(models: Mapping[str, DataFrame]) -> DataFrame:
    """The gate over the ten silver checks: open when none fails; warnings do not block."""
    return gate_over(silver_outcomes(models))


def gate_over(outcomes: DataFrame) -> DataFrame:
    """The gate row over outcomes of silver checks."""
    summary = outcomes.agg(
        F.count(F.lit(1)).alias("silver_checks"),
        F.count_if(F.col("status").isin("fail", "error")).alias("failed"),
        F.count_if(F.col("status") == "warn").alias("warned"),
    )
    return summary.withColumn("gate", F.when(F.col("failed") == 0, "open").otherwise("closed"))


# Reference SQL (DuckDB, raw tables as views) for the accepted-values check; it stages trips first.
ACCEPTED_VALUES_SQL = """
WITH staged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ride_id
      ORDER BY _ingested_at DESC, _batch_id DESC NULLS LAST, rideable_type DESC NULLS LAST,
        started_at DESC NULLS LAST, ended_at DESC NULLS LAST, start_station_name DESC NULLS LAST,
        start_station_id DESC NULLS LAST, end_station_name DESC NULLS LAST, end_station_id DESC NULLS LAST,
        start_lat DESC NULLS LAST, start_lng DESC NULLS LAST, end_lat DESC NULLS LAST, end_lng DESC NULLS LAST,
        member_casual DESC NULLS LAST, _source_file DESC NULLS LAST) AS rn
    FROM trip_rows) WHERE rn = 1
)
SELECT 'rideable_type' AS column_name, rideable_type AS value, count(*) AS row_count FROM staged
WHERE rideable_type IS NOT NULL AND rideable_type NOT IN ('classic_bike', 'electric_bike') GROUP BY rideable_type
UNION ALL
SELECT 'member_casual', member_casual, count(*) FROM staged
WHERE member_casual IS NOT NULL AND member_casual NOT IN ('member', 'casual') GROUP BY member_casual
"""
