"""Write-audit-publish (WAP) ingestion of forms with user-defined aggregate column rules.

Each load is staged in its own directory, and its metrics are observed during the write to avoid a
second scan. The audit results are saved next to the data, and a metadata file with the outcome is
written last. Readers rely on that file, so they never see an unaudited or rejected load.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat_ws, count, expr, inline, lit, struct

from formcheck.functions.names import named
from formcheck.operators.digests import row_hashes
from formcheck.session import run_concurrently
from formcheck.sources.folders import (
    CSV_OPTIONS,
    CSV_READ_OPTIONS,
    encode_name,
    matching_paths,
    new_run_folder,
    read_metadata,
    write_metadata,
)
from formcheck.sources.tables import read_table


class ColumnRule(NamedTuple):
    """A load-level data quality rule in Spark SQL. A null measure or condition is a violation."""

    name: str
    measure: str  # An aggregate expression, such as "count(vin) / count(*)".
    condition: str  # A predicate on the measure, such as "observed >= 0.9".
    severity: str = (
        "fail"  # Status reported on violation. A 'warning' does not block publishing.
    )


def _sum_in_hundredths(*columns: str) -> str:
    sums = [f"coalesce(sum(cast({name} AS DECIMAL(28, 2))), 0)" for name in columns]
    return f"cast(100 * ({' + '.join(sums)}) AS DOUBLE)"


_TOTAL_HUNDREDTHS = _sum_in_hundredths("total_facilities")
_COMPONENT_HUNDREDTHS = _sum_in_hundredths(
    "under_200_vehicles",
    "from_200_to_300_vehicles",
    "over_300_vehicles",
    "heavy_maintenance_facilities",
)
# Data quality rules for each yearly load of the A-10 form.
FACILITY_RULES = (
    ColumnRule(
        "sum_is_whole", f"{_TOTAL_HUNDREDTHS} / 100", "observed % 1 = 0", "warning"
    ),
    ColumnRule("none_negative", "min(total_facilities)", "observed >= 0"),
    ColumnRule(
        "parts_match_total",
        f"try_divide({_COMPONENT_HUNDREDTHS}, {_TOTAL_HUNDREDTHS})",
        "observed BETWEEN 0.95 AND 1.05",
    ),
    ColumnRule(
        "agency_filled", "try_divide(count(agency), count(*))", "observed >= 0.98"
    ),
)
AUDIT_RESULT_TYPES = {
    "rule_name": "string",
    "observed": "double",
    "check_status": "string",
    "n_rows": "bigint",
    "measure": "string",
    "condition": "string",
    "observed_text": "string",
}


def audit_and_publish_loads(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    table: str = "a10_facilities",
    load_column: str = "report_year",
    rules: Sequence[ColumnRule] = FACILITY_RULES,
    rules_path: str | None = None,
    max_loads: int = 100,
) -> DataFrame:
    """Split a table into loads, audit each against the rules, and publish those that pass.

    Each distinct value of ``load_column`` is one load, and exceeding ``max_loads`` raises an error.
    Rules can also be read from a CSV file at ``rules_path``, with the columns name, measure,
    condition and severity. Returns each load's audit results and current published row count.
    """
    warehouse_dir = warehouse_dir or new_run_folder(spark, "warehouse")
    table_dir = f"{warehouse_dir}/audited/{table}"
    if rules_path:
        reader = spark.read.schema(
            ", ".join(f"{name} string" for name in ColumnRule._fields)
        )
        rules_df = reader.options(**CSV_READ_OPTIONS, enforceSchema=False).csv(
            rules_path
        )
        rules = [ColumnRule(*rule) for rule in rules_df.collect()]

    df = read_table(spark, data_dir, table)
    key = named(load_column)
    key_type = df.schema[load_column].dataType
    loads = [
        load for (load,) in df.select(key.cast("string")).distinct().take(max_loads + 1)
    ]
    if len(loads) > max_loads:
        raise ValueError(
            f"{load_column} has over {max_loads} values, so nothing was loaded."
        )

    def process_load(load: str | None) -> DataFrame:
        value = lit(load).cast(key_type)
        results = audit_load(df.filter(key.eqNullSafe(value)), rules, table_dir, load)
        published = read_published_rows(spark, table_dir, [load])
        n_published = lit(published.count()).cast("bigint").alias("n_published")
        return results.select(
            value.alias(load_column), *results.columns[:4], n_published
        )

    if not loads:
        fields = [*AUDIT_RESULT_TYPES.items()][:4] + [("n_published", "bigint")]
        return df.select(
            key, *[lit(None).cast(dtype).alias(name) for name, dtype in fields]
        )
    return reduce(DataFrame.union, run_concurrently(spark, process_load, loads))


def audit_load(
    df: DataFrame, rules: Sequence[ColumnRule], table_dir: str, load: str | None
) -> DataFrame:
    """Write and audit a single load of any table, and return one result row per rule.

    If no rule fails, the rows are published unchanged, replacing any earlier ``load`` of the same
    name. Reloading the currently published rows leaves the published table untouched, as does a
    failed load, which is quarantined for ``read_rejected_rows``.
    """
    spark = df.sparkSession
    if not rules or len({rule.name for rule in rules}) < len(rules):
        raise ValueError("Give at least one rule, and each rule its own name.")
    if any(rule.severity not in ("fail", "warning") for rule in rules):
        raise ValueError("A rule's severity is either 'fail' or 'warning'.")

    # observe() does not support distinct aggregates, so only those rules rescan the written data.
    observed_aggs, post_write_aggs = [], []
    for i, rule in enumerate(rules):
        rule_expr = _rule_result_expr(rule).alias(f"rule_{i}")
        (observed_aggs if _is_observable(df, rule_expr) else post_write_aggs).append(
            rule_expr
        )
    hash_sums = [
        F.sum(row_hash.cast("decimal(38)")) for row_hash in row_hashes(df.columns)
    ]
    fingerprint = concat_ws(" ", lit(df.schema.simpleString()), *hash_sums).alias(
        "identity"
    )

    attempts = _list_attempts(spark, table_dir, [load])
    attempt_no = max((attempt.number for attempt in attempts), default=0) + 1
    attempt_dir = f"{table_dir}/{_folder_name(load)}/attempt={attempt_no}"
    observation = Observation()
    observed_df = df.observe(
        observation, count("*").alias("n_rows"), fingerprint, *observed_aggs
    )
    observed_df.write.parquet(f"{attempt_dir}/rows")
    metrics = observation.get
    if post_write_aggs:
        metrics |= (
            spark.read.parquet(f"{attempt_dir}/rows")
            .agg(*post_write_aggs)
            .first()
            .asDict()
        )

    structs, violations = [], {}
    for i, rule in enumerate(rules):
        text, condition_met = metrics[f"rule_{i}"]
        status = "pass" if condition_met and text is not None else rule.severity
        violations |= {} if status == "pass" else {rule.name: status}
        values = (
            rule.name,
            text,
            status,
            metrics["n_rows"],
            rule.measure,
            rule.condition,
            text,
        )
        fields = zip(values, AUDIT_RESULT_TYPES.items())
        structs.append(
            struct(*[lit(v).try_cast(t).alias(name) for v, (name, t) in fields])
        )
    results = spark.range(1, numPartitions=1).select(inline(array(*structs)))
    results.write.options(**CSV_OPTIONS).csv(f"{attempt_dir}/verdicts")

    if "fail" in violations.values():
        outcome = "rejected"
    elif [
        attempt.note["identity"] for attempt in _latest_published_attempts(attempts)
    ] == [metrics["identity"]]:
        outcome = "repeated"
    else:
        outcome = "published"
    metadata = {
        "outcome": outcome,
        "identity": metrics["identity"],
        "broken_rules": list(violations),
    }
    write_metadata(spark, f"{attempt_dir}/outcome.json", metadata)
    return results


def read_published_rows(
    spark: SparkSession, table_dir: str, loads: Sequence[str | None] | None = None
) -> DataFrame:
    """Read the published table, optionally restricted to the given loads.

    Returns an empty DataFrame with no columns if nothing is published.
    """
    attempts = _latest_published_attempts(_list_attempts(spark, table_dir, loads))
    paths = [f"{attempt.folder}/rows" for attempt in attempts]
    return (
        spark.read.parquet(*paths, mergeSchema=True)
        if paths
        else spark.range(0).drop("id")
    )


def read_rejected_rows(
    spark: SparkSession, table_dir: str
) -> list[tuple[DataFrame, list[str]]]:
    """Return the rows and violated rule names for each rejected load attempt."""
    return [
        (spark.read.parquet(f"{attempt.folder}/rows"), attempt.note["broken_rules"])
        for attempt in _list_attempts(spark, table_dir)
        if attempt.note.get("outcome") == "rejected"
    ]


class _LoadAttempt(NamedTuple):
    load_dir: str
    number: int
    folder: str
    note: dict  # Contents of outcome.json. Empty if the attempt stopped before the audit finished.


def _list_attempts(
    spark: SparkSession, table_dir: str, loads: Sequence[str | None] | None = None
) -> list[_LoadAttempt]:
    attempts = []
    for name in ["*"] if loads is None else map(_folder_name, loads):
        for attempt_dir in matching_paths(spark, f"{table_dir}/{name}/attempt=*"):
            load_dir, _, attempt_no = attempt_dir.rpartition("/attempt=")
            metadata = read_metadata(spark, f"{attempt_dir}/outcome.json") or {}
            attempts.append(
                _LoadAttempt(load_dir, int(attempt_no), attempt_dir, metadata)
            )
    return sorted(attempts)


def _latest_published_attempts(attempts: list[_LoadAttempt]) -> list[_LoadAttempt]:
    """Return the latest published attempt for each load."""
    return list(
        {
            a.load_dir: a for a in attempts if a.note.get("outcome") == "published"
        }.values()
    )


def _folder_name(load: str | None) -> str:
    return "unnamed" if load is None else f"load={encode_name(load)}"


def _rule_result_expr(rule: ColumnRule) -> Column:
    """Build an aggregate struct of the rule's measure (as a string) and its condition result."""
    condition_met = expr(f"exists(array({rule.measure}), observed -> {rule.condition})")
    return struct(expr(rule.measure).cast("string"), condition_met)


def _is_observable(df: DataFrame, aggregate: Column) -> bool:
    try:
        df.observe("trial", aggregate)
    except AnalysisException as error:
        if not error.getCondition().startswith(
            "INVALID_OBSERVED_METRICS.AGGREGATE_EXPRESSION"
        ):
            raise
        return False
    return True
