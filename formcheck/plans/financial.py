"""Validation of the financial sheet of form RR-20.

Funding is compared year over year, the totals on the Operating and Capital rows must reconcile,
and an organization that bought vehicles must report capital spending. Null amounts count as 0.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    count_if,
    format_string,
    inline,
    lit,
    rint,
    struct,
    when,
)

from formcheck.functions.arithmetic import EXACT_DECIMAL, format_number
from formcheck.sources.folders import CSV_OPTIONS, ensure_checkpoint_dir, new_run_folder
from formcheck.sources.forms import (
    CLOSED_YEAR,
    FUNDING_SOURCES,
    INVENTORY,
    OPEN_YEAR,
    RESPONSE_COLUMNS,
    SEASON_END,
)
from formcheck.sources.tables import read_table

RURAL_GRANT = "fta_formula_grants_for_rural_areas_5311"
# One-off income such as a sale, so changes to or from zero are not flagged.
OTHER_GENERATED_FUNDS = "other_directly_generated_funds"
MONITORED_FUNDS = (RURAL_GRANT, OTHER_GENERATED_FUNDS, "fare_revenues")

OPERATING_TOTALS_CHECK = "RR20F-001OA"
CAPITAL_TOTALS_CHECK = "RR20F-001C"
NEW_VEHICLES_CHECK = "RR20F-182"
# Report templates for the values each check compares, using the form's field names.
COMPARISON_TEMPLATES = {
    OPERATING_TOTALS_CHECK: (
        "Total_Annual_Revenues_Expended = $%s,Total_Annual_Expenses_by_Mode = $%s"
    ),
    CAPITAL_TOTALS_CHECK: "Total_Annual_Expenses_by_Mode = %s,by funding source = %s",
    NEW_VEHICLES_CHECK: "New fleet OOPA=%s, Total_Annual_Expenses_by_Mode = $%s",
}
# The ownership code of vehicles that a public agency owns outright.
OWNED_OUTRIGHT = "OOPA"


def financial_check_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    this_year: int = OPEN_YEAR,
    last_year: int = CLOSED_YEAR,
    run_date: date = SEASON_END,
) -> DataFrame:
    """Run the six financial checks on each latest submission and write the report.

    A check is skipped and produces no finding if its Operating or Capital row is missing. The
    number of organizations skipped for each row type is written alongside the report.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_run_folder(spark, "financial_check_report")
    financials_df = read_table(spark, data_dir, "financials")
    inventory_df = read_table(spark, data_dir, "vehicle_inventory")

    purchases_df = count_new_vehicles(inventory_df, this_year)
    results_df = financial_findings(
        financials_df, purchases_df, this_year, last_year
    ).checkpoint()
    is_skipped = col("check_status") == "skipped"
    findings_df = results_df.filter(~is_skipped)
    (
        findings_df.orderBy("organization", "check_name")
        .withColumns({name: lit(None).cast("string") for name in RESPONSE_COLUMNS})
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .csv(f"{output_dir}/financial_check_report/run_date={run_date}")
    )

    skip_counts_df = results_df.filter(is_skipped).agg(
        count_if(col("check_name") == OPERATING_TOTALS_CHECK).alias("no_operating_row"),
        count_if(col("check_name") == CAPITAL_TOTALS_CHECK).alias("no_capital_row"),
    )
    skip_counts_df.write.mode("overwrite").options(**CSV_OPTIONS).csv(
        f"{output_dir}/financial_check_skips/run_date={run_date}"
    )
    return findings_df.drop("value_checked")


def count_new_vehicles(inventory_df: DataFrame, year: int) -> DataFrame:
    """Count owned vehicles new in ``year`` per organization, as distinct rows over all uploads."""
    # A range predicate can be pushed down to the scan, unlike a filter on year(timestamp).
    start, end = (lit(f"{y:04}-01-01").cast("timestamp_ntz") for y in (year, year + 1))
    is_new = (col("in_service_date") >= start) & (col("in_service_date") < end)
    is_purchase = col("ownership_type").contains(OWNED_OUTRIGHT) & is_new
    new_df = (
        inventory_df.filter(is_purchase)
        .select(*INVENTORY.columns, "date_uploaded")
        .distinct()
    )
    new_df = new_df.select("organization", lit(1).alias("n"))
    zero_df = inventory_df.select("organization", lit(0).alias("n"))
    return (
        new_df.unionByName(zero_df)
        .groupBy("organization")
        .agg(F.sum("n").alias("new_vehicles"))
    )


def funding_totals(
    financials_df: DataFrame, fund_cols: Sequence[str], **years: int
) -> DataFrame:
    """Return whole-dollar totals per organization and fund (``column_name``), one column per year.

    Each keyword in ``years`` names an output column, which is null if that year has no rows. Only
    distinct values are summed: an amount on both the Operating and Capital rows is a duplicate.

    Each upload is aggregated first, then the latest total is selected; null dates sort earliest.
    This avoids a join that would shuffle all of a large organization's rows into one task.
    """
    year = col("fiscal_year")
    upload_keys = ["organization", "fiscal_year", "date_uploaded"]
    latest_totals = {
        name: F.max(when(year == target_year, struct("date_uploaded", "total")))[
            "total"
        ]
        for name, target_year in years.items()
    }
    return (
        financials_df.filter(year.isin(*years.values()))
        .withColumnRenamed("organization_legal_name", "organization")
        .fillna(0, list(fund_cols))
        .unpivot(upload_keys, list(fund_cols), "column_name", "value")
        .distinct()
        .groupBy(*upload_keys, "column_name")
        .agg(F.sum(col("value").cast(EXACT_DECIMAL)).alias("total"))
        .groupBy("organization", "column_name")
        .agg(
            *[
                bround(total).cast("bigint").alias(name)
                for name, total in latest_totals.items()
            ]
        )
    )


def financial_findings(
    financials_df: DataFrame, purchases_df: DataFrame, this_year: int, last_year: int
) -> DataFrame:
    """Return the result of every financial check: 'pass', 'fail', 'warning' or 'skipped'."""
    funding_df = _funding_findings(financials_df, this_year, last_year)
    totals_df = _totals_findings(
        financials_df.filter(col("fiscal_year") == this_year), purchases_df
    )
    return totals_df.unionByName(funding_df)


def _funding_findings(
    financials_df: DataFrame, this_year: int, last_year: int
) -> DataFrame:
    """Compare each monitored fund year over year for organizations that reported in both years."""
    fund = col("column_name")
    current = col("this")
    prior = col("last")
    value_checked = format_string(f"{this_year} = %d, {last_year} = %d", current, prior)
    message = when(
        (fund != OTHER_GENERATED_FUNDS) & ((current == 0) != (prior == 0)),
        format_string(
            "The amount went from or to zero (%s). Explain why.", value_checked
        ),
    ).when(
        (current != 0) & (F.abs(current) == F.abs(prior)),
        format_string(
            "The amount is unchanged (%s). Confirm that it is no copy.", value_checked
        ),
    )
    return (
        funding_totals(financials_df, MONITORED_FUNDS, this=this_year, last=last_year)
        .filter(current.isNotNull() & prior.isNotNull())
        .select(
            "organization",
            fund.alias("check_name"),
            current.cast("double").alias("value_a"),
            prior.cast("double").alias("value_b"),
            when(message.isNull(), "pass").otherwise("fail").alias("check_status"),
            value_checked.alias("value_checked"),
            coalesce(message, lit("")).alias("description"),
        )
    )


def _totals_findings(financials_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
    """Reconcile totals in a year's latest upload and check capital expenses for new vehicles."""
    # Take the minimum if there are multiple Operating or Capital rows. A missing row yields nulls.
    is_operating = col("operating_capital") == "Operating"
    is_capital = col("operating_capital") == "Capital"
    revenues = coalesce("total_annual_revenues_expended", lit(0.0))
    expenses = coalesce("total_annual_expenses_by_mode", lit(0.0))
    funding = sum(
        coalesce(name, lit(0.0)).cast(EXACT_DECIMAL) for name in FUNDING_SOURCES
    )
    amounts = struct(
        F.min(when(is_operating, revenues)).alias("operating_revenues"),
        F.min(when(is_operating, expenses)).alias("operating_expenses"),
        F.min(when(is_capital, expenses)).alias("capital_expenses"),
        F.min(when(is_capital, funding.cast("double"))).alias("capital_sources"),
    )
    latest_totals_df = (
        financials_df.groupBy(
            col("organization_legal_name").alias("organization"), "date_uploaded"
        )
        .agg(amounts.alias("amounts"))
        .groupBy("organization")
        .agg(F.max(struct("date_uploaded", "amounts")).alias("latest"))
        .select("organization", "latest.amounts.*")
        .join(purchases_df, "organization", "left")
    )
    operands_by_check = {
        OPERATING_TOTALS_CHECK: (
            rint("operating_revenues"),
            rint("operating_expenses"),
        ),
        CAPITAL_TOTALS_CHECK: (rint("capital_expenses"), rint("capital_sources")),
        NEW_VEHICLES_CHECK: (
            col("new_vehicles").cast("double"),
            col("capital_expenses"),
        ),
    }
    check_structs = [
        struct(
            lit(name).alias("check_name"), left.alias("value_a"), right.alias("value_b")
        )
        for name, (left, right) in operands_by_check.items()
    ]

    check_name = col("check_name")
    value_a = col("value_a")
    value_b = col("value_b")
    is_vehicle_check = check_name == NEW_VEHICLES_CHECK
    fmt_args = format_number(value_a, is_whole=True), format_number(
        value_b, is_whole=True
    )
    vehicle_args = fmt_args[0], format_number(value_b)
    value_checked = coalesce(
        *[
            when(check_name == name, format_string(template, *args))
            for (name, template), args in zip(
                COMPARISON_TEMPLATES.items(), (fmt_args, fmt_args, vehicle_args)
            )
        ]
    )
    message = (
        when(
            (check_name == OPERATING_TOTALS_CHECK) & (value_a != value_b),
            format_string(
                "Operating revenues expended are $%s, but expenses are $%s.", *fmt_args
            ),
        )
        .when(
            (check_name == CAPITAL_TOTALS_CHECK) & (value_a != value_b),
            format_string(
                "Capital expenses are $%s, but their sources add up to $%s.", *fmt_args
            ),
        )
        .when(
            is_vehicle_check & (value_a == 0),
            format_string(
                "%s vehicles were bought, with $%s of capital spent.", *vehicle_args
            ),
        )
        .when(
            is_vehicle_check & (value_b == 0),
            format_string(
                "Vehicles bought: %s, but capital expenses are $%s.", *vehicle_args
            ),
        )
    )
    status = (
        when(value_b.isNull(), "skipped")
        .when(is_vehicle_check & (value_a == 0), "warning")
        .when(message.isNotNull(), "fail")
        .otherwise("pass")
    )
    return (
        latest_totals_df.select("organization", inline(array(*check_structs)))
        .filter(~is_vehicle_check | value_a.isNotNull())
        .withColumns({"check_status": status, "value_checked": value_checked})
        .withColumn("description", coalesce(message, lit("")))
    )


def no_rural_grant_check(
    spark: SparkSession, data_dir: str, year: int = OPEN_YEAR
) -> DataFrame:
    """Flag organizations that report no rural formula grant funding (RR20F-070)."""
    financials_df = read_table(spark, data_dir, "financials")
    return funding_totals(financials_df, [RURAL_GRANT], grant_amount=year).select(
        "organization",
        "grant_amount",
        when(col("grant_amount") == 0, "fail").otherwise("pass").alias("check_status"),
    )


def rounded_thousand_check(
    spark: SparkSession, data_dir: str, year: int = OPEN_YEAR
) -> DataFrame:
    """Flag funding amounts that are non-zero multiples of 1,000 as likely estimates."""
    financials_df = read_table(spark, data_dir, "financials")
    is_round_thousand = (col("amount") != 0) & (col("amount") % 1000 == 0)
    return funding_totals(financials_df, MONITORED_FUNDS, amount=year).select(
        "organization",
        "column_name",
        "amount",
        when(is_round_thousand, "fail").otherwise("pass").alias("check_status"),
    )
