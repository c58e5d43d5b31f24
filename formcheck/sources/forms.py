"""Definitions of the forms that organizations submit: workbooks, worksheets and schemas."""

from dataclasses import dataclass
from datetime import date

# Default reporting season, used when a job is not given a year or date.
OPEN_YEAR = 2023
CLOSED_YEAR = 2022
SEASON_END = date(2023, 11, 30)
# Years covered by the regulator's issue exports.
ISSUE_YEARS = (2020, 2021, 2022)

# Left empty in every findings report, for staff to record the agency's response.
RESPONSE_COLUMNS = ("Agency Response", "Response Date")


@dataclass(frozen=True)
class Sheet:
    """A worksheet's name, target table and column types. The organization column must be first."""

    name: str
    table: str
    columns: dict[str, str]

    @property
    def organization_column(self) -> str:
        return next(iter(self.columns))

    @property
    def spans_years(self) -> bool:
        """Whether all fiscal years share one table, as opposed to one table per year."""
        return "fiscal_year" in self.columns and "{year}" not in self.table

    @property
    def table_schema(self) -> str:
        """The target table's DDL schema: the sheet's columns plus the upload date."""
        columns = {**self.columns, "date_uploaded": "date"}
        return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class Form:
    """A workbook's file name prefix and worksheets."""

    file_prefix: str
    sheets: tuple[Sheet, ...]

    @property
    def roster(self) -> Sheet:
        """The sheet an organization must appear in to count as having submitted the form."""
        return self.sheets[0]


# An RR-20 sheet upload supersedes earlier rows with the same key.
ANNUAL_REPORT_KEY = ["organization_legal_name", "fiscal_year"]

SERVICE_MEASURES = ("annual_vrm", "annual_vrh", "annual_upt", "sponsored_upt", "vomx")
REQUIRED_MEASURES = ("annual_vrm", "annual_vrh", "annual_upt", "vomx")
FUNDING_SOURCES = (
    "other_directly_generated_funds",
    "local_funds",
    "state_funds",
    "fta_formula_grants_for_rural_areas_5311",
    "other_federal_funds",
)

_FILER_COLUMNS = {
    "organization_legal_name": "string",
    "common_name_acronym_dba": "string",
    "fiscal_year": "bigint",
}
_FACILITY_COLUMNS = {
    **_FILER_COLUMNS,
    "mode_name": "string",
    "ownership_type": "string",
    "under_200_vehicles": "double",
    "heavy_maintenance_facilities": "double",
    "total_facilities": "double",
}

MODES = Sheet("Modes", "{year}_rr20_modes", {**_FILER_COLUMNS, "mode_name": "string"})
CONTACTS = Sheet(
    "Basics.Contacts",
    "{year}_rr20_basics_contacts",
    {
        **_FILER_COLUMNS,
        "contact_desk": "string",
        "ext__num": "bigint",
        "yearend_date": "timestamp_ntz",
    },
)
SAFETY = Sheet(
    "Safety",
    "{year}_rr20_safety",
    {**_FILER_COLUMNS, "incidents": "bigint", "nonfatal_injuries": "bigint"},
)
SERVICE = Sheet(
    "Service Data",
    "service_data",
    {
        **_FILER_COLUMNS,
        "mode_name": "string",
        **dict.fromkeys(SERVICE_MEASURES, "double"),
    },
)
EXPENSES = Sheet(
    "Expenses By Mode",
    "expenses_by_mode",
    {
        **_FILER_COLUMNS,
        "mode_name": "string",
        "operating_capital": "string",
        "total_annual_expenses_by_mode": "double",
    },
)
FINANCIALS = Sheet(
    "Financials - 2",
    "financials",
    {
        **_FILER_COLUMNS,
        "operating_capital": "string",
        "total_annual_revenues_expended": "double",
        "total_annual_expenses_by_mode": "double",
        "fare_revenues": "double",
        **dict.fromkeys(FUNDING_SOURCES, "double"),
    },
)
A30_VEHICLES = Sheet(
    "A-30 (Rural) RVI",
    "a30_vehicles",
    {
        "organization": "string",
        "group_plan": "double",
        "vin": "string",
        "rvi_id": "string",
        "ada_accessible_vehicles_0_no_1_yes": "string",
        "vehicle_type_code": "string",
        "funding_source": "string",
        "avg__estimated_service_years_when_new": "double",
        "avg__expected_service_years_when_new": "bigint",
        "year_of_manufacture": "bigint",
        "useful_life_remaining": "bigint",
        "vehicle_length_ft_": "string",
        "seating_capacity": "double",
        "ownership_type": "string",
        "modes_operated": "string",
    },
)
INVENTORY = Sheet(
    "Revenue Vehicles",
    "vehicle_inventory",
    {
        "organization": "string",
        "vin": "string",
        "licenseplate": "string",
        "agencyid": "string",
        "category": "string",
        "vehicle_status": "string",
        "reporter_id": "string",
        "vehicle_type": "string",
        "in_service_date": "timestamp_ntz",
        "ownership_type": "string",
    },
)
PURCHASED_FACILITIES = Sheet(
    "PurchaseTranspFacOwnTypes",
    "{year}_a10_purchasetranspfacowntypes",
    _FACILITY_COLUMNS,
)
OPERATED_FACILITIES = Sheet(
    "DirectlyOperatedFacOwnTypes",
    "{year}_a10_directlyoperatedfacowntypes",
    _FACILITY_COLUMNS,
)

# File name prefix and sheets for each form. The roster sheet must be first.
FORMS = {
    "RR-20": Form(
        "Annual_Report_Rural_{year}",
        (MODES, CONTACTS, SAFETY, SERVICE, EXPENSES, FINANCIALS),
    ),
    "A-30": Form("A_30_Revenue_Vehicle_Report_{year}", (A30_VEHICLES,)),
    "A-10": Form("Facilities_A10_{year}", (PURCHASED_FACILITIES, OPERATED_FACILITIES)),
    "Inventory": Form("RevenueVehicles", (INVENTORY,)),
}
SHEETS = {sheet.name: sheet for form in FORMS.values() for sheet in form.sheets}
TABLES = {sheet.table: sheet for sheet in SHEETS.values()}
