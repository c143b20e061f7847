"""Declared schemas, fingerprint columns and routes of the reporting loads.

Column order matters: in the history loads it is the order in which values enter the
fingerprint. Misspelt names (``billabe``, ``hittrust_timesheet``) are part of the stored schemas
and are kept verbatim.
"""

from __future__ import annotations

# Project-time report columns, in fingerprint order, with their declared types.
PROJECT_TIME_COLUMNS = [
    ("hours", "string"),
    ("billabe", "string"),
    ("member_name", "string"),
    ("work_type", "string"),
    ("work_role", "string"),
    ("agreement_id", "bigint"),
    ("agreement_name", "string"),
    ("project_id", "bigint"),
    ("project_name", "string"),
    ("phase_name", "string"),
    ("refresh_date_time", "string"),
]
PROJECT_TIME_SHA = "Project_time_Data_sha"

# Staff-list columns, in fingerprint order, with their declared types.
MEMBER_COLUMNS = [
    ("member_identifier", "string"),
    ("first_name", "string"),
    ("last_name", "string"),
    ("inactive", "string"),
    ("location", "string"),
    ("type", "string"),
    ("role_id", "bigint"),
    ("work_role", "string"),
    ("department", "string"),
    ("time_approver", "string"),
    ("exp_approver", "string"),
    ("utilization", "string"),
    ("report_card", "string"),
    ("mobile", "string"),
    ("last_login", "string"),
    ("reports_to", "string"),
    ("member_recid", "bigint"),
    ("authentication_type", "string"),
    ("doj", "string"),
    ("title", "string"),
    ("country", "string"),
]
MEMBER_SHA = "memberlist_sha"

# Project scorecard columns, in fingerprint order, with their declared types.
SCORECARD_COLUMNS = [
    ("id", "bigint"),
    ("company", "string"),
    ("sales_order_no", "string"),
    ("project_id", "bigint"),
    ("project_name", "string"),
    ("site", "string"),
    ("project_manager", "string"),
    ("project_type", "string"),
    ("project_start_date", "string"),
    ("project_end_date", "string"),
    ("actual_hours", "string"),
    ("project_board", "string"),
    ("project_status", "string"),
    ("acv", "string"),
    ("estimated_hours", "string"),
    ("actual_100p", "string"),
    ("assessor", "string"),
    ("first_or_recert", "string"),
    ("ticket_id", "bigint"),
    ("dashboard_id", "bigint"),
    ("dashboard_name", "string"),
    ("dashboard_status", "string"),
    ("gcoe_auditor", "string"),
    ("target_cert", "string"),
    ("new_target_cert_date", "string"),
    ("contract_expiration_date", "string"),
    ("created_at", "date"),
]
SCORECARD_SHA = "project_scorecard_sha"
# Scorecard text columns that hold calendar dates.
SCORECARD_DATE_TEXT_COLUMNS = [
    "project_start_date",
    "project_end_date",
    "new_target_cert_date",
    "contract_expiration_date",
]

# Configuration (parent) and question (child) columns the ACE flattening reads.
CONFIG_COLUMNS = [
    ("config_id", "bigint"),
    ("dash_config_name", "string"),
    ("site_id", "bigint"),
    ("site_name", "string"),
    ("status", "string"),
    ("additional_data", "string"),
    ("config_type", "string"),
]
QUESTION_COLUMNS = [
    ("config_id", "bigint"),
    ("config_type", "string"),
    ("question", "string"),
    ("answer", "string"),
]
# Keys joining a question to its configuration.
CONFIG_KEYS = ["config_id", "config_type"]
# Flattened ACE row, in fingerprint order.
ACE_COLUMNS = [
    ("config_id", "bigint"),
    ("config_name", "string"),
    ("site_id", "bigint"),
    ("site_name", "string"),
    ("status", "string"),
    ("additional_data", "string"),
    ("question", "string"),
    ("answer", "string"),
    ("config_type", "string"),
]
ACE_SHA = "ace_config_sha"
# Programme types the ACE load picks up (exact match).
ACE_TYPES = ("ACE",)

# Timesheet columns as declared for the raw table, in declared order.
TIMESHEET_COLUMNS = [
    ("date", "date"),
    ("gcoe", "string"),
    ("notes", "string"),
    ("cert_date", "date"),
    ("member_identifier", "string"),
    ("vertical", "string"),
    ("company_identifier", "string"),
    ("time_entry_id", "bigint"),
    ("subtype", "string"),
    ("dashboard_status", "string"),
    ("ticket_status", "string"),
    ("member_id", "bigint"),
    ("summary", "string"),
    ("hours", "string"),
    ("dashboard_name", "string"),
    ("target_cert_date", "date"),
    ("workrole", "string"),
    ("worktype", "string"),
    ("ticket_id", "bigint"),
    ("member_name", "string"),
    ("site_name", "string"),
    ("chargetotype", "string"),
    ("company_name", "string"),
    ("site_id", "bigint"),
    ("admin_charge_code", "string"),
    ("board", "string"),
]
# The 13 reporting columns every vertical timesheet table holds, in order.
TIMESHEET_REPORT_COLUMNS = [
    "member_name",
    "date",
    "company_name",
    "summary",
    "notes",
    "vertical",
    "admin_charge_code",
    "hours",
    "dashboard_name",
    "worktype",
    "workrole",
    "chargetotype",
    "cert_date",
]
# Vertical value -> vertical timesheet table, in configured order (exact, case-sensitive match).
VERTICAL_ROUTES = [
    ("APAC Continuous Compliance", "apac_continuous_compliance_timesheet"),
    ("US Tech/BPO/Payments/Retail", "us_tech_bpo_payments_retail_timesheet"),
    ("APAC Bank/Payments/BPO/Tech/Retail", "apac_bank_payments_bpo_tech_retail_timesheet"),
    ("Bank", "bank_timesheet"),
    ("SOC-ISO", "soc_iso_timesheet"),
    ("HITRUST", "hittrust_timesheet"),
    ("Pro Services", "pro_services_timesheet"),
    ("US CSP", "us_csp_timesheet"),
]


def names(columns: list[tuple[str, str]]) -> list[str]:
    """The column names of a declaration, in order."""
    return [c for c, _ in columns]


def mapping(columns: list[tuple[str, str]]) -> list[tuple[str, str, str, str]]:
    """An identity mapping (keep, order and pin types) over declared columns."""
    return [(c, t, c, t) for c, t in columns]
