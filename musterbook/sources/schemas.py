"""Report schemas. All values are ingested as strings and cast per column downstream."""

SOCIAL_METRICS = (
    "followers",
    "followers_gained",
    "number_of_posts_ft_you",
    "avg_total_engagements",
    "avg_total_engagements_ft_you",
    "avg_est_reach",
    "avg_est_reach_ft_you",
    "avg_eng_rate_of_all_posts",
    "avg_eng_rate_ft_you",
    "avg_effectiveness",
    "avg_effectiveness_ft_you",
    "avg_emv",
    "total_emv",
)

# Placeholder names for columns without a header: the first column holds row numbers, any others are spacers.
NAMELESS_FIRST, NAMELESS = "x", "na"

# Columns in each report's source files, in file order.
FILE_COLUMNS = {
    "roster_prior": (
        "member_id",
        "first_name",
        "last_name",
        "member_type",
        "member_group",
        "facebook",
        "instagram",
        "twitter",
    ),
    "roster_current": (
        "first_name",
        NAMELESS,
        "last_name",
        "investment_level",
        "member_group",
        "member_status",
        "member_since",
        "mailing_zip",
        "mailing_state",
    ),
    "campaign_contacts": ("first_name", "last_name", "social_campaign"),
    "press_placements": (
        "member_s",
        "placement_date",
        "placement_format",
        "status",
        NAMELESS,
    ),
    "form_responses": (
        "form_name",
        "submitted",
        "person_name",
        "member_type",
        "activity_date",
        "detail",
    ),
    "newsletters": (
        "athlete_s",
        "start_end_date",
        "campaign_name",
        "status",
        "department",
    ),
    "gatherings": ("contact", "event_name"),
    "social_accounts": (
        "username",
        *SOCIAL_METRICS,
        "relationship_tags",
        "notes",
        "date_added",
    ),
    "petitions": ("full_name", NAMELESS, "campaign_name", "first_associated_date"),
    "edited_engagements": (
        NAMELESS_FIRST,
        "member_id",
        "full_name",
        "first_name",
        "last_name",
        "engagement_type",
        "engagement_desc",
        "engagement_date",
        "status",
        "department",
        "quarter_label",
    ),
}

# Required string columns for each report. Other columns are never read.
REPORT_COLUMNS = {
    report: tuple(name for name in columns if name not in (NAMELESS_FIRST, NAMELESS))
    for report, columns in FILE_COLUMNS.items()
}

# Column mapping for each form that feeds form_responses: target column -> source header.
FORM_COLUMNS = {
    "grant": {
        "submitted": "timestamp",
        "person_name": "name",
        "member_type": "org_membership",
        "activity_date": "date",
        "detail": "grant_purpose",
    },
    "oped": {
        "person_name": "name",
        "member_type": "membership",
        "activity_date": "lte_date_submission",
        "detail": "type",
    },
    "direct_grant": {"person_name": "name", "detail": "project_title"},
}

# Required headers for each upload type.
UPLOAD_COLUMNS = {
    **{
        report: columns
        for report, columns in REPORT_COLUMNS.items()
        if report != "form_responses"
    },
    **{form: tuple(headers.values()) for form, headers in FORM_COLUMNS.items()},
}

# Reports that chapters upload throughout the year, using agreed file names.
UPLOADED_REPORTS = (
    "roster_current",
    "campaign_contacts",
    "press_placements",
    "newsletters",
    "gatherings",
    "social_accounts",
    "petitions",
)

# Number of title and filter rows before the header in an exported file.
PREAMBLE_ROWS = {"roster_current": 9, "press_placements": 2, "petitions": 11}

_LINEAGE_SCHEMA = {
    "file_id": "bigint",
    "row_no": "bigint",
    "exported_at": "timestamp_ntz",
}
_UPLOADS_SCHEMA = {
    "file_id": "bigint",
    "folder": "string",
    "file_name": "string",
    "modified_at": "timestamp_ntz",
    "file_bytes": "binary",
}

TABLE_SCHEMAS = {
    **{
        name: _LINEAGE_SCHEMA | dict.fromkeys(columns, "string")
        for name, columns in REPORT_COLUMNS.items()
    },
    "raw_exports": _UPLOADS_SCHEMA,
    "year_uploads": _UPLOADS_SCHEMA,
    "manual_rules": {
        "rule_id": "bigint",
        "kind": "string",
        "original": "string",
        "corrected": "string",
        "member_traits": "struct<investment_level: string, member_group: string, member_status: string>",
    },
}


def get_table_schema(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_SCHEMAS[table].items()
    )
