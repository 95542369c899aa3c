"""One declared StructType per raw source, so no job infers a schema at read time."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
I = T.IntegerType()
L = T.LongType()
B = T.BooleanType()
MONEY = T.DecimalType(18, 2)
SCORE = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CRM_LEADS = _struct(
    ("prospectid", S), ("student_service_id", S), ("parent_service_id", S), ("parent_id", S),
    ("student_id", S), ("createdon", TS), ("modifiedon", TS), ("prospectstage", S),
    ("qualified_bucket", S), ("grade", S), ("country_new", S), ("country_segments", S),
    ("ethnicity", S), ("priority_regions", S), ("demo_scheduled", I), ("demo_done", I),
    ("enrolled", I), ("cna_completed", I), ("pac_completed", I), ("mx_utm_source", S),
    ("mx_utm_medium", S), ("mx_utm_campaign", S), ("detail_source", S), ("source", S),
    ("app_utm", S), ("utm_ts", TS), ("apps_ts", TS), ("channel_old", S), ("mx_referral_type", S),
    ("ref_status", S), ("firstname", S), ("lastname", S), ("mx_lead_owner", S),
    ("mx_lead_ip_city", S), ("channel", S), ("product", S), ("duplicate_flag", S),
)

CRM_LEAD_UPDATES = _struct(
    ("prospectid", S), ("modifiedon", TS), ("owneridname", S), ("mx_ethinicity", S),
    ("mx_tled", I), ("mx_calendly_time_slot", S),
)

TRACKING_LOG = _struct(("user_id", S), ("user_type", S), ("created_on", TS), ("meta", S))

PARENT_PROFILES = _struct(("parent_id", S), ("created_on", TS), ("meta", S))

OPPORTUNITIES = _struct(
    ("id", S), ("is_deleted", B), ("type", S), ("created_on", TS), ("associated_student", S),
    ("associated_parent", S), ("stage", S), ("state", S), ("closure_reason", S), ("grade", S),
    ("country", S), ("region", S), ("source_channel", S), ("revenue_channel", S),
    ("utm_source", S), ("utm_medium", S), ("utm_campaign", S), ("sales_process", S),
    ("updated_on", TS), ("owner", S), ("meta", S),
)

PAYMENTS = _struct(
    ("payment_id", S), ("student_id", S), ("student_service_id", S), ("parent_service_id", S),
    ("product", S), ("invoice_id", S), ("paid_on", TS), ("amount", MONEY), ("base_amount", MONEY),
    ("discount_amount", MONEY), ("refund_flag", B), ("refund_amount", MONEY), ("currency", S),
    ("currency_conversion_rate", T.DecimalType(18, 8)), ("grade", S), ("plan_id", S),
    ("coupon_code", S), ("enrollment_type", S), ("enrollment_type_new", S), ("derived_region", S),
    ("billing_country", S), ("agent_email", S), ("teacher_id", S), ("state", S), ("meta", S),
)

APP_EVENTS = _struct(
    ("event_id", L), ("event_name", S), ("user_id", L), ("event_ts_ist", TS), ("attributes", S),
    ("country", S),
)

SUBSCRIPTION_EVENTS = _struct(
    ("app_user_id", S), ("event_type", S), ("period_type", S), ("environment", S),
    ("price_usd", MONEY), ("created_on", TS), ("raw_payload", S),
)

ASSESSMENTS = _struct(
    ("id", L), ("user_id", L), ("score", SCORE), ("created_on", TS), ("updated_on", TS),
    ("meta_data", S),
)

ASSESSMENT_SECTIONS = _struct(
    ("id", L), ("test_id", L), ("user_node_id", L), ("section_number", I), ("score", SCORE),
    ("created_on", TS), ("updated_on", TS), ("meta_data", S),
)

USER_NODES = _struct(
    ("id", L), ("user_id", L), ("state", S), ("last_attempt_id", L), ("accuracy", SCORE),
    ("time_spent", L), ("complete_status", S), ("is_attempt_in_progress", B), ("is_deleted", B),
    ("course_type", S), ("started_on", TS), ("completed_on", TS), ("unlocked_on", TS),
    ("created_on", TS), ("meta_data", S),
)

USER_ATTEMPTS = _struct(
    ("id", L), ("user_node_id", L), ("user_id", L), ("total_questions", I),
    ("correct_answers", I), ("accuracy", SCORE), ("time_spent", L), ("state", S),
    ("created_on", TS),
)

# Student directory: one row per enrolled student with the phone dial code.
STUDENTS = _struct(("id", L), ("country_code", I), ("created_on", TS))

SCHEMAS: dict[str, T.StructType] = {
    "crm_leads": CRM_LEADS,
    "crm_lead_updates": CRM_LEAD_UPDATES,
    "tracking_log": TRACKING_LOG,
    "parent_profiles": PARENT_PROFILES,
    "opportunities": OPPORTUNITIES,
    "payments": PAYMENTS,
    "app_events": APP_EVENTS,
    "subscription_events": SUBSCRIPTION_EVENTS,
    "assessments": ASSESSMENTS,
    "assessment_sections": ASSESSMENT_SECTIONS,
    "user_nodes": USER_NODES,
    "user_attempts": USER_ATTEMPTS,
    "students": STUDENTS,
}
