"""Rule-based classifiers for channels, pages, media, regions and lifecycle states.

Rules are held as data and folded into one ``CASE WHEN`` expression: the first
matching rule wins and a NULL condition never matches. Equality and list
membership are exact and case-sensitive unless a rule says otherwise; "contains"
is SQL LIKE, where '_' matches any one character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelforge.functions.columns import contains_any, first_match, flag

# --- Channel group of a legacy CRM lead ------------------------------------------------

# UTM source codes that mark a referral lead.
REFERRAL_UTM_SOURCES = (
    "REFERRAL", "referral", "Campaign_referral", "Sales-Referral", "Teacher-Referral",
    "Parent-Referral", "Micro-Influencer", "Employee-referral", "LA_REF",
)
# Lead sources that count as referrals when the UTM source is missing.
REFERRAL_SOURCES_WITHOUT_UTM = ("Parent-Referral", "Teacher-Referral")
# UTM source codes of paid performance campaigns.
PERFORMANCE_UTM_SOURCES = (
    "AFFILIATE", "appnext_int", "Brainbout", "cashlelo_int", "d_affiliate_m", "d_fb_m",
    "d_pmax_m", "dc_apex", "dc_epsilon", "dc_magixengage", "doubleclick_int", "Facebook",
    "Facebook Ads", "googleadwords_int", "playdigo_int", "quora", "S_GDN", "S_SEM", "SEM",
    "tiktok",
)
# UTM source codes of brand partnerships.
BRAND_PARTNERSHIP_UTM_SOURCES = ("COUPON", "Gpay", "IM", "Influencer Marketing", "Paytm", "Phonepe")
# Lead sources that are organic (the app's own code is added).
ORGANIC_SOURCES = ("ADMIN", "CHATBOT", "INTEL", "LEAP-ADMIN", "TEACHER", "wildfire")
# UTM source codes of owned organic channels.
ORGANIC_UTM_SOURCES = ("ce-info", "ce-instagram", "ce-messenger", "email", "sms", "UAE_LOCAL", "whatsapp")


def channel_group(
    utm_source: Column, source: Column, detail_source: Column, referral: Column, own_app_source: str
) -> Column:
    """Channel group: Referrals, Performance, Brand Partnership, Organic or Others."""
    organic_sources = ORGANIC_SOURCES + (own_app_source,)
    return first_match(
        [
            (
                referral.isNotNull()
                | (detail_source == "referral-v2")
                | utm_source.isin(*REFERRAL_UTM_SOURCES)
                | (utm_source.isNull() & source.isin(*REFERRAL_SOURCES_WITHOUT_UTM)),
                "Referrals",
            ),
            (utm_source.isin(*PERFORMANCE_UTM_SOURCES), "Performance"),
            (utm_source.isin(*BRAND_PARTNERSHIP_UTM_SOURCES), "Brand Partnership"),
            (
                utm_source.isNull() | source.isin(*organic_sources) | utm_source.isin(*ORGANIC_UTM_SOURCES),
                "Organic",
            ),
        ],
        "Others",
    )


# Segments that follow from a UTM source alone, by channel group.
REFERRAL_SEGMENTS = {
    "Sales-Referral": "Sales-Referral", "Micro-Influencer": "Micro-Influencer", "Employee-referral": "Employee-referral",
    "REFERRAL": "Parent-Referral", "referral": "Parent-Referral", "Campaign_referral": "Parent-Referral",
}
PERFORMANCE_SEGMENTS = {
    "S_GDN": "Supply", "S_SEM": "Supply",
    "appnext_int": "Affiliates", "cashlelo_int": "Affiliates", "d_affiliate_m": "Affiliates", "dc_apex": "Affiliates",
    "dc_epsilon": "Affiliates", "dc_magixengage": "Affiliates", "playdigo_int": "Affiliates",
    "Brainbout": "Brainbout", "Facebook Ads": "App Biddables", "googleadwords_int": "App Biddables",
    "doubleclick_int": "App Programmatic",
}
PARTNERSHIP_SEGMENTS = {
    "COUPON": "Scratch Cards", "Gpay": "Scratch Cards", "Paytm": "Scratch Cards", "Phonepe": "Scratch Cards",
    "IM": "Influencer Marketing", "Influencer Marketing": "Influencer Marketing",
}
OWNED_MEDIA_SEGMENTS = {
    "email": "Marcomm", "sms": "Marcomm", "whatsapp": "Marcomm",
    "ce-info": "CE channels", "ce-instagram": "CE channels", "ce-messenger": "CE channels",
}
STAFF_SOURCE_SEGMENTS = {"ADMIN": "TEACHER", "INTEL": "TEACHER", "TEACHER": "TEACHER"}


def _looked_up(code: Column, segments: dict[str, str]) -> Column:
    """The segment of a code, or NULL for a code without one."""
    table = F.create_map(*[F.lit(text) for pair in segments.items() for text in pair])
    return F.when(code.isNotNull(), F.try_element_at(table, code))


def channel_segment(
    group: Column,
    utm_source: Column,
    source: Column,
    detail_source: Column,
    referral: Column,
    own_app_source: str,
) -> Column:
    """Sub-segment within a channel group; the group itself where it has none."""
    own_segment = {
        "Referrals": F.coalesce(
            F.when(referral.isNotNull() | detail_source.isin("referral-v2", "LA_REF"), "Referrals-V2"),
            _looked_up(utm_source, REFERRAL_SEGMENTS),
            F.when(source == "Parent-Referral", "Parent-Referral"),
            F.lit("Teacher-Referral"),
        ),
        # The source and the UTM source may disagree: the earlier lookup decides.
        "Organic": F.coalesce(
            _looked_up(source, {"wildfire": "Wildfire"}),
            _looked_up(utm_source, {"wildfire": "Wildfire"}),
            _looked_up(source, {"CHATBOT": "Chatbot"}),
            _looked_up(utm_source, OWNED_MEDIA_SEGMENTS),
            _looked_up(source, STAFF_SOURCE_SEGMENTS | {own_app_source: "App"}),
            _looked_up(utm_source, {"UAE_LOCAL": "UAE Local"}),
            F.lit("website_organic"),
        ),
        "Performance": F.coalesce(_looked_up(utm_source, PERFORMANCE_SEGMENTS), F.lit("Biddables")),
        "Brand Partnership": F.coalesce(_looked_up(utm_source, PARTNERSHIP_SEGMENTS), F.lit("Brand Partnership")),
    }
    return first_match([(group == name, segment) for name, segment in own_segment.items()], group)


# --- Landing page category -------------------------------------------------------------

# Page-category rules in order; the Intent patterns are the only case-sensitive ones,
# and the Brand list is completed with the company's own domain.
SUPPLY_PAGE_PATTERNS = ("job", "/teacher/")
CONTENT_PAGE_PATTERNS = (
    "formula", "ncert", "olympiad", "worksheet", "/algebra/", "/calculus/", "/events/",
    "/geometry/", "/learning/", "/login/", "/questions/", "/teach/",
)
INTENT_PAGE_PATTERNS = (
    "grade-math", "home-tuition", "near-me/", "/grades/", "/home-tutors/", "/maths/class-",
    "/online-tuitions/",
)
BRAND_PAGE_PATTERNS = ("/about/", "/contact", "/en-ae/", "/en-gb/", "/en-us/", "/pricing")
REFERRAL_PAGE_PATTERNS = ("gift",)


def landing_category(url: Column, own_domain: str) -> Column:
    """Supply, Content, Intent, Brand, Referral or Others (NULL included)."""
    low = F.lower(url)
    return first_match(
        [
            (contains_any(low, SUPPLY_PAGE_PATTERNS), "Supply"),
            (contains_any(low, CONTENT_PAGE_PATTERNS), "Content"),
            (contains_any(url, INTENT_PAGE_PATTERNS), "Intent"),
            (contains_any(low, (own_domain,) + BRAND_PAGE_PATTERNS), "Brand"),
            (contains_any(low, REFERRAL_PAGE_PATTERNS), "Referral"),
        ],
        "Others",
    )


# --- Campaign medium bucket ------------------------------------------------------------


def medium_bucket(medium: Column, source: Column) -> Column:
    """google_brand, google_other, meta, whatsapp, BTL, Influencer or others; case ignored."""
    m = F.lower(medium)
    google = contains_any(m, ("go_", "sem_search"))
    return first_match(
        [
            (google & F.lower(source).like("%brand%"), "google_brand"),
            (google, "google_other"),
            (contains_any(m, ("fb",)), "meta"),
            (contains_any(m, ("ad", "dc_whatsappflow")), "whatsapp"),
            (contains_any(m, ("btl", "offline_community")), "BTL"),
            (contains_any(m, ("influencer",)), "Influencer"),
        ],
        "others",
    )


# --- Final channels ---------------------------------------------------------------------


def legacy_lead_channel(group: Column, bucket: Column, landing_type: Column) -> Column:
    """Final channel of a legacy lead from its group, medium bucket and landing category."""
    perf = group == "Performance"
    organic = group == "Organic"
    return first_match(
        [
            (group == "Referrals", "Referrals"),
            (perf & (bucket == "google_brand"), "Perf_google_brand"),
            (perf & (bucket == "google_other"), "Perf_google_other"),
            (perf & (bucket == "meta"), "Perf_meta"),
            (perf, "Perf_others"),
            (organic & (landing_type == "Content"), "Organic Content"),
            (organic & (landing_type == "Intent"), "Organic Intent"),
            (organic & (landing_type == "Brand"), "Organic Brand"),
            (organic, "Organic Non-Content"),
        ],
        "Others",
    )


def opportunity_channel(source_channel: Column) -> Column:
    """Channel of a new-CRM opportunity from its source channel text; case ignored."""
    low = F.lower(source_channel)
    return first_match(
        [
            (low.like("%organic%"), "Organic"),
            (low.like("%perf_meta%"), "Perf_meta"),
            (low.like("%perf_google%"), "Perf_google"),
            (low.like("%perf%"), "Perf_others"),
            (low.like("%referral%"), "Referrals"),
            (low.like("%app%"), "App"),
        ],
        "Others",
    )


def revenue_channel_group(code: Column) -> Column:
    return first_match(
        [(code == "REFERRAL", "Referrals"), (code == "PAID_AD", "Performance"), (code == "ORGANIC", "Organic")],
        "Others",
    )


def grade_slab(grade: Column) -> Column:
    """Grade band label; NULL and out-of-range grades fall to '1. K-2'."""
    return first_match(
        [
            (grade.between(9, 12), "4. High"),
            (grade.between(6, 8), "3. 6-8"),
            (grade.between(3, 5), "2. 3-5"),
        ],
        "1. K-2",
    )


def region_from_text(text: Column) -> Column:
    """US when the lower-cased text contains 'us', then ROW for 'row', else India."""
    low = F.lower(text)
    return first_match([(low.like("%us%"), "US"), (low.like("%row%"), "ROW")], "India")


def region_from_crm_code(code: Column) -> Column:
    return first_match([(code == "IND", "India"), (code == "USA", "US")], "ROW")


def region_from_dial_code(code: Column) -> Column:
    return first_match([(code == 1, "NAM"), (code == 91, "ISC")], "ROW")


def legacy_lead_type(bucket: Column, is_teacher_led: Column, utm_source: Column) -> Column:
    """T-Led for India-bucket leads that are teacher-led or carry a teacher UTM source."""
    low = F.lower(bucket)
    cond = (
        ~low.like("%us%")
        & ~low.like("%row%")
        & ((is_teacher_led == 1) | F.lower(utm_source).like("%teacher%"))
    )
    return F.when(cond, "T-Led").otherwise("C-Led")


def opportunity_lead_type(group: Column, source_channel: Column) -> Column:
    return F.when((group == "Organic") & (source_channel == "ORGANIC_TEACHER"), "T-Led").otherwise("C-Led")


def close_type1(state: Column, closure_reason: Column) -> Column:
    """1 for a closed opportunity whose reason is Active or New."""
    return flag((F.lower(state) == "closed") & closure_reason.isin("Active", "New"))


# --- Payments -----------------------------------------------------------------------

# Invoice markers of junk payments (matched on the lower-cased invoice), the one
# case-sensitive marker, and the marker that keeps an invoice despite them.
JUNK_INVOICE_PATTERNS = (
    "can", "cls_extension", "cls_transfer", "dummy", "dup", "free", "stuent_up_", "test",
    "tets", "upgrade_v2",
)
JUNK_INVOICE_CASE_SENSITIVE = ("US_CONTRACT",)
KEEP_INVOICE_PATTERNS = ("dummy_uae_n",)


def is_real_invoice(invoice_id: Column) -> Column:
    low = F.lower(invoice_id)
    junk = contains_any(low, JUNK_INVOICE_PATTERNS) | contains_any(invoice_id, JUNK_INVOICE_CASE_SENSITIVE)
    return invoice_id.isNull() | contains_any(low, KEEP_INVOICE_PATTERNS) | ~junk


def payment_type(subscription_id: Column) -> Column:
    return F.when(F.length(subscription_id) > 0, "subscription").otherwise("normal")


def final_enrollment_type(
    fees_type: Column,
    enrollment_type_new: Column,
    is_trial_upgrade: Column,
    is_upgrade_v2: Column,
    invoice_id: Column,
) -> Column:
    """TRIAL_UPGRADE for qualifying renewals, REGULAR for blanks, else the raw value."""
    upgrade = (
        (fees_type == "renewal")
        & enrollment_type_new.isin("PLUS", "REGULAR")
        & ((is_trial_upgrade == "true") | ((is_upgrade_v2 == "true") & invoice_id.like("%upgrade_v2%")))
    )
    return first_match(
        [
            (upgrade, "TRIAL_UPGRADE"),
            (enrollment_type_new.isNull() | (enrollment_type_new == ""), "REGULAR"),
        ],
        enrollment_type_new,
    )


# --- Subscriptions -----------------------------------------------------------------------

SUBSCRIPTION_COHORTS = ("trial_active", "trial_churned", "active_paid", "paid_churned")


def subscription_cohort(paid: Column, trial_cancelled: Column, paid_cancelled: Column) -> Column:
    return first_match(
        [
            (paid.isNotNull() & paid_cancelled.isNotNull(), "paid_churned"),
            (paid.isNotNull(), "active_paid"),
            (trial_cancelled.isNotNull(), "trial_churned"),
        ],
        "trial_active",
    )


def voluntary_churn(cancel_reason: Column) -> Column:
    """True for UNSUBSCRIBE, false for another reason, NULL without one."""
    return F.when(cancel_reason.isNotNull(), cancel_reason == "UNSUBSCRIBE")


# --- Assessments -----------------------------------------------------------------------



def section_status(score: Column, node_state: Column) -> Column:
    """COMPLETED when the section has a score, else the node's state as written."""
    return F.when(score.isNotNull(), F.lit("COMPLETED")).otherwise(node_state)


def test_status(assigned: Column, completed: Column, in_progress: Column) -> Column:
    return first_match(
        [
            ((completed == assigned) & (assigned > 0), "FULL_COMPLETION"),
            ((completed >= 1) & (completed < assigned), "PARTIAL_COMPLETION"),
            ((completed == 0) & (in_progress >= 1), "IN_PROGRESS"),
        ],
        "NOT_STARTED",
    )
