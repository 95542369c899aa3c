"""Business parameters shared by the pipelines."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime


# Funnel event names admitted to the staged event table, in funnel order;
# the last two are staged for downstream use but counted by no funnel step.
FUNNEL_EVENT_NAMES = (
    "first_app_open",
    "app_signup_cta_clicked",
    "app_parent_created",
    "app_signup_step_viewed",
    "app_child_account_created",
    "circle_onboarding_completed",
    "activity_started",
    "practice_paywall_screen_viewed",
    "practice_paywall_subscription_payment_initiated",
    "practice_paywall_subscription_payment_success",
    "practice_subscription_trial_converted",
)


@dataclass(frozen=True)
class Settings:
    """Dates and company literals that the business rules depend on."""

    # First day of legacy leads that count for marketing.
    marketing_start: date = date(2022, 4, 1)
    # Leads created from this UTC date on come from the new CRM.
    crm_cutover: date = date(2026, 4, 1)
    # Launch day of the subscription product; earlier activity is test traffic.
    launch_date: date = date(2026, 2, 11)
    # New-CRM opportunities are staged from this moment on.
    opportunity_start: datetime = datetime(2026, 2, 1)
    # Lead source code written by the company's own app.
    own_app_source: str = "NUMBERNEST_APP"
    # The company's own web domain.
    own_domain: str = "numbernest.example"
    # India Standard Time is UTC plus this many minutes.
    ist_offset_minutes: int = 330
    # Campaign value that marks internal test traffic in app events.
    test_campaign: str = "account_test"
    funnel_event_names: tuple[str, ...] = field(default=FUNNEL_EVENT_NAMES)

    @property
    def launch_start(self) -> datetime:
        return datetime(self.launch_date.year, self.launch_date.month, self.launch_date.day)


DEFAULT = Settings()
