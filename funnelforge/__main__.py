"""Command line for the scheduled builds and the check report.

    python -m funnelforge daily         --root /data/raw --out /data/tables --now "2026-07-01 00:00:00"
    python -m funnelforge funnel        --root /data/raw --out /data/tables
    python -m funnelforge funnel-repair --root /data/raw --out /data/tables
    python -m funnelforge lead-history  --root /data/raw --out /data/tables
    python -m funnelforge marketing     --root /data/raw --out /data/marts/marketing
    python -m funnelforge subscriptions --root /data/raw --out /data/marts/subs --leads /data/marts/marketing/leads
    python -m funnelforge assessments   --root /data/raw --out /data/marts/assessments
    python -m funnelforge checks        --root /data/raw --out /data/quality/check_results --run-id 2026-07-01
    python -m funnelforge freshness     --root /data/raw --now "2026-07-01 12:00:00"

Each command prints its result rows. Checks never fail the command; the exit
code is 1 only with ``--fail-on-error`` and a failing error-severity check.
``daily`` does the work of all builds; started again with the same ``--run-id``, it goes
on where it stopped.
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime

from funnelforge.operators.history import read_history
from funnelforge.plans import builds, daily, funnel_store, lead_history, quality_checks
from funnelforge.session import analytics_session
from funnelforge.sources.io import load_source


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="funnelforge")
    parser.add_argument("command", choices=[
        "daily", "funnel", "funnel-repair", "lead-history", "marketing", "subscriptions", "assessments", "checks", "freshness",
    ])
    parser.add_argument("--root", required=True, help="folder holding <table>.parquet raw sources")
    parser.add_argument("--out", help="output folder of the marts or the check results table")
    parser.add_argument("--leads", help="published lead mart, for the subscriptions build")
    parser.add_argument("--run-id", help="names the run in its records; by default the current time")
    parser.add_argument("--now", help="time of the run, 'YYYY-MM-DD HH:MM:SS'; by default the current time")
    parser.add_argument("--shuffle-partitions", type=int)
    parser.add_argument("--checkpoint-dir", help="shared folder for intermediate tables")
    parser.add_argument("--fail-on-error", action="store_true")
    args = parser.parse_args(argv)

    spark = analytics_session(shuffle_partitions=args.shuffle_partitions, checkpoint_dir=args.checkpoint_dir)
    now = datetime.fromisoformat(args.now) if args.now else datetime.now().replace(microsecond=0)
    run_id = args.run_id or now.isoformat()
    if args.command == "daily":
        result = daily.daily_run(spark, args.root, args.out, now, run_id)
    elif args.command == "funnel":
        result = funnel_store.build_funnel(load_source(spark, args.root, "app_events"), args.out)
    elif args.command == "funnel-repair":
        result = funnel_store.repair_events(load_source(spark, args.root, "app_events"), args.out)
        funnel_store.publish_funnel(spark, args.out)
    elif args.command == "lead-history":
        lead_history.update_lead_history(load_source(spark, args.root, "crm_leads"), now, f"{args.out}/lead_history")
        result = read_history(spark, f"{args.out}/lead_history").groupBy("valid_from").count().orderBy("valid_from")
    elif args.command == "marketing":
        result = builds.marketing_build(spark, args.root, args.out, run_id)
    elif args.command == "subscriptions":
        result = builds.subscriptions_build(spark, args.root, args.leads, args.out, run_id)
    elif args.command == "assessments":
        result = builds.assessments_build(spark, args.root, args.out, run_id)
    elif args.command == "checks":
        result = quality_checks.quality_report(spark, args.root, run_id, args.out)
    else:
        result = quality_checks.freshness_report(spark, args.root, now)
    result.show(200, truncate=False)
    if args.fail_on_error and args.command == "checks":
        return 1 if result.where("severity = 'error' AND status = 'fail'").count() else 0
    return 0


if __name__ == "__main__":
    sys.exit(main())
