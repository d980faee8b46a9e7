"""Command line for the production runs.

    python -m blockwatch preflight  DATA OUT [--report-start 2026-03-09]
    python -m blockwatch stage      DATA OUT
    python -m blockwatch persistent DATA OUT [--horizon-start 2024-01-01 --horizon-end 2026-03-31]
    python -m blockwatch exports    DATA OUT --calls FOLDER ... --reports FOLDER ...
    python -m blockwatch cycle      DATA OUT --cycle-id CY_26C03W02 --call-start 2026-03-09 ...
    python -m blockwatch publish    DATA OUT [--blocklist FILE --last-end 2026-03-31]
    python -m blockwatch places     DATA OUT

The session comes from the environment's Spark settings (master, executors,
``spark.checkpoint.dir``); nothing here assumes a local machine.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from blockwatch import config
from blockwatch.plans import cycle, persistent, places, publishing, quality, records


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="blockwatch", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("preflight", "stage", "persistent", "exports", "cycle", "publish", "places"):
        p = sub.add_parser(name)
        p.add_argument("data_dir")
        p.add_argument("out_dir")
        if name == "preflight":
            p.add_argument("--report-start", type=_date, default=quality.REPORT_WINDOW_START)
        if name in ("persistent", "exports"):
            p.add_argument("--horizon-start", type=_date, default=config.PersistentParams.horizon_start.date())
            p.add_argument("--horizon-end", type=_date, default=config.PersistentParams.horizon_end.date())
        if name == "exports":
            p.add_argument("--calls", nargs="+", required=True, help="folders of call exports")
            p.add_argument("--reports", nargs="+", required=True, help="folders of report exports")
            p.add_argument("--blocklist", help="CSV file to use as the exclusion list instead of the table in DATA")
        if name == "publish":
            p.add_argument("--last-end", type=_date, default=publishing.LAST_END, help="publish the weeks that end by this day")
            p.add_argument("--blocklist", help="CSV file to use as the exclusion list instead of the table in DATA")
        if name == "cycle":
            p.add_argument("--include-end-day", action="store_true", help="count all of each window's last day")
            p.add_argument("--parse-currency", action="store_true", help="read stolen values such as $1,200.00")
            d = config.CycleParams()
            p.add_argument("--cycle-id", default=d.cycle_id)
            for field in ("call_start", "call_end", "report_start", "report_end", "analysis_date"):
                p.add_argument("--" + field.replace("_", "-"), type=_date, default=getattr(d, field))
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"blockwatch-{args.command}").getOrCreate()
    if args.command == "preflight":
        return quality.run_preflight(spark, args.data_dir, args.out_dir, args.report_start)
    if args.command == "stage":
        quality.run_stage_exports(spark, args.data_dir, args.out_dir)
        return 0
    if args.command == "publish":
        accounts = publishing.run_publish_cycles(spark, args.data_dir, args.out_dir, args.blocklist, args.last_end)
        print(json.dumps({r[0]: r[1] for r in accounts.groupBy("status").count().collect()}))
        return 0
    if args.command == "places":
        print(json.dumps(places.run_locate_places(spark, args.data_dir, args.out_dir)))
        return 0
    if args.command in ("persistent", "exports"):
        day = dt.datetime.combine(args.horizon_end, dt.time())
        horizon = config.PersistentParams(horizon_start=dt.datetime.combine(args.horizon_start, dt.time()),
                                          horizon_end=day + dt.timedelta(days=1, seconds=-1), anchor=day)
        if args.command == "persistent":
            print(json.dumps(persistent.run_persistent(spark, args.data_dir, args.out_dir, horizon), default=str))
        else:
            records.run_score_exports(spark, args.calls, args.reports, args.data_dir, args.out_dir, horizon, args.blocklist)
        return 0
    params = config.CycleParams(cycle_id=args.cycle_id, call_start=args.call_start, call_end=args.call_end,
                                report_start=args.report_start, report_end=args.report_end,
                                analysis_date=args.analysis_date, include_end_day=args.include_end_day,
                                parse_currency=args.parse_currency)
    try:
        print(json.dumps(cycle.run_cycle(spark, args.data_dir, args.out_dir, params), default=str))
    except cycle.CycleGateError as err:
        print(f"halted: {err}", file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
