"""Command line for the lake's jobs, for spark-submit or `python -m snapshot_lake`.

    python -m snapshot_lake silver  --records R --silver-root S [--ingestion-date D] [--discover-only]
    python -m snapshot_lake gold    --silver-root S --gold-root G [--ingestion-date D] [--format parquet|delta]
    python -m snapshot_lake refresh --pages P --base B [--run-date D]
    python -m snapshot_lake api-refresh --url U --run-date D --base B [--per-page N] [--requests-per-second R]
    python -m snapshot_lake period-refresh --pages P --base B --first D --last D
    python -m snapshot_lake backfill --records R --silver-root S --gold-root G

Each job prints one JSON line with what it wrote.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="snapshot_lake", description="Run a job of the brewery snapshot lake.")
    sub = p.add_subparsers(dest="job", required=True)
    s = sub.add_parser("silver", help="Clean the latest (or given) Bronze snapshot into Silver")
    s.add_argument("--records", required=True)
    s.add_argument("--silver-root", dest="silver_root")
    s.add_argument("--ingestion-date", "--ingestion_date", dest="ingestion_date")
    s.add_argument("--discover-only", "--discover_only", dest="discover_only", action="store_true")
    g = sub.add_parser("gold", help="Count the latest (or given) Silver date into Gold")
    g.add_argument("--silver-root", dest="silver_root", required=True)
    g.add_argument("--gold-root", dest="gold_root", required=True)
    g.add_argument("--ingestion-date", "--ingestion_date", dest="ingestion_date")
    g.add_argument("--format", default="parquet")
    r = sub.add_parser("refresh", help="Land pages of one date and build its Silver and Gold")
    r.add_argument("--pages", required=True)
    r.add_argument("--base", required=True)
    r.add_argument("--run-date", dest="run_date")
    a = sub.add_parser("api-refresh", help="Fetch every page of the API and build the date's Bronze, Silver and Gold")
    a.add_argument("--url", required=True, help="page address with {page} and optionally {per_page}")
    a.add_argument("--run-date", dest="run_date", required=True)
    a.add_argument("--base", required=True)
    a.add_argument("--per-page", dest="per_page", type=int, default=200)
    a.add_argument("--requests-per-second", dest="requests_per_second", type=float, default=5)
    q = sub.add_parser("period-refresh", help="Refresh every calendar day of a period from landed pages")
    q.add_argument("--pages", required=True)
    q.add_argument("--base", required=True)
    q.add_argument("--first", required=True)
    q.add_argument("--last", required=True)
    b = sub.add_parser("backfill", help="Rebuild Silver and Gold for every date")
    b.add_argument("--records", required=True)
    b.add_argument("--silver-root", dest="silver_root", required=True)
    b.add_argument("--gold-root", dest="gold_root", required=True)
    return p


def main(argv: list[str] | None = None) -> dict:
    from snapshot_lake.plans import jobs, refresh

    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"snapshot-lake-{args.job}").getOrCreate()
    if args.job == "silver":
        records = spark.read.parquet(args.records)
        if args.discover_only:
            row = jobs.discover_only(records, args.ingestion_date).first()
            out = {"run_date": row["run_date"], "input_rows": row["input_rows"], "silver_rows": row["silver_rows"]}
        else:
            if not args.silver_root:
                raise SystemExit("--silver-root is required unless --discover-only is given")
            res = jobs.bronze_to_silver(spark, records, args.silver_root, args.ingestion_date)
            out = {"ingestion_date": res.ingestion_date, "rows_written": res.rows_written}
    elif args.job == "gold":
        res = jobs.silver_to_gold(spark, args.silver_root, args.gold_root, args.ingestion_date, args.format)
        out = {"ingestion_date": res.ingestion_date, "rows_written": res.rows_written}
    elif args.job == "refresh":
        rep = refresh.full_refresh(spark, spark.read.parquet(args.pages), args.base, args.run_date)
        out = {"run_date": rep.run_date, "rows": rep.rows}
    elif args.job == "api-refresh":
        rep = refresh.api_refresh(
            spark, args.url, args.run_date, args.base, args.per_page, requests_per_second=args.requests_per_second
        )
        out = {"run_date": rep.run_date, "rows": rep.rows}
    elif args.job == "period-refresh":
        reports = refresh.period_refresh(spark, spark.read.parquet(args.pages), args.base, args.first, args.last)
        ended_early = [d for d, rep in reports.items() if "silver" not in rep.rows]
        out = {"rows": {d: rep.rows for d, rep in reports.items()}, "ended_early": ended_early}
    else:
        silver = jobs.silver_backfill(spark, spark.read.parquet(args.records), args.silver_root)
        gold = jobs.gold_backfill(spark, args.silver_root, args.gold_root)
        out = {"silver_rows": silver.rows_written, "rows_per_date": silver.rows_per_date, "gold_rows": gold.rows_written}
    print(json.dumps(out))
    return out


if __name__ == "__main__":
    main(sys.argv[1:])
