"""Command line: run the whole batch, or only the clean-up job.

    python -m clicktrends run SOURCE OUTPUT [--k 5] [--unit 1000] [--sigma 1.0] [--anonymous]
    python -m clicktrends ingest SOURCE CLEAN_TABLE [--append] [--anonymous]

SOURCE is the landing prefix (any Hadoop URI); ``--anonymous`` reads a public
``s3a://`` bucket without credentials.
``run`` writes OUTPUT/clean (Parquet by day), OUTPUT/report_csv (one CSV
file) and OUTPUT/trend, replacing earlier output. Use spark-submit to pass
cluster settings; ``spark.checkpoint.dir`` must point at shared storage.
"""

from __future__ import annotations

import argparse

from clicktrends.plans import ingest, jobs
from clicktrends.session import build_session
from clicktrends.sources.records import ANONYMOUS_S3_OPTIONS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clicktrends")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="landing logs -> clean table, top-k report CSV and smoothed trend")
    run.add_argument("source")
    run.add_argument("output")
    run.add_argument("--k", type=int, default=5)
    run.add_argument("--unit", type=int, default=1000)
    run.add_argument("--sigma", type=float, default=1.0)
    load = sub.add_parser("ingest", help="landing logs -> clean table")
    load.add_argument("source")
    load.add_argument("clean_table")
    load.add_argument("--append", action="store_true")
    for command in (run, load):
        command.add_argument("--anonymous", action="store_true")
    args = parser.parse_args(argv)
    options = ANONYMOUS_S3_OPTIONS if args.anonymous else None

    spark = build_session()
    if args.command == "run":
        jobs.run(spark, args.source, args.output, k=args.k, unit=args.unit, sigma=args.sigma, options=options)
    else:
        ingest.ingest_click_logs(spark, args.source, args.clean_table, options=options,
                                 mode="append" if args.append else "overwrite")


if __name__ == "__main__":
    main()
