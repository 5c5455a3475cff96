"""Command line: ``python -m geotrends <command> ...``.

Commands:

* ``job NAME ROOT [--out PATH]``: run one registered job over the dataset folder ROOT
  and show its first rows, or write the whole result as Parquet to PATH.
* ``report DOCS --lat --lon --km [--k] --out PATH``: location report near a point over
  any document table; writes the report lines as text to PATH.
* ``ingest LANDING STORE CHECKPOINT [--interval] [--dedup] [--once]``: live ingest of
  statuses landing in a folder into the document store.
* ``refresh DOCS LATEST STORE REJECTS --run-id [--fraction] [--seed] [--replace OUT]``:
  refresh a sample of stored documents against the current statuses.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from geotrends import jobs
from geotrends.plans import refresh, reports
from geotrends.session import build_session, shared_dir
from geotrends.sources.tables import DocStore, RejectStore
from geotrends.streaming import ingest


def registered_jobs() -> dict:
    """Every public ``(spark, root)`` job of :mod:`geotrends.jobs`."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="geotrends")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    sub = parser.add_subparsers(dest="command", required=True)

    job = sub.add_parser("job", help="run one registered job")
    job.add_argument("name", choices=sorted(registered_jobs()))
    job.add_argument("root", help="folder holding <table>.parquet")
    job.add_argument("--out", help="write the result as Parquet here (a new folder)")
    job.add_argument("--rows", type=int, default=20)

    rep = sub.add_parser("report", help="top tags and words near a point")
    rep.add_argument("docs")
    rep.add_argument("--lat", type=float, required=True)
    rep.add_argument("--lon", type=float, required=True)
    rep.add_argument("--km", type=float, required=True)
    rep.add_argument("--k", type=int, default=reports.DEFAULT_K)
    rep.add_argument("--out", required=True, help="folder for the report text (must not exist)")

    ing = sub.add_parser("ingest", help="stream landed statuses into the document store")
    ing.add_argument("landing")
    ing.add_argument("store")
    ing.add_argument("checkpoint")
    ing.add_argument("--name", default="live", help="stream name, part of every write id")
    ing.add_argument("--interval", default=ingest.DEFAULT_INTERVAL)
    ing.add_argument("--dedup", action="store_true", help="store each status id once")
    ing.add_argument("--once", action="store_true", help="process what has landed, then stop")

    ref = sub.add_parser("refresh", help="refresh sampled documents")
    ref.add_argument("docs")
    ref.add_argument("latest")
    ref.add_argument("store")
    ref.add_argument("rejects")
    ref.add_argument("--run-id", required=True)
    ref.add_argument("--fraction", type=float, default=refresh.DEFAULT_FRACTION)
    ref.add_argument("--seed", type=int, default=None, help="key-hash sample seed (default: unseeded)")
    ref.add_argument("--replace", metavar="OUT", help="write a new table in replace mode instead")

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(master=args.master)

    if args.command == "job":
        result = registered_jobs()[args.name](spark, args.root)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(args.rows, truncate=False)
    elif args.command == "report":
        docs = spark.read.parquet(args.docs)
        shared_dir(spark)
        report = reports.location_report(docs, args.lat, args.lon, args.km, args.k).checkpoint(eager=True)
        reports.write_report_text(report, args.out)
        near = reports.near_docs(docs, args.lat, args.lon, args.km)
        for line in reports.preview_lines(near, 5):
            print(line)
    elif args.command == "ingest":
        store = DocStore(spark, args.store)
        start = ingest.ingest_dedup if args.dedup else ingest.ingest_live
        query = start(spark, args.landing, store, args.checkpoint, stream_name=args.name,
                      interval=args.interval, available_now=args.once)
        query.awaitTermination()
    elif args.command == "refresh":
        docs, latest = spark.read.parquet(args.docs), spark.read.parquet(args.latest)
        rejects = RejectStore(spark, args.rejects)
        if args.replace:
            _, n_ids = refresh.refresh_docs_replace(docs, latest, args.replace, rejects, args.run_id,
                                                    args.seed, args.fraction)
            print(f"Updating {n_ids}")
        else:
            result = refresh.refresh_docs(docs, latest, DocStore(spark, args.store), rejects, args.run_id,
                                          args.seed, args.fraction)
            print(f"Updating {result.n_refreshed}")
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
