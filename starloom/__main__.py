"""Command line: ``python -m starloom <command> ...``.

Commands:

* ``batch-load --data DIR --warehouse ROOT`` - create the warehouse (if
  needed), load both masters and the whole feed as one batch;
* ``stream-load --data DIR --landing DIR --warehouse ROOT [--max-files N]
  [--max-retries N]`` - load the masters from DIR, then stream the feed files
  arriving in the landing folder until it drains;
* ``reports --warehouse ROOT --out DIR`` - run the twenty reports on a stored
  warehouse and write each as Parquet;
* ``job NAME --data DIR`` - run one job of ``starloom.entrypoints`` on the raw
  feeds in DIR and show its first rows.
"""

from __future__ import annotations

import argparse

from starloom.session import build_session, checkpoint_dir


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starloom")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for checkpoints when the session names none")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("batch-load")
    b.add_argument("--data", required=True)
    b.add_argument("--warehouse", required=True)
    b.add_argument("--strict", action="store_true", help="stop on the first data error")
    b.add_argument("--delivery", default="batch", help="name of this delivery; each is loaded once")
    s = sub.add_parser("stream-load")
    s.add_argument("--data", required=True, help="folder with the two masters")
    s.add_argument("--landing", required=True)
    s.add_argument("--warehouse", required=True)
    s.add_argument("--max-files", type=int, default=1)
    s.add_argument("--max-retries", type=int, default=0)
    r = sub.add_parser("reports")
    r.add_argument("--warehouse", required=True)
    r.add_argument("--out", required=True)
    j = sub.add_parser("job")
    j.add_argument("name")
    j.add_argument("--data", required=True)
    j.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(args.master, conf=conf)
    checkpoint_dir(spark)
    if args.command == "batch-load":
        from starloom.plans import jobs
        from starloom.sources.feeds import read_feeds
        _, result = jobs.batch_fact_load(spark, read_feeds(spark, args.data), args.warehouse,
                                         on_error="fail" if args.strict else "quarantine",
                                         delivery=args.delivery)
        print(result)
    elif args.command == "stream-load":
        from starloom.plans import jobs
        from starloom.sources.feeds import read_feeds
        from starloom.streaming.loader import run_streaming_load
        wh = jobs.setup_warehouse(spark, read_feeds(spark, args.data), args.warehouse)
        load = run_streaming_load(wh, args.landing, max_files_per_trigger=args.max_files,
                                  max_retries=args.max_retries)
        for result in load.results:
            print(result)
    elif args.command == "reports":
        from starloom.plans.storage import StoredWarehouse
        from starloom.plans.suite import run_analysis_suite
        wh = StoredWarehouse(spark, args.warehouse).warehouse()
        run_analysis_suite(spark, wh, out_dir=args.out).show(truncate=False)
    elif args.command == "job":
        from starloom import entrypoints
        getattr(entrypoints, args.name)(spark, args.data).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
