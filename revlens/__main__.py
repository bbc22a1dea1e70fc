"""Command line: run one named query over a tables folder and write or show its result.

    python -m revlens list
    python -m revlens run top_keywords --tables /data/lake --out /data/out/top_keywords
    python -m revlens run summarize_harvests --tables /data/lake --model mypkg.llm:factory \\
        --store s3://lake-root --ledger s3://lake-root/replies --as-of 2025-01-02T03:04:05

    python -m revlens follow --tables /data/lake --events /data/lake/notifications \\
        --model mypkg.llm:factory --store s3://lake-root --progress s3://lake-root/progress

``follow`` refreshes summaries as notifications arrive and runs until stopped.
``--model`` names a ``module:function`` returning a ``str -> str``
completion function; it is needed by the queries that call a model.
``--store`` is the folder of buckets in which queries that make files publish
them, and ``--ledger`` a folder of model replies that later runs reuse.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from revlens.plans import arrivals, files, harvest, learning, reviews, sketches, streams, summaries

MODULES = (reviews, sketches, learning, files, arrivals, harvest, summaries, streams)
HIDDEN = {"labelled", "tokens", "counts", "products", "runs_with_product", "parsed_walk_pages",
          "reachable_parsed", "collected_reviews", "publish_review_file_summaries"}


def available() -> dict:
    """Every public query function of the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in HIDDEN:
                params = inspect.signature(fn).parameters
                required = {n for n, p in params.items() if p.default is inspect.Parameter.empty}
                if list(params)[:2] == ["spark", "tables_dir"] and required <= {"spark", "tables_dir", "model_factory"}:
                    found[name] = fn
    return found


def load_model(spec: str):
    module, _, attr = spec.partition(":")
    return getattr(importlib.import_module(module), attr)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="revlens", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result here")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--model", help="module:function returning a completion function")
    run.add_argument("--store", help="folder of buckets for published files")
    run.add_argument("--ledger", help="folder of model replies to reuse and add to")
    run.add_argument("--as-of", help="run time for summary documents (ISO 8601, UTC if naive)")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    follow = sub.add_parser("follow", help="refresh summaries as notifications arrive, until stopped")
    for name, text in (("tables", "folder holding review_files.parquet"), ("events", "folder where notification files land"),
                       ("model", "module:function returning a completion function"),
                       ("store", "folder of buckets for published files"), ("progress", "lasting folder for checkpoint and history")):
        follow.add_argument(f"--{name}", required=True, help=text)
    follow.add_argument("--ledger", help="folder of model replies to reuse and add to")
    follow.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    if args.command == "follow":
        from revlens.session import build_session

        streams.follow_arrivals(build_session(master=args.master), args.tables, args.events, load_model(args.model),
                                args.store, args.progress, ledger=args.ledger).awaitTermination()
        return 0
    queries = available()
    if args.command == "list":
        for name, fn in sorted(queries.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see `python -m revlens list`")
    from revlens.session import build_session

    spark = build_session(master=args.master)
    fn = queries[args.query]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if "model_factory" in params:
        if not args.model:
            parser.error(f"{args.query} calls a language model: pass --model module:function")
        kwargs["model_factory"] = load_model(args.model)
    kwargs |= {name: value for name in ("as_of", "store", "ledger") if name in params and (value := getattr(args, name))}
    result = fn(spark, args.tables, **kwargs)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    if args.show:
        result.show(args.show, truncate=80)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
