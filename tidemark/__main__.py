"""Command line: ``python -m tidemark list``, ``python -m tidemark run JOB BASE [--show N | --out PATH]``
or ``python -m tidemark start JOB SOURCE OUT``.

``run`` takes any public job in ``tidemark.plans`` (a function of the session
and the folder of landed tables) and that folder. ``start`` runs a job on a
live source until it gets an interrupt or a termination signal.
"""

from __future__ import annotations

import argparse
import inspect

from tidemark import service
from tidemark.plans import feeds, live, market, retail, text, ticks
from tidemark.session import build_session

MODULES = (market, retail, feeds, ticks, text, live)


def jobs() -> dict[str, callable]:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "base"]:
                found[name] = fn
    return found


def start_offsets(text: str) -> str | dict[int, int | str]:
    """``earliest``, ``latest`` or offsets by partition, such as ``0=1200,1=latest``."""
    if "=" not in text:
        return text
    pairs = (part.split("=") for part in text.split(","))
    return {int(p): int(o) if o.isdigit() else o for p, o in pairs}


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("base", help="folder holding the landed tables")
    run.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    run.add_argument("--out", help="write the result as Parquet to this folder instead of printing")
    run.add_argument("--master", help="Spark master, e.g. local[*]; default: from the environment")
    start = sub.add_parser("start", help="run a job on a live source until stopped")
    start.add_argument("job", choices=service.JOBS)
    start.add_argument("source", help="kafka://servers/topic, or the folder that the log is landed in")
    start.add_argument("out", help="folder for outputs and the checkpoint; the same one resumes a stopped job")
    start.add_argument("--publish", help="kafka://servers to publish to topics instead of a folder below OUT")
    start.add_argument("--flush", default="10 seconds", help="interval between micro-batches (default 10 seconds)")
    start.add_argument("--offsets", type=start_offsets, help="where to start: earliest, latest or 0=1200,1=latest")
    start.add_argument("--partitions", type=int, help="number of the topic's partitions, needed with offsets by partition")
    start.add_argument("--most", type=int, help="most records (topic) or files (folder) in a micro-batch")
    start.add_argument("--master", help="Spark master, e.g. local[*]; default: from the environment")
    args = parser.parse_args()
    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            print(f"{name:32s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return
    spark = build_session(f"tidemark-{args.job}", master=args.master)
    if args.command == "start":
        service.run_until_stopped(service.JOBS[args.job](spark, args.source, args.out, args.publish, args.flush, args.offsets,
                                                         args.partitions, args.most))
        return
    result = available[args.job](spark, args.base)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
