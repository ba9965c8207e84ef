"""Command line: run one job over a folder of input tables.

    python -m tally list
    python -m tally run sorted_word_count_job /data/tables --out /shared/out/wc
    python -m tally run top_ip_addresses /data/tables --param k=20 --show 20

Jobs are the public functions of `tally.plans` taking (spark, data_dir, ...);
``--param name=value`` passes keyword arguments (integers when they look like
integers), ``--out`` passes `out_dir` to jobs that write.  Without ``--show``
the result is written to the ``noop`` sink, which runs the whole job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tally.plans import discovery_jobs, history_jobs, log_jobs, search_jobs, streaming_jobs, table_jobs, text_jobs, usercode_jobs

_MODULES = (text_jobs, search_jobs, log_jobs, table_jobs, history_jobs, discovery_jobs, usercode_jobs, streaming_jobs)
_HELPERS = {"blocks", "access_log", "catalog", "export_lines", "loaded", "corpus_word_counts"}


def jobs() -> dict:
    """Public job functions by name, without those that need another table as an argument."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if (inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_")
                    and name not in _HELPERS):
                params = inspect.signature(fn).parameters
                given = [p.name for p in params.values() if p.default is p.empty]
                if given == ["spark", "data_dir"]:
                    found[name] = fn
    return found


def _value(text: str):
    return int(text) if text.lstrip("+-").isdigit() else text


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and list or run a job; returns the exit code."""
    parser = argparse.ArgumentParser(prog="python -m tally")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", dest="out_dir")
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    run.add_argument("--show", type=int, default=0, metavar="ROWS")
    run.add_argument("--master")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0

    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m tally list'")
    fn = registry[args.job]
    kwargs = dict(p.split("=", 1) for p in args.param)
    kwargs = {k: _value(v) for k, v in kwargs.items()}
    if args.out_dir:
        if "out_dir" not in inspect.signature(fn).parameters:
            parser.error(f"job {args.job!r} writes no outputs; drop --out")
        kwargs["out_dir"] = args.out_dir

    from tally.session import build_session
    spark = build_session(f"tally-{args.job}", master=args.master)
    result = fn(spark, args.data_dir, **kwargs)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
