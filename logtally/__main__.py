"""Run one job from the command line and write its result as Parquet.

    python -m logtally JOB DATA_DIR OUT_DIR [--master MASTER] [--conf KEY=VALUE ...]
    python -m logtally --list
"""

from __future__ import annotations

import argparse
import inspect

from logtally.plans import changelog, dialog, occupancy, pubsub, regions, sensors, weather
from logtally.streaming import bookings as stream_bookings
from logtally.streaming import changelog as stream_changelog
from logtally.streaming import dialog as stream_dialog
from logtally.streaming import members as stream_members
from logtally.streaming import occupancy as stream_occupancy
from logtally.streaming import pubsub as stream_pubsub
from logtally.streaming import sensors as stream_sensors
from logtally.streaming import weather as stream_weather

MODULES = (
    regions, changelog, sensors, weather, dialog, pubsub, occupancy,
    stream_bookings, stream_changelog, stream_dialog, stream_members, stream_occupancy, stream_pubsub, stream_sensors, stream_weather,
)


def jobs() -> dict:
    """Public functions of the job modules taking (spark, data_dir) and nothing else that is required."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and rest_optional:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m logtally", description="Run one logtally job and write its result.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting KEY=VALUE")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return
    if args.job not in table or not (args.data_dir and args.out_dir):
        parser.error(f"unknown job or missing folders; jobs: {', '.join(sorted(table))}")
    from logtally.session import build_session

    conf = dict(kv.split("=", 1) for kv in args.conf)
    spark = build_session(args.master, f"logtally-{args.job}", conf)
    table[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
