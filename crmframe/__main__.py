"""Run one job from the command line.

    python -m crmframe keys.lookup_keys /data/crm --out /data/results/lookup_keys

``job`` is ``<module>.<function>`` of ``crmframe.plans`` or
``crmframe.streaming``; ``root`` is the folder holding ``<table>.parquet``
files. Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from crmframe.session import build_session

PACKAGES = ("crmframe.plans", "crmframe.streaming")


def find_job(name: str):
    """The job function named ``<module>.<function>`` in the job packages."""
    module, _, func = name.rpartition(".")
    if not module or not func:
        raise SystemExit(f"job must look like <module>.<function>, got {name!r}")
    for package in PACKAGES:
        try:
            mod = importlib.import_module(f"{package}.{module}")
        except ModuleNotFoundError:
            continue
        job = getattr(mod, func, None)
        if callable(job):
            return job
    raise SystemExit(f"no job {name!r} in {', '.join(PACKAGES)}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crmframe", description="Run a crmframe job over a folder of tables.")
    parser.add_argument("job", help="<module>.<function>, e.g. keys.lookup_keys or streaming pages.stream_ingest_pages")
    parser.add_argument("root", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and job state, if not configured")
    args = parser.parse_args(argv)

    job = find_job(args.job)
    spark = build_session(master=args.master)
    if args.checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None) \
            and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = job(spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
