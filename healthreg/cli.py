"""Command-line entry for schedulers.

    spark-submit --py-files healthreg.zip -m healthreg.cli monthly_refresh --root hdfs:///registry --as-of 2024-06-10
    python -m healthreg.cli curated_workforce --root /data/registry --period 202403 --write /data/out/wf_202403

Any job of ``healthreg.plans`` or ``healthreg.streaming`` can be named. Its
result is written as Parquet to ``--write`` when given, otherwise a few rows
are shown. ``monthly_refresh`` runs the scheduler variant, which exits with
an error when a serving table was rejected.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from healthreg.plans import analytics, approx, backfill, curation, graph, history, landing, models, reports, serving, steps
from healthreg.session import build_session
from healthreg.streaming import archives as stream_archives
from healthreg.streaming import assignments as stream

MODULES = (curation, serving, landing, reports, analytics, history, backfill, approx, graph, models, steps, stream, stream_archives)


def find_job(name: str):
    """The job function called ``name`` (any ``job(spark, root, ...)`` of the package)."""
    if name == "monthly_refresh":
        return landing.run_monthly_refresh
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write or show its result."""
    parser = argparse.ArgumentParser(prog="healthreg", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("--root", required=True, help="folder holding the registry tables")
    parser.add_argument("--period", help="snapshot month yyyyMM")
    parser.add_argument("--as-of", dest="as_of", help="ingestion date yyyy-mm-dd")
    parser.add_argument("--out", help="folder for the job's state and outputs")
    parser.add_argument("--write", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master, for runs outside spark-submit")
    args = parser.parse_args(argv)

    job = find_job(args.job)
    accepted = inspect.signature(job).parameters
    kwargs = {k: v for k, v in (("period", args.period), ("as_of", args.as_of), ("out", args.out)) if v is not None}
    if "kwargs" not in accepted:
        unknown = [k for k in kwargs if k not in accepted]
        if unknown:
            raise SystemExit(f"{args.job} does not take {', '.join(unknown)}")
    spark = build_session(f"healthreg-{args.job}", args.master)
    result = job(spark, args.root, **kwargs)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
