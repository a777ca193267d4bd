"""Run one job on a folder of tables and write its result.

    python -m voltledger <job> <tables_dir> <output_dir> [--as-of TIME] [--store DIR] [--format parquet|csv|json]

``--as-of`` is the run time (ISO format) and ``--store`` the lasting store the job adds to;
a nightly job needs both, so that each run bills only what is still due.
Intermediate results are removed once the output is written.
The session comes from the environment (``spark-submit`` settings) or a local one.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime

from voltledger import jobs
from voltledger.session import local_session, temporary_runs
from voltledger.sources.sinks import InvoiceStore, SyncLogStore


def available_jobs() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]}


def job_options(spark, job, as_of: datetime | None, store: str | None) -> dict:
    """The keyword arguments of ``job`` for a run time and a store folder."""
    takes, options = inspect.signature(job).parameters, {}
    if as_of is not None:
        if "as_of" not in takes:
            raise ValueError("takes no --as-of")
        options["as_of"] = as_of
    if store is not None:
        if "store_dir" in takes:
            options["store_dir"] = store
        elif "store" in takes:
            kind = SyncLogStore if "SyncLogStore" in str(takes["store"].annotation) else InvoiceStore
            options["store"] = kind(spark, store)
        else:
            raise ValueError("takes no --store")
    elif "store_dir" in takes and takes["store_dir"].default is inspect.Parameter.empty:
        raise ValueError("needs --store")
    return options


def main(argv: list[str] | None = None) -> None:
    names = available_jobs()
    parser = argparse.ArgumentParser(prog="voltledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(names))
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--as-of", type=datetime.fromisoformat)
    parser.add_argument("--store")
    args = parser.parse_args(argv)
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession() or local_session()
    try:
        options = job_options(spark, names[args.job], args.as_of, args.store)
    except ValueError as wrong:
        parser.error(f"{args.job} {wrong}")
    with temporary_runs(spark):
        result = names[args.job](spark, args.tables_dir, **options)
        result.write.mode("errorifexists").format(args.format).save(args.output_dir)


if __name__ == "__main__":
    main()
