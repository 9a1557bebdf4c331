"""Run a txlake job from the command line.

    python -m txlake bronze|silver|gold|gold-restart|marts|retail --tables DIR [--store DIR]
    python -m txlake load --exports DIR --store DIR
    python -m txlake replay --ceiling 50000000 --store DIR
    python -m txlake correct-cities --store DIR
    python -m txlake withdraw --files TEXT --store DIR
    python -m txlake stream --tables DIR --landing DIR --state DIR

``--tables`` is a folder of ``<table>.parquet`` inputs, ``--exports`` one of
CSV files, ``<source>/*.csv``. Tables go to the lasting ``--store``, or else to
a new run folder under ``spark.checkpoint.dir``; the streaming job keeps its
state under ``--state`` and reads export files under ``--landing/<source>``.
Session settings already given (for example by spark-submit) are kept.
"""

from __future__ import annotations

import argparse
from decimal import Decimal

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from txlake.config import FEEDS
from txlake.plans import bronze, gold, loads, marts, retail, silver, upkeep
from txlake.sources.lasting import LastingWarehouse
from txlake.sources.tables import TableDir, Warehouse
from txlake.streaming.incremental import IncrementalSilver

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def session() -> SparkSession:
    spark = SparkSession.builder.appName("txlake").getOrCreate()
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark


def report(star: gold.Star) -> None:
    for table in star.reports.values():
        table.show(truncate=False)


#: What each job needs besides its name.
JOBS = {"bronze": ["tables"], "silver": ["tables"], "gold": ["tables"], "gold-restart": ["tables"], "marts": ["tables"], "retail": ["tables"],
        "load": ["exports", "store"], "replay": ["ceiling", "store"], "correct-cities": ["store"], "withdraw": ["files", "store"],
        "stream": ["tables", "landing", "state"]}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="txlake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=list(JOBS))
    parser.add_argument("--tables", help="folder of <table>.parquet inputs")
    parser.add_argument("--exports", help="folder with one sub-folder of CSV exports per source")
    parser.add_argument("--store", help="folder of the lasting store")
    parser.add_argument("--ceiling", type=Decimal, help="replay: largest plausible amount from now on")
    parser.add_argument("--files", help="withdraw: part of the paths of the export files to take back")
    parser.add_argument("--landing", help="streaming: folder with one sub-folder of export files per source")
    parser.add_argument("--state", help="streaming: folder for silver, rejects, dimensions and checkpoints")
    args = parser.parse_args(argv)
    missing = [f"--{name}" for name in JOBS[args.job] if getattr(args, name) is None]
    if missing:
        parser.error(f"{args.job} needs {' and '.join(missing)}")
    spark = session()
    wh = LastingWarehouse(spark, args.store) if args.store else Warehouse.for_run(spark, args.job)
    if args.job == "bronze":
        bronze.land_feeds(spark, args.tables, wh).show(truncate=False)
    elif args.job == "silver":
        build = silver.build_silver(spark, args.tables, wh, collapse=True)
        build.reconciliation.show(truncate=False)
        build.reasons.show(truncate=False)
    elif args.job in ("gold", "gold-restart"):
        report(gold.build_star(spark, args.tables, wh, prior_dims=args.job == "gold-restart"))
    elif args.job == "marts":
        marts.build_marts(gold.build_star(spark, args.tables, wh)).show(truncate=False)
    elif args.job == "retail":
        retail.retail.bucket_report(retail.reload_retail(spark, args.tables, wh)).show(truncate=False)
    elif args.job == "load":
        report(loads.load_exports(spark, args.exports, args.store))
    elif args.job == "replay":
        print(f"transactions recovered: {upkeep.replay_rejects(wh, args.ceiling).count()}")
        upkeep.update_star(wh)
    elif args.job == "correct-cities":
        upkeep.correct_cities(wh)
    elif args.job == "withdraw":
        upkeep.withdraw_files(wh, F.col("_source_file").contains(args.files)).groupBy("stays").count().show()
    else:
        tables = TableDir(spark, args.tables)
        prior = {dim: tables.read(t) for dim, t in gold.PRIOR_TABLES.items()}
        job = IncrementalSilver(spark, {f.source_system: f"{args.landing}/{f.source_system}" for f in FEEDS},
                                args.state, prior_dims=prior)
        job.run_available()
        print(f"silver rows: {job.silver().count()}")
    if args.job in ("replay", "correct-cities", "withdraw"):
        marts.build_marts(gold.stored_star(wh), but=(upkeep.DAILY_MART,)).show(truncate=False)


if __name__ == "__main__":
    main()
