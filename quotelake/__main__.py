"""Command line: run the pipeline over a folder of landing tables.

    python -m quotelake --tables DIR --root DIR [--loaded-at TS] [--seed]

Normalizes the landings into ``ROOT/silver`` and loads them into
``ROOT/gold``.  ``--seed`` first writes the stored Gold tables of
``--tables`` (the ``*_base`` tables) as the state to load onto.  Running the
command again over the same landings changes nothing.
"""

from __future__ import annotations

import argparse

from quotelake.plans import jobs
from quotelake.session import build_session, use_utc
from quotelake.sources import tables
from quotelake.sources.gold_store import GoldStore
from quotelake.sources.workspace import Workspace


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quotelake", description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder of the landing tables")
    parser.add_argument("--root", required=True, help="folder of the Silver and Gold zones")
    parser.add_argument("--loaded-at", default=None, help="load instant (UTC); default now")
    parser.add_argument("--seed", action="store_true", help="seed Gold from the *_base tables")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    spark = build_session("quotelake", master=args.master)
    use_utc(spark)
    root = args.root.rstrip("/")
    zones = jobs.Zones(bronze=f"{root}/bronze", silver=f"{root}/silver", gold=f"{root}/gold",
                       work=Workspace(spark, f"{root}/work"))
    store = GoldStore(spark, zones.gold)
    if args.seed and store.version() is None:
        store.seed(tables.history_base(spark, args.tables), tables.current_base(spark, args.tables),
                   tables.change_base(spark, args.tables))
    version = jobs.bronze_to_gold_job(spark, tables.landings(spark, args.tables), zones,
                                      args.loaded_at)
    print(f"committed Gold version {version}")
    spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
