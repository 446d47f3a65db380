"""Command line: run one job over a panel folder and print or save its result.

    python -m panelkit list
    python -m panelkit run cohort_gap --data /path/to/panel [--out /path/result] [--show 20]
    python -m panelkit build-marts --data /path/to/panel
    python -m panelkit refresh --data /path/to/panel --run-id 202507070600 --landing /shared/landing
    python -m panelkit stream --data /path/to/panel --workspace /shared/refresh

``build-marts`` and ``refresh`` exit non-zero when a check fails or a run
does not fully apply, after writing what they could.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from panelkit.plans import analytics, checks, feed, ingest, marts, publish
from panelkit.session import build_session
from panelkit.sinks.landing import LandingStore
from panelkit.streaming import feed_stream

MODULES = (marts, analytics, checks, feed, ingest, publish)


def _is_job(fn) -> bool:
    try:
        params = list(inspect.signature(fn).parameters)
    except (TypeError, ValueError):
        return False
    return params[:2] == ["spark", "base_dir"]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ \
                    and not name.startswith("_") and fn.__doc__ and _is_job(fn):
                found.setdefault(name, fn)
    for name in ("stream_quarantine_pages", "stream_run_summary", "refresh_stream", "refresh_restart"):
        found[name] = getattr(feed_stream, name)
    return dict(sorted(found.items()))


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="panelkit")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--data", required=True)
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    bm = sub.add_parser("build-marts")
    bm.add_argument("--data", required=True)
    bm.add_argument("--entities", help="entity list kept elsewhere, CSV or Parquet")
    bm.add_argument("--indicators", help="indicator list kept elsewhere, CSV or Parquet")
    rf = sub.add_parser("refresh")
    rf.add_argument("--data", required=True)
    rf.add_argument("--run-id", type=int)
    rf.add_argument("--landing", required=True, help="folder of the landing table that refreshes add to")
    sv = sub.add_parser("refresh-service", help="fetch from the paged service and land the result")
    sv.add_argument("--data", required=True)
    sv.add_argument("--landing", required=True, help="folder of the landing table that refreshes add to")
    sv.add_argument("--service", help="address of the live service; without it, planned requests are answered from service_pages")
    ud = sub.add_parser("undo-refresh")
    ud.add_argument("--data", required=True)
    ud.add_argument("--landing", required=True)
    ud.add_argument("--run-id", type=int, required=True)
    st = sub.add_parser("stream")
    st.add_argument("--data", required=True)
    st.add_argument("--workspace", required=True)
    for p in (run, bm, rf, sv, ud, st):
        p.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    if args.cmd == "list":
        for name, fn in jobs().items():
            print(f"{name:28s} {fn.__doc__.strip().splitlines()[0]}")
        return 0
    spark = build_session(args.master or "local[*]")
    if args.cmd == "run":
        df = jobs()[args.job](spark, args.data)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0
    if args.cmd == "build-marts":
        given = {"entity_metadata": args.entities, "indicator_metadata": args.indicators}
        lists = {name: path for name, path in given.items() if path}
        publish.build_marts(spark, args.data, lists=lists).show(25, truncate=False)
        return 0
    if args.cmd == "refresh":
        store = LandingStore(spark, args.landing)
        ingest.refresh_run(spark, args.data, args.run_id, store=store).show(truncate=False)
        return 0
    if args.cmd == "refresh-service":
        store = LandingStore(spark, args.landing)
        if args.service:
            ingest.refresh_live_service(spark, args.data, {"base_url": args.service}, store)
        else:
            ingest.refresh_from_service(spark, args.data, fail_on_error=True, store=store)
        return 0
    if args.cmd == "undo-refresh":
        ingest.undo_refresh(spark, args.data, args.run_id, store=LandingStore(spark, args.landing))
        return 0
    if args.cmd == "stream":
        feed_stream.refresh_stream_run(spark, args.data, args.workspace)
        return 0
    return 1


if __name__ == "__main__":
    sys.exit(main())
