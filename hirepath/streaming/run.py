"""Run one stream continuously on a cluster.

    spark-submit --py-files hirepath.zip hirepath/streaming/run.py STREAM LANDING OUTPUT CHECKPOINT
        [--candidates TABLES_DIR] [--every "1 minute"]

STREAM is one of ingest, funnel, weekly, stale, waiting, current_stage. LANDING is the folder (or glob)
where event files arrive; OUTPUT is where the stream keeps its result; CHECKPOINT holds its
progress and state, and restarting with the same CHECKPOINT resumes where it stopped. The
current-stage stream also needs the candidates table (``--candidates``).
"""

from __future__ import annotations

import argparse
import os

from hirepath.session import build_session
from hirepath.sources.tables import read_table
from hirepath.streaming import current_stage, ingest, running, stale, waiting
from hirepath.streaming.source import read_event_stream


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one hirepath stream.")
    parser.add_argument("stream", choices=["ingest", "funnel", "weekly", "stale", "waiting", "current_stage"])
    parser.add_argument("landing")
    parser.add_argument("output")
    parser.add_argument("checkpoint")
    parser.add_argument("--candidates")
    parser.add_argument("--every", default="1 minute")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"hirepath-stream-{args.stream}")
    events = read_event_stream(spark, args.landing)
    timing = {"available_now": False, "processing_time": args.every}
    if args.stream == "ingest":
        query = ingest.start_event_ingest(
            events, os.path.join(args.output, "events"), os.path.join(args.output, "quarantine"), args.checkpoint, **timing
        )
    elif args.stream == "funnel":
        query = running.start_funnel_counts(events, args.output, args.checkpoint, **timing)
    elif args.stream == "weekly":
        query = running.start_weekly_counts(events, args.output, args.checkpoint, **timing)
    elif args.stream == "stale":
        query = stale.start_stale_stays(events, args.output, args.checkpoint, **timing)
    elif args.stream == "waiting":
        query = waiting.start_waiting_candidates(events, args.output, args.checkpoint, **timing)
    else:
        if not args.candidates:
            parser.error("current_stage needs --candidates")
        current_stage.store_initial(spark, read_table(spark, args.candidates, "candidates"), args.output)
        query = current_stage.start_current_stage(spark, events, args.output, args.checkpoint, **timing)
    query.awaitTermination()


if __name__ == "__main__":
    main()
