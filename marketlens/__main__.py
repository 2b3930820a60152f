"""Command-line entry points: ``python -m marketlens <job> [options]``.

Jobs:
  anomaly-load     score landed quotes and upsert them into the scored-tick table
  anomaly-stream   the same as a Structured Streaming job under a checkpoint
  tick-stream      parse the landed topic into ticks and quarantined rejects
  stall-alerts     alert to markets that fall silent in session, as a streaming job
  gated-feed       forward in-session quotes as keyed envelope messages
  gated-feed-stream  the same as a Structured Streaming job
  gated-load       forward in-session quotes, then score and upsert only those
  indicator-load   check, parse, clean and append indicator responses
  reclock          repair the scored-tick table so that timestamp_utc = timestamp
  compact          put all writes to the scored-tick table into one folder
"""

from __future__ import annotations

import argparse
import json
import sys

from marketlens.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="marketlens", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = p.add_subparsers(dest="job", required=True)

    a = sub.add_parser("anomaly-load", help="batch scoring and upsert")
    a.add_argument("--source", required=True, help="folder holding quote_messages.parquet")
    a.add_argument("--target", required=True, help="scored-tick table")
    a.add_argument("--rejects", help="quarantine table for records and quotes without a tick")
    a.add_argument("--alerts", help="alerts table")
    a.add_argument("--audit", help="audit table, one row per written day")
    a.add_argument("--size", default="5 minutes")
    a.add_argument("--slide", default="1 minute")
    a.add_argument("--threshold", type=float, default=3.0)
    a.add_argument("--verdict", choices=["last_window", "any"], default="last_window")

    def records(job: argparse.ArgumentParser) -> None:
        job.add_argument("--source", help="landed record files (folder or file)")
        job.add_argument("--kafka-source", help="read the topic from these Kafka servers instead")
        job.add_argument("--source-topic", default="stock_data")

    def windows(job: argparse.ArgumentParser) -> None:
        job.add_argument("--size", default="5 minutes")
        job.add_argument("--slide", default="1 minute")
        job.add_argument("--threshold", type=float, default=3.0)

    s = sub.add_parser("anomaly-stream", help="streaming scoring and upsert")
    records(s)
    windows(s)
    s.add_argument("--delay", default="1 minute", help="how late a quote may arrive")
    s.add_argument("--target", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--alerts")
    s.add_argument("--audit")
    s.add_argument("--verdict", choices=["last_window", "any"], default="last_window")
    s.add_argument("--max-files-per-trigger", type=int)
    s.add_argument("--continuous", action="store_true",
                   help="keep running with a processing-time trigger instead of stopping at the end")
    s.add_argument("--interval", default="1 minute")

    t = sub.add_parser("tick-stream", help="streaming parse into ticks and rejects")
    records(t)
    t.add_argument("--ticks", required=True)
    t.add_argument("--rejects", required=True)
    t.add_argument("--checkpoint", required=True)

    w = sub.add_parser("stall-alerts", help="alerts for markets in session that fall silent")
    records(w)
    w.add_argument("--calendar", required=True, help="folder holding markets and listings tables")
    w.add_argument("--alerts", required=True)
    w.add_argument("--checkpoint", required=True)
    w.add_argument("--longest", default="5 minutes", help="how long a market may be silent")

    g = sub.add_parser("gated-feed", help="forward in-session quotes")
    g.add_argument("--source", required=True, help="folder holding quote_messages.parquet")
    g.add_argument("--calendar", required=True, help="folder holding markets and listings tables")
    g.add_argument("--target", required=True, help="folder for the keyed messages")
    g.add_argument("--kafka-servers", help="publish to Kafka instead of the folder")
    g.add_argument("--topic", default="stock_data")

    f = sub.add_parser("gated-feed-stream", help="forward in-session quotes as they arrive")
    records(f)
    f.add_argument("--calendar", required=True, help="folder holding markets and listings tables")
    f.add_argument("--target", help="folder for the keyed messages")
    f.add_argument("--checkpoint", required=True)
    f.add_argument("--kafka-servers", help="publish to Kafka instead of the folder")
    f.add_argument("--topic", default="gated_stock_data")

    o = sub.add_parser("gated-load", help="publish in-session quotes and upsert their scores")
    o.add_argument("--source", required=True, help="folder holding quote_messages.parquet")
    o.add_argument("--calendar", required=True, help="folder holding markets and listings tables")
    o.add_argument("--messages", required=True, help="folder for the keyed messages")
    o.add_argument("--target", required=True, help="scored-tick table")

    i = sub.add_parser("indicator-load", help="load indicator responses")
    i.add_argument("--responses", required=True, help="indicator_responses Parquet table")
    i.add_argument("--target", required=True, help="indicator table (appended)")
    i.add_argument("--failures", help="failure report table")
    i.add_argument("--countries", help="countries table for the coverage report")
    i.add_argument("--codes", help="indicator_codes table for the coverage report")
    i.add_argument("--repeatable", action="store_true",
                   help="upsert by (country, indicator_code, date), latest request winning, "
                        "instead of appending")

    r = sub.add_parser("reclock", help="repair timestamp_utc in a stored table")
    r.add_argument("--table", required=True)

    c = sub.add_parser("compact", help="put all writes to a scored-tick table into one folder")
    c.add_argument("--table", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"marketlens-{args.job}", master=args.master)
    result: dict = {"job": args.job}
    if args.job == "anomaly-load":
        from marketlens.plans.store import run_anomaly_load
        result["rows"] = run_anomaly_load(spark, args.source, args.target, args.rejects, args.alerts,
                                          args.audit, args.size, args.slide, args.threshold,
                                          args.verdict)
    elif args.job in ("anomaly-stream", "tick-stream", "gated-feed-stream", "stall-alerts"):
        result |= _run_stream(spark, args)
    elif args.job == "gated-load":
        from marketlens.plans.store import run_gated_load
        result["rows"] = run_gated_load(spark, args.source, args.calendar, args.messages, args.target)
    elif args.job == "gated-feed":
        from marketlens.operators.sessions import in_session
        from marketlens.sinks.messages import encode_quotes, publish_to_folder, publish_to_kafka
        from marketlens.sources.calendar import market_symbols, read_listings, read_markets
        from marketlens.sources.quotes import read_quote_records, ticks_from_records
        calendar = market_symbols(read_markets(spark, args.calendar), read_listings(spark, args.calendar))
        messages = encode_quotes(in_session(ticks_from_records(read_quote_records(spark, args.source)),
                                            calendar), zone_col="timezone")
        if args.kafka_servers:
            publish_to_kafka(messages, args.kafka_servers, args.topic)
        else:
            publish_to_folder(messages, args.target)
    elif args.job == "indicator-load" and args.repeatable:
        from marketlens.plans.indicators import upsert_latest_observations
        result["table_rows"] = upsert_latest_observations(spark, spark.read.parquet(args.responses),
                                                          args.target)
    elif args.job == "indicator-load":
        from marketlens.plans.indicators import run_indicator_load
        result["table_rows"] = run_indicator_load(spark, args.responses, args.target, args.failures,
                                                  args.countries, args.codes)
    elif args.job == "reclock":
        from marketlens.plans.store import run_reclock
        result["rows"] = run_reclock(spark, args.table)
    elif args.job == "compact":
        from marketlens.sinks.tables import merge_writes
        merge_writes(spark, args.table)
    print(json.dumps(result))
    return 0


def _run_stream(spark, args: argparse.Namespace) -> dict:
    """Run a streaming job to its end; count its micro-batches and the rows they dropped as late."""
    from marketlens.sinks.messages import publish_to_kafka
    from marketlens.sources.calendar import market_symbols, read_listings, read_markets
    from marketlens.streaming import jobs
    from marketlens.streaming.source import read_kafka_stream
    from marketlens.streaming.watch import run_stall_alert_stream
    records = (read_kafka_stream(spark, args.kafka_source, args.source_topic) if args.kafka_source
               else args.source)
    if records is None:
        raise SystemExit("give --source or --kafka-source")
    dropped = jobs.DroppedRows()
    spark.streams.addListener(dropped)
    try:
        if args.job == "anomaly-stream":
            trigger = {"processingTime": args.interval} if args.continuous else None
            query = jobs.run_anomaly_stream(
                spark, records, args.target, args.checkpoint, alerts_target=args.alerts,
                audit_target=args.audit, size=args.size, slide=args.slide, delay=args.delay,
                threshold=args.threshold, verdict=args.verdict,
                max_files_per_trigger=args.max_files_per_trigger, trigger=trigger)
        elif args.job == "tick-stream":
            query = jobs.run_tick_stream(spark, records, args.ticks, args.rejects, args.checkpoint)
        elif args.job == "stall-alerts":
            markets = read_markets(spark, args.calendar)
            query = run_stall_alert_stream(spark, records, markets, market_symbols(markets, read_listings(spark, args.calendar)),
                                           args.alerts, args.checkpoint, args.longest)
        else:
            calendar = market_symbols(read_markets(spark, args.calendar), read_listings(spark, args.calendar))
            publish = (lambda messages: publish_to_kafka(messages, args.kafka_servers, args.topic)
                       ) if args.kafka_servers else None
            query = jobs.run_gated_feed_stream(spark, records, calendar, args.target, args.checkpoint,
                                               publish=publish)
        query.awaitTermination()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    finally:
        spark.streams.removeListener(dropped)
    return {"batches": len(dropped.batches), "dropped_rows": sum(dropped.batches.values())}


if __name__ == "__main__":
    sys.exit(main())
