"""Command line: run a named query or the streaming sales processor.

    python -m salesflow queries
    python -m salesflow run stream_queries.product_window_stream --data /landed --out /out/windows
    python -m salesflow processor --source /landed/sales --root /out/processor --checkpoint /ckpt/processor
    python -m salesflow processor --kafka broker:9092 --topic sales-raw --root ... --checkpoint ...
    python -m salesflow sinks --data /landed --root /out/tables --checkpoint /ckpt/tables --max-files 50

With spark-submit, pass this file as the application and the same arguments.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame

from salesflow.plans import query_functions
from salesflow.session import get_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salesflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("queries", help="list the named queries")
    run = sub.add_parser("run", help="run a query and write its result")
    run.add_argument("query", help="module.function, as listed by 'queries'")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="output folder")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    proc = sub.add_parser("processor", help="start the streaming sales processor")
    proc.add_argument("--source", help="folder of landed sale message files")
    proc.add_argument("--kafka", help="bootstrap servers of a live topic")
    proc.add_argument("--topic", default="sales-raw")
    proc.add_argument("--publish", help="bootstrap servers to send the derived topics to, instead of landing them")
    proc.add_argument("--root", required=True, help="output folder of the branches")
    proc.add_argument("--checkpoint", required=True, help="checkpoint folder (shared storage)")
    proc.add_argument("--continuous", action="store_true", help="keep running instead of draining what is there")
    proc.add_argument("--max-files", type=int, help="landed files taken by one micro-batch at most")
    proc.add_argument("--max-offsets", type=int, help="topic messages taken by one micro-batch at most")
    sinks = sub.add_parser("sinks", help="fill the five stored tables from their landed topics")
    sinks.add_argument("--data", help="folder holding <topic>.parquet")
    sinks.add_argument("--kafka", help="bootstrap servers of live topics")
    sinks.add_argument("--max-offsets", type=int, help="topic messages taken by one micro-batch at most")
    sinks.add_argument("--root", required=True, help="output folder of the tables")
    sinks.add_argument("--checkpoint", required=True, help="checkpoint folder (shared storage)")
    sinks.add_argument("--max-files", type=int, help="landed files taken by one micro-batch at most")
    sinks.add_argument("--continuous", action="store_true", help="keep running instead of draining what is there")
    args = parser.parse_args(argv)

    if args.command == "queries":
        for name, fn in sorted(query_functions().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    spark = get_session()
    if args.command == "run":
        fn = query_functions()[args.query]
        fn(spark, args.data).write.mode("overwrite").format(args.format).save(args.out)
        return
    from salesflow.sources.tables import kafka_messages, stream_messages, stream_topic
    from salesflow.streaming import pipeline, sinks as writers, upserts

    if args.command == "sinks":
        if not args.kafka and not args.data:
            parser.error("sinks needs --data or --kafka")

        def topic(name: str) -> DataFrame:
            if args.kafka:
                live = upserts.LIVE_TOPICS[name]
                return kafka_messages(spark, args.kafka, live, max_offsets_per_trigger=args.max_offsets)
            return stream_topic(spark, args.data, name, args.max_files)

        upserts.run_all(topic, args.root, args.checkpoint, not args.continuous)
        return
    if args.kafka:
        messages = kafka_messages(spark, args.kafka, args.topic, max_offsets_per_trigger=args.max_offsets)
    elif args.source:
        messages = stream_messages(spark, args.source, args.max_files)
    else:
        parser.error("processor needs --source or --kafka")
    publish = writers.to_kafka(args.publish) if args.publish else None
    pipeline.run(messages, args.root, args.checkpoint, not args.continuous, publish)


if __name__ == "__main__":
    main()
