"""Run one job from the command line.

    spark-submit --py-files strideflow.zip -m strideflow JOB DATA_DIR [options]

The result is written as Parquet to ``--output`` (refusing an existing path) or printed
(``--show``, the first N rows, for a quick look only). Streaming jobs also take the folder
of a run, which they resume if it exists, a Kafka topic to read and the time between batches:

    ... score_activity_stream /data/motion --run /data/runs/live --model /data/models/accel \\
        --kafka broker:9092 --topic motion-accel --every "10 seconds"

Such a run goes on until it is stopped and needs no ``--output``: its tables are below
the run's folder, where the live reports read them (``--run`` again).
"""

from __future__ import annotations

import argparse
import inspect
import json

from pyspark.sql import SparkSession

from strideflow.plans import activity, har, messages, monitoring, streams, upkeep, windows
from strideflow.sources.topic import stream_kafka
from strideflow.streaming.runner import StreamRun


def jobs() -> dict:
    """Every job of the library by name (the ``__all__`` of each plan module)."""
    return {name: getattr(module, name) for module in (windows, activity, messages, streams, har, monitoring, upkeep)
            for name in module.__all__}


def arguments(argv: list[str] | None = None) -> argparse.Namespace:
    """The parsed command line; options that the job does not take are errors."""
    available = jobs()
    parser = argparse.ArgumentParser(prog="strideflow", description="Run one strideflow job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    parser.add_argument("--model", help="saved model to use, or where to save a new one")
    parser.add_argument("--run", help="folder of a streaming run, to start, resume or report on")
    parser.add_argument("--every", help="keep the run going, with this time between batches")
    parser.add_argument("--kafka", help="bootstrap servers to read the topic from")
    parser.add_argument("--topic", help="topic to read from Kafka")
    parser.add_argument("--offsets", type=json.loads, help='first offsets by partition, as {"0": 120}')
    parser.add_argument("--partitions", type=int, help="number of partitions of the topic, for --offsets")
    args = parser.parse_args(argv)
    taken = inspect.signature(available[args.job]).parameters
    if args.model and "model_path" not in taken:
        parser.error(f"{args.job} uses no saved model")
    if args.run and "run" not in taken:
        parser.error(f"{args.job} is not a streaming job")
    if (args.every or args.kafka) and not args.run:
        parser.error("--every and --kafka need the folder of a run: --run FOLDER")
    if bool(args.kafka) != bool(args.topic) or (args.offsets and not (args.kafka and args.partitions)):
        parser.error("--kafka and --topic go together; --offsets needs both and --partitions")
    if not (args.output or args.show or args.every):
        parser.error("say where the result goes: --output PATH, --show N, or both")
    return args


def main(argv: list[str] | None = None) -> None:
    args = arguments(argv)
    spark = SparkSession.builder.appName(f"strideflow-{args.job}").getOrCreate()
    options = {"model_path": args.model} if args.model else {}
    if args.run:
        starts = {int(p): int(o) for p, o in (args.offsets or {}).items()}
        source = stream_kafka(spark, args.kafka, args.topic, starts, args.partitions) if args.kafka else None
        options["run"] = StreamRun(args.run, source, args.every)
    result = jobs()[args.job](spark, args.data_dir, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
