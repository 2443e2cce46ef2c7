"""Command line: run or resume the four stages and print the flagged campaigns.

    python -m harrier --logs 'hdfs:///logs/collector*/malware*.log' --workspace hdfs:///work/run1
    python -m harrier --lines-table /data/log_lines.parquet --workspace /shared/run1 --k 200

Run it with spark-submit on a cluster; the session's spark.checkpoint.dir
must name a folder that every executor can reach.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from harrier.config import DEFAULT_CONFIG
from harrier.plans import pipeline
from harrier.sources.logs import scan_log_files


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="harrier", description=__doc__.split("\n\n")[0])
    src = ap.add_mutually_exclusive_group(required=True)
    src.add_argument("--logs", nargs="+", help="raw tab-separated log files or globs")
    src.add_argument("--lines-table", help="Parquet table of log_file, line_no, line")
    ap.add_argument("--workspace", required=True, help="folder for stage outputs; rerun to resume")
    ap.add_argument("--k", type=int, default=DEFAULT_CONFIG.kmeans_k, help="k-means clusters")
    ap.add_argument("--strict", action="store_true", help="stop on the first malformed line instead of quarantining")
    ap.add_argument("--match", choices=["contains", "exact"], default=DEFAULT_CONFIG.match)
    ap.add_argument("--ratings", choices=["binary", "count"], default=DEFAULT_CONFIG.rating_mode,
                    help="rate each host-family pair 1 or by its detection count")
    ap.add_argument("--implicit", action="store_true", help="fit implicit-feedback ALS instead of explicit")
    args = ap.parse_args(argv)

    spark = SparkSession.builder.appName("harrier").getOrCreate()
    cfg = DEFAULT_CONFIG.with_(kmeans_k=args.k, match=args.match, rating_mode=args.ratings,
                               implicit_prefs=args.implicit,
                               on_malformed="fail" if args.strict else "quarantine")
    if args.logs:
        lines = scan_log_files(spark, args.logs)
    else:
        lines = spark.read.parquet(args.lines_table).select("log_file", "line_no", "line")
    stages = pipeline.run_pipeline(spark, lines, args.workspace, cfg)
    for row in pipeline.targeted_campaigns(spark, stages).orderBy("sse", "cluster_id").collect():
        print(json.dumps(row.asDict(), sort_keys=True))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
