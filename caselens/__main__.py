"""Command line: run the full report, serve run requests, or show any job's result.

    python -m caselens report TABLES_DIR [--top-n 10] [--out OUT_DIR]
    python -m caselens report-files JSON_PATH [--top-n 10] [--out OUT_DIR]
    python -m caselens run-requests TABLES_DIR [--out OUT_DIR]
    python -m caselens show JOB TABLES_DIR [--rows 20]

The session comes from ``SparkSession.builder.getOrCreate()``, so
``spark-submit`` settings (master, ``spark.checkpoint.dir``, ...) apply.
"""

from __future__ import annotations

import argparse
import sys

from caselens.plans import applications, extracts, sql
from caselens.streaming import ingest, running, upsert

# Jobs that ``show`` can run, by name: every job of (spark, tables_dir).
JOBS = {
    **{name: getattr(applications, name) for name in (
        "record_count", "distinct_officers", "top_agents", "agent_counts", "officer_case_counts",
        "top_officers", "non_empty_agents", "word_counts", "top_words", "word_tokens", "word_record_counts",
        "normalize_dates", "complete_date_pairs", "duration_days", "duration_histogram", "mean_duration",
        "strict_mean_duration", "mean_duration_by_officer", "mean_duration_by_year", "invalid_consultation_dates",
        "approx_duration_quantiles", "duplicate_rows", "field_fill_profile", "approx_distinct_officers",
        "approx_distinct_agents", "approx_distinct_words", "approx_top_agents", "approx_top_words",
        "latest_application_versions", "decision_outcomes_by_type", "received_by_year",
    )},
    **{name: getattr(extracts, name) for name in (
        "json_scan", "corrupt_json_lines", "record_count_by_file", "inferred_schema", "schema_report",
        "record_count_report", "officer_report", "top_agents_report", "word_count_report",
        "mean_duration_report", "full_report", "run_requests_batch",
    )},
    **{name: getattr(sql, name) for name in ("sql_consultation_dates", "sql_durations", "sql_average_duration")},
    **{name: getattr(running, name) for name in (
        "streaming_record_count", "streaming_distinct_officers", "streaming_top_agents",
        "streaming_word_counts", "streaming_mean_duration",
    )},
    "streaming_json_ingest": ingest.streaming_json_ingest,
    "streaming_full_report": ingest.streaming_full_report,
    "extract_upsert": upsert.extract_upsert,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="caselens", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="write the six text reports over the raw extract")
    report.add_argument("tables_dir")
    report.add_argument("--top-n", default="10", help="number of top agents, as typed")
    report.add_argument("--out", default=None, help="report folder (default: under spark.checkpoint.dir)")
    files = sub.add_parser("report-files", help="write the six text reports over JSON Lines files")
    files.add_argument("json_path")
    files.add_argument("--top-n", default="10", help="number of top agents, as typed")
    files.add_argument("--out", default=None, help="report folder (default: under spark.checkpoint.dir)")
    requests = sub.add_parser("run-requests", help="validate and serve every requested run")
    requests.add_argument("tables_dir")
    requests.add_argument("--out", default=None)
    show = sub.add_parser("show", help="print the first rows of a job's result")
    show.add_argument("job", choices=sorted(JOBS))
    show.add_argument("tables_dir")
    show.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    try:
        top_n = extracts.parse_top_n(args.top_n) if args.command in ("report", "report-files") else None
    except extracts.InvalidTopN as exc:
        parser.error(str(exc))

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName("caselens").getOrCreate()
    if args.command == "report":
        lines = extracts.full_report(spark, args.tables_dir, n=top_n, out_dir=args.out)
        lines.groupBy("report").count().orderBy("report").show(truncate=False)
    elif args.command == "report-files":
        lines = extracts.json_files_report(spark, args.json_path, n=top_n, out_dir=args.out)
        lines.groupBy("report").count().orderBy("report").show(truncate=False)
    elif args.command == "run-requests":
        extracts.run_requests_batch(spark, args.tables_dir, out_dir=args.out).orderBy("run_id").show(truncate=False)
    else:
        JOBS[args.job](spark, args.tables_dir).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
