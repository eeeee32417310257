"""Command line: run any analysis, or one of the table-writing jobs, with input and output locations.

    python -m qalam list
    python -m qalam run NAME --input DIR_OR_CSV --output PATH [--format parquet|csv|json] [--mode MODE]
    python -m qalam export-keywords --input DIR_OR_CSV --output DIR [--overwrite]
    python -m qalam snapshot --input DIR --output PATH [--overwrite]
    python -m qalam import-captions --input CSV --output DIR [--overwrite]
    python -m qalam validate --input DIR --clean PATH --quarantine PATH [--overwrite]
    python -m qalam parse-exports --input DIR [--files] --records PATH --quarantine PATH [--overwrite]
    python -m qalam load-exports --input DIR --quarantine PATH [--overwrite]
    python -m qalam index-images --input DIR --output DIR [--overwrite]
    python -m qalam find-images --index DIR [--en WORD ...] [--ar WORD ...]
    python -m qalam topics --input DIR --output PATH --words PATH [--overwrite]
    python -m qalam stream JOB --landing DIR --output DIR --checkpoint DIR [--every 1 minute]
    python -m qalam stream-result JOB --output DIR --to PATH

``--input`` is a folder holding the Parquet tables, or a caption table in CSV.
Outputs that already exist are an error unless ``--overwrite`` (or ``--mode overwrite``) is given.
The master and resources come from spark-submit or the environment.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from qalam import jobs
from qalam.operators.search import search, write_index
from qalam.plans import quality
from qalam.plans.base import current
from qalam.plans.catalog import analyses
from qalam.plans.keywords import ranked_raw_keywords
from qalam.plans.search import image_search_index
from qalam.plans.topics import captions_with_topics
from qalam.session import build_session
from qalam.sources.csv import write_csv_lossless
from qalam.sources.tables import export_lines
from qalam.sources.text import read_text_lines
from qalam.streaming import jobs as streaming

# Streaming jobs: (start function, reader) by name. Caption jobs read Parquet files of
# caption_pairs rows landing in a folder; export-files reads landing CSV files.
STREAMS = {
    "current-captions": (streaming.start_current_captions, streaming.read_current_captions),
    "keywords": (streaming.start_keywords, streaming.read_keywords),
    "mean-lengths": (streaming.start_mean_lengths, streaming.read_mean_lengths),
    "keywords-by-day": (streaming.start_keywords_by_day, streaming.read_keywords_by_day),
    "volume-by-hour": (streaming.start_volume_by_hour, streaming.read_volume_by_hour),
    "annotator-sessions": (streaming.start_annotator_sessions, streaming.read_annotator_sessions),
    "export-files": (streaming.start_export_files, streaming.read_export_records),
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m qalam", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    run = sub.add_parser("run", help="run one analysis and write its result")
    run.add_argument("name")
    run.add_argument("--input", required=True)
    run.add_argument("--output", required=True)
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    kw = sub.add_parser("export-keywords", help="raw keyword frequency tables per language as CSV")
    kw.add_argument("--input", required=True)
    kw.add_argument("--output", required=True)
    kw.add_argument("--overwrite", action="store_true")
    snap = sub.add_parser("snapshot", help="write the current snapshot keyed by pair_id")
    snap.add_argument("--input", required=True)
    snap.add_argument("--output", required=True)
    snap.add_argument("--overwrite", action="store_true")
    imp = sub.add_parser("import-captions", help="load a spreadsheet-style caption CSV into a folder of tables")
    imp.add_argument("--input", required=True)
    imp.add_argument("--output", required=True)
    imp.add_argument("--overwrite", action="store_true")
    val = sub.add_parser("validate", help="split current pairs into clean and quarantined tables")
    val.add_argument("--input", required=True)
    val.add_argument("--clean", required=True)
    val.add_argument("--quarantine", required=True)
    val.add_argument("--overwrite", action="store_true")
    exp = sub.add_parser("parse-exports", help="parse partner CSV export files")
    exp.add_argument("--input", required=True, help="folder of tables, or of CSV files with --files")
    exp.add_argument("--files", action="store_true", help="the input folder holds the CSV files themselves")
    exp.add_argument("--records", required=True)
    exp.add_argument("--quarantine", required=True)
    exp.add_argument("--overwrite", action="store_true")
    load = sub.add_parser("load-exports", help="add new caption pairs of the partner's export files to the store")
    load.add_argument("--input", required=True, help="folder of tables; caption_pairs receives the new pairs")
    load.add_argument("--quarantine", required=True)
    load.add_argument("--overwrite", action="store_true", help="replace the quarantine of an earlier run")
    idx = sub.add_parser("index-images", help="write the search index of images by caption keyword")
    idx.add_argument("--input", required=True)
    idx.add_argument("--output", required=True)
    idx.add_argument("--overwrite", action="store_true")
    find = sub.add_parser("find-images", help="show the images that fit best to some keywords")
    find.add_argument("--index", required=True)
    find.add_argument("--en", nargs="*", default=[], help="English keywords")
    find.add_argument("--ar", nargs="*", default=[], help="Arabic keywords")
    topics = sub.add_parser("topics", help="group caption pairs into ten topics and list their heaviest words")
    topics.add_argument("--input", required=True)
    topics.add_argument("--output", required=True)
    topics.add_argument("--words", required=True)
    topics.add_argument("--overwrite", action="store_true")
    st = sub.add_parser("stream", help="run a streaming job over a landing folder")
    st.add_argument("job", choices=sorted(STREAMS))
    st.add_argument("--landing", required=True)
    st.add_argument("--output", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--every", default=None, help="processing-time trigger such as '1 minute'; "
                                                 "without it, process what has landed and stop")
    st.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    res = sub.add_parser("stream-result", help="write a streaming job's current result as a table")
    res.add_argument("job", choices=sorted(STREAMS))
    res.add_argument("--output", required=True)
    res.add_argument("--to", required=True)
    return p


def _mode(args) -> str:
    return "overwrite" if args.overwrite else "errorifexists"


def _start_stream(spark, args) -> None:
    start, _ = STREAMS[args.job]
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    if args.job == "export-files":
        stream = streaming.export_file_stream(spark, args.landing, args.max_files or 1)
        query = start(stream, f"{args.output}/records", f"{args.output}/quarantine", args.checkpoint, trigger)
    else:
        stream = streaming.caption_stream(spark, args.landing, max_files_per_trigger=args.max_files)
        query = start(stream, args.output, args.checkpoint, trigger)
    query.awaitTermination()


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(analyses())))
        return 0
    spark = build_session("qalam-" + args.command)
    if args.command == "run":
        df = analyses()[args.name](spark, args.input)
        if args.format == "csv":
            write_csv_lossless(df, args.output, args.mode)
        else:
            df.write.mode(args.mode).format(args.format).save(args.output)
    elif args.command == "export-keywords":
        ranked = ranked_raw_keywords(current(spark, args.input, "caption_en", "caption_ar")).persist()
        jobs.export_keyword_tables(ranked, args.output, overwrite=args.overwrite)
        ranked.filter("rank <= 10").orderBy("lang", "rank").show(20, truncate=False)
    elif args.command == "snapshot":
        jobs.write_snapshot(quality.current_captions(spark, args.input), args.output, mode=_mode(args))
    elif args.command == "import-captions":
        jobs.import_caption_sheet(spark, args.input, args.output, mode=_mode(args))
    elif args.command == "validate":
        checked = quality.validation_reasons(current(spark, args.input, *quality.CURRENT_COLUMNS[2:]))
        jobs.write_validation(checked, args.clean, args.quarantine, mode=_mode(args))
    elif args.command == "load-exports":
        jobs.load_partner_captions(spark, args.input, args.quarantine, dt.datetime.now(dt.timezone.utc), mode=_mode(args))
    elif args.command == "index-images":
        write_index(image_search_index(spark, args.input), "image_id", args.output, mode=_mode(args))
    elif args.command == "find-images":
        search(spark, args.index, "image_id", {"en": args.en, "ar": args.ar}).show(truncate=False)
    elif args.command == "topics":
        jobs.write_topics(captions_with_topics(spark, args.input), args.output, args.words, mode=_mode(args))
    elif args.command == "stream":
        _start_stream(spark, args)
    elif args.command == "stream-result":
        _, read = STREAMS[args.job]
        source = f"{args.output}/records" if args.job == "export-files" else args.output
        read(spark, source).write.parquet(args.to)
    elif args.command == "parse-exports":
        lines = read_text_lines(spark, args.input) if args.files else export_lines(spark, args.input)
        jobs.write_export_records(lines, args.records, args.quarantine, mode=_mode(args))
    return 0


if __name__ == "__main__":
    sys.exit(main())
